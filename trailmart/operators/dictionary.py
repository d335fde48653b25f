"""Operators for the site dictionary, an unconstrained table of ``domain`` and ``category``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, lower, trim

from trailmart.functions.names import normalize_name
from trailmart.functions.urls import strip_www
from trailmart.plans.joins import Lookup


def entries(domain_cats: DataFrame) -> DataFrame:
    """Drop rows with a null domain or category and normalize the category names."""
    valid_entries = domain_cats.filter("domain is not null and category is not null")
    return valid_entries.select("domain", normalize_name("category").alias("category"))


def categories_by_domain(domain_cats: DataFrame) -> Lookup:
    """Build a lookup of distinct categories by domain; ``n_entries`` counts each pair's rows."""
    entry_counts = entries(domain_cats).groupBy("domain", "category").count()
    return Lookup(entry_counts.withColumnRenamed("count", "n_entries"), "domain")


def missing_domains(visits: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Return visit and user counts for visited domains that are missing from the dictionary.

    ``near_match`` flags domains that differ from an entry only by case, spaces or ``www.``.
    """
    traffic = (
        visits.filter("domain <> ''")
        .groupBy("domain")
        .agg(count("*").alias("n_visits"), count_distinct("uid").alias("n_users"))
    )
    valid_entries = entries(domain_cats)
    normalized_domain = strip_www(lower(trim("domain")))
    near_match_keys = valid_entries.select(
        normalized_domain.alias("tidied"), lit(True).alias("found")
    ).distinct()
    return (
        traffic.join(valid_entries.select("domain").distinct(), "domain", "anti")
        .withColumn("tidied", normalized_domain)
        .join(near_match_keys, "tidied", "left")
        .select(
            "domain",
            "n_visits",
            "n_users",
            col("found").isNotNull().alias("near_match"),
        )
    )
