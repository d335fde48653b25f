"""Operators for nested browsing histories: documents with a ``uid`` and a ``visits`` array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, posexplode

from trailmart.functions.times import day_name, hour_of_day
from trailmart.functions.urls import STRICT, decoded_domain, strict_domain
from trailmart.operators.urls import with_domain
from trailmart.plans.lineage import evaluate_once


def all_visits(histories: DataFrame) -> DataFrame:
    """Return ``uid``, ``visit_index``, ``visit_ms`` and ``domain`` for all visits with a user ID.

    The domain is parsed leniently and is an empty string if the URL has none.
    """
    domain = evaluate_once(decoded_domain(col("url"))).alias("domain")
    return _explode_visits(histories).select("uid", "visit_index", "visit_ms", domain)


def site_visits(histories: DataFrame, parse_mode: str = STRICT) -> DataFrame:
    """Return ``uid``, ``visit_ms`` and ``domain`` for visits with both a user ID and a domain."""
    visits = with_domain(_explode_visits(histories), "url", parse_mode)
    return visits.filter("domain is not null").select("uid", "visit_ms", "domain")


def flatten_visits(histories: DataFrame) -> DataFrame:
    """Return one row per visit with its domain, UTC weekday and UTC hour."""
    visit_ms = col("visit_ms")
    return all_visits(histories).withColumns(
        {"day_name": day_name(visit_ms), "hour_of_day": hour_of_day(visit_ms)}
    )


def url_domains(histories: DataFrame) -> DataFrame:
    """Return each URL's strictly parsed domain and visit count, including anonymous visits."""
    urls = histories.select(explode("visits.url").alias("url")).filter(
        "url is not null"
    )
    url_counts = urls.groupBy("url").agg(count("*").alias("n"))
    return url_counts.select("url", strict_domain(col("url")).alias("domain"), "n")


def _explode_visits(histories: DataFrame) -> DataFrame:
    return (
        histories.filter("uid is not null")
        .select("uid", posexplode("visits").alias("visit_index", "visit"))
        .select(
            "uid", "visit_index", col("visit.timestamp").alias("visit_ms"), "visit.url"
        )
    )
