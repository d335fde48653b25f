"""Infer categories for domains missing from the dictionary, based on their visitors' interests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, log, log1p, struct

from trailmart.models.evaluation import report_quality
from trailmart.operators.dictionary import entries
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize, materialize_with_aggregates

_HELD_OUT_DOMAIN_PATTERN = "^[a-g]"


def predict_categories(
    visits: DataFrame,
    domain_cats: DataFrame,
    model_dir: str,
    min_users: int = 5,
    smoothing: float = 3.0,
) -> DataFrame:
    """Predict the most likely category of each domain with at least ``min_users`` visitors.

    Each visitor's vote is their log lift for a category relative to the overall population.
    ``smoothing`` is a pseudocount of population-average visits that downweights low-activity users.
    """
    user_domains = materialize(visits.select("uid", "domain").distinct())
    held_out = col("domain").rlike(_HELD_OUT_DOMAIN_PATTERN)
    known_categories = (
        entries(domain_cats)
        .groupBy("domain")
        .agg(
            expr(
                "if(min(category) = max(category), min(category), null) as known_category"
            )
        )
    )
    domains = materialize(
        user_domains.groupBy("domain")
        .agg(count("*").alias("n_users"))
        .join(known_categories, "domain", "left")
        .withColumn("held_out", held_out)
    )
    labelled = domains.filter("not held_out and known_category is not null").select(
        "domain", "n_users", col("known_category").alias("category")
    )
    priors, global_stats = materialize_with_aggregates(
        labelled.groupBy("category").agg(
            count("*").alias("sites"), F.sum("n_users").alias("links")
        ),
        links=F.sum("links"),
        commonest=F.max(struct("sites", "category"))["category"],
    )

    categorized = Lookup(labelled.drop("n_users"), "domain").join(
        user_domains, stored=True
    )
    user_category_counts = categorized.groupBy("uid", "category").count()
    pseudocount = smoothing * col("links") / lit(global_stats["links"]).cast("double")
    votes = (
        Lookup(priors, "category")
        .join(user_category_counts)
        .select(
            "uid", "category", "sites", log1p(col("count") / pseudocount).alias("vote")
        )
    )
    top_categories = (
        Lookup(votes, "uid")
        .join(user_domains, stored=True)
        .groupBy("domain", "category")
        .agg((F.sum("vote") + log(F.max("sites"))).alias("score"))
        .groupBy("domain")
        .agg(F.max(struct(F.round("score", 9), "category"))["category"].alias("winner"))
    )
    predicted = coalesce("winner", lit(global_stats["commonest"])).alias(
        "predicted_category"
    )
    result, metrics = materialize_with_aggregates(
        domains.filter(col("n_users") >= min_users)
        .join(top_categories, "domain", "left")
        .select("domain", "held_out", "known_category", predicted),
        accuracy=expr(
            "avg(if(held_out, double(predicted_category = known_category), null))"
        ),
    )
    report_quality(visits.sparkSession, model_dir, **metrics)
    return result
