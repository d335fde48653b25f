"""Item recommendations using implicit-feedback alternating least squares (ALS)."""

from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count_if, expr, lit

from trailmart.models.evaluation import report_quality, fraction_true
from trailmart.operators.matrix import item_events
from trailmart.plans.blocks import shard_count
from trailmart.plans.joins import Lookup
from trailmart.plans.kernels import by_taste
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.ranking import index_distinct_values
from trailmart.plans.scoring import top_k_unseen_items

_ITEMS_PER_TILE = 10_000
_INTERACTIONS_PER_BLOCK = range(10_000, 5_000_000)


def recommend_items(
    events: DataFrame, cutoff_day: int, model_dir: str, k: int = 10
) -> DataFrame:
    """Train on events through ``cutoff_day`` and return each user's top ``k`` unseen items.

    Later events are used only to report the hit rate among known users who went on to interact
    with a known item they had not seen before.
    """
    interactions, stats = materialize_with_aggregates(
        item_events(events)
        .filter("p_date is not null")
        .groupBy("uid", "item")
        .agg((F.min("p_date") <= cutoff_day).alias("known")),
        links=count_if("known"),
    )
    train_df = interactions.filter("known").drop("known")
    if not stats["links"]:
        return train_df.selectExpr("uid", "1 as place", "item", "0D as score")

    fit_and_save_factors(train_df, stats["links"], model_dir)
    recommendations = materialize(rank_by_saved_factors(train_df, model_dir, k))
    hit_rate = _hit_rate(recommendations, train_df, interactions.filter("not known"))
    report_quality(events.sparkSession, model_dir, hit_share=hit_rate)
    return recommendations


def fit_and_save_factors(
    interactions: DataFrame, n_interactions: int, model_dir: str
) -> None:
    """Fit ALS on materialized interactions and save the factors under ``users`` and ``items``.

    Factors are stored in the ``taste`` column. Every user-item pair has the same weight regardless
    of its event count, which limits the influence of crawlers.
    """
    # ALS accepts only 32-bit IDs, and 32-bit hashes would collide.
    users = Lookup(index_distinct_values(interactions, "uid", "uid_number"), "uid")
    items = Lookup(index_distinct_values(interactions, "item", "item_number"), "item")
    ratings = users.join(items.join(interactions, stored=True)).withColumn(
        "rating", lit(1.0)
    )
    n_blocks = shard_count(
        interactions.sparkSession, n_interactions, _INTERACTIONS_PER_BLOCK
    )
    model = ALS(
        userCol="uid_number",
        itemCol="item_number",
        implicitPrefs=True,
        rank=12,
        regParam=0.2,
        alpha=2.0,
        maxIter=8,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=1,
    ).fit(ratings)
    for name, lookup, index_col, factors in [
        ("users", users, "uid_number", model.userFactors),
        ("items", items, "item_number", model.itemFactors),
    ]:
        factors_df = lookup.table.join(
            factors.toDF(index_col, "taste"), index_col
        ).drop(index_col)
        factors_df.write.parquet(f"{model_dir}/{name}", mode="overwrite")


def rank_by_saved_factors(
    interactions: DataFrame, model_dir: str, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` items from a saved model, excluding their ``interactions``."""
    read_parquet = interactions.sparkSession.read.parquet
    users = read_parquet(f"{model_dir}/users")
    items = read_parquet(f"{model_dir}/items")
    seen_items = interactions.groupBy("uid").agg(collect_set("item").alias("seen"))
    recommendations = top_k_unseen_items(
        users.join(seen_items, "uid", "left"),
        items,
        by_taste,
        k,
        n_users=users.count(),
        tiles=ceil(items.count() / _ITEMS_PER_TILE),
    )
    return recommendations.select("uid", "place", "item", "score")


def _hit_rate(
    recommendations: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> float | None:
    known_items = Lookup(train_df.select("item").distinct(), "item")
    top_items = recommendations.groupBy("uid").agg(
        collect_list("item").alias("offered")
    )
    eval_df = known_items.join(test_df, "semi", stored=True).join(top_items, "uid")
    user_hits = eval_df.groupBy("uid").agg(
        expr("bool_or(array_contains(offered, item)) as hit")
    )
    return fraction_true(user_hits, col("hit"))
