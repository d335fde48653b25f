"""Market basket analysis: item similarity, co-purchase recommendations and frequent itemsets."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from trailmart.functions.shop import is_buy
from trailmart.operators.matrix import item_events
from trailmart.plans.blocks import hash_bucket, shard_count
from trailmart.plans.cooccurrence import nearest_by_jaccard
from trailmart.plans.joins import shuffle_partitions
from trailmart.plans.lineage import materialize_with_aggregates
from trailmart.plans.ranking import top_per_group

_SCORES_PER_SHARD = range(50_000, 400_000)


def item_neighbours(events: DataFrame, size: int = 10) -> DataFrame:
    """Return each item's nearest neighbours by Jaccard similarity of their viewers and buyers."""
    return nearest_by_jaccard(item_events(events), "item", size)


def also_bought(events: DataFrame, size: int = 5) -> DataFrame:
    """Return each buyer's top unpurchased items by co-purchase score.

    An item pair's weight is its number of common buyers. A candidate item's score is the sum of
    its weights with every item the buyer has purchased.
    """
    return top_per_group(
        copurchase_scores(events), "uid", [desc("score"), "item"], size
    )


def copurchase_scores(events: DataFrame) -> DataFrame:
    """Compute all positive scores for ``also_bought``, considering only co-purchased items.

    Scores far outnumber purchases, so they are never shuffled. Buyers are hashed into shards whose
    scores fit in memory, and each shard receives one copy of the co-purchase lists it needs.
    """
    spark = events.sparkSession
    purchases = item_events(events).filter(is_buy())
    buyers, buyer_stats = materialize_with_aggregates(
        purchases.groupBy("uid").agg(collect_set("item").alias("items")),
        buyers=count("*"),
    )
    buyer_items = buyers.withColumn("owned", explode("items"))
    copurchases, item_stats = materialize_with_aggregates(
        buyer_items.select("owned", explode("items").alias("item"))
        .groupBy("owned", "item")
        .agg(count("*").alias("weight"))
        .groupBy("owned")
        .agg(
            collect_list(struct("item", "weight")).alias("companions"),
            F.max("weight").alias("n_owners"),
        ),
        items=count("*"),
        terms=F.sum(col("n_owners") * array_size("companions")),
    )
    max_score_rows = min(
        item_stats["terms"] or 0, buyer_stats["buyers"] * item_stats["items"]
    )
    n_shards = shard_count(spark, max_score_rows, _SCORES_PER_SHARD)

    sharded = buyer_items.select(
        hash_bucket("uid", n_shards).cast("int").alias("shard"), "uid", "owned"
    )
    shard_items = (
        sharded.drop("uid").distinct().repartition(shuffle_partitions(spark), "owned")
    )
    shard_copurchases = shard_items.join(copurchases, "owned").repartitionById(
        n_shards, "shard"
    )
    return (
        sharded.repartitionById(n_shards, "shard")
        .join(shard_copurchases.hint("merge"), ["shard", "owned"])
        .select("shard", "uid", "owned", inline("companions"))
        .groupBy("shard", "uid", "item")
        .agg(F.sum("weight").alias("score"), expr("bool_or(item = owned) as is_owned"))
        .filter("not is_owned")
        .select("uid", "item", "score")
    )


def frequent_item_sets(
    events: DataFrame, min_baskets: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Mine the itemsets that meet both thresholds; a basket is one user's purchases on one day."""
    baskets, stats = materialize_with_aggregates(
        item_events(events)
        .filter(is_buy() & col("p_date").isNotNull())
        .groupBy("uid", "p_date")
        .agg(collect_set("item").alias("items"))
        .select("items"),
        baskets=count("*"),
    )
    n_baskets = stats["baskets"]
    min_count = max(1, min_baskets, ceil(Fraction(str(min_support)) * n_baskets))
    if min_count > n_baskets:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FPGrowth uses ceil(minSupport * n_baskets); subtracting 0.5 makes that exactly min_count.
        n_partitions = shuffle_partitions(events.sparkSession)
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_baskets, numPartitions=n_partitions
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        sort_array("items").alias("item_set"),
        array_size("items").alias("n_items"),
        col("freq").alias("n_baskets"),
        try_divide("freq", lit(n_baskets)).alias("support"),
    )
