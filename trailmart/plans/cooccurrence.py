"""Item co-occurrence counts, computed without enumerating each user's item pairs.

With X and Y as binary user-item matrices, the counts are the product of X transposed and Y.
Spark partitions the items into tiles and the users into shards; each task multiplies one block and
returns partial sums. Even a user who interacted with every item is only one row per block.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, collect_list, count, desc

from trailmart.plans.blocks import group_by_block, hash_bucket, shard_count
from trailmart.plans.joins import Lookup
from trailmart.plans.kernels import count_shared
from trailmart.plans.lineage import materialize_with_aggregates
from trailmart.plans.ranking import top_per_group

TILE_SIZE = 2048
_LINKS_PER_BLOCK = range(5_000, 2_000_000)


class Links:
    """Distinct user-item pairs ``(uid, thing)``, materialized with cardinality statistics."""

    def __init__(self, rows: DataFrame, item_col: str, tile_size: int = TILE_SIZE):
        self.rows, stats = materialize_with_aggregates(
            rows.select("uid", col(item_col).alias("thing")).distinct(),
            links=count("*"),
            users=approx_count_distinct("uid"),
            things=approx_count_distinct("thing"),
        )
        self.about_users = stats["users"]
        self.about_things = stats["things"]
        self.tiles = max(1, ceil(self.about_things / tile_size))
        self.per_tile = stats["links"] / self.tiles

    def by_tile(self, side: str) -> DataFrame:
        """Collect each user's items per tile, in the columns ``tile_<side>`` and ``side``."""
        tile = hash_bucket("thing", self.tiles).alias(f"tile_{side}")
        return self.rows.groupBy("uid", tile).agg(collect_list("thing").alias(side))

    def sizes(self, side: str) -> DataFrame:
        """Return each item and its user count, in the columns ``side`` and ``n_<side>``."""
        return self.rows.groupBy("thing").count().toDF(side, f"n_{side}")


def count_shared_users(left: Links, right: Links) -> DataFrame:
    """Return ``(a, b, n_shared)`` for all items a in ``left`` and b in ``right`` that share a user.

    When both sides are the same, an item paired with itself holds its total user count.
    """
    spark = left.rows.sparkSession
    links_per_tile = max(left.per_tile, right.per_tile)
    n_shards = shard_count(spark, links_per_tile, _LINKS_PER_BLOCK)
    if left is right and left.tiles == 1:
        users = left.by_tile("a").selectExpr("*", "tile_a as tile_b", "a as b")
    else:
        users = left.by_tile("a").join(right.by_tile("b"), "uid")
    tile_pair = col("tile_a") * right.tiles + col("tile_b")
    block_id = tile_pair * n_shards + hash_bucket("uid", n_shards)
    return (
        group_by_block(
            users.select(block_id.alias("block"), "a", "b"),
            left.tiles * right.tiles * n_shards,
        )
        .applyInArrow(count_shared, "a string, b string, n bigint")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_shared"))
    )


def cooccurrence_counts(left: Links, right: Links) -> DataFrame:
    """Return ``count_shared_users`` rows with each item's user count, ``n_a`` and ``n_b``."""
    pairs = count_shared_users(left, right)
    for side, links in {"a": left, "b": right}.items():
        pairs = Lookup(links.sizes(side), side).join(pairs)
    return pairs


def nearest_by_jaccard(rows: DataFrame, item_col: str, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by Jaccard similarity of their user sets."""
    links = Links(rows, item_col)
    pairs = cooccurrence_counts(links, links).filter("a <> b")
    scored_pairs = pairs.selectExpr(
        f"a as {item_col}",
        "b as neighbour",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) jaccard",
    )
    return top_per_group(scored_pairs, item_col, [desc("jaccard"), "neighbour"], k)
