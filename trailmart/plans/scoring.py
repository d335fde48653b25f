"""Top-k items per user, computed without producing a row for every user-item score.

Spark partitions the users into shards and the items into tiles. Each task scores one shard against
one tile and returns only each user's local top k. A window then selects the global top k.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trailmart.plans.blocks import (
    explode_buckets,
    group_by_block,
    hash_bucket,
    shard_count,
)
from trailmart.plans.kernels import Scorer, top_k_items
from trailmart.plans.ranking import top_per_group

USERS_PER_SHARD = range(500, 200_000)


def top_k_unseen_items(
    users: DataFrame,
    items: DataFrame,
    scorer: Scorer,
    size: int,
    *,
    n_users: int,
    tiles: int,
    users_per_shard: range = USERS_PER_SHARD,
) -> DataFrame:
    """Return each user's top ``size`` unseen items as ``(uid, item, score, place)`` rows.

    ``users`` needs a ``uid`` and a ``seen`` list of items to exclude, and ``items`` needs an
    ``item``. Both must also have the columns the scorer uses. Ties are broken by item name.
    ``n_users`` may be an estimate.
    """
    tiles, n_shards = max(1, tiles), shard_count(
        users.sparkSession, n_users, users_per_shard
    )
    users = users.withColumn("shard", hash_bucket("uid", n_shards)).withColumn(
        "tile", explode_buckets(tiles)
    )
    items = items.withColumn("tile", hash_bucket("item", tiles)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    user_blocks, item_blocks = (
        group_by_block(
            df.withColumn("block", col("tile") * n_shards + col("shard")),
            tiles * n_shards,
        )
        for df in (users, items)
    )
    local_top_k = user_blocks.cogroup(item_blocks).applyInArrow(
        lambda user_shard, item_tile: top_k_items(user_shard, item_tile, scorer, size),
        "uid string, item string, score double",
    )
    return top_per_group(local_top_k, "uid", [desc("score"), "item"], size)
