"""Partitioning of large groups and matrix products into task-sized blocks."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from trailmart.plans.joins import Lookup, shuffle_partitions


def with_salt(df: DataFrame, keys: Sequence[str], target_size: int) -> DataFrame:
    """Add a ``part`` salt that splits oversized groups into parts of about ``target_size`` rows.

    The salt is derived from row position, so duplicate rows are distributed too. The input is
    scanned twice and must be file-backed or materialized so that row positions are deterministic.
    """
    salt_counts = df.groupBy(*keys).agg(
        F.ceil(count("*") / target_size).alias("_parts")
    )
    hot_keys = Lookup(salt_counts.filter("_parts > 1"), *keys)
    hashed = df.withColumn("part", xxhash64(monotonically_increasing_id()))
    joined = hot_keys.join(hashed, "left", stored=True)
    return joined.withColumn("part", zeroifnull(pmod("part", "_parts"))).drop("_parts")


def shard_count(spark: SparkSession, n_rows: float, rows_per_shard: range) -> int:
    """Return the shuffle partition count, clamped to keep shard sizes within ``rows_per_shard``."""
    preferred_count = min(
        shuffle_partitions(spark), ceil(n_rows / rows_per_shard.start)
    )
    return max(1, preferred_count, ceil(n_rows / rows_per_shard.stop))


def hash_bucket(col_name: str, n_buckets: int) -> Column:
    """Hash the column's value to one of ``n_buckets`` buckets (shards or tiles)."""
    return pmod(xxhash64(col_name), n_buckets)


def explode_buckets(n_buckets: int) -> Column:
    """Generate one row for each bucket (shard or tile) ID."""
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets - 1)))


def group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by ``block``, distributing the blocks evenly across partitions.

    By default, Spark sizes partitions by bytes, a poor proxy for the cost of a matrix product.
    """
    n_partitions = min(n_blocks, shuffle_partitions(df.sparkSession))
    with_task_id = df.withColumn("task", (col("block") % n_partitions).cast("int"))
    return with_task_id.repartitionById(n_partitions, "task").groupBy("task", "block")
