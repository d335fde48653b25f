"""Ranking, running totals and lag without sorting a whole group or table in a single task."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from trailmart.functions.vectors import literal_array
from trailmart.plans.lineage import materialize_with_aggregates


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark plans this as a window group limit: every task truncates each group to ``k`` rows before
    the shuffle, so a large group costs no more than a small one.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_running_total(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer ``value_col``, ordered by the unique ``order_col``.

    The rows are range-partitioned and summed in parallel. Only one subtotal per range is collected
    to the driver, to compute each range's starting offset.
    """
    ranged_df, range_ids = _assign_ranges(df, order_col)
    subtotals = dict(ranged_df.groupBy("_range").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (subtotals.get(i, 0) for i in range(max(subtotals, default=0))), initial=0
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = literal_array(offsets, "bigint")[col("_range")]
    partitioned = _partition_by_range_id(ranged_df, range_ids)
    return partitioned.withColumn(
        output_col, offset + F.sum(value_col).over(window)
    ).drop("_range")


def with_previous_row(df: DataFrame, output_col: str) -> DataFrame:
    """Deduplicate and add the previous row, ordered by all columns, as the struct ``output_col``.

    The rows are split into equal-sized ranges, each with a copy of the preceding range's last row.
    Unlike a window per key or time bucket, this stays balanced however skewed the values are.
    """
    ranged_df, range_ids = _assign_ranges(df.distinct(), *df.columns)
    next_range_ids = dict(pairwise(range_ids))
    next_range = literal_array(map(next_range_ids.get, range(range_ids[-1])), "int")
    row = struct(*df.columns)
    boundary_rows = (
        ranged_df.groupBy("_range")
        .agg(F.max(row).alias("_last"))
        .select("_last.*", get(next_range, col("_range")).alias("_range"))
        .filter("_range is not null")
    )
    unioned = ranged_df.withColumn("_own", lit(True)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    previous = lag(row).over(Window.partitionBy("_range").orderBy(*df.columns))
    lagged = _partition_by_range_id(unioned, range_ids).withColumn(output_col, previous)
    return lagged.filter("_own").drop("_own", "_range")


def index_distinct_values(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Assign consecutive zero-based 32-bit indices to a column's sorted distinct values."""
    values = df.select(input_col, lit(1).alias("_one")).distinct()
    ranked = with_running_total(values, input_col, "_one", output_col)
    return ranked.select(input_col, (col(output_col) - 1).cast("int").alias(output_col))


def _assign_ranges(df: DataFrame, *order_cols: str) -> tuple[DataFrame, list[int]]:
    """Return the rows materialized with a range partition ID in ``_range``, and the IDs in use."""
    ranged_df = df.repartitionByRange(*order_cols).withColumn(
        "_range", spark_partition_id()
    )
    ranged_df, stats = materialize_with_aggregates(
        ranged_df, numbers=collect_set("_range")
    )
    return ranged_df, sorted(stats["numbers"]) or [0]


def _partition_by_range_id(ranged_df: DataFrame, range_ids: Sequence[int]) -> DataFrame:
    """Partition directly by ID; hashing would give some tasks several ranges and others none."""
    return ranged_df.repartitionById(range_ids[-1] + 1, "_range")
