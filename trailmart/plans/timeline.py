"""Skew-resistant window operations over each user's time-ordered events.

A window partitioned only by uid sends all of a crawler's rows to one task. These helpers partition
by key and time bucket instead, carrying forward only the state needed from earlier buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_add,
    try_subtract,
    when,
)

from trailmart.functions.times import HOUR_MS, period_number


def explode_time_buckets(
    ms: Column, lookback_ms: int | Column, bucket_ms: int
) -> Column:
    """Explode a timestamp into its own bucket and later buckets starting within ``lookback_ms``.

    Replicating rows this way lets a window over a single bucket look back ``lookback_ms``.
    """
    end_ms = coalesce(try_add(ms, lit(lookback_ms)), ms)
    return explode(
        sequence(period_number(ms, bucket_ms), period_number(end_ms, bucket_ms))
    )


def trailing_sum(amount: Column | str, window: WindowSpec, length_ms: int) -> Column:
    """Sum ``amount`` over ``(t - length_ms, t]``, where ``t`` is the current row's timestamp.

    Computed in one pass as the difference of two running sums. A sliding frame would be
    recomputed for every row, which is quadratic within a burst of events.
    """
    running_total = F.sum(amount).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum(amount).over(
        window.rangeBetween(Window.unboundedPreceding, -length_ms)
    )
    return running_total - coalesce(expired_total, lit(0))


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add ``session_ms``, the start time of the session each activity interval belongs to.

    Intervals run from ``start_ms`` to ``end_ms`` and may overlap. Inactivity longer than ``gap_ms``
    starts a new session. Callers either include a time bucket in the keys or pre-aggregate events
    into one interval per period, so partition size is bounded by time range, not event volume.
    """
    window = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    previous_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    same_session = try_subtract(col("start_ms"), previous_end) <= gap_ms
    session_start = F.max("_opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn(
            "_opening", when(same_session, None).otherwise(col("start_ms"))
        )
        .withColumn("session_ms", session_start)
        .drop("_opening")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket_ms: int = HOUR_MS
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``ms``.

    The match is added as the struct ``mark``. Right rows must be unique by key and ``ms``; keys and
    timestamps must be non-null. Both inputs are read twice, so materialize expensive ones first.
    Pairs of left and right rows are never enumerated.
    """
    bucket = period_number(col("ms"), bucket_ms).alias("_bucket")
    payload_cols = [name for name in right.columns if name not in (*keys, "ms")]
    right = right.select(*keys, "ms", bucket, struct("ms", *payload_cols).alias("mark"))
    combined = left.select("*", bucket, lit(True).alias("_probe")).unionByName(
        right, allowMissingColumns=True
    )

    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        combined.groupBy(*keys, "_bucket")
        .agg(F.max("mark").alias("mark"), bool_or("_probe").alias("_probed"))
        .withColumn("mark", F.max("mark").over(prior_buckets))
        .filter(col("_probed") & col("mark").isNotNull())
        .select(*keys, "_bucket", "mark.ms", "mark")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("ms")
    return (
        combined.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("mark", F.max("mark").over(bucket_window))
        .filter("_probe")
        .select(*left.columns, "mark")
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], bucket_ms: int = HOUR_MS, **sum_cols: str
) -> DataFrame:
    """Add per-key running sums ordered by ``ms``; ``sum_cols`` maps output to input columns.

    Rows must be unique by key and ``ms``, both non-null. The input is read twice. Each bucket is
    summed independently, offset by the total of the preceding buckets.
    """
    bucketed = rows.withColumn("_bucket", period_number(col("ms"), bucket_ms))
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols.values()))
        .withColumns(
            {name: F.sum(name).over(prior_buckets) for name in sum_cols.values()}
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(asc_nulls_first("ms"))
    return (
        bucketed.unionByName(carried_forward, allowMissingColumns=True)
        .withColumns(
            {alias: F.sum(name).over(bucket_window) for alias, name in sum_cols.items()}
        )
        .filter("ms is not null")
        .drop("_bucket")
    )
