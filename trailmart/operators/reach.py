"""Sketch-based estimates with memory usage independent of user and domain cardinality."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from trailmart.functions.times import hour_start, utc_date
from trailmart.operators.audiences import build_member_lookup, with_membership
from trailmart.operators.dictionary import categories_by_domain

# Log2 of the sketch sizes. The standard errors are 0.8% (HLL) and 1.1% (theta).
_HLL_BITS = 14
_THETA_BITS = 13

_SKETCH_MERGE_GROUPS = 512


def domain_reach(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct users and audience members per domain.

    A theta sketch retains the smallest hashes, so its estimate is unaffected by duplicates or row
    order and is exact for all but the largest domains.
    """

    def estimate_distinct(uid: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(uid, _THETA_BITS))

    return (
        with_membership(visits.select("uid", "domain"), build_member_lookup(members))
        .groupBy("domain")
        .agg(
            F.sum("n").alias("n_rows"),
            estimate_distinct(col("uid")).alias("reach"),
            estimate_distinct(when(col("is_member"), col("uid"))).alias("member_reach"),
        )
    )


def daily_reach_summaries(visits: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Return exact row counts and HLL user sketches (up to 16 KB) per site category and UTC day."""
    dated_visits = visits.filter("visit_ms is not null").select(
        "uid", "domain", utc_date(col("visit_ms")).alias("log_day")
    )
    return (
        categories_by_domain(domain_cats)
        .join_counted(dated_visits)
        .groupBy("category", "log_day")
        .agg(
            F.sum("n").alias("n_rows"), hll_sketch_agg("uid", _HLL_BITS).alias("users")
        )
    )


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users over a trailing window by merging the daily summary sketches."""
    exploded = summaries.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    return (
        exploded.groupBy("category", date_add("log_day", col("age")).alias("log_day"))
        .agg(
            F.sum(when(col("age") == 0, col("n_rows"))).alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias(f"reach_{days}d"),
        )
        .filter("n_rows is not null")
    )


def hourly_unique_visitors(events: DataFrame) -> DataFrame:
    """Count events with a uid and estimate distinct uids per UTC hour (batch or streaming)."""
    # The sketch ignores empty strings, which are valid uids here, so add a prefix.
    prefixed_uid = concat(lit(":"), "uid")
    return (
        events.filter("timestamp is not null")
        .groupBy(hour_start(col("timestamp")).alias("start_ts"))
        .agg(
            count("uid").alias("visitors"),
            hll_sketch_estimate(hll_sketch_agg(prefixed_uid, _HLL_BITS)).alias(
                "unique_visitors"
            ),
        )
    )


def heavy_domains(visits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter domains in a single pass.

    Returns every domain with at least ``min_share`` of the visits and none below half that share.
    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is
    sized for an error of ``min_share / 4``, with the threshold at ``0.75 * min_share``. Sketches
    are merged in two stages so that no single task receives a sketch from every other task.
    """
    n_counters = lit(ceil(16 / min_share))
    partial_sketches = visits.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("domain"), n_counters).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    # Group by a constant because a global sketch aggregation fails on empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    estimates = merged.select(inline(top_k).alias("domain", "n_estimate"), "n_total")
    return estimates.filter(col("n_estimate") >= 0.75 * min_share * col("n_total"))
