"""Sessionization and per-user request rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from trailmart.functions.shop import is_buy, is_view
from trailmart.functions.times import HOUR_MS, MINUTE_MS, period_number
from trailmart.plans.joins import Lookup, salts_per_key
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.timeline import (
    explode_time_buckets,
    trailing_sum,
    with_session_start,
)

SESSION_GAP_MS = 30 * MINUTE_MS

_PERIODS_PER_BLOCK = 12
_SHOP_COUNTS = ("n_events", "n_views", "purchases")


def web_sessions(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Build browsing sessions with time bounds, row and domain counts, and entry and exit domains.

    Each user's visits are split into blocks of a few hours that are sessionized independently, so
    even an unbounded session is distributed across tasks. Most sessions are complete within one
    block. Only partial sessions are shuffled again and merged: those at block boundaries and those
    in skewed blocks that were salted by domain.
    """
    block_sessions = materialize(_sessions_within_blocks(visits, gap_ms))
    partials = block_sessions.filter("domain is not null").withColumnRenamed(
        "session_ms", "start_ms"
    )
    spans = partials.groupBy("uid", "start_ms").agg(
        F.max("exit.end_ms").alias("end_ms")
    )
    session_lookup = Lookup(
        with_session_start(spans, ["uid"], gap_ms), "uid", "start_ms"
    )
    merged = _merge_partial_sessions(session_lookup.join(partials, stored=True))
    return merged.unionByName(
        block_sessions.filter("domain is null").drop("domain")
    ).selectExpr(
        "uid",
        "entry.start_ms",
        "exit.end_ms",
        "n_rows",
        "n_domains",
        "entry.domain as entry_domain",
        "exit.domain as exit_domain",
    )


def shop_spans(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate events that have a uid and timestamp into spans, each within one session."""
    return (
        events.filter("uid is not null and timestamp is not null")
        .groupBy("uid", period_number(col("timestamp"), gap_ms).alias("period"))
        .agg(
            F.min("timestamp").alias("start_ms"),
            F.max("timestamp").alias("end_ms"),
            count("*").alias("n_events"),
            count_if(is_view()).alias("n_views"),
            count_if(is_buy()).alias("purchases"),
        )
    )


def shop_sessions(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge spans into sessions, flagging those with views but no purchase as ``abandoned``."""
    return (
        with_session_start(spans, ["uid"], gap_ms)
        .groupBy("uid", col("session_ms").alias("start_ms"))
        .agg(
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in _SHOP_COUNTS]
        )
        .withColumn("abandoned", expr("n_views > 0 and purchases = 0"))
    )


def peak_rates(requests: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Compute each user's share of all requests, peak request window and number of active hours."""
    visit_ms = col("visit_ms")
    request_counts = requests.groupBy("uid", "visit_ms").agg(count("*").alias("n"))
    user_hour_window = Window.partitionBy("uid", "hour").orderBy("visit_ms")
    rolling_counts = (
        request_counts.withColumn(
            "hour", explode_time_buckets(visit_ms, window_ms, HOUR_MS)
        )
        .withColumn("load", trailing_sum("n", user_hour_window, window_ms))
        .filter(col("hour") == period_number(visit_ms, HOUR_MS))
    )
    peak_sort_key = struct((-col("load")).alias("order"), "visit_ms")
    user_stats = (
        rolling_counts.groupBy("uid", "hour")
        .agg(F.sum("n").alias("n"), F.min(peak_sort_key).alias("peak"))
        .groupBy("uid")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("peak").alias("peak"),
            count("*").alias("hours"),
        )
    )
    user_stats, totals = materialize_with_aggregates(
        user_stats, requests=F.sum("n_rows")
    )
    return user_stats.select(
        "uid",
        "n_rows",
        (col("n_rows") / lit(totals["requests"]).cast("double")).alias("share"),
        (-col("peak.order")).alias("peak_rows"),
        col("peak.visit_ms").alias("peak_ms"),
        col("hours").alias("active_hours"),
    )


def _sessions_within_blocks(visits: DataFrame, gap_ms: int) -> DataFrame:
    """Return one row per complete session and one per ``domain`` of each possibly partial one."""
    # Visits in the same gap-length period always share a session, so they can be pre-aggregated.
    spans = materialize(
        visits.filter("visit_ms is not null")
        .groupBy(
            "uid", period_number(col("visit_ms"), gap_ms).alias("period"), "domain"
        )
        .agg(
            F.min("visit_ms").alias("start_ms"),
            F.max("visit_ms").alias("end_ms"),
            count("*").alias("n_rows"),
        )
        .withColumn("block", period_number(col("period"), _PERIODS_PER_BLOCK))
    )
    at_boundary = pmod("period", _PERIODS_PER_BLOCK).isin(0, _PERIODS_PER_BLOCK - 1)
    n_salts = salts_per_key(spans, xxhash64("uid", "block"))
    salted = spans.withColumn("part", pmod(F.hash("domain"), n_salts))
    session_window = Window.partitionBy("uid", "block", "part", "session_ms")
    needs_merge = bool_or(at_boundary | (n_salts > 1)).over(session_window)
    spans = with_session_start(salted, ["uid", "block", "part"], gap_ms).select(
        "*",
        struct("start_ms", "domain").alias("entry"),
        struct("end_ms", "domain").alias("exit"),
        when(needs_merge, col("domain")).alias("kept_domain"),
    )
    merged = _merge_partial_sessions(spans, "block", "part", "kept_domain")
    return merged.drop("block", "part").withColumnRenamed("kept_domain", "domain")


def _merge_partial_sessions(partials: DataFrame, *extra_keys: str) -> DataFrame:
    return partials.groupBy("uid", "session_ms", *extra_keys).agg(
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.sum("n_rows").alias("n_rows"),
        count_distinct("domain").alias("n_domains"),
    )
