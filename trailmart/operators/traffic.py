"""Traffic metrics: daily active users and hourly concurrent sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from trailmart.functions.times import HOUR_MS, hour_start, period_number, utc_date
from trailmart.plans.ranking import with_running_total


def active_users(visits: DataFrame, days: int = 7) -> DataFrame:
    """Count active, new, reactivated and trailing-window users for each UTC day with visits.

    A user is reactivated (``n_returned``) if seen before but inactive for the preceding ``days``
    days. All counts are exact. Each active day is carried forward at most until the user's next
    one, so the trailing-window count is a plain sum and needs no per-window deduplication.
    """
    user_window = Window.partitionBy("uid").orderBy("day")
    span_counts = (
        visits.filter("visit_ms is not null")
        .select("uid", utc_date(col("visit_ms")).alias("day"))
        .distinct()
        .withColumn("pause", date_diff("day", lag("day").over(user_window)))
        .withColumn(
            "span", least(date_diff(lead("day").over(user_window), "day"), lit(days))
        )
        .groupBy("day", "span")
        .agg(
            count("*").alias("n_users"),
            count_if(col("pause").isNull()).alias("n_new"),
            count_if(col("pause") > days).alias("n_returned"),
        )
    )
    daily_aggs = [
        F.sum(when(col("age") == 0, col(name))).alias(name)
        for name in ("n_users", "n_new", "n_returned")
    ]
    return (
        span_counts.withColumn("age", expr("explode(sequence(0, span - 1))"))
        .groupBy(date_add("day", col("age")).alias("log_day"))
        .agg(*daily_aggs, F.sum("n_users").alias(f"n_users_{days}d"))
        .filter("n_users is not null")
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak concurrency and when it first occurred for each UTC hour with an open session.

    A session is open from ``start_ms`` to ``end_ms`` inclusive. It emits +1 at its start and -1
    after its end, so the running total is the number of open sessions. A zero delta at each hour
    boundary in between carries that total forward into the hour.
    """
    start, end = col("start_ms"), col("end_ms")
    hours = sequence(period_number(start, HOUR_MS), period_number(end, HOUR_MS))
    timestamps = array_append(
        transform(hours, lambda n: greatest(n * HOUR_MS, start)), end + 1
    )
    deltas = (
        sessions.withColumn("ms", explode(timestamps))
        .groupBy("ms")
        .agg(expr("count_if(ms = start_ms) - count_if(ms > end_ms) as change"))
    )
    peak_sort_key = struct((-col("n_open")).alias("order"), "ms")
    return (
        with_running_total(deltas, "ms", "change", "n_open")
        .filter("n_open > 0")
        .groupBy(hour_start(col("ms")).alias("start_ts"))
        .agg(F.min(peak_sort_key).alias("peak"))
        .selectExpr("start_ts", "-peak.order as peak_sessions", "peak.ms as peak_ms")
    )
