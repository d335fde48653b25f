"""Hourly purchase forecasts based on daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from trailmart.functions.shop import is_buy
from trailmart.functions.times import (
    HOUR_MS,
    HOUR_SECONDS,
    hour_of_day,
    hour_start,
    weekday,
)
from trailmart.plans.lineage import materialize_with_aggregates

HOURS_PER_WEEK = 168


def forecast_purchases(
    events: DataFrame,
    start_ms: int,
    history_weeks: int = 3,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Return forecast and actual purchases per hour from ``start_ms``, which must be hour-aligned.

    The forecast is the weekday's mean purchases times the hour's share of daily purchases. These
    31 parameters have much lower variance than a separate mean for each hour of the week.
    """
    history_start_ms = start_ms - history_weeks * HOURS_PER_WEEK * HOUR_MS
    end_ms = start_ms + horizon_hours * HOUR_MS
    buys = events.filter(
        is_buy() & col("timestamp").between(history_start_ms, end_ms - 1)
    ).select(hour_start(col("timestamp")).alias("start_ts"), lit(1).alias("n"))
    hour_spine = events.sparkSession.range(
        history_start_ms // 1000, end_ms // 1000, HOUR_SECONDS, 1
    )
    by_hour = buys.union(hour_spine.select("id", lit(0))).groupBy("start_ts")

    ms = col("start_ts") * 1000
    history_sum = F.sum(when(ms < start_ms, col("purchases")))
    hourly, stats = materialize_with_aggregates(
        by_hour.agg(F.sum("n").alias("purchases")), total=history_sum
    )
    weekday_mean = history_sum.over(Window.partitionBy(weekday(ms))) / history_weeks
    hour_share = history_sum.over(Window.partitionBy(hour_of_day(ms))) / max(
        stats["total"], 1
    )
    return hourly.withColumn("forecast", weekday_mean * hour_share).filter(
        ms >= start_ms
    )
