"""Parsing, routing and data quality reports for shop events in topic records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    inline,
    lit,
    lpad,
    struct,
    trim,
    try_divide,
    unix_micros,
    when,
)

from trailmart.functions import messages
from trailmart.functions.shop import (
    ROUTED_TYPES,
    is_buy,
    is_view_or_buy,
    revenue,
    total,
)
from trailmart.functions.times import MINUTE_MS, day_key, hour_start
from trailmart.plans.lineage import evaluate_once
from trailmart.schemas import EVENT_FIELDS

RECORD_KEY = ("topic_partition", "topic_offset")
INVALID_STATUSES = ("empty", "malformed", "no_time")
LATENESS_LIMITS = (1, 10, 60, 120, 1440)


def parse_records(records: DataFrame, *types: str) -> DataFrame:
    """Parse each record's event fields, which are all null when ``is_object`` is false.

    Missing fields are null and unknown fields are ignored. Numbers in string fields are read as
    strings. If ``types`` are given, only matching events are kept, and most others are filtered out
    before parsing.
    """
    value = col("value")
    fast_path_result = col("plain")
    if types:
        records = records.filter(messages.may_be_of_type(value, *types))
    fallback_result = when(
        ~messages.is_fast_path_valid(value, fast_path_result),
        messages.parse_fallback(value),
    )
    parsed = (
        records.withColumn("plain", messages.parse_fast_path(value))
        .withColumn("careful", fallback_result)
        .withColumn(
            "event",
            evaluate_once(messages.resolve_event(fast_path_result, col("careful"))),
        )
    )
    is_object = col("event").isNotNull().alias("is_object")
    events = parsed.select(*records.columns, is_object, "event.*")
    return events.filter(col("event_type").isin(*types)) if types else events


def timed_events(records: DataFrame, *types: str) -> DataFrame:
    """Return events with a valid timestamp, optionally filtered to ``types``."""
    return parse_records(records, *types).filter("timestamp is not null")


def routed_events(records: DataFrame, types: Sequence[str] = ROUTED_TYPES) -> DataFrame:
    """Return events of ``types`` with their UTC day as string ``date`` and numeric ``p_date``."""
    partition_date = day_key(col("timestamp")).alias("p_date")
    events = parse_records(records, *types).select(
        *RECORD_KEY, *EVENT_FIELDS, partition_date
    )
    return events.withColumn("date", lpad(col("p_date").cast("string"), 8, "0"))


def with_message_status(records: DataFrame) -> DataFrame:
    """Return partition, offset, raw value and ``status`` (``ok`` or the first failed check)."""
    status = (
        when(col("value").isNull() | (trim("value") == ""), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("timestamp").isNull(), "no_time")
        .when(col("event_type").isNull() | ~is_view_or_buy(), "other_type")
        .when(col("uid").isNull(), "anonymous")
        .otherwise("ok")
    )
    return parse_records(records).select(*RECORD_KEY, "value", status.alias("status"))


def message_report(record_statuses: DataFrame) -> DataFrame:
    """Return the record count and offset range for each partition and status."""
    return record_statuses.groupBy("topic_partition", "status").agg(
        count("*").alias("n"),
        F.min("topic_offset").alias("min_offset"),
        F.max("topic_offset").alias("max_offset"),
    )


def lateness_profile(
    events: DataFrame, limits: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Summarize late events, late revenue and affected hours for each lateness limit in minutes."""
    delay_micros = unix_micros("append_time") - col("timestamp") * 1000
    exceeded_limits = [
        when(delay_micros > limit * MINUTE_MS * 1000, limit) for limit in limits
    ]
    lateness_buckets = events.groupBy(
        hour_start(col("timestamp")).alias("hour"),
        array_max(array(*exceeded_limits)).alias("over"),
    ).agg(
        count("*").alias("n"),
        count_if(is_buy()).alias("buys"),
        revenue().alias("revenue"),
    )

    def sum_late(limit: int, measure: str) -> Column:
        return total(when(col("over") >= limit, col(measure))).alias(
            f"{measure}_{limit}"
        )

    # Aggregate by hour, then globally. The global aggregate returns a row even for empty input.
    hourly_totals = lateness_buckets.groupBy("hour").agg(
        F.sum("n").alias("n"),
        *[
            sum_late(limit, measure)
            for limit in limits
            for measure in ("n", "buys", "revenue")
        ],
    )
    limit_summaries = [
        struct(
            lit(limit).alias("limit_minutes"),
            total(f"n_{limit}").alias("n_late"),
            try_divide(F.sum(f"n_{limit}"), F.sum("n")).alias("share_late"),
            total(f"buys_{limit}").alias("late_purchases"),
            total(f"revenue_{limit}").cast("double").alias("late_revenue"),
            count_if(col(f"n_{limit}") > 0).alias("n_hours"),
        )
        for limit in limits
    ]
    return hourly_totals.agg(array(*limit_summaries).alias("rows")).select(
        inline("rows")
    )
