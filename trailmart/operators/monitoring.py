"""Monitoring checks for missing topic records, hourly sales anomalies and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    struct,
)

from trailmart.functions.names import normalize_name
from trailmart.functions.shop import is_buy, price, price_status
from trailmart.functions.times import HOUR_MS, HOUR_SECONDS, period_number, utc_date
from trailmart.plans.lineage import materialize
from trailmart.plans.ranking import with_previous_row

OFFSETS_PER_BLOCK = 100_000


def offset_gaps(records: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Report the offset range, missing offset count and gap count for each topic partition.

    To avoid sorting a whole partition, gaps are detected within blocks of offsets first and then
    between the block summaries.
    """
    offsets = records.select(
        "topic_partition",
        period_number(col("topic_offset"), block_size).alias("block"),
        col("topic_offset").alias("first_offset"),
        col("topic_offset").alias("last_offset"),
        *[lit(0).alias(name) for name in ("n_missing", "n_gaps", "longest_gap")],
    )
    return _merge_offset_ranges(
        _merge_offset_ranges(offsets, "topic_partition", "block"), "topic_partition"
    )


def sales_anomalies(
    events: DataFrame,
    history_days: int = 14,
    min_score: float = 3,
    max_outage_days: int = 90,
) -> DataFrame:
    """Score each hour's purchase count against the mean for the same hour on preceding days.

    Missing hours between the first and last event are zero-filled, so an outage has a negative
    ``score``. Gaps longer than ``max_outage_days`` are not filled, as they indicate events with bad
    timestamps. The score is a z-score for a Poisson count, using the Anscombe square-root transform
    so that it also suits small counts. It is null for hours with no history.
    """
    hourly_counts = materialize(
        events.filter("timestamp is not null")
        .groupBy(period_number(col("timestamp"), HOUR_MS).alias("seen"))
        .agg(count_if(is_buy()).alias("n"))
    )
    fill_start_expr = (
        f"if(seen - previous.seen <= {24 * max_outage_days}, previous.seen + 1, seen)"
    )
    filled_hours = with_previous_row(hourly_counts, "previous").withColumn(
        "hour", expr(f"explode(sequence({fill_start_expr}, seen))")
    )
    same_hour_window = Window.partitionBy(pmod("hour", 24)).orderBy("hour")
    history_window = same_hour_window.rangeBetween(-24 * history_days, -1)
    return (
        filled_hours.withColumn("purchases", expr("if(hour = seen, n, 0)"))
        .withColumn("expected", avg("purchases").over(history_window))
        .selectExpr(f"hour * {HOUR_SECONDS} as start_ts", "purchases", "expected")
        .withColumn(
            "score", expr("2 * (sqrt(purchases + 3 / 8) - sqrt(expected + 3 / 8))")
        )
        .withColumn("is_unusual", coalesce(F.abs("score") >= min_score, lit(False)))
    )


def price_history(events: DataFrame) -> DataFrame:
    """Return the date ranges over which each item's daily price was unchanged.

    The daily price is the most frequent positive price, with ties going to the lowest. Days without
    events don't end a range. The window sorts only one row per item and day.
    """
    day = utc_date(col("timestamp")).alias("day")
    item_prices = events.select(
        normalize_name("item_id").alias("item"), day, price().alias("price")
    )
    modal_price = F.min(struct((-col("count")).alias("order"), "price"))["price"]
    daily_prices = (
        item_prices.groupBy("item", "day", "price")
        .count()
        .filter("item is not null and day is not null and price > 0")
        .groupBy("item", "day")
        .agg(modal_price.alias("price"))
    )
    item_window = Window.partitionBy("item").orderBy("day")
    return (
        daily_prices.withColumn(
            "changed", lag("price").over(item_window) != col("price")
        )
        .withColumn("spell", count_if("changed").over(item_window))
        .groupBy("item", "spell", col("price").cast("double").alias("price"))
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("n_days"),
        )
        .drop("spell")
    )


def price_report(events: DataFrame) -> DataFrame:
    """Count purchases by price ``status``, with an example price, to show what revenue excludes."""
    return (
        events.filter(is_buy())
        .groupBy(price_status().alias("status"))
        .agg(count("*").alias("purchases"), F.min("item_price").alias("example"))
    )


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge each key's offset ranges into one, combining the gaps within and between them."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn(
            "gap", greatest(col("first_offset") - previous_end - 1, lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            expr("sum(n_missing + gap) as n_missing"),
            expr("sum(n_gaps) + count_if(gap > 0) as n_gaps"),
            expr("max(greatest(longest_gap, gap)) as longest_gap"),
        )
    )
