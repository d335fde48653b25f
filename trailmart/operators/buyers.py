"""Buyer analytics: conversion funnels, attribution, customer value and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_diff,
    date_sub,
    explode,
    expr,
    histogram_numeric,
    lit,
    posexplode,
    try_add,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from trailmart.functions.shop import is_buy, is_view, revenue
from trailmart.functions.times import DAY_MS, HOUR_MS, utc_date, weekday
from trailmart.operators.events import RECORD_KEY
from trailmart.operators.matrix import item_events
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.ranking import with_running_total
from trailmart.plans.timeline import (
    as_of_join,
    explode_time_buckets,
    trailing_sum,
    with_running_sums,
)

ATTRIBUTION_WINDOW_MS = 7 * DAY_MS
VIEW_WINDOW_MS = HOUR_MS

PURCHASE_KEY = ("uid", "item", "buy_ms")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute viewers, buyers, view-to-buy conversions and mean time to convert per item."""
    valid_events = item_events(events).filter("timestamp is not null")
    views = valid_events.filter(is_view()).groupBy("uid", "item")
    first_views = Lookup(
        views.agg(F.min("timestamp").alias("first_view")), "uid", "item"
    )
    buys = valid_events.filter(is_buy()).select("uid", "item", "timestamp")
    time_to_buy_ms = col("timestamp").cast("double") - col("first_view")
    buyers = (
        first_views.join_counted(buys, "left")
        .groupBy("uid", "item")
        .agg(F.min(when(time_to_buy_ms >= 0, time_to_buy_ms)).alias("wait_ms"))
    )
    return (
        buyers.unionByName(first_views.table, allowMissingColumns=True)
        .groupBy("item")
        .agg(
            count("first_view").alias("n_viewers"),
            count_if(col("first_view").isNull()).alias("n_buyers"),
            count("wait_ms").alias("n_converted"),
            try_divide(count("wait_ms"), count("first_view")).alias("conversion"),
            (avg("wait_ms") / 1000).alias("mean_seconds"),
        )
    )


def attribute_purchases_last_touch(
    events: DataFrame, visits: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Attribute purchases and revenue to the last domain visited in the window, or null if none."""
    purchases = _purchases_by_timestamp(events)
    touches = materialize(
        visits.filter("visit_ms is not null")
        .groupBy("uid", col("visit_ms").alias("ms"))
        .agg(F.min("domain").alias("domain"))
    )
    is_attributable = col("uid").isNotNull() & col("ms").isNotNull()
    in_window = try_subtract("ms", "mark.ms") <= window_ms
    return (
        as_of_join(purchases.filter(is_attributable), touches, ["uid"])
        .unionByName(purchases.filter(~is_attributable), allowMissingColumns=True)
        .groupBy(when(in_window, col("mark.domain")).alias("domain"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def attribute_purchases_linear(
    events: DataFrame, visits: DataFrame, window_ms: int = ATTRIBUTION_WINDOW_MS
) -> DataFrame:
    """Attribute purchases and revenue to domains, split equally over visits in the lookback window.

    Unlike last-touch attribution, this credits assisting domains. Purchases with no visit in the
    window go to the null domain, so each is counted once. Two running sums avoid a range join: one
    counts the visits in each purchase's window, and the other computes the credit per visit.
    """
    purchases = _purchases_by_timestamp(events)
    touches = visits.filter("visit_ms is not null").withColumnRenamed("visit_ms", "ms")
    touches = materialize(
        touches.groupBy("uid", "ms", "domain").agg(expr("count(*) n_visits"))
    )
    visit_counts = touches.select("uid", "ms", "n_visits")

    ms = col("ms")
    window_start = try_subtract(ms, lit(window_ms))
    window_end = try_add(ms, lit(1))
    is_attributable = (
        col("uid").isNotNull() & window_start.isNotNull() & window_end.isNotNull()
    )

    def explode_window_bounds(df: DataFrame) -> DataFrame:
        bound_cols = posexplode(array(window_start, window_end)).alias("end", "edge")
        exploded = df.select("*", bound_cols).withColumn("sign", 1 - 2 * col("end"))
        return exploded.withColumnsRenamed({"ms": "bought_ms"}).withColumnsRenamed(
            {"edge": "ms"}
        )

    def accumulate(df: DataFrame, **sum_cols: str) -> DataFrame:
        combined = df.unionByName(visit_counts, allowMissingColumns=True)
        sum_exprs = (
            zeroifnull(F.sum(name)).alias(name) for name in combined.columns[2:]
        )
        timeline = materialize(combined.groupBy("uid", "ms").agg(*sum_exprs))
        return with_running_sums(timeline, ["uid"], **sum_cols)

    bounds = explode_window_bounds(purchases.filter(is_attributable))
    purchase_windows = materialize(
        bounds.join(
            accumulate(bounds.select("uid", "ms"), so_far="n_visits"), ["uid", "ms"]
        )
        .groupBy("uid", col("bought_ms").alias("ms"), "purchases", "revenue")
        .agg(expr("-sum(sign * (so_far - n_visits)) as sharers"))
    )

    # Use decimals so the deltas at the start and end of a window cancel exactly.
    deltas = explode_window_bounds(purchase_windows.filter("sharers > 0")).selectExpr(
        "uid",
        "ms",
        "cast(sign * purchases / sharers as decimal(38, 24)) as purchases",
        "cast(sign * double(revenue) / sharers as decimal(38, 14)) as revenue",
    )
    credit = accumulate(deltas, part="purchases", value="revenue").filter(
        "n_visits > 0 and part > 0"
    )
    credit = credit.selectExpr(
        "uid", "ms", "double(part) as part", "double(value) as value"
    )
    credited_touches = Lookup(credit, "uid", "ms").join(touches, stored=True)
    attributed = credited_touches.selectExpr(
        "domain",
        "n_visits",
        "n_visits * part as purchases",
        "n_visits * value as revenue",
    )
    unattributed = (
        purchase_windows.filter("sharers = 0")
        .drop("sharers")
        .union(purchases.filter(~is_attributable))
    )
    return (
        attributed.union(
            unattributed.selectExpr("null", "0", "purchases", "double(revenue)")
        )
        .groupBy("domain")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_visits", "purchases", "revenue"))
        )
    )


def bucket_views_and_buys(
    events: DataFrame, window_ms: int = VIEW_WINDOW_MS
) -> DataFrame:
    """Group buys with their candidate views in a single streaming-compatible aggregation.

    Each user, item and time bucket gets a row with the timestamps of its ``buys`` and a histogram
    of the ``views`` that can match them. Both are bounded in size by the milliseconds in the bucket
    plus the window, however many duplicates a producer sends. Each buy record also gets a small row
    of its own, with its position in the topic and its ``buy_ms``.
    """
    ms = col("timestamp")
    is_record_row = col("own_row")
    lookahead_ms = when(is_view(), window_ms).otherwise(0)
    bucketed = (
        item_events(events)
        .filter(ms.isNotNull())
        .withColumn("bucket", explode_time_buckets(ms, lookahead_ms, window_ms))
        .withColumn("own_row", explode(array_distinct(array(lit(False), is_buy()))))
    )
    record_cols = [when(is_record_row, col(name)).alias(name) for name in RECORD_KEY]
    record_cols.append(when(is_record_row, ms).alias("buy_ms"))
    # One bin per millisecond makes the histogram exact. Adding 0.5 guards against rounding error.
    view_offset = when(is_view(), ms - col("bucket") * window_ms + 0.5)
    return bucketed.groupBy("uid", "item", "bucket", *record_cols).agg(
        histogram_numeric(view_offset, lit(2 * window_ms)).alias("views"),
        collect_set(when(is_buy() & ~is_record_row, ms)).alias("buys"),
    )


def extract_buy_records(bucketed: DataFrame) -> DataFrame:
    """Return the buy records from the output of ``bucket_views_and_buys``."""
    return bucketed.filter("buy_ms is not null").select(*RECORD_KEY, *PURCHASE_KEY)


def count_preceding_views(
    bucketed: DataFrame, window_ms: int = VIEW_WINDOW_MS
) -> DataFrame:
    """Count views in the lookback window per user, item and buy time, dropping buys with none.

    Running sums replace an interval join, so view-buy pairs are never generated.
    """
    view_sql = f"bucket * {window_ms} + floor(bin.x) as ms, bigint(bin.y) as n"
    entries = f"transform(views, bin -> ({view_sql})) || transform(buys, at -> (at as ms, 0L as n))"
    window_spec = Window.partitionBy("uid", "item", "bucket").orderBy("ms")
    return (
        bucketed.filter("size(buys) > 0 and size(views) > 0")
        .selectExpr("uid", "item", "bucket", f"inline({entries})")
        .withColumn("n_views", trailing_sum("n", window_spec, window_ms + 1))
        .withColumn(
            "last_view_ms", F.max(expr("if(n > 0, ms, null)")).over(window_spec)
        )
        .filter("n = 0 and n_views > 0")
        .selectExpr("uid", "item", "ms as buy_ms", "n_views", "last_view_ms")
    )


def join_buys_to_views(buy_records: DataFrame, view_counts: DataFrame) -> DataFrame:
    """Inner-join buy records to their view counts, spreading skewed purchase keys across tasks."""
    matched = Lookup(view_counts, *PURCHASE_KEY).join(buy_records, stored=True)
    return matched.select(*RECORD_KEY, *PURCHASE_KEY, "n_views", "last_view_ms")


def views_before_buys(
    bucketed: DataFrame, window_ms: int = VIEW_WINDOW_MS
) -> DataFrame:
    """Return each buy whose user viewed the item in the lookback window, with the view count."""
    bucketed = materialize(bucketed)
    return join_buys_to_views(
        extract_buy_records(bucketed), count_preceding_views(bucketed, window_ms)
    )


def buyer_value(events: DataFrame) -> DataFrame:
    """Compute each buyer's recency, frequency, monetary value (RFM) and revenue ``cume_dist``."""
    buyers = (
        _valid_purchases(events)
        .groupBy("uid", utc_date(col("timestamp")).alias("day"))
        .agg(count("*").alias("purchases"), revenue().alias("revenue"))
        .groupBy("uid")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("revenue"),
            count("day").alias("n_days"),
            F.max("day").alias("last_day"),
        )
    )
    buyers, stats = materialize_with_aggregates(
        buyers, buyers=count("*"), last_day=F.max("last_day")
    )
    cum_counts = with_running_total(
        buyers.groupBy("revenue").count(), "revenue", "count", "at_most"
    )
    ranked = Lookup(cum_counts.select("revenue", "at_most"), "revenue").join(
        buyers, stored=True
    )
    return ranked.select(
        "uid",
        "purchases",
        col("revenue").cast("double"),
        "n_days",
        date_diff(lit(stats["last_day"]).cast("date"), "last_day").alias(
            "recency_days"
        ),
        (col("at_most") / stats["buyers"]).alias("revenue_standing"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly buyer retention by first-purchase cohort; weeks start on Monday."""
    ms = col("timestamp")
    week_start = date_sub(utc_date(ms), weekday(ms))
    active_weeks = (
        _valid_purchases(events).select("uid", week_start.alias("week")).distinct()
    )
    week_offset = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("uid"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("n_buyers"))
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("n_buyers") / col("cohort_size"))
    )


def _purchases_by_timestamp(events: DataFrame) -> DataFrame:
    return materialize(
        events.filter(is_buy())
        .groupBy("uid", col("timestamp").alias("ms"))
        .agg(count("*").alias("purchases"), revenue().alias("revenue"))
    )


def _valid_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_buy()).filter("uid is not null and timestamp is not null")
