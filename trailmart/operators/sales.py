"""Sales metrics from shop events. Windowed aggregations support both batch and streaming input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    timestamp_millis,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from trailmart.functions.names import normalize_name
from trailmart.functions.shop import (
    average_order_value,
    is_buy,
    is_view,
    price,
    revenue,
)
from trailmart.functions.times import HOUR_MS, HOUR_SECONDS, period_number, utc_date
from trailmart.operators.clients import SEGMENT, client_segments
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize

HOURLY_COLUMNS = ("start_ts", "end_ts", "revenue", "visitors", "purchases", "aov")
SEGMENT_KEY = ("sales_day", "is_client", *SEGMENT)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def hourly_sales(events: DataFrame, window_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Compute revenue, visitors, purchases and average order value per tumbling window.

    Windows default to UTC hours. ``visitors`` counts events with a uid, not distinct users. Revenue
    is null (unknown) for a window that contains only purchases without a valid price.
    """
    window_start = (
        period_number(col("timestamp"), window_seconds * 1000) * window_seconds
    )
    sales = (
        events.filter("timestamp is not null")
        .groupBy(window_start.alias("start_ts"))
        .agg(
            F.sum(when(is_buy(), price()).otherwise(0)).cast("double").alias("revenue"),
            count("uid").alias("visitors"),
            count_if(is_buy()).alias("purchases"),
        )
    )
    derived_cols = {
        "end_ts": col("start_ts") + window_seconds,
        "aov": average_order_value(),
    }
    return sales.withColumns(derived_cols).select(*HOURLY_COLUMNS)


def recent_hourly_sales(
    events: DataFrame,
    watermark_delay: str = "2 hours",
    max_clock_skew_ms: int = HOUR_MS,
    window_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Compute hourly sales, evicting streaming state for windows older than ``watermark_delay``.

    Events timestamped more than ``max_clock_skew_ms`` after their arrival are dropped. Otherwise,
    one producer with a skewed clock would advance the watermark and make all other events late.
    """
    skew_micros = col("timestamp") * 1000 - unix_micros("append_time")
    return (
        events.filter(skew_micros <= max_clock_skew_ms * 1000)
        .withColumn("event_time", timestamp_millis("timestamp"))
        .withWatermark("event_time", watermark_delay)
        .groupBy(window("event_time", f"{window_seconds} seconds"))
        .agg(
            revenue().cast("double").alias("revenue"),
            count("uid").alias("visitors"),
            count_if(is_buy()).alias("purchases"),
        )
        .select(*_window_bounds(), "revenue", "visitors", "purchases")
    )


def sliding_category_sales(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Compute purchases, revenue and average order value per category over sliding windows."""
    purchases = events.filter(is_buy()).select(
        timestamp_millis("timestamp").alias("event_time"),
        normalize_name("category").alias("category"),
        zeroifnull(price()).alias("price"),
    )
    return (
        purchases.groupBy(
            window("event_time", window_duration, slide_duration), "category"
        )
        .agg(
            count("*").alias("purchases"),
            F.sum("price").cast("double").alias("revenue"),
        )
        .select(*_window_bounds(), "category", "purchases", "revenue")
        .withColumn("aov", average_order_value())
    )


def segment_sales(events: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute purchases and exact revenue per UTC day and client segment. Results are additive.

    Clients are first filtered to buyers with a semi join. For a small micro-batch, this is a scan
    without a shuffle, regardless of the number of clients.
    """
    buyer_sales = materialize(
        events.filter(is_buy())
        .groupBy("uid", utc_date(col("timestamp")).alias("sales_day"))
        .agg(count("*").alias("purchases"), revenue().alias("revenue"))
    )
    buyers = Lookup(buyer_sales.select("uid").distinct(), "uid")
    segments = buyers.join(client_segments(clients), "semi", stored=True)
    return (
        buyer_sales.join(segments.withColumn("is_client", lit(True)), "uid", "left")
        .withColumn("is_client", col("is_client").isNotNull())
        .groupBy(*SEGMENT_KEY)
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )


def category_daily_sales(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute daily metrics per category, including revenue over the trailing calendar days."""
    daily_sales = (
        events.filter("timestamp is not null")
        .groupBy(
            normalize_name("category").alias("category"),
            utc_date(col("timestamp")).alias("sales_day"),
        )
        .agg(
            count_if(is_view()).alias("n_views"),
            count_if(is_buy()).alias("purchases"),
            revenue().alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("sales_day"))
    trailing_revenue = F.sum("revenue").over(
        category_window.rangeBetween(1 - trailing_days, 0)
    )
    return daily_sales.withColumns(
        {
            "revenue": col("revenue").cast("double"),
            "aov": average_order_value(),
            f"revenue_{trailing_days}d": trailing_revenue.cast("double"),
        }
    )


def order_value_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 prices per category, with a rank error of at most n / accuracy."""
    prices = events.filter(is_buy()).select(
        normalize_name("category").alias("category"),
        price().cast("double").alias("price"),
    )
    quantiles = percentile_approx("price", list(_QUANTILES.values()), accuracy)
    return (
        prices.groupBy("category")
        .agg(count("price").alias("n"), quantiles.alias("q"))
        .filter("n > 0")
        .select(
            "category",
            "n",
            *[col("q")[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def _window_bounds() -> list[Column]:
    return [
        unix_seconds(f"window.{bound}").alias(f"{bound}_ts")
        for bound in ("start", "end")
    ]
