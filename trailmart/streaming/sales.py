"""Streaming sales metrics computed from Kafka records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, from_json
from pyspark.sql.streaming import StreamingQuery

from trailmart.functions.messages import build_keyed_message
from trailmart.functions.shop import BUY, is_buy, revenue
from trailmart.functions.times import HOUR_SECONDS, hour_start
from trailmart.operators import reach, sales
from trailmart.operators.events import timed_events
from trailmart.schemas import EVENT_FIELDS
from trailmart.sources.connectors import Location
from trailmart.streaming.schedule import Schedule
from trailmart.streaming.state import large_state, small_state
from trailmart.streaming.tables import StreamTable, publish_updates

# Schema of an hourly message, in the field order that consumers receive.
HOURLY_MESSAGE = {
    "revenue": "double",
    "visitors": "bigint",
    "purchases": "bigint",
    "aov": "double",
    "start_ts": "bigint",
    "end_ts": "bigint",
}


def start_hourly_sales(
    records: DataFrame,
    target: Location,
    schedule: Schedule,
    window_seconds: int = HOUR_SECONDS,
) -> StreamingQuery:
    """Publish a message for each hourly window a batch updates. Late events are never dropped."""
    hourly_df = sales.hourly_sales(timed_events(records), window_seconds)
    messages = hourly_df.select(*build_keyed_message(col("start_ts"), *HOURLY_MESSAGE))
    with small_state(records.sparkSession):
        return publish_updates(messages, ["key"], target, schedule)


def decode_hourly_messages(messages: DataFrame) -> DataFrame:
    """Parse published JSON messages into hourly sales columns."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in HOURLY_MESSAGE.items()
    )
    decoded_df = messages.select(from_json("value", schema).alias("hour"))
    return decoded_df.select(*[f"hour.{name}" for name in sales.HOURLY_COLUMNS])


def start_recent_hourly_sales(
    records: DataFrame,
    target: Location,
    schedule: Schedule,
    max_lateness: str = "2 hours",
) -> StreamingQuery:
    """Publish hourly sales with a watermark, which bounds state but drops events older than it."""
    hourly_df = sales.recent_hourly_sales(timed_events(records), max_lateness)
    with small_state(records.sparkSession):
        return publish_updates(hourly_df, ["start_ts"], target, schedule)


def start_sliding_category_sales(
    records: DataFrame, target: Location, schedule: Schedule
) -> StreamingQuery:
    """Publish sales per category over one-hour windows that slide every 15 minutes."""
    windowed_df = sales.sliding_category_sales(timed_events(records, BUY))
    with small_state(records.sparkSession):
        return publish_updates(windowed_df, ["start_ts", "category"], target, schedule)


def start_unique_visitors(
    records: DataFrame, target: Location, schedule: Schedule
) -> StreamingQuery:
    """Publish approximate hourly distinct visitor counts. State is one small sketch per hour."""
    hourly_df = reach.hourly_unique_visitors(timed_events(records))
    with small_state(records.sparkSession):
        return publish_updates(hourly_df, ["start_ts"], target, schedule)


def start_deduplicated_hourly_sales(
    records: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain hourly totals of deduplicated events, regardless of how late duplicates arrive.

    Every distinct event stays in the state store with its first and last batch timestamps, and is
    new while the two are equal. Unlike ``dropDuplicates``, this combines duplicates before the
    shuffle, so a producer that keeps resending one message doesn't cause partition skew.
    """
    new_events = (
        timed_events(records)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    totals_table = StreamTable(records.sparkSession, path, schedule)

    def update_totals(events: DataFrame, batch_id: int) -> None:
        hourly_df = events.groupBy(hour_start(col("timestamp")).alias("start_ts")).agg(
            count("*").alias("n_events"),
            count("uid").alias("visitors"),
            count_if(is_buy()).alias("purchases"),
            revenue().alias("revenue"),
        )
        totals_table.add(hourly_df, batch_id, ["start_ts"])

    with large_state(records.sparkSession):
        return schedule.each_batch(new_events, update_totals)


def start_segment_sales(
    records: DataFrame, clients: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain daily purchases and revenue by the client's segment at processing time."""
    totals_table = StreamTable(records.sparkSession, path, schedule)

    def update_totals(events: DataFrame, batch_id: int) -> None:
        totals_table.add(
            sales.segment_sales(events, clients), batch_id, sales.SEGMENT_KEY
        )

    return schedule.each_batch(
        timed_events(records, BUY).select(*EVENT_FIELDS), update_totals
    )
