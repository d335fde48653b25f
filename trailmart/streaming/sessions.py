"""Streaming sessionization of shop events from Kafka records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailmart.operators.events import timed_events
from trailmart.operators.sessions import SESSION_GAP_MS, shop_sessions, shop_spans
from trailmart.streaming.schedule import Schedule
from trailmart.streaming.state import large_state
from trailmart.streaming.tables import StreamTable, publish_updates


def start_shop_sessions(
    records: DataFrame, path: str, schedule: Schedule, gap_ms: int = SESSION_GAP_MS
) -> StreamingQuery:
    """Maintain an activity span per user and ``gap_ms`` time bucket, for ``read_shop_sessions``.

    Spark's session windows need a watermark or else emit every session in every batch. These spans
    are a regular stateful aggregation, so each batch upserts only the spans it updates.
    """
    spans = shop_spans(timed_events(records), gap_ms)
    with large_state(records.sparkSession):
        return publish_updates(spans, ["uid", "period"], path, schedule)


def read_shop_sessions(
    spark: SparkSession, path: str, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return all sessions so far, including open ones. A late event may merge two sessions."""
    return shop_sessions(StreamTable(spark, path).read(), gap_ms)
