"""Structured Streaming jobs that run until they are stopped."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailmart import schemas
from trailmart.jobs.mart import read_clients
from trailmart.operators.audiences import CAR_OWNERS, members
from trailmart.sources.connectors import Endpoint, Location
from trailmart.sources.files import read_audience, parse_tsv_lines
from trailmart.sources.topic import stream_topic
from trailmart.streaming import items, relevance, routing, sales, scoring, sessions
from trailmart.streaming.schedule import EVERY_FIVE_SECONDS, Schedule
from trailmart.streaming.tables import StreamTable

TOPIC_STREAMS = {
    "hourly_sales": sales.start_hourly_sales,
    "recent_hourly_sales": sales.start_recent_hourly_sales,
    "deduplicated_hourly_sales": sales.start_deduplicated_hourly_sales,
    "sliding_category_sales": sales.start_sliding_category_sales,
    "unique_visitors": sales.start_unique_visitors,
    "item_counts": items.start_item_counts,
    "trending_items": items.start_trending_items,
    "view_matches": items.start_view_matches,
    "shop_sessions": sessions.start_shop_sessions,
    "routed_events": routing.start_routing,
}

# Results that only support a file sink, mapped to the required file format.
_FOLDER_FORMATS = {
    "deduplicated_hourly_sales": "parquet",
    "trending_items": "parquet",
    "view_matches": "parquet",
    "shop_sessions": "parquet",
    "routed_events": "json",
}

_POLL_SECONDS = 5


def follow_topic(
    spark: SparkSession,
    source: Location,
    target: Location,
    checkpoint: str,
    result: str = "hourly_sales",
    trigger: str = EVERY_FIVE_SECONDS,
) -> None:
    """Run a streaming query on the shop topic; by default, publish hourly sales messages."""
    if result not in TOPIC_STREAMS:
        raise ValueError(
            f"unknown result {result!r}; use one of {', '.join(TOPIC_STREAMS)}"
        )
    if file_format := _FOLDER_FORMATS.get(result):
        sink = Endpoint.of(target, format=file_format)
        if sink.format != file_format:
            raise ValueError(
                f"{result} goes to a {file_format} folder, not to {sink.format}"
            )
        target = sink.path
    start_query = TOPIC_STREAMS[result]
    await_streams(
        start_query(stream_topic(spark, source), target, Schedule(checkpoint, trigger))
    )


def follow_segment_sales(
    spark: SparkSession,
    source: Location,
    clients: Location,
    output_path: str,
    checkpoint: str,
    trigger: str = EVERY_FIVE_SECONDS,
) -> None:
    """Continuously aggregate daily sales by gender and age band from the shop topic."""
    records = stream_topic(spark, source)
    profiles = read_clients(spark, clients)
    schedule = Schedule(checkpoint, trigger)
    await_streams(sales.start_segment_sales(records, profiles, output_path, schedule))


def follow_web_logs(
    spark: SparkSession,
    logs_path: str,
    audience_path: str,
    output_path: str,
    checkpoint: str,
    audience: str = CAR_OWNERS,
    trigger: str = EVERY_FIVE_SECONDS,
) -> None:
    """Update an audience's domain ranking as log files arrive in a directory."""
    logs = parse_tsv_lines(spark.readStream.text(logs_path), schemas.WEB_LOG)
    audience_members = members(read_audience(spark, audience_path, audience), audience)
    schedule = Schedule(checkpoint, trigger)
    await_streams(
        relevance.start_domain_relevance(logs, audience_members, output_path, schedule)
    )


def follow_histories(
    spark: SparkSession,
    histories_path: str,
    model_path: str,
    output_path: str,
    checkpoint: str,
    trigger: str = EVERY_FIVE_SECONDS,
) -> None:
    """Score JSON history documents with a saved gender model as they arrive in a directory."""
    histories = spark.readStream.schema(schemas.WEB_HISTORY).json(histories_path)
    schedule = Schedule(checkpoint, trigger)
    await_streams(
        scoring.start_gender_scoring(histories, model_path, output_path, schedule)
    )


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List a streaming table's superseded directories, which are safe to expire."""
    return StreamTable(spark, path).superseded()


def await_streams(query_or_queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and propagate the error."""
    queries = (
        query_or_queries if isinstance(query_or_queries, list) else [query_or_queries]
    )
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
