"""Batch jobs on the shop topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trailmart.functions.shop import ROUTED_TYPES
from trailmart.operators.events import (
    INVALID_STATUSES,
    message_report,
    routed_events,
    with_message_status,
)
from trailmart.plans.lineage import materialize
from trailmart.sources.connectors import Endpoint, Location
from trailmart.sources.routed import write_routed
from trailmart.sources.topic import (
    EARLIEST,
    Offsets,
    get_next_offsets,
    parse_offsets,
    read_topic,
)


def route_events(
    spark: SparkSession,
    topic_name: Location,
    output_dir_prefix: str,
    offset: Offsets = EARLIEST,
    mode: str = "errorifexists",
    brokers: str | None = None,
    partitions: int | None = None,
    types: Sequence[str] = ROUTED_TYPES,
) -> dict[int, int]:
    """Route the topic's views and buys into two JSON folders, partitioned by UTC day.

    If ``brokers`` is set, ``topic_name`` is a Kafka topic; otherwise it is a configured source or
    the path of a Parquet dump. Returns the offsets at which the next run should start.
    """
    source = topic_name
    if brokers:
        options = {"kafka.bootstrap.servers": brokers, "subscribe": topic_name}
        source = Endpoint("kafka", options=options)
    records = read_topic(spark, source, offset, partitions)
    processed_records = write_routed(
        routed_events(records, types), output_dir_prefix, mode, types
    )
    return get_next_offsets(processed_records, parse_offsets(offset))


def audit_topic(
    spark: SparkSession, topic: Location, quarantine_path: str
) -> DataFrame:
    """Validate every message against the event schema and quarantine the invalid ones.

    Returns the number of records per partition and status.
    """
    is_invalid = col("status").isin(*INVALID_STATUSES)
    validated = with_message_status(read_topic(spark, topic))
    validated = materialize(
        validated.withColumn("value", when(is_invalid, col("value")))
    )
    validated.filter(is_invalid).write.parquet(quarantine_path, mode="overwrite")
    return message_report(validated)
