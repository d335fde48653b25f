"""Readers for the shop topic, backed by a Kafka broker or a file dump of its records."""

import json
import re
from collections.abc import Mapping
from contextlib import closing
from dataclasses import replace

from py4j.java_gateway import JavaClass
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trailmart.schemas import TOPIC_RECORD
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint, Location

EARLIEST = "earliest"

_KAFKA_EARLIEST = -2
_KAFKA_BYTE_DESERIALIZER = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
# The Kafka source defaults to one task per partition; this splits large partitions across tasks.
_KAFKA_DEFAULTS = {"maxRecordsPerPartition": 2_000_000}

Offsets = str | int | Mapping[int | str, int]


def parse_offsets(offset_spec: Offsets) -> dict[int, int]:
    """Parse per-partition starting offsets; unlisted partitions are read from the beginning.

    Accepts ``earliest``, one offset for partition 0, or a mapping such as ``{"0": 5, "1": 9}``.
    """
    if offset_spec == EARLIEST:
        return {}
    offsets = offset_spec
    if isinstance(offset_spec, str) and offset_spec.lstrip().startswith("{"):
        offsets = json.loads(offset_spec)
    if not isinstance(offsets, Mapping):
        offsets = {0: offsets}
    if not all(
        re.fullmatch("[0-9]+", str(value)) for pair in offsets.items() for value in pair
    ):
        raise ValueError(
            f"offset must be '{EARLIEST}', a number or an offset per partition, not {offset_spec!r}"
        )
    return {int(partition): int(offset) for partition, offset in offsets.items()}


def read_topic(
    spark: SparkSession,
    source: Location,
    offsets: Offsets = EARLIEST,
    num_partitions: int | None = None,
) -> DataFrame:
    """Batch-read the topic from the given offsets, without fetching earlier records.

    Kafka needs a starting offset for every partition in order to seek. The partition count is
    fetched from the broker unless ``num_partitions`` is given.
    """
    start_offsets = parse_offsets(offsets)
    source = Endpoint.of(source)
    if source.format == "kafka":
        topic = source.options.get("subscribe")
        if topic and start_offsets and not num_partitions:
            num_partitions = _count_partitions(spark, source, topic)
        source = source.with_options(
            {
                "startingOffsets": build_kafka_starting_offsets(
                    topic, start_offsets, num_partitions
                )
            }
        )
    return filter_from_offsets(
        _read_records(spark, source, streaming=False), start_offsets
    )


def stream_topic(spark: SparkSession, source: Location) -> DataFrame:
    """Read the topic as a stream; the source options control starting offsets and batch size."""
    return _read_records(spark, Endpoint.of(source), streaming=True)


def build_kafka_starting_offsets(
    topic: str | None, start_offsets: Mapping[int, int], num_partitions: int | None
) -> str:
    """Build ``startingOffsets``, inferring a missing partition count from the highest listed ID."""
    if not (topic and start_offsets):
        return EARLIEST
    partition_ids = range(num_partitions or max(start_offsets) + 1)
    return json.dumps(
        {topic: {p: start_offsets.get(p, _KAFKA_EARLIEST) for p in partition_ids}}
    )


def filter_from_offsets(df: DataFrame, start_offsets: Mapping[int, int]) -> DataFrame:
    """Keep records at or after their partition's start offset; pushdown skips earlier files."""
    if not start_offsets:
        return df
    partition = col("topic_partition")
    offset = col("topic_offset")
    conditions = [
        (partition == p) & (offset >= start) for p, start in start_offsets.items()
    ]
    return df.filter(_any_of([*conditions, ~partition.isin(*start_offsets)]))


def filter_before_offsets(df: DataFrame, end_offsets: Mapping[int, int]) -> DataFrame:
    """Keep records before their partition's end offset, dropping unlisted partitions."""
    partition = col("topic_partition")
    offset = col("topic_offset")
    return df.filter(
        _any_of([(partition == p) & (offset < end) for p, end in end_offsets.items()])
    )


def get_next_offsets(df: DataFrame, start_offsets: Mapping[int, int]) -> dict[int, int]:
    """Return the offsets to resume from after ``df``; idle partitions keep their start offset."""
    max_offsets_df = df.groupBy("topic_partition").agg(F.max("topic_offset"))
    return {
        **start_offsets,
        **{partition: offset + 1 for partition, offset in max_offsets_df.collect()},
    }


def _any_of(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree so the planner can handle thousands of partitions."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])


def _count_partitions(spark: SparkSession, source: Endpoint, topic: str) -> int | None:
    """Return the partition count via the connector's Kafka client, or None if it is unavailable."""
    consumer_class = spark._jvm.org.apache.kafka.clients.consumer.KafkaConsumer
    if not isinstance(consumer_class, JavaClass):
        return None
    config = {
        f"{part}.deserializer": _KAFKA_BYTE_DESERIALIZER for part in ("key", "value")
    }
    for key, value in source.resolved_options().items():
        if key.startswith("kafka."):
            config[key.removeprefix("kafka.")] = value
    with closing(consumer_class(config)) as consumer:
        return len(consumer.partitionsFor(topic))


def _read_records(spark: SparkSession, source: Endpoint, streaming: bool) -> DataFrame:
    if source.format != "kafka":
        return connectors.read(spark, replace(source, schema=TOPIC_RECORD), streaming)
    kafka_source = replace(
        source, schema=None, options={**_KAFKA_DEFAULTS, **source.options}
    )
    return connectors.read(spark, kafka_source, streaming).select(
        col("offset").alias("topic_offset"),
        col("partition").cast("bigint").alias("topic_partition"),
        col("timestamp").alias("append_time"),
        col("value").cast("string").alias("value"),
    )
