"""Incremental routing of a topic in scheduled batches, with a ledger of each run's offsets."""

import hashlib
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_millis

from trailmart.functions.shop import ROUTED_TYPES, is_buy, is_view
from trailmart.functions.times import midnight_ms
from trailmart.operators.events import routed_events
from trailmart.sources.connectors import Location
from trailmart.sources.filesystem import Folder
from trailmart.sources.routed import validate_write_target, write_routed
from trailmart.sources.topic import (
    filter_before_offsets,
    get_next_offsets,
    parse_offsets,
    read_topic,
)
from trailmart.sources.versions import VersionedTable

_STAGED_MARKER = "_staged"


def route_new_events(
    spark: SparkSession,
    topic: Location,
    output_dir: str,
    ledger_dir: str,
    until: date | None = None,
) -> int:
    """Route the views and buys that no earlier run has read, and return this run's number.

    With ``until``, each partition is read up to its last record that arrived before that UTC day.

    A run stages its files, moves them into the date partitions and only then commits to the ledger.
    After an interruption at any point, the next run either starts over or finishes the moves, so no
    events are lost or duplicated. Runs that share a ledger must not overlap.
    """
    ledger = VersionedTable(spark, ledger_dir)
    output = Folder(spark, output_dir)
    validate_write_target(output, "append", ROUTED_TYPES)
    run_number = (ledger.latest() or 0) + 1
    start_offsets = parse_offsets(ledger.notes(run_number - 1).get("offsets", {}))

    attempt_prefix = hashlib.sha256(ledger.path(run_number).encode()).hexdigest()[:16]
    staging = Folder(spark, f"{output.path}/_staging")
    if staged_attempts := staging.subfolders_holding(
        f"{attempt_prefix}-*", _STAGED_MARKER
    ):
        attempt = Folder(spark, f"{staging.path}/{staged_attempts[0]}")
    else:
        attempt = Folder(spark, f"{staging.path}/{attempt_prefix}-{uuid.uuid4().hex}")
        _stage_records(
            _filter_arrived_records(read_topic(spark, topic, start_offsets), until),
            attempt,
        )

    for event_type in ROUTED_TYPES:
        attempt.move_files(event_type, "p_date=*/part-*", output)
    entries = spark.read.parquet(f"{attempt.path}/entries")
    next_offsets = get_next_offsets(
        entries.withColumnRenamed("last_offset", "topic_offset"), start_offsets
    )
    ledger.write(
        run_number,
        entries.select(lit(run_number).alias("run_number"), "*"),
        {"offsets": next_offsets},
    )
    return run_number


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return the offset range and the record and event counts per completed run and partition."""
    ledger = VersionedTable(spark, ledger_dir)
    return spark.read.parquet(*map(ledger.path, range(1, ledger.require_latest() + 1)))


def _filter_arrived_records(records: DataFrame, until: date | None) -> DataFrame:
    if until is None:
        return records
    before_cutoff = records.filter(
        col("append_time") < timestamp_millis(lit(midnight_ms(until)))
    )
    return filter_before_offsets(records, get_next_offsets(before_cutoff, {}))


def _stage_records(records: DataFrame, attempt: Folder) -> None:
    all_records = write_routed(routed_events(records, types=()), attempt.path)
    entries = all_records.groupBy("topic_partition").agg(
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        count("*").alias("n_records"),
        count_if(is_view()).alias("n_views"),
        count_if(is_buy()).alias("n_buys"),
    )
    entries.write.parquet(f"{attempt.path}/entries")
    attempt.write_text(_STAGED_MARKER, "")
