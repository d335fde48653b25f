"""Compaction of the small files that repeated routing leaves in the date partitions."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    from_json,
    lit,
    pmod,
    xxhash64,
)

from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize
from trailmart.schemas import SHOP_EVENT
from trailmart.sources.filesystem import Folder
from trailmart.sources.routed import read_routed_lines, list_stored_event_types


def compact_routed(
    spark: SparkSession, input_dir: str, output_dir: str, max_lines: int = 100_000
) -> DataFrame:
    """Compact the routed events into files of at most ``max_lines`` lines, and verify the copy.

    Lines are copied byte for byte and keep their date partition. A partition has at most one file
    per ``max_lines / 2`` lines, rounded up. The input is not modified: point the other jobs to the
    copy, then expire the input. A rerun writes only the event types that are still missing, and
    fails if the input has changed since.

    Returns the event, distinct event, user and file counts and the maximum lines per file for each
    copied partition.
    """
    if max_lines < 1:
        raise ValueError(f"max_lines must be positive, not {max_lines}")
    output, reports = Folder(spark, output_dir), []
    output.require_outside(input_dir)
    for event_type in list_stored_event_types(spark, input_dir):
        lines = read_routed_lines(spark, f"{input_dir}/{event_type}")
        source_checksums = Lookup(_compute_checksums(lines), "day")
        output.publish(
            event_type, partial(_write_compact, lines, source_checksums, max_lines)
        )
        compacted = read_routed_lines(spark, f"{output.path}/{event_type}")
        target_checksums = materialize(_compute_checksums(compacted))
        if (
            not source_checksums.table.subtract(target_checksums)
            .union(target_checksums.subtract(source_checksums.table))
            .isEmpty()
        ):
            raise RuntimeError(
                f"{output.path}/{event_type} differs from the input; use a new folder"
            )
        reports.append(
            _profile_partitions(compacted).select(
                lit(event_type).alias("event_type"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def _with_day(lines: DataFrame) -> DataFrame:
    """Add ``day``, a non-null join key derived from the nullable ``p_date``."""
    return lines.withColumn("day", coalesce(col("p_date").cast("string"), lit("")))


def _compute_checksums(lines: DataFrame) -> DataFrame:
    checksum = F.sum(xxhash64("value").cast("decimal(28)")).alias("checksum")
    return _with_day(lines).groupBy("day").agg(count("*").alias("n_lines"), checksum)


def _write_compact(lines: DataFrame, days: Lookup, max_lines: int, path: str) -> None:
    """Write each day with one salt bucket per file needed; each leaves at most one short file."""
    # Salting by input position spreads duplicate lines and is deterministic across task retries.
    salt = xxhash64("value", "_metadata.file_path", "_metadata.file_block_start").alias(
        "salt"
    )
    salted = days.join(_with_day(lines.select("*", salt)), stored=True)
    repartitioned = salted.repartition(
        "p_date", pmod("salt", ceil(col("n_lines") / max_lines))
    )
    writer = repartitioned.select("value", "p_date").write.option(
        "maxRecordsPerFile", max_lines
    )
    writer.partitionBy("p_date").text(path)


def _profile_partitions(lines: DataFrame) -> DataFrame:
    files = lines.groupBy("p_date", "_metadata.file_path").agg(
        count("*").alias("n_lines")
    )
    event = from_json("value", SHOP_EVENT).alias("event")
    events = lines.select("p_date", event).distinct()
    users = events.groupBy("p_date", "event.uid").agg(count("*").alias("n_distinct"))
    return (
        files.unionByName(users, allowMissingColumns=True)
        .groupBy("p_date")
        .agg(
            F.sum("n_lines").alias("n_events"),
            F.sum("n_distinct").alias("n_distinct"),
            count("uid").alias("n_users"),
            count("file_path").alias("n_files"),
            F.max("n_lines").alias("max_lines"),
        )
    )
