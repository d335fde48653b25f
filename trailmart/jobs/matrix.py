"""Jobs that build and update the user-item matrix.

A matrix is stored as wide Parquet in a folder named after the last day of its data. Updates write a
new folder and leave older versions unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmart.functions.times import to_day_key
from trailmart.operators.events import parse_records
from trailmart.operators.matrix import (
    add_to_matrix,
    adjust_matrix,
    count_cells,
    dated_cells,
    sparse_matrix,
    wide_matrix,
)
from trailmart.plans.lineage import materialize
from trailmart.plans.pivot import to_storable
from trailmart.sources.connectors import Location
from trailmart.sources.routed import read_routed
from trailmart.sources.topic import get_next_offsets, parse_offsets, read_topic
from trailmart.sources.versions import VersionedTable

UNDATED_VERSION = 0


def store_matrix(
    spark: SparkSession, input_dir: str, output_dir: str, update: int
) -> int:
    """Build the matrix from routed events in full (update 0) or incrementally (update 1).

    Returns the latest version.
    """
    if update not in (0, 1):
        raise ValueError(f"update must be 0 or 1, not {update!r}")
    step = update_matrix if update else build_matrix
    return step(VersionedTable(spark, output_dir), read_routed(spark, input_dir))


def store_sparse_matrix(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Store the matrix of routed events as sparse ``rows`` and a list of its ``columns``.

    Unlike the wide format, the sparse format has no limit on the number of items.
    """
    columns, rows = sparse_matrix(count_cells(read_routed(spark, input_dir)))
    columns.write.parquet(f"{output_dir}/columns", mode="overwrite")
    rows.write.parquet(f"{output_dir}/rows", mode="overwrite")


def store_rolling_matrix(
    spark: SparkSession, input_dir: str, output_dir: str, last_day: date, days: int = 14
) -> int:
    """Maintain a rolling-window matrix by adding new days and subtracting expired ones."""
    versions = VersionedTable(spark, output_dir)
    return roll_matrix(versions, read_routed(spark, input_dir), last_day, days)


def store_repaired_matrix(
    spark: SparkSession, topic: Location, matrix_dir: str, output_dir: str
) -> int:
    """Merge topic records into a stored matrix, including late events for days it already covers."""
    seed = VersionedTable(spark, matrix_dir)
    revisions = VersionedTable(spark, output_dir)
    return merge_topic(seed, revisions, topic)


def build_matrix(versions: VersionedTable, events: DataFrame) -> int:
    """Store the matrix of all events, versioned by their last date, or as 0 if none has a date."""
    cells, last_day = dated_cells(events)
    version = UNDATED_VERSION if last_day is None else last_day
    versions.write(version, wide_matrix(cells, to_storable))
    return version


def update_matrix(versions: VersionedTable, events: DataFrame) -> int:
    """Add events dated after the latest version. If there are none, no version is written."""
    latest = versions.require_latest()
    cells, last_day = dated_cells(events.filter(col("p_date") > latest))
    if last_day is None:
        return latest
    versions.write(
        last_day, add_to_matrix(versions.read_column_groups(latest), cells, to_storable)
    )
    return last_day


def roll_matrix(
    versions: VersionedTable, events: DataFrame, last_day: date, days: int
) -> int:
    """Advance the window to end on ``last_day``, reading only the days that enter or leave it.

    A day's data must not change while in the window, or more is subtracted than was added.
    """
    window = to_day_key(last_day, 1 - days), to_day_key(last_day)
    latest = versions.latest()
    if latest is not None and latest >= window[1]:
        return latest
    if latest is None:
        matrix = wide_matrix(
            materialize(count_cells(events.filter(_in_date_range(window)))), to_storable
        )
    else:
        in_old_window = _in_date_range(versions.notes(latest)["window"])
        in_new_window = _in_date_range(window)
        added_cells = count_cells(events.filter(in_new_window & ~in_old_window))
        expired_cells = count_cells(
            events.filter(in_old_window & ~in_new_window)
        ).withColumn("n", -col("n"))
        deltas = added_cells.union(expired_cells)
        matrix = adjust_matrix(versions.read_column_groups(latest), deltas, to_storable)
    versions.write(window[1], matrix, {"window": window})
    return window[1]


def merge_topic(
    seed: VersionedTable, revisions: VersionedTable, topic: Location
) -> int:
    """Merge unprocessed topic records into the stored matrix and return the current revision.

    The first revision starts from the latest version of ``seed``. Progress is tracked by topic
    offset rather than by date, so late events are counted and the merge is idempotent.
    """
    revision = revisions.latest() or 0
    start_offsets = (
        parse_offsets(revisions.notes(revision)["offsets"]) if revision else {}
    )
    events = materialize(
        parse_records(read_topic(seed.spark, topic, start_offsets)).select(
            "topic_partition", "topic_offset", "uid", "event_type", "item_id"
        )
    )
    next_offsets = get_next_offsets(events, start_offsets)
    if revision and next_offsets == start_offsets:
        return revision
    base_matrix = (
        revisions.read_column_groups(revision)
        if revision
        else seed.read_column_groups()
    )
    matrix = add_to_matrix(base_matrix, count_cells(events), to_storable)
    revisions.write(revision + 1, matrix, {"offsets": next_offsets})
    return revision + 1


def _in_date_range(window: tuple[int, int]) -> Column:
    return col("p_date").between(*window)
