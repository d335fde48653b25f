"""Erasing users from the stored datasets, by writing verified copies without them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    nullif,
    substring_index,
    when,
    zeroifnull,
)

from trailmart.operators.erasure import UserErasure, explode_audience_lists
from trailmart.plans.lineage import materialize
from trailmart.sources.connectors import Endpoint, Location, read
from trailmart.sources.filesystem import Folder
from trailmart.sources.routed import read_routed_lines, list_stored_event_types
from trailmart.sources.versions import VersionedTable

# The ``uid`` of every row in a dataset and in its copy, plus ``p_date`` if reported per day.
_UidsBeforeAfter = tuple[DataFrame, DataFrame]


def erase_users(
    spark: SparkSession,
    uids: Location,
    output_dir: str,
    logs: str | None = None,
    histories: str | None = None,
    audiences: str | None = None,
    routed: str | None = None,
    matrix: str | None = None,
) -> DataFrame:
    """Copy the given datasets, excluding the users listed in the ``uid`` column of ``uids``.

    Each copy is a subfolder of ``output_dir`` with the format and layout of its original, and is
    read back to verify that no listed user remains and the count of other rows is unchanged. The
    originals are not modified: **the erasure is complete once you have switched to the copies and
    expired the originals.** A rerun writes only the copies that are still missing. Lines whose uid
    can't be parsed are retained.

    Returns the report, which is versioned under ``report`` and contains no uids. It has one row per
    dataset, or per day for ``routed``. Audiences are counted by list elements, and the matrix by
    the users in its latest version, though all versions are cleaned.
    """
    steps = {
        "logs": (logs, _copy_logs),
        "histories": (histories, _copy_histories),
        "audiences": (audiences, _copy_audiences),
        "routed": (routed, _copy_routed),
        "matrix": (matrix, _copy_matrix),
    }
    steps = {name: step for name, step in steps.items() if step[0]}
    if not steps:
        raise ValueError("name at least one dataset to erase the users from")
    output = Folder(spark, output_dir)
    for name, (path, _) in steps.items():
        Folder(spark, f"{output.path}/{name}").require_outside(path)

    erasure = UserErasure(read(spark, Endpoint.of(uids)))
    uids_by_dataset = {
        name: copy_fn(spark, erasure, path, output)
        for name, (path, copy_fn) in steps.items()
    }
    reconciliations = (
        _reconcile_copy(erasure, name, *before_after)
        for name, before_after in uids_by_dataset.items()
    )
    report = materialize(reduce(DataFrame.union, reconciliations))
    if failed_row := report.filter("not sound").first():
        raise _stale_copy_error(failed_row.dataset)
    reports = VersionedTable(spark, f"{output.path}/report")
    reports.write((reports.latest() or 0) + 1, report.drop("sound"))
    return reports.read()


def _copy_logs(
    spark: SparkSession, erasure: UserErasure, path: str, output: Folder
) -> _UidsBeforeAfter:
    uid = nullif(substring_index("value", "\t", 1), lit(""))
    return _copy_lines(spark.read.text, erasure, uid, path, output, "logs")


def _copy_histories(
    spark: SparkSession, erasure: UserErasure, path: str, output: Folder
) -> _UidsBeforeAfter:
    return _copy_lines(spark.read.text, erasure, _json_uid(), path, output, "histories")


def _copy_routed(
    spark: SparkSession, erasure: UserErasure, path: str, output: Folder
) -> _UidsBeforeAfter:
    copy_fn = partial(
        _copy_lines, partial(read_routed_lines, spark), erasure, _json_uid()
    )
    event_types = list_stored_event_types(spark, path)
    uids_by_type = [
        copy_fn(f"{path}/{event_type}", output, f"routed/{event_type}", "p_date")
        for event_type in event_types
    ]
    return tuple(reduce(DataFrame.union, dfs) for dfs in zip(*uids_by_type))


def _copy_audiences(
    spark: SparkSession, erasure: UserErasure, path: str, output: Folder
) -> _UidsBeforeAfter:
    lines = spark.read.text(path)
    copy_path = output.publish(
        "audiences", lambda target: _write_lines(erasure.without_members(lines), target)
    )
    before_after = lines, spark.read.text(copy_path)
    return tuple(
        explode_audience_lists(df).filter("place is not null").select("uid")
        for df in before_after
    )


def _copy_matrix(
    spark: SparkSession, erasure: UserErasure, path: str, output: Folder
) -> _UidsBeforeAfter:
    original = VersionedTable(spark, path)
    latest = original.require_latest()

    def write_versions(target: str) -> None:
        for version in original.versions():
            rows = erasure.without(original.read(version), col("uid"))
            VersionedTable(spark, target).write(
                version, rows, original.notes(version) or None
            )

    copy = VersionedTable(spark, output.publish("matrix", write_versions))
    users = reduce(
        DataFrame.union, (copy.read(v).select("uid") for v in copy.versions())
    )
    if copy.versions() != original.versions() or erasure.occurs_in(users):
        raise _stale_copy_error("matrix")
    return original.read(latest).select("uid"), copy.read(latest).select("uid")


def _copy_lines(
    read_lines: Callable[[str], DataFrame],
    erasure: UserErasure,
    uid: Column,
    path: str,
    output: Folder,
    name: str,
    *reported_by: str,
) -> _UidsBeforeAfter:
    lines = read_lines(path)
    copy_path = output.publish(
        name, lambda target: _write_lines(erasure.without(lines, uid), target)
    )
    return tuple(
        df.select(uid.alias("uid"), *reported_by)
        for df in (lines, read_lines(copy_path))
    )


def _write_lines(lines: DataFrame, path: str) -> None:
    """Write ``value`` as text, partitioned by the other columns to preserve the input layout."""
    partition_columns = {
        name: col(name).cast("string") for name in lines.drop("value").columns
    }
    lines.withColumns(partition_columns).write.partitionBy(
        list(partition_columns)
    ).text(path)


def _stale_copy_error(name: str) -> RuntimeError:
    return RuntimeError(
        f"the copy of {name} was made for other users or data; use a new folder"
    )


def _json_uid() -> Column:
    return from_json("value", "uid string")["uid"]


def _reconcile_copy(
    erasure: UserErasure, name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Build a dataset's report rows; ``sound`` flags whether the copy passed reconciliation."""
    group_keys = [column for column in before.columns if column == "p_date"]
    missing_columns = {} if group_keys else {"p_date": lit(None).cast("int")}
    counts = (
        erasure.census(df.withColumns(missing_columns)).withColumn(
            "copied", lit(is_copy)
        )
        for df, is_copy in ((before, False), (after, True))
    )

    def sum_counts(column: str, is_copy: bool) -> Column:
        return zeroifnull(F.sum(when(col("copied") == is_copy, col(column))))

    n_before = sum_counts("n_rows", False)
    n_after = sum_counts("n_rows", True)
    is_valid = (sum_counts("n_listed", True) == 0) & (
        n_after == n_before - sum_counts("n_listed", False)
    )
    totals = reduce(DataFrame.union, counts).groupBy(*group_keys)
    totals = totals.agg(
        n_before.alias("n_before"),
        n_after.alias("n_after"),
        sum_counts("n_users", False).alias("n_users_erased"),
        is_valid.alias("sound"),
    )
    return totals.withColumns(missing_columns).select(
        lit(name).alias("dataset"),
        "p_date",
        "n_before",
        "n_after",
        "n_users_erased",
        "sound",
    )
