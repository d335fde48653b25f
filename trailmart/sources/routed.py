"""Routed event storage: JSON Lines in ``view/p_date=yyyyMMdd`` and ``buy/p_date=yyyyMMdd``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trailmart.functions.shop import ROUTED_TYPES
from trailmart.plans.lineage import materialize
from trailmart.schemas import ROUTED_EVENT
from trailmart.sources.connectors import rebalance_by
from trailmart.sources.filesystem import Folder

MODES = ("errorifexists", "overwrite", "append")

_STREAM_LOG = "_spark_metadata"


def select_routed_columns(events: DataFrame) -> DataFrame:
    """Select the columns of the ``ROUTED_EVENT`` schema."""
    return events.select(*StructType.fromDDL(ROUTED_EVENT).names)


def write_routed(
    events: DataFrame,
    path: str,
    mode: str = "errorifexists",
    types: Sequence[str] = ROUTED_TYPES,
) -> DataFrame:
    """Write events partitioned by type and ``p_date``, and return a snapshot of the input.

    By default, fail before writing anything if any of the event type directories exists.
    """
    folder = Folder(events.sparkSession, path)
    validate_write_target(folder, mode, types)
    # The topic keeps growing, so all writes share one snapshot. Take it before the shuffle, or
    # recomputing a lost shuffle file would add newer records to only some date partitions.
    snapshot_df = materialize(events)
    for event_type in types:
        output_df = rebalance_by(
            select_routed_columns(snapshot_df.filter(col("event_type") == event_type)),
            "p_date",
        )
        output_df.write.mode(mode).partitionBy("p_date").json(
            f"{folder.path}/{event_type}"
        )
    return snapshot_df


def read_routed(
    spark: SparkSession, path: str, types: Sequence[str] = ROUTED_TYPES
) -> DataFrame:
    """Read the given types, taking ``event_type`` from the directory and skipping missing ones.

    Filters on ``p_date`` benefit from partition pruning.
    """
    folder = Folder(spark, path)
    event_dfs = [
        spark.read.schema(ROUTED_EVENT)
        .json(f"{folder.path}/{event_type}")
        .withColumn("event_type", lit(event_type))
        for event_type in filter(folder.contains, types)
    ]
    if not event_dfs:
        raise FileNotFoundError(f"{path} holds none of the folders {', '.join(types)}")
    return reduce(DataFrame.unionByName, event_dfs)


def list_stored_event_types(spark: SparkSession, path: str) -> list[str]:
    """List every event type that has a directory, not just views and buys."""
    types = Folder(spark, path).subfolders()
    if not types or not all(event_type.isidentifier() for event_type in types):
        raise FileNotFoundError(f"{path} is no folder of routed event types")
    return types


def read_routed_lines(spark: SparkSession, type_folder: str) -> DataFrame:
    """Read one event type's directory as raw lines, with ``value`` and ``p_date`` columns."""
    lines_df = spark.read.text(type_folder)
    partition_date = col("p_date") if "p_date" in lines_df.columns else lit(None)
    return lines_df.withColumn("p_date", partition_date.cast("int"))


def validate_write_target(folder: Folder, mode: str, types: Sequence[str]) -> None:
    """Raise if the write would fail partway through or produce files invisible to readers."""
    if mode not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {', '.join(MODES)}")
    if not types or not all(event_type.isidentifier() for event_type in types):
        raise ValueError(
            f"event types name folders and must be plain words, not {types!r}"
        )
    if mode == "errorifexists" and any(map(folder.contains, types)):
        raise FileExistsError(
            f"{folder.path} holds routed events; choose overwrite or append"
        )
    if mode == "append" and any(
        folder.contains(f"{event_type}/{_STREAM_LOG}") for event_type in types
    ):
        raise ValueError(
            f"{folder.path} belongs to a stream; readers would miss appended files"
        )
