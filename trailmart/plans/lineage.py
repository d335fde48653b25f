"""Materialization helpers: reliable checkpoints and scratch directories on shared storage.

Both are stored under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import json
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that every executor can access."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to shared storage, for plans that read them repeatedly."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet, for loops that join a table with one derived from it.

    A checkpoint inherits its plan's size estimate. Each such join squares the estimate, so after a
    dozen iterations the planner would be multiplying numbers with millions of digits. Reading from
    files resets the estimate to their actual size.
    """
    path = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute global aggregates in the same pass.

    This makes a grand total available to each row without a join or a second scan. The values are
    returned as JSON types.
    """
    # Avoid Observation: it waits on a listener queue which may drop events, and in
    # Spark 4.1 it leaves the session unserializable, which breaks MLlib's regression models.
    observation_name = uuid.uuid4().hex
    observed = rows.observe(
        observation_name, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    materialized = materialize(observed)
    return materialized, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(observation_name).json()
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive ``select`` expression so downstream filters don't re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression, but it can't
    push one below the generator that produces the filtered column.
    """
    return explode(array(expression))


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trailmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
