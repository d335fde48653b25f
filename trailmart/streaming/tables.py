"""Streaming sinks: Kafka topics, keyed stores and Parquet tables."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from trailmart.functions.messages import build_keyed_message
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint, Location
from trailmart.sources.filesystem import Folder
from trailmart.sources.versions import (
    VERSION_GLOB,
    list_committed_folders,
    write_complete,
)
from trailmart.streaming.schedule import Schedule

COMPACTION_INTERVAL = 16

_BATCH_ID_COLUMN = "_batch"
_OWNER_FILE = "_owner.json"
_KEYED_STORES = ("kafka", "cassandra", "elasticsearch")
_DOCUMENT_ID_COLUMN = "document_id"


class _BatchRange(NamedTuple):
    """A table part: the directory with the output of batches ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:08d}-{self.last:08d}"


class StreamTable:
    """A Parquet table with exactly-once writes from a single streaming query.

    Each batch is written to a directory named after its batch ID, so replays are idempotent,
    readers see only committed batches, and upsert cost scales with batch size. Every
    ``merge_every`` directories covering the same number of batches are compacted into one to limit
    read amplification.

    Writers must pass their ``schedule``. Batch IDs restart with each new checkpoint, so the table
    records the ID of the query that owns it and rejects writes from any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schedule: Schedule | None = None,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schedule = schedule
        self._merge_every = merge_every
        self._parts = self._list_parts()
        self._removers: dict[_BatchRange, Callable[[], None]] = {}

    def read(self) -> DataFrame:
        """Return the latest snapshot of the table."""
        self._parts = self._list_parts()
        snapshot_df = self.before(math.inf)
        if snapshot_df is None:
            raise FileNotFoundError(
                f"no batch has been written to {self._folder.path} yet"
            )
        return snapshot_df

    def before(self, batch_id: float) -> DataFrame | None:
        """Return the snapshot preceding ``batch_id``, even on replay; None for the first batch."""
        parts = self._parts_before(batch_id)
        return self._latest_versions(parts).drop(_BATCH_ID_COLUMN) if parts else None

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to the table."""
        self.upsert(df, batch_id, key=())

    def upsert(self, df: DataFrame, batch_id: int, key: Sequence[str]) -> None:
        """Insert or replace rows by key."""
        self._commit(_BatchRange(batch_id, batch_id), df, key)
        self._merge_before(batch_id)

    def add(self, df: DataFrame, batch_id: int, key: Sequence[str]) -> None:
        """Add the batch's non-key columns to running totals by key. Intended for small tables."""
        totals_df = self.before(batch_id)
        if totals_df is not None:
            sum_exprs = [
                F.sum(name).alias(name) for name in df.columns if name not in key
            ]
            df = df.unionByName(totals_df).groupBy(*key).agg(*sum_exprs)
        self.replace(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``."""
        self._commit(_BatchRange(0, batch_id), df)

    def superseded(self) -> list[str]:
        """Return the paths of parts that have been obsolete for at least ``merge_every`` batches.

        Each run deletes only the parts it wrote. The table's owner must clean up those left by
        earlier runs, which is safe while the query is running.
        """
        return [f"{self._folder.path}/{part.name}" for part in self._superseded()]

    def _commit(
        self, part: _BatchRange, df: DataFrame, key: Sequence[str] = ()
    ) -> None:
        latest_batch_id = max((committed.last for committed in self._parts), default=-1)
        owner = {"stream": self._schedule.stream_id(self._spark), "key": list(key)}
        if not self._parts:
            self._folder.write_text(_OWNER_FILE, json.dumps(owner))
        elif latest_batch_id > part.last or self._owner() != owner:
            raise RuntimeError(
                f"{self._folder.path} was written under another checkpoint"
            )

        if latest_batch_id == part.last:
            # This batch is already written, but Spark commits state only if the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        self._store(part, df.withColumn(_BATCH_ID_COLUMN, lit(part.last)))
        for expired_part in self._removers.keys() & self._superseded():
            self._removers.pop(expired_part)()
            self._parts.remove(expired_part)

    def _store(self, part: _BatchRange, df: DataFrame) -> None:
        self._removers[part] = self._folder.claim(part.name)
        write_complete(df, f"{self._folder.path}/{part.name}")
        self._parts.add(part)

    def _merge_before(self, batch_id: int) -> None:
        """Compact earlier parts when due. Exclude the current batch, which may be replayed."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * self._merge_every) == 0:
            num_batches *= self._merge_every
        compacted = _BatchRange(batch_id - num_batches, batch_id - 1)
        parts = [
            part
            for part in self._parts_before(batch_id)
            if part.first >= compacted.first
        ]
        if len(parts) > 1:
            self._store(compacted, self._latest_versions(parts))

    def _superseded(self) -> list[_BatchRange]:
        cutoff = max((part.last for part in self._parts), default=0) - self._merge_every
        in_use = self._parts_before(cutoff)
        return sorted(
            part for part in self._parts if part.last < cutoff and part not in in_use
        )

    def _list_parts(self) -> set[_BatchRange]:
        names = list_committed_folders(self._folder, f"{VERSION_GLOB}-{VERSION_GLOB}")
        return {_BatchRange(*map(int, name.split("-"))) for name in names}

    def _parts_before(self, batch_id: float) -> list[_BatchRange]:
        """Return the minimal set of committed parts covering all batches before ``batch_id``."""
        selected_parts = []
        for part in sorted(self._parts, key=lambda part: (-part.last, part.first)):
            if part.last < (selected_parts[-1].first if selected_parts else batch_id):
                selected_parts.append(part)
        return selected_parts

    def _owner(self) -> dict:
        return json.loads(self._folder.read_text(_OWNER_FILE))

    def _latest_versions(self, parts: Sequence[_BatchRange]) -> DataFrame:
        df = self._spark.read.parquet(
            *[f"{self._folder.path}/{part.name}" for part in parts]
        )
        if len(parts) == 1 or not (key := self._owner()["key"]):
            return df
        row_num = row_number().over(
            Window.partitionBy(*key).orderBy(desc(_BATCH_ID_COLUMN))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def publish_updates(
    df: DataFrame, key: Sequence[str], target: Location, schedule: Schedule
) -> StreamingQuery:
    """Publish each batch's updated rows to a ``StreamTable``, a Kafka topic or a keyed store.

    Rows hold totals, not increments. A store may receive a batch twice after a restart, which is
    idempotent under last-write-wins semantics. Each row is written to Kafka as a keyed JSON
    message, or to Elasticsearch as a document whose ID is the key.
    """
    target = Endpoint.of(target)
    if target.format == "parquet":
        table = StreamTable(df.sparkSession, target.path, schedule)
        return schedule.each_batch(
            df, lambda batch, batch_id: table.upsert(batch, batch_id, key)
        )
    if target.format not in _KEYED_STORES:
        raise ValueError(
            f"updates go to parquet, {', '.join(_KEYED_STORES)}; not {target.format}"
        )
    key_expr = col(key[0]) if len(key) == 1 else to_json(struct(*key))
    sink = replace(target, mode="append")
    if target.format == "kafka" and df.columns != ["key", "value"]:
        df = df.select(*build_keyed_message(key_expr, *df.columns))
    elif target.format == "elasticsearch":
        df = df.withColumn(_DOCUMENT_ID_COLUMN, key_expr.cast("string"))
        sink = sink.with_options({"es.mapping.id": _DOCUMENT_ID_COLUMN})
    return schedule.each_batch(df, lambda batch, _: connectors.write(batch, sink))
