"""Versioned tables stored as Parquet directories named by eight-digit version number."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trailmart.plans.pivot import read_column_groups
from trailmart.plans.wide_files import ParquetFiles
from trailmart.sources.filesystem import Folder

VERSION_GLOB = "[0-9]" * 8

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARQUET_MAGIC = "PAR1"


def write_complete(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet directory and add a ``_SUCCESS`` marker once all files are written."""
    rows.write.mode("overwrite").option(_SUCCESS_MARKER_CONFIG_KEY, "true").parquet(
        path
    )


def write_files_complete(files: ParquetFiles, path: str) -> None:
    """Write pre-encoded Parquet files with the same semantics as ``write_complete``.

    Spark has no binary sink, but its text sink copies bytes verbatim to any file system and is safe
    under task retries. Each file is written as one line terminated by the Parquet magic bytes.
    """
    body_expr = f"substring(content, 1, length(content) - {len(_PARQUET_MAGIC)})"
    writer = files.rows.selectExpr(f"string({body_expr}) as value").write.mode(
        "overwrite"
    )
    writer = writer.option(_SUCCESS_MARKER_CONFIG_KEY, "false").option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=_PARQUET_MAGIC)
    folder = Folder(files.rows.sparkSession, path)
    folder.change_endings(".txt", ".parquet")
    folder.write_text(_SUCCESS_MARKER, "")


def list_committed_folders(parent: Folder, glob: str) -> list[str]:
    """Return the names of subdirectories that match the glob and have a ``_SUCCESS`` marker."""
    return parent.subfolders_holding(glob, _SUCCESS_MARKER)


class VersionedTable:
    """A table versioned by data date, revision number or micro-batch ID.

    A version is committed once its ``_SUCCESS`` marker is written. Readers therefore never see a
    partially written version, and the next run overwrites it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def path(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self._folder.path}/{version:08d}"

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, ignoring other directory entries."""
        committed = map(int, list_committed_folders(self._folder, VERSION_GLOB))
        return sorted(
            version for version in committed if before is None or version < before
        )

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(before), default=None)

    def require_latest(self) -> int:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self._folder.path} holds no complete version")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest."""
        version = self.require_latest() if version is None else version
        return self.spark.read.parquet(self.path(version))

    def read_column_groups(self, version: int | None = None) -> list[DataFrame]:
        """Read a matrix version in column groups for unpivoting, defaulting to the latest."""
        version = self.require_latest() if version is None else version
        return read_column_groups(self.spark, self.path(version))

    def write(
        self,
        version: int,
        rows: DataFrame | ParquetFiles,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Write a version. Metadata is written first, so a committed version always has it."""
        if metadata is not None:
            self._folder.write_text(_notes_file(version), json.dumps(metadata))
        write_fn = (
            write_files_complete if isinstance(rows, ParquetFiles) else write_complete
        )
        write_fn(rows, self.path(version))

    def notes(self, version: int) -> dict[str, Any]:
        """Return the version's metadata, such as which input has already been processed."""
        name = _notes_file(version)
        return (
            json.loads(self._folder.read_text(name))
            if self._folder.contains(name)
            else {}
        )


def _notes_file(version: int) -> str:
    return f"_notes/{version:08d}.json"
