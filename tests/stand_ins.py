"""File-backed fake data sources that replace external data store connectors in tests."""

import pickle
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def register(
    spark, name: str, schema: str, rows: list[tuple], record_dir: Path
) -> None:
    """Register a fake format that serves ``rows`` and records options and writes in ``record_dir``."""
    record_dir.mkdir()

    def record(kind, value):
        with open(record_dir / kind, "ab", buffering=0) as file:
            file.write(pickle.dumps(value))

    class Reader(DataSourceReader):
        def read(self, partition):
            return iter(rows)

    class StreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(rows[start["next"] :]), {"next": len(rows)}

        def readBetweenOffsets(self, start, end):
            return iter(rows[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def write(self, iterator):
            for row in iterator:
                record("written", tuple(row))
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        def __init__(self, options):
            super().__init__(options)
            record("options", dict(options))

        @classmethod
        def name(cls):
            return name

        def schema(self):
            return schema

        def reader(self, schema):
            return Reader()

        def simpleStreamReader(self, schema):
            return StreamReader()

        def writer(self, schema, overwrite):
            return Writer()

    spark.dataSource.register(FakeDataSource)


def read_recorded(record_dir: Path, kind: str) -> list:
    """Return a fake data source's recorded ``options`` or ``written`` rows, selected by ``kind``."""
    values = []
    with open(record_dir / kind, "rb") as file:
        while file.peek():
            values.append(pickle.load(file))
    return values
