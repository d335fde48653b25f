"""Configurable sources and sinks: files, databases, search indexes and Kafka topics."""

import json
import os
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trailmart.sources import jdbc

FILE_FORMATS = {
    "parquet": "parquet",
    "orc": "orc",
    "json": "json",
    "csv": "csv",
    "tsv": "csv",
    "text": "text",
}
# Spark data source names. Supply the connector JARs with the job via --packages or --jars.
STORE_FORMATS = {
    "jdbc": "jdbc",
    "kafka": "kafka",
    "cassandra": "org.apache.spark.sql.cassandra",
    "elasticsearch": "org.elasticsearch.spark.sql",
}
SAVE_MODES = ("errorifexists", "error", "append", "overwrite", "ignore")

_REQUIRED_OPTIONS = {
    "jdbc": ("url",),
    "kafka": ("kafka.bootstrap.servers",),
    "cassandra": ("keyspace", "table"),
}

# Preserve whitespace, quotes, delimiters and line breaks inside CSV and TSV values.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DEFAULT_OPTIONS = {
    "csv": _LOSSLESS_CSV_OPTIONS,
    "tsv": {**_LOSSLESS_CSV_OPTIONS, "sep": "\t"},
}

_ENV_VAR_PATTERN = re.compile(r"\$\{env:(\w+)\}")


@dataclass(frozen=True)
class Endpoint:
    """Configuration for a data source or sink.

    ``options`` are passed to the connector. ``${env:NAME}`` in a value resolves to an environment
    variable, which keeps credentials out of job definitions. Options are excluded from ``repr``.
    """

    format: str
    path: str | None = None
    schema: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)
    mode: str = "errorifexists"
    partition_by: Sequence[str] = ()

    def __post_init__(self):
        formats = [*FILE_FORMATS, *STORE_FORMATS]
        if self.format not in formats:
            raise ValueError(
                f"unknown format {self.format!r}; use one of {', '.join(formats)}"
            )
        if self.mode not in SAVE_MODES:
            raise ValueError(
                f"unknown save mode {self.mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        if self.is_file and not self.path:
            raise ValueError(f"format {self.format} needs a path")
        missing = [
            key
            for key in _REQUIRED_OPTIONS.get(self.format, ())
            if key not in self.options
        ]
        if missing:
            raise ValueError(
                f"format {self.format} needs the options {', '.join(missing)}"
            )

    @classmethod
    def of(cls, config: "Location", **defaults: Any) -> "Endpoint":
        """Build an endpoint from a mapping, a JSON string or a plain path.

        ``defaults`` supply fields missing from ``config``; the format falls back to Parquet.
        """
        if isinstance(config, Endpoint):
            return replace(config, schema=config.schema or defaults.get("schema"))
        if isinstance(config, str):
            config = (
                json.loads(config)
                if config.lstrip().startswith("{")
                else {"path": config}
            )
        return cls(**{"format": "parquet", **defaults, **config})

    @property
    def is_file(self) -> bool:
        """Whether the endpoint uses a file-based format."""
        return self.format in FILE_FORMATS

    @property
    def spark_format(self) -> str:
        """The Spark data source name for this format."""
        return {**FILE_FORMATS, **STORE_FORMATS}[self.format]

    def with_options(self, options: Mapping[str, Any]) -> "Endpoint":
        """Return a copy with ``options`` merged in, overriding existing values."""
        return replace(self, options={**self.options, **options})

    def resolved_options(self) -> dict[str, str]:
        """Merge the options over the format's defaults and resolve environment variables."""
        options = {**_DEFAULT_OPTIONS.get(self.format, {}), **self.options}
        return {key: _resolve_env_vars(value) for key, value in options.items()}


Location = Endpoint | Mapping[str, Any] | str


def read(spark: SparkSession, source: Endpoint, streaming: bool = False) -> DataFrame:
    """Read a source. Any declared schema is applied on read for files, else by select and cast."""
    options = source.resolved_options()
    if source.spark_format == "csv":
        # Nulls are written as empty fields and empty strings as "". Spark's default nullValue is
        # the empty string, which reads both as null; a unique sentinel keeps them distinct.
        options.setdefault("nullValue", uuid.uuid4().hex)
    reader = (spark.readStream if streaming else spark.read).format(source.spark_format)
    reader = reader.options(**options)
    if not source.schema:
        return reader.load(source.path)
    if source.is_file:
        return reader.schema(source.schema).load(source.path)
    schema = StructType.fromDDL(source.schema)
    return reader.load(source.path).select(
        *[
            col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )


def write(df: DataFrame, target: Endpoint) -> None:
    """Write to the target. A JDBC overwrite replaces the rows but keeps the table definition."""
    options = target.resolved_options()
    if target.format == "jdbc" and target.mode == "overwrite":
        jdbc.replace_rows(df, options)
        return
    if target.partition_by:
        df = rebalance_by(df, *target.partition_by)
    writer = df.write.format(target.spark_format).options(**options).mode(target.mode)
    writer.save(target.path, partitionBy=list(target.partition_by) or None)


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance before a partitioned write to avoid every task writing to every partition.

    Unlike ``repartition``, rebalancing splits a skewed partition across several tasks.
    """
    return df.hint("rebalance", *columns)


def _resolve_env_vars(value: Any) -> str:
    text = value if isinstance(value, str) else json.dumps(value)
    missing_vars = [
        name for name in _ENV_VAR_PATTERN.findall(text) if name not in os.environ
    ]
    if missing_vars:
        raise ValueError(f"environment variable {missing_vars[0]} is not set")
    return _ENV_VAR_PATTERN.sub(lambda match: os.environ[match[1]], text)
