"""Data directory layout: one ``<table>.parquet`` file or directory per ``schemas.TABLES`` entry."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path to the table's Parquet data."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    glob = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(TABLES[name]).parquet(glob)
