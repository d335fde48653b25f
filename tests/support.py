"""Shared test helpers for sample data, DuckDB queries and order-independent result comparison."""

import json
import math
import os
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from trailmart import schemas

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MONDAY_MS = int(datetime(2024, 12, 2, tzinfo=UTC).timestamp()) * 1000


def require_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, or skip the test if it is not installed."""
    path = Path(os.environ["TEST_DATA_DIR"]) / name
    if not path.is_dir():
        pytest.skip(f"no sample tables called {name}")
    return str(path)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as from '{files}'")
        return connection.sql(statement).to_arrow_table()


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples, filling missing trailing fields with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_message(
    uid="u", event_type="view", item_id="Lamp", timestamp=MONDAY_MS, **fields
) -> str:
    """Build a JSON-encoded shop event."""
    event = {
        "uid": uid,
        "event_type": event_type,
        "item_id": item_id,
        "timestamp": timestamp,
    }
    return json.dumps(event | fields)


def make_record(
    offset: int, value: str | None, partition: int = 0, arrival_ms: int = MONDAY_MS
) -> tuple:
    """Build a topic record tuple."""
    arrival_time = datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=arrival_ms)
    return offset, partition, arrival_time, value


def topic(spark: SparkSession, messages) -> DataFrame:
    """Build a DataFrame of topic records with all messages in a single topic partition."""
    return make_df(
        spark,
        schemas.TOPIC_RECORD,
        [make_record(*entry) for entry in enumerate(messages)],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the reference SQL result."""
    expected = run_sql(data_dir, statement)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(result, collect_sorted_rows(expected))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
