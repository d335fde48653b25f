"""Running a named query as a job."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from trailmart.queries import find_query, named_queries
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint, Location


def describe_queries() -> str:
    """Return one line per named query with its docstring summary."""
    docs = {name: inspect.getdoc(query) for name, query in named_queries().items()}
    return "\n".join(f"{name}: {docs[name].splitlines()[0]}" for name in sorted(docs))


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: Location | None = None,
    model_dir: str | None = None,
) -> DataFrame | None:
    """Run a named query over a folder of Parquet tables, and write or show its result.

    Queries that train a model save it to ``model_dir``, if given.
    """
    query = find_query(name)
    if model_dir and "model_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{name} learns no model")
    result = query(spark, data_dir, model_dir) if model_dir else query(spark, data_dir)
    if target is None:
        return result
    connectors.write(result, Endpoint.of(target))
    return None
