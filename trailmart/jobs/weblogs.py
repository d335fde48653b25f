"""Jobs that ingest raw log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from trailmart.functions.times import day_key
from trailmart.operators.weblogs import (
    STATUS_OK,
    load_report,
    nest_visits,
    with_load_status,
)
from trailmart.schemas import LOADED_LOG, REJECTED_LOG
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint
from trailmart.sources.files import read_web_logs, write_histories


def load_web_logs(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Load log files into a typed table partitioned by day, and quarantine invalid lines.

    Returns the line count per status, computed from the written output. The input is scanned once
    per target, which is cheaper than caching all the parsed lines.
    """
    lines = with_load_status(read_web_logs(spark, input_path))
    is_valid = col("status") == STATUS_OK
    visit_ms = col("visit_ms")
    time = timestamp_millis(visit_ms).alias("time")
    day = day_key(visit_ms).alias("p_date")
    table = Endpoint(
        "parquet", output_path, LOADED_LOG, mode="overwrite", partition_by=["p_date"]
    )
    quarantine = Endpoint("parquet", quarantine_path, REJECTED_LOG, mode="overwrite")
    connectors.write(
        lines.filter(is_valid).select("uid", "ts", "url", time, "domain", day), table
    )
    connectors.write(
        lines.filter(~is_valid).select("uid", "ts", "url", "status"), quarantine
    )

    loaded = connectors.read(spark, table).select(
        "uid", "ts", "url", lit(STATUS_OK).alias("status")
    )
    return load_report(loaded.unionByName(connectors.read(spark, quarantine)))


def nest_web_logs(
    spark: SparkSession, input_path: str, output_path: str, list_size: int | None = None
) -> None:
    """Group web logs into JSON history documents, one per user and day.

    Each document is a single row. If a user such as a crawler has too many daily visits for one
    row, set ``list_size`` to split days with more visits than that across multiple documents.
    """
    write_histories(
        nest_visits(read_web_logs(spark, input_path), list_size), output_path
    )
