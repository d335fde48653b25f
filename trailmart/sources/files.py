"""Readers and writers for raw input files and small result files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    create_map,
    explode,
    from_json,
    get,
    lit,
    nullif,
    split,
    to_json,
)
from pyspark.sql.types import StructType

from trailmart import schemas
from trailmart.functions.names import quoted
from trailmart.plans.lineage import evaluate_once


def parse_tsv_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse TSV lines using the given schema, producing exactly one row per line.

    Quotes are treated as literals. Empty, missing and uncastable fields become null, and extra tabs
    stay in the last field. Spark's CSV reader would silently skip lines with only empty fields.
    """
    columns = StructType.fromDDL(schema)
    split_df = lines_df.select(
        evaluate_once(split("value", "\t", len(columns))).alias("fields")
    )
    return split_df.select(
        *[
            nullif(get("fields", i), lit(""))
            .try_cast(column.dataType)
            .alias(column.name)
            for i, column in enumerate(columns)
        ]
    )


def read_web_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless TSV log files with uid, timestamp and URL columns."""
    return parse_tsv_lines(spark.read.text(path), schemas.WEB_LOG)


def read_film_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless TSV files with user, film, rating and timestamp columns."""
    return parse_tsv_lines(spark.read.text(path), schemas.FILM_RATING)


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines histories, each with a uid and an array of visits."""
    return spark.read.schema(schemas.WEB_HISTORY).json(path).select("uid", "visits")


def write_histories(histories_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines of uid and visits, partitioned by ``p_date``.

    Documents can be very large, so they are written without another shuffle.
    """
    output_df = histories_df.select("uid", "visits", "p_date")
    output_df.write.partitionBy("p_date").json(path, mode="overwrite")


def read_audience(spark: SparkSession, path: str, audience: str) -> DataFrame:
    """Read JSON documents of the form ``{"<audience>": [uids]}`` into (audience, uids) rows."""
    raw_df = spark.read.schema(f"{quoted(audience)} array<string>").json(path)
    return raw_df.select(lit(audience), quoted(audience)).toDF("audience", "uids")


def read_audiences(spark: SparkSession, path: str) -> DataFrame:
    """Read every audience in the documents, with the same output schema as ``read_audience``."""
    audience_map = from_json("value", "map<string, array<string>>")
    return spark.read.text(path).select(explode(audience_map).alias("audience", "uids"))


def write_audiences(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON document per (audience, uids) row."""
    df.select(to_json(create_map("audience", "uids"))).write.mode("overwrite").text(
        path
    )


def write_report(report_df: DataFrame, line_expr: Column, path: str) -> None:
    """Overwrite the ``path`` directory with one text file. Use only for results of bounded size."""
    report_df.select(line_expr).coalesce(1).write.mode("overwrite").text(path)
