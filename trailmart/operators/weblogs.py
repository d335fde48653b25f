"""Parsing and validation of flat browsing logs with raw ``uid``, ``ts`` and ``url`` strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from trailmart.functions.times import day_key, log_millis
from trailmart.functions.urls import decoded_domain, decoded_host, strip_www
from trailmart.plans.blocks import with_salt
from trailmart.plans.lineage import evaluate_once

STATUS_OK = "ok"

_USER_DAY = ("uid", "p_date")


def has_value(field: str) -> Column:
    """Return whether a log field is populated; missing values appear as null, empty or a dash."""
    return col(field).isNotNull() & ~col(field).isin("", "-")


def log_lines(logs: DataFrame) -> DataFrame:
    """Return ``uid``, ``visit_ms`` and ``domain`` for lines with a uid and a URL.

    ``visit_ms`` is null if the timestamp is invalid; ``domain`` is '' if the URL can't be parsed.
    """
    return logs.filter(has_value("uid") & has_value("url")).select(
        "uid",
        log_millis(col("ts")).alias("visit_ms"),
        evaluate_once(decoded_domain(col("url"))).alias("domain"),
    )


def log_visits(logs: DataFrame) -> DataFrame:
    """Return parsed log lines with a uid and a non-empty domain."""
    return log_lines(logs).filter("domain <> ''")


def timed_requests(logs: DataFrame) -> DataFrame:
    """Return ``uid``, ``visit_ms`` and ``url`` for lines with a uid and a valid timestamp."""
    parsed = logs.filter(has_value("uid")).select(
        "uid", evaluate_once(log_millis(col("ts"))).alias("visit_ms"), "url"
    )
    return parsed.filter("visit_ms is not null")


def url_hosts(logs: DataFrame) -> DataFrame:
    """Return each distinct URL with its leniently parsed host and domain and its line count."""
    url_counts = (
        logs.filter("url is not null").groupBy("url").agg(count("*").alias("n"))
    )
    hosts = url_counts.withColumn("host", decoded_host(col("url")))
    return hosts.select("url", "host", strip_www(col("host")).alias("domain"), "n")


def nest_visits(logs: DataFrame, visits_per_doc: int | None = None) -> DataFrame:
    """Build history documents per user and UTC day, with visits sorted by timestamp and URL.

    Each document is a single row, which may be too large for a crawler's daily traffic. Setting
    ``visits_per_doc`` splits larger days into documents of roughly that size, at the cost of a
    second scan. This is transparent to readers, which merge all of a user's documents.
    """
    ms = col("visit_ms")
    visits = timed_requests(logs.filter(has_value("url"))).select(
        "uid",
        day_key(ms).alias("p_date"),
        struct(ms.alias("timestamp"), "url").alias("visit"),
    )
    if visits_per_doc is None:
        grouped = visits.groupBy(*_USER_DAY)
    else:
        grouped = with_salt(visits, _USER_DAY, visits_per_doc).groupBy(
            *_USER_DAY, "part"
        )
    sorted_visits = sort_array(collect_list("visit")).alias("visits")
    return grouped.agg(count("*").alias("n_visits"), sorted_visits).drop("part")


def with_load_status(logs: DataFrame) -> DataFrame:
    """Add ``visit_ms``, ``domain`` and ``status`` (``ok`` or the first failed validation check)."""
    timestamped = logs.withColumn("visit_ms", evaluate_once(log_millis(col("ts"))))
    parsed = timestamped.withColumn("domain", evaluate_once(decoded_domain(col("url"))))
    status = (
        when(~has_value("uid"), "no_uid")
        .when(~has_value("url"), "no_url")
        .when(col("domain") == "", "no_host")
        .when(col("visit_ms").isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    return parsed.withColumn("status", status)


def load_report(lines: DataFrame) -> DataFrame:
    """Count total and distinct lines per status, treating nulls and empty strings as equal."""
    dedup_cols = [coalesce(field, lit("")) for field in ("uid", "ts", "url")]
    return lines.groupBy("status").agg(
        count("*").alias("n_rows"), count_distinct(*dedup_cols).alias("n_distinct")
    )
