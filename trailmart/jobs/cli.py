"""Command-line interface: ``python -m trailmart <job> --<setting> <value> ...``.

A job's settings are the parameters of its function. A setting omitted from the command line falls
back to the Spark property ``spark.<job>.<setting>``, so ``spark-submit --conf`` works as well.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trailmart.jobs import (
    campaigns,
    chain,
    compaction,
    erasure,
    features,
    ledger,
    mart,
    matrix,
    ratings,
    relevance,
    reports,
    routing,
    streams,
    transfer,
    weblogs,
)
from trailmart.session import start_session

JOBS = {
    "rating_histogram": ratings.write_rating_histogram,
    "domain_relevance": relevance.write_domain_ranking,
    "retargeting": campaigns.export_retargeting,
    "load_web_logs": weblogs.load_web_logs,
    "nest_web_logs": weblogs.nest_web_logs,
    "client_mart": mart.publish_client_mart,
    "refresh_client_mart": mart.refresh_client_mart,
    "client_segments": mart.publish_client_segments,
    "filter": routing.route_events,
    "filter_new": ledger.route_new_events,
    "routing_ledger": ledger.read_ledger,
    "compact_routed": compaction.compact_routed,
    "audit_topic": routing.audit_topic,
    "users_items": matrix.store_matrix,
    "users_items_sparse": matrix.store_sparse_matrix,
    "users_items_window": matrix.store_rolling_matrix,
    "users_items_repair": matrix.store_repaired_matrix,
    "user_features": features.store_user_features,
    "screen_features": features.store_feature_screening,
    "vocabulary": features.store_vocabulary,
    "domain_vectors": features.store_domain_vectors,
    "topic_to_features": chain.topic_to_features,
    "erase_users": erasure.erase_users,
    "copy_table": transfer.copy_table,
    "client_activity": transfer.publish_client_activity,
    "follow_topic": streams.follow_topic,
    "follow_segment_sales": streams.follow_segment_sales,
    "follow_web_logs": streams.follow_web_logs,
    "follow_histories": streams.follow_histories,
    "superseded_folders": streams.list_superseded_folders,
    "query": reports.run_query,
}

# Parsers for setting values, keyed by the parameter's type annotation.
_SETTING_PARSERS = {
    int: int,
    int | None: int,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}

_LIST_QUERIES_COMMAND = "queries"
_REPORT_ROWS = 200


class SettingError(ValueError):
    """Raised when a job setting is missing or can't be parsed."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and print its report."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    if job_name == _LIST_QUERIES_COMMAND:
        print(reports.describe_queries())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trailmart").setLevel(logging.INFO)
    try:
        report = run_job(start_session(f"trailmart {job_name}"), job_name, args)
    except SettingError as error:
        parser.error(str(error))
    if isinstance(report, DataFrame):
        report.show(_REPORT_ROWS, truncate=False)
    elif report is not None:
        print(json.dumps(report))


def run_job(
    spark: SparkSession, job_name: str, raw_settings: Mapping[str, str | None]
) -> Any:
    """Run a job with settings given as strings; missing ones fall back to Spark properties."""
    kwargs = {}
    for setting in _get_job_settings(job_name):
        spark_property = f"spark.{job_name}.{setting.name}"
        raw_value = raw_settings.get(setting.name) or spark.conf.get(
            spark_property, None
        )
        if raw_value is not None:
            kwargs[setting.name] = _parse_setting(raw_value, setting)
        elif setting.default is setting.empty:
            raise SettingError(
                f"pass {_format_option_name(setting)} or set {spark_property}"
            )
    return JOBS[job_name](spark, **kwargs)


def _get_job_settings(job_name: str) -> list[inspect.Parameter]:
    return list(inspect.signature(JOBS[job_name]).parameters.values())[1:]


def _parse_setting(raw_value: str, setting: inspect.Parameter) -> Any:
    try:
        return _SETTING_PARSERS.get(setting.annotation, str)(raw_value)
    except (KeyError, ValueError):
        raise SettingError(
            f"{raw_value!r} is not a value for {_format_option_name(setting)}"
        ) from None


def _format_option_name(setting: inspect.Parameter) -> str:
    return "--" + setting.name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailmart", description=__doc__)
    commands = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job_name, job in JOBS.items():
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job_name, help=doc.splitlines()[0], description=doc
        )
        for setting in _get_job_settings(job_name):
            hint = (
                "required"
                if setting.default is setting.empty
                else f"default: {setting.default}"
            )
            command.add_argument(_format_option_name(setting), help=hint)
    commands.add_parser(_LIST_QUERIES_COMMAND, help="List the named queries.")
    return parser
