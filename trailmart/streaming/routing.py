"""Streaming queries that route view and buy events to date-partitioned JSON directories."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailmart.functions.shop import ROUTED_TYPES
from trailmart.operators.events import routed_events
from trailmart.sources.connectors import rebalance_by
from trailmart.sources.routed import select_routed_columns
from trailmart.streaming.schedule import Schedule


def start_routing(
    records: DataFrame, path: str, schedule: Schedule
) -> list[StreamingQuery]:
    """Write each view and buy event exactly once, using the batch job's directory layout."""
    return [
        start_event_type_routing(records, event_type, path, schedule)
        for event_type in ROUTED_TYPES
    ]


def start_event_type_routing(
    records: DataFrame, event_type: str, path: str, schedule: Schedule
) -> StreamingQuery:
    """Start a query that writes one event type, skipping other messages without parsing them.

    Each directory has its own query, checkpoint and commit log, so stopping between writes to the
    two directories creates no duplicates, and readers never see an uncommitted batch.

    Batches are rebalanced by date so that late events don't make every task write a file per date.
    AQE splits the current date, and any date sharing its shuffle partition, across many tasks.
    """
    events_df = rebalance_by(
        select_routed_columns(routed_events(records, [event_type])), "p_date"
    )
    writer = events_df.writeStream.format("json").partitionBy("p_date")
    return schedule.branch(event_type).start(
        writer.option("path", f"{path}/{event_type}")
    )
