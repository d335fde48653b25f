"""Batch queries on the shop topic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from trailmart.jobs.ledger import read_ledger, route_new_events
from trailmart.jobs.routing import audit_topic, route_events
from trailmart.operators import discovery, events
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.sources.routed import read_routed
from trailmart.sources.tables import read_table, table_path
from trailmart.sources.topic import EARLIEST, Offsets


def route_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all views and purchases in the topic to daily partitions and read them back."""
    return _route_and_read_events(spark, data_dir, EARLIEST).select(
        "event_type",
        "p_date",
        "date",
        "uid",
        "category",
        "item_id",
        "item_price",
        "timestamp",
    )


ROUTE_EVENTS_JOB_SQL = f"""
with {sql.ROUTED_EVENTS}
select event_type, p_date, date, uid, category, item_id, item_price, timestamp from routed_events"""


def route_events_from_offset(
    spark: SparkSession, data_dir: str, offset: Offsets = 100
) -> DataFrame:
    """Route events from a starting offset and summarize each output partition."""
    return (
        _route_and_read_events(spark, data_dir, offset)
        .groupBy("event_type", "p_date")
        .agg(
            count("*").alias("n_events"),
            count_distinct("uid").alias("n_users"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
    )


ROUTE_EVENTS_FROM_OFFSET_SQL = f"""
with {sql.ROUTED_EVENTS}
select event_type, p_date, count(*) as n_events, count(distinct uid) as n_users,
       min(timestamp) as first_ms, max(timestamp) as last_ms
from routed_events where topic_partition <> 0 or topic_offset >= 100 group by 1, 2"""


def route_events_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events up to each of three cutoff dates, then the rest, and return the run ledger."""
    topic_path = table_path(data_dir, "shop_topic")
    scratch_dir = scratch_folder(spark, "scheduled")
    for cutoff in (date(2024, 12, 26), date(2024, 12, 30), date(2025, 1, 3), None):
        route_new_events(
            spark, topic_path, f"{scratch_dir}/routed", f"{scratch_dir}/ledger", cutoff
        )
    return read_ledger(spark, f"{scratch_dir}/ledger")


ROUTE_EVENTS_INCREMENTAL_JOB_SQL = f"""
with {sql.TOPIC_EVENTS},
reached as (
    select *, min(epoch_us(append_time))
              over (partition by topic_partition order by topic_offset desc) as due
    from topic_events)
select 1 + (due >= epoch_us(timestamp '2024-12-26'))::int
         + (due >= epoch_us(timestamp '2024-12-30'))::int
         + (due >= epoch_us(timestamp '2025-01-03'))::int as run_number,
       topic_partition, min(topic_offset) as first_offset, max(topic_offset) as last_offset,
       count(*) as n_records, count(*) filter (event_type = 'view') as n_views,
       {sql.PURCHASES} as n_buys
from reached group by 1, 2"""


def topic_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all fields and JSON types in topic messages to find data the declared schema drops."""
    return discovery.discover_schema(read_table(spark, data_dir, "shop_topic"))


def topic_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages, quarantine invalid ones and return counts by partition and status."""
    quarantine_dir = scratch_folder(spark, "quarantine")
    return audit_topic(spark, table_path(data_dir, "shop_topic"), quarantine_dir)


TOPIC_MESSAGE_AUDIT_SQL = f"""
with {sql.TOPIC_EVENTS}
select topic_partition,
       case when coalesce(trim(value), '') = '' then 'empty'
            when not is_object then 'malformed'
            when timestamp is null then 'no_time'
            when coalesce(event_type, '') not in ('view', 'buy') then 'other_type'
            when uid is null then 'anonymous' else 'ok' end as status,
       count(*) as n, min(topic_offset) as min_offset, max(topic_offset) as max_offset
from topic_events group by 1, 2"""


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event count and revenue that each lateness threshold would drop."""
    return events.lateness_profile(
        events.timed_events(read_table(spark, data_dir, "shop_topic"))
    )


TOPIC_LATENESS_PROFILE_SQL = f"""
with {sql.TIMED_EVENTS}
select limit_minutes, count(timestamp) as n_late,
       count(timestamp) / nullif((select count(*) from timed_events), 0) as share_late,
       {sql.PURCHASES} as late_purchases, {sql.REVENUE} as late_revenue,
       count(distinct {sql.hour_start("timestamp")}) as n_hours
from (select unnest([1, 10, 60, 120, 1440]) as limit_minutes)
left join timed_events
       on epoch_us(append_time) - timestamp * 1000 > limit_minutes * 60000000::bigint
group by limit_minutes"""


def _route_and_read_events(
    spark: SparkSession, data_dir: str, offset: Offsets
) -> DataFrame:
    output_dir = scratch_folder(spark, "routed")
    route_events(spark, table_path(data_dir, "shop_topic"), output_dir, offset)
    return read_routed(spark, output_dir)
