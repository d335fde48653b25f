"""Streaming queries that process a table's available files and return the sink's contents."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from trailmart.jobs.streams import await_streams
from trailmart.models.browsing import train_gender_model
from trailmart.operators.audiences import members
from trailmart.operators.histories import site_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.sources.routed import read_routed
from trailmart.sources.tables import read_table, read_tables, stream_table
from trailmart.streaming import items, relevance, routing, sales, scoring, sessions
from trailmart.streaming.schedule import AVAILABLE_NOW, Schedule
from trailmart.streaming.tables import StreamTable

_HOUR = sql.hour_start("timestamp")
_DAY = f"{sql.utc_timestamp('timestamp')}::date"


def hourly_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's latest published revenue, visitors, purchases and average order value."""
    return sales.decode_hourly_messages(
        _run_topic_stream(spark, data_dir, sales.start_hourly_sales)
    )


HOURLY_SALES_STREAM_SQL = f"with {sql.TOPIC_EVENTS} {sql.hourly_sales('topic_events')}"


def hourly_sales_bounded_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales with bounded state; events two or more hours late may be dropped."""
    return _run_topic_stream(spark, data_dir, sales.start_recent_hourly_sales)


HOURLY_SALES_BOUNDED_STATE_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}
select {_HOUR} as start_ts, start_ts + 3600 as end_ts, {sql.REVENUE} as revenue,
       count(uid) as visitors, {sql.PURCHASES} as purchases
from timed_events where timestamp * 1000 <= epoch_us(append_time) + 3600000000 group by 1"""


def hourly_sales_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sales after deduplicating messages resent by the producer."""
    totals = _run_topic_stream(spark, data_dir, sales.start_deduplicated_hourly_sales)
    return totals.withColumn("revenue", col("revenue").cast("double"))


HOURLY_SALES_DEDUP_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}
select {_HOUR} as start_ts, count(*) as n_events, count(uid) as visitors,
       {sql.PURCHASES} as purchases, {sql.REVENUE} as revenue
from (select distinct uid, event_type, category, item_id, item_price, timestamp from timed_events)
group by 1"""


def hourly_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and approximate distinct visitor counts per hour."""
    return _run_topic_stream(spark, data_dir, sales.start_unique_visitors)


EXACT_UNIQUE_VISITORS_SQL = f"""
with {sql.TIMED_EVENTS}
select {_HOUR} as start_ts, count(uid) as visitors, count(distinct uid) as unique_visitors
from timed_events group by 1"""


def sliding_category_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category over one-hour windows that slide every 15 minutes."""
    return _run_topic_stream(spark, data_dir, sales.start_sliding_category_sales)


SLIDING_CATEGORY_SALES_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}
select (floor(timestamp / 900000)::bigint - back) * 900 as start_ts, start_ts + 3600 as end_ts,
       {sql.normalized("category")} as category, count(*) as purchases, {sql.REVENUE} as revenue,
       revenue / purchases as aov
from (select *, unnest([0, 1, 2, 3]) as back from timed_events where event_type = 'buy')
group by 1, 3"""


def segment_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by client gender and age band."""
    clients = read_table(spark, data_dir, "client_profiles")
    totals = _run_topic_stream(spark, data_dir, sales.start_segment_sales, clients)
    return totals.withColumn("revenue", col("revenue").cast("double"))


SEGMENT_SALES_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}
select {_DAY} as sales_day, c.uid is not null as is_client, gender, {sql.AGE_CAT} as age_cat,
       count(*) as purchases, {sql.REVENUE} as revenue
from timed_events e left join client_profiles c on e.uid = c.uid
where event_type = 'buy' group by 1, 2, 3, 4"""


def route_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route views and purchases as a stream and summarize each output partition."""
    output_dir = _run_until_caught_up(
        routing.start_routing, stream_table(spark, data_dir, "shop_topic")
    )
    return (
        read_routed(spark, output_dir)
        .groupBy("event_type", "p_date")
        .agg(count("*").alias("n_events"), count_distinct("uid").alias("n_users"))
    )


ROUTE_EVENTS_STREAM_SQL = f"""
with {sql.ROUTED_EVENTS}
select event_type, p_date, count(*) as n_events, count(distinct uid) as n_users
from routed_events group by 1, 2"""


def users_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user-item counts into a table on each micro-batch and return the final counts."""
    return _run_topic_stream(spark, data_dir, items.start_item_counts)


USERS_ITEMS_STREAM_SQL = f"""
with {sql.TOPIC_EVENTS}
select uid, column_name, count(*) as n, max(timestamp) as last_ms
from {sql.item_events("topic_events")} group by uid, column_name"""


def trending_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running ranking of the ten most viewed items per day."""
    return _run_topic_stream(spark, data_dir, items.start_trending_items)


TRENDING_ITEMS_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}
select {_DAY} as view_day, {sql.normalized("item_id")} as item, count(*) as n_views,
       (row_number() over (partition by view_day order by n_views desc, item))::int as place
from timed_events where event_type = 'view' and item_id is not null
group by 1, 2 qualify place <= 10"""


def view_to_buy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's views of that item in the preceding hour."""
    output_dir = _run_until_caught_up(
        items.start_view_matches, stream_table(spark, data_dir, "shop_topic")
    )
    return items.read_view_matches(spark, output_dir)


VIEW_TO_BUY_STREAM_SQL = f"""
with {sql.TIMED_EVENTS}, counted as {sql.item_events("timed_events")}
select b.topic_partition, b.topic_offset, uid, item, b.timestamp as buy_ms, count(*) as n_views,
       max(v.timestamp) as last_view_ms
from counted b join counted v using (uid, item)
where b.event_type = 'buy' and v.event_type = 'view'
  and v.timestamp between b.timestamp - 3600000 and b.timestamp
group by all"""


def shop_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize shop events, counting purchases and flagging abandoned sessions."""
    output_dir = _run_until_caught_up(
        sessions.start_shop_sessions, stream_table(spark, data_dir, "shop_topic")
    )
    return sessions.read_shop_sessions(spark, output_dir)


SHOP_SESSIONS_STREAM_SQL = f"""
with {sql.TIMED_EVENTS},
steps as (
    select uid, event_type, timestamp as ms,
           coalesce(ms - lag(ms) over (partition by uid order by ms) > 1800000, true) as opens
    from timed_events where uid is not null),
numbered as (select *, count_if(opens) over (partition by uid order by ms) as session from steps)
select uid, min(ms) as start_ms, max(ms) as end_ms, count(*) as n_events,
       count(*) filter (event_type = 'view') as n_views, {sql.PURCHASES} as purchases,
       n_views > 0 and purchases = 0 as abandoned
from numbered group by uid, session"""


def domain_relevance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the car-owner domain ranking as log files arrive."""
    logs = stream_table(spark, data_dir, "web_logs")
    car_owners = members(read_table(spark, data_dir, "audience_lists"))
    return StreamTable(
        spark, _run_until_caught_up(relevance.start_domain_relevance, logs, car_owners)
    ).read()


DOMAIN_RELEVANCE_STREAM_SQL = f"with {sql.CAR_OWNER_RANKING} select * from ranking"


def gender_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gender model, then load it to score a stream of browsing histories."""
    histories, clients = read_tables(
        spark, data_dir, "web_histories", "client_profiles"
    )
    model_path = scratch_folder(spark, "model")
    train_gender_model(site_visits(histories), clients, model_path)
    history_stream = stream_table(spark, data_dir, "web_histories")
    return spark.read.parquet(
        _run_until_caught_up(scoring.start_gender_scoring, history_stream, model_path)
    )


def _run_topic_stream(
    spark: SparkSession, data_dir: str, start_query: Callable, *args
) -> DataFrame:
    records = stream_table(spark, data_dir, "shop_topic")
    return StreamTable(spark, _run_until_caught_up(start_query, records, *args)).read()


def _run_until_caught_up(start_query: Callable, stream: DataFrame, *args) -> str:
    """Run a streaming query with the available-now trigger and return its output directory."""
    scratch_dir = scratch_folder(stream.sparkSession, "stream")
    schedule = Schedule(f"{scratch_dir}/checkpoint", AVAILABLE_NOW)
    await_streams(start_query(stream, *args, f"{scratch_dir}/result", schedule))
    return f"{scratch_dir}/result"
