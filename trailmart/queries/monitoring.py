"""Queries that monitor shop data for missing records and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators import monitoring
from trailmart.queries import sql
from trailmart.sources.tables import read_table


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing offsets per partition of the topic dump to detect data loss."""
    return monitoring.offset_gaps(read_table(spark, data_dir, "shop_topic"))


TOPIC_OFFSET_GAPS_SQL = """
with steps as (
    select *, topic_offset - lag(topic_offset) over in_order - 1 as gap
    from shop_topic window in_order as (partition by topic_partition order by topic_offset))
select topic_partition, min(topic_offset) as first_offset, max(topic_offset) as last_offset,
       last_offset - first_offset + 1 - count(distinct topic_offset) as n_missing,
       count(*) filter (gap > 0) as n_gaps, greatest(max(gap), 0) as longest_gap
from steps group by topic_partition"""


def hourly_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived hourly purchases against the same-hour mean of the previous two weeks."""
    return monitoring.sales_anomalies(read_table(spark, data_dir, "shop_archive"))


HOURLY_SALES_ANOMALIES_SQL = f"""
with sold as (
    select {sql.hour_start("timestamp")} as start_ts, {sql.PURCHASES} as n
    from shop_archive where timestamp is not null group by 1),
calendar as (
    select unnest(range(own, if(next - own <= 90 * 86400, next, own + 1), 3600)) as start_ts
    from (select start_ts as own, lead(start_ts) over (order by start_ts) as next from sold)),
hours as (select start_ts, coalesce(n, 0) as purchases from calendar natural left join sold),
compared as (
    select *, (select avg(purchases) from hours e
               where h.start_ts - e.start_ts in range(86400, 15 * 86400, 86400)) as expected
    from hours h)
select *, 2 * (sqrt(purchases + 0.375) - sqrt(expected + 0.375)) as score,
       coalesce(abs(score) >= 3, false) as is_unusual
from compared"""


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's most frequent daily price, collapsed into date ranges."""
    return monitoring.price_history(read_table(spark, data_dir, "shop_archive"))


ITEM_PRICE_HISTORY_SQL = f"""
with usual as (
    select {sql.normalized("item_id")} as item, {sql.utc_timestamp("timestamp")}::date as day,
           {sql.PRICE} as price
    from shop_archive where item is not null and day is not null and price > 0 group by 1, 2, 3
    qualify row_number() over (partition by item, day order by count(*) desc, price) = 1),
spells as (
    select *, row_number() over (partition by item order by day)
              - row_number() over (partition by item, price order by day) as spell
    from usual)
select item, price::double as price, min(day) as first_day, max(day) as last_day, count(*) as n_days
from spells group by item, price, spell"""


def purchase_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by price status: missing, non-numeric, too large, rounded or exact."""
    return monitoring.price_report(read_table(spark, data_dir, "shop_archive"))


PURCHASE_PRICE_AUDIT_SQL = f"""
select case when coalesce(trim(item_price), '') = '' then 'missing'
            when not regexp_full_match(trim(item_price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            then 'not_a_number'
            when {sql.PRICE} is null then 'too_large'
            when length(rtrim(split_part(item_price, '.', 2), ' 0')) > 12 then 'rounded'
            else 'exact' end as status,
       count(*) as purchases, min(item_price) as example
from shop_archive where event_type = 'buy' group by 1"""
