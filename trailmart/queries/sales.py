"""Queries on sales and buyers."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.functions.shop import BUY
from trailmart.operators import buyers, sales
from trailmart.operators.events import timed_events
from trailmart.operators.histories import site_visits
from trailmart.queries import sql
from trailmart.schemas import EVENT_FIELDS
from trailmart.sources.tables import read_table, read_tables


def hourly_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stream's hourly sales metrics in batch from archived events."""
    return sales.hourly_sales(read_table(spark, data_dir, "shop_archive"))


HOURLY_SALES_BACKFILL_SQL = sql.hourly_sales("shop_archive")


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, purchases and revenue per category, with seven-day trailing revenue."""
    return sales.category_daily_sales(read_table(spark, data_dir, "shop_archive"))


CATEGORY_DAILY_SALES_SQL = f"""
with days as (
    select {sql.normalized("category")} as category, {sql.utc_timestamp("timestamp")}::date as sales_day,
           count(*) filter (event_type = 'view') as n_views, {sql.PURCHASES} as purchases,
           {sql.REVENUE} as revenue, revenue / nullif(purchases, 0) as aov
    from shop_archive where timestamp is not null group by 1, 2)
select *, (select sum(revenue) from days e where e.category is not distinct from d.category
           and e.sales_day between d.sales_day - 6 and d.sales_day) as revenue_7d
from days d"""


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-purchase conversion rate and mean time to convert per item."""
    return buyers.conversion_funnel(read_table(spark, data_dir, "shop_archive"))


ITEM_CONVERSION_FUNNEL_SQL = f"""
with timed as (
    select *,
           min(timestamp) filter (event_type = 'view') over (partition by uid, item) as first_view
    from {sql.item_events("shop_archive")} where timestamp is not null),
users as (
    select item, bool_or(event_type = 'view') as viewed, bool_or(event_type = 'buy') as bought,
           min(timestamp - first_view) filter (event_type = 'buy' and timestamp >= first_view)
           as wait
    from timed group by item, uid)
select item, count(*) filter (viewed) as n_viewers, count(*) filter (bought) as n_buyers,
       count(wait) as n_converted, n_converted / nullif(n_viewers, 0) as conversion,
       avg(wait) / 1000 as mean_seconds
from users group by item"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to web domains (last-touch model, 168-hour lookback)."""
    archive, histories = read_tables(spark, data_dir, "shop_archive", "web_histories")
    return buyers.attribute_purchases_last_touch(archive, site_visits(histories))


PURCHASE_ATTRIBUTION_SQL = f"""
with {sql.STRICT_VISITS},
credited as (
    select *, (select domain from strict_visits v
               where v.uid = p.uid and v.ms between p.timestamp - 168 * 3600000 and p.timestamp
               order by v.ms desc, domain limit 1) as domain
    from shop_archive p where event_type = 'buy')
select domain, count(*) as purchases, {sql.REVENUE} as revenue from credited group by domain"""


def shared_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to web domains (linear model, 168-hour lookback)."""
    archive, histories = read_tables(spark, data_dir, "shop_archive", "web_histories")
    return buyers.attribute_purchases_linear(archive, site_visits(histories))


SHARED_ATTRIBUTION_SQL = f"""
with {sql.STRICT_VISITS},
visits as (select *, row_number() over () as visit from strict_visits),
buys as (
    select uid, timestamp, coalesce({sql.PRICE}, 0)::double as price, row_number() over () as buy
    from shop_archive where event_type = 'buy'),
touches as (
    select domain, visit, price, 1 / count(*) over (partition by buy) as part
    from buys b left join visits v
    on b.uid = v.uid and ms between timestamp - 168 * 3600000 and timestamp)
select domain, count(distinct visit) as n_visits, sum(part) as purchases,
       sum(part * price) as revenue
from touches group by domain"""


def buyer_value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features and revenue percentile per buyer."""
    return buyers.buyer_value(read_table(spark, data_dir, "shop_archive"))


BUYER_VALUE_FEATURES_SQL = f"""
with buyers as (
    select uid, count(*) as purchases, {sql.EXACT_REVENUE} as spent,
           count(distinct {sql.utc_timestamp("timestamp")}::date) as n_days,
           max({sql.utc_timestamp("timestamp")}::date) as latest
    from shop_archive where event_type = 'buy' and uid is not null and timestamp is not null
    group by uid)
select uid, purchases, spent::double as revenue, n_days,
       (max(latest) over () - latest)::int as recency_days,
       cume_dist() over (order by spent) as revenue_standing
from buyers"""


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of weekly first-purchase cohorts across the archive and the live topic."""
    archive, records = read_tables(spark, data_dir, "shop_archive", "shop_topic")
    live_purchases = timed_events(records, BUY).select(*EVENT_FIELDS)
    return buyers.cohort_retention(archive.select(*EVENT_FIELDS).union(live_purchases))


BUYER_COHORT_RETENTION_SQL = f"""
with {sql.TIMED_EVENTS},
weeks as (
    select distinct uid, date_trunc('week', {sql.utc_timestamp("timestamp")})::date as week
    from (select uid, event_type, timestamp from shop_archive
          union all select uid, event_type, timestamp from timed_events)
    where event_type = 'buy' and uid is not null and timestamp is not null),
cohorts as (
    select uid, min(week) as cohort_week, count(*) over (partition by min(week)) as cohort_size
    from weeks group by uid)
select cohort_week, ((week - cohort_week) // 7)::int as week_offset, count(*) as n_buyers,
       cohort_size, count(*) / cohort_size as retention
from weeks join cohorts using (uid) group by 1, 2, 4"""
