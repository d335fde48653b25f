"""Approximate queries that trade a small error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators import reach, sales
from trailmart.operators.audiences import members
from trailmart.operators.weblogs import log_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.sources.tables import read_table, read_tables


def domain_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and distinct car owners per domain."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return reach.domain_reach(log_visits(logs), members(audience_lists))


EXACT_DOMAIN_REACH_SQL = f"""
with {sql.LOG_VISITS}, {sql.CAR_OWNERS}
select domain, count(*) as n_rows, count(distinct uid) as reach,
       count(distinct uid) filter (uid in (from car_owners)) as member_reach
from log_visits group by domain"""


def rolling_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches per site category and estimate rolling 7-day reach from them."""
    logs, domain_cats = read_tables(spark, data_dir, "web_logs", "domain_cats")
    path = scratch_folder(spark, "reach")
    reach.daily_reach_summaries(log_visits(logs), domain_cats).write.parquet(path)
    return reach.rolling_reach(spark.read.parquet(path))


EXACT_ROLLING_REACH_SQL = f"""
with {sql.LOG_VISITS}, {sql.DOMAIN_CATEGORIES},
categorized as (
    select uid, category, {sql.utc_timestamp("ms")}::date as log_day
    from log_visits join domain_categories using (domain) where ms is not null),
days as (select category, log_day, count(*) as n_rows from categorized group by 1, 2)
select *, (select count(distinct uid) from categorized c where c.category = d.category
           and c.log_day between d.log_day - 6 and d.log_day) as reach_7d
from days d"""


def heavy_domains_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter domains in the logs, using memory independent of domain cardinality."""
    return reach.heavy_domains(log_visits(read_table(spark, data_dir, "web_logs")))


EXACT_DOMAIN_ROWS_SQL = f"""
with {sql.LOG_VISITS}
select domain, count(*) as n_rows from log_visits group by domain"""


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase prices per category."""
    return sales.order_value_quantiles(read_table(spark, data_dir, "shop_archive"))


SORTED_PRICES_SQL = f"""
select {sql.normalized("category")} as category, list(price order by price) as prices
from (select category, ({sql.PRICE})::double as price from shop_archive where event_type = 'buy')
where price is not null group by 1"""
