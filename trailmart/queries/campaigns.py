"""Queries that prepare advertising campaigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trailmart.jobs.campaigns import write_retargeting
from trailmart.operators.audiences import members, memberships
from trailmart.operators.campaigns import media_plan
from trailmart.operators.weblogs import log_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.sources.files import read_audiences
from trailmart.sources.tables import read_table, read_tables


def retargeting_audiences(
    spark: SparkSession, data_dir: str, since: date = date(2024, 12, 16)
) -> DataFrame:
    """Export a retargeting audience document per category and return the audience memberships."""
    path = scratch_folder(spark, "audiences")
    write_retargeting(read_table(spark, data_dir, "shop_archive"), path, since)
    return memberships(read_audiences(spark, path))


RETARGETING_AUDIENCES_SQL = f"""
select {sql.normalized("category")} as audience, uid
from shop_archive
where p_date >= 20241216 and event_type in ('view', 'buy')
  and uid is not null and category is not null and timestamp is not null
group by 1, 2
having count_if(event_type = 'view') >= 2
   and first(event_type order by timestamp desc, event_type) = 'view'"""


def car_owner_media_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten domains to maximize their combined reach among car owners."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return media_plan(log_visits(logs), members(audience_lists))
