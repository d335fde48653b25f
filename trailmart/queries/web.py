"""Queries on raw browsing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from trailmart.operators import dictionary, histories, sessions, traffic, weblogs
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.schemas import WEB_HISTORY
from trailmart.sources.files import write_histories
from trailmart.sources.tables import read_table, read_tables


def url_domain_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host and domain of each percent-encoded log URL, tolerating malformed values."""
    return weblogs.url_hosts(read_table(spark, data_dir, "web_logs"))


URL_DOMAIN_DECODED_SQL = f"""
select url, {sql.DECODED_HOST} as host, {sql.DECODED_DOMAIN} as domain, count(*) as n
from web_logs where url is not null group by url"""


def url_domain_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lowercase domain of each visit URL, or null if the URL is malformed."""
    return histories.url_domains(read_table(spark, data_dir, "web_histories"))


URL_DOMAIN_STRICT_SQL = f"""
with {sql.EXPLODED_VISITS}
select url, {sql.STRICT_DOMAIN} as domain, count(*) as n
from elements where url is not null group by url"""


def web_visits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested histories into one row per visit, with domain, weekday and hour."""
    return histories.flatten_visits(read_table(spark, data_dir, "web_histories"))


WEB_VISITS_FLATTEN_SQL = f"""
with {sql.LENIENT_VISITS}
select uid, visit_index::int as visit_index, ms as visit_ms, domain,
       lower(strftime({sql.utc_timestamp("ms")}, '%a')) as day_name, hour({sql.utc_timestamp("ms")})::int as hour_of_day
from lenient_visits"""


def web_logs_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest log lines into daily history documents, write them as JSON and read them back."""
    path = scratch_folder(spark, "histories")
    write_histories(weblogs.nest_visits(read_table(spark, data_dir, "web_logs")), path)
    histories_df = spark.read.schema(f"{WEB_HISTORY}, p_date int").json(path)
    n_visits = array_size("visits").cast("bigint").alias("n_visits")
    return histories_df.select("uid", "p_date", n_visits, "visits")


WEB_LOGS_NEST_SQL = f"""
with {sql.LOG_LINES}
select uid, strftime({sql.utc_timestamp("ms")}, '%Y%m%d')::int as p_date, count(*) as n_visits,
       list(struct_pack(timestamp := ms, url := url) order by ms, url) as visits
from log_lines where ms is not null group by 1, 2"""


def uncategorized_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visited domains missing from the category lookup, with the traffic the mart loses."""
    histories_df, domain_cats_df = read_tables(
        spark, data_dir, "web_histories", "domain_cats"
    )
    return dictionary.missing_domains(
        histories.all_visits(histories_df), domain_cats_df
    )


UNCATEGORIZED_DOMAINS_SQL = f"""
with {sql.LENIENT_VISITS},
entries as (select domain from domain_cats where domain is not null and category is not null)
select domain, count(*) as n_visits, count(distinct uid) as n_users,
       regexp_replace(lower(trim(domain)), '^www[.]', '') in
           (select regexp_replace(lower(trim(e.domain)), '^www[.]', '') from entries e)
       as near_match
from lenient_visits where domain <> '' and domain not in (from entries) group by domain"""


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web logs, starting a new session after more than 30 minutes of inactivity."""
    return sessions.web_sessions(
        weblogs.log_visits(read_table(spark, data_dir, "web_logs"))
    )


WEB_SESSIONS_SQL = f"""
with {sql.LOG_VISITS},
steps as (
    select *, coalesce(ms - lag(ms) over (partition by uid order by ms, domain) > 1800000, true)
              as opens
    from log_visits where ms is not null),
numbered as (select *, count_if(opens) over (partition by uid order by ms) as session from steps)
select uid, min(ms) as start_ms, max(ms) as end_ms, count(*) as n_rows,
       count(distinct domain) as n_domains, first(domain order by ms, domain) as entry_domain,
       last(domain order by ms, domain) as exit_domain
from numbered group by uid, session"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent browsing sessions per hour."""
    return traffic.peak_concurrency(web_sessions(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
with sessions as ({WEB_SESSIONS_SQL}),
instants as (
    select start_ms as ms from sessions
    union select unnest(range(start_ms // 3600000, end_ms // 3600000 + 1)) * 3600000 from sessions),
levels as (
    select ms, count(*) as n from instants join sessions on ms between start_ms and end_ms
    group by ms)
select {sql.hour_start("ms")} as start_ts, max(n) as peak_sessions,
       first(ms order by n desc, ms) as peak_ms
from levels group by 1"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and rolling 7-day active user counts, plus new and reactivated users."""
    return traffic.active_users(
        weblogs.timed_requests(read_table(spark, data_dir, "web_logs"))
    )


DAILY_ACTIVE_USERS_SQL = f"""
with days as (
    select distinct uid, {sql.utc_timestamp(f"({sql.LOG_TIMESTAMP_MS})")}::date as log_day
    from web_logs where uid not in ('', '-') and log_day is not null),
paused as (
    select *, log_day - lag(log_day) over (partition by uid order by log_day) as pause from days)
select log_day, count(*) as n_users, count(*) filter (pause is null) as n_new,
       count(*) filter (pause > 7) as n_returned,
       (select count(distinct uid) from days d where p.log_day - d.log_day between 0 and 6)
       as n_users_7d
from paused p group by log_day"""


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak requests per minute and share of traffic, to detect crawlers."""
    return sessions.peak_rates(
        weblogs.timed_requests(read_table(spark, data_dir, "web_logs"))
    )


USER_PEAK_RATES_SQL = f"""
with requests as (
    select uid, {sql.LOG_TIMESTAMP_MS} as ms from web_logs where uid not in ('', '-') and ms is not null),
loads as (
    select *, count(*) over (partition by uid order by ms range 59999 preceding) as n from requests)
select uid, count(*) as n_rows, count(*) / sum(count(*)) over () as share, max(n) as peak_rows,
       first(ms order by n desc, ms) as peak_ms, count(distinct ms // 3600000) as active_hours
from loads group by uid"""
