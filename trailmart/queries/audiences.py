"""Queries on audiences and domain relevance."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators import audiences, clients, relevance
from trailmart.operators.weblogs import log_lines, log_visits
from trailmart.queries import sql
from trailmart.sources.tables import read_table, read_tables

_RANKED_BY_AUDIENCE_CTES = """
traffic as (select domain, count(*) as n_rows from log_lines group by domain),
rated as (
    select audience, domain, count(*) as n_member_rows, n_rows,
           count(*) * count(*) / (n_rows * sum(count(*)) over (partition by audience)) as relevance
    from log_lines join memberships using (uid) join traffic using (domain)
    group by audience, domain, n_rows),
ranked as (
    select *, (row_number() over (partition by audience order by relevance desc, domain))::int
              as place
    from rated qualify place <= 200)"""


def car_owner_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 domains most relevant to car owners, with the underlying counts."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return relevance.domain_relevance(
        log_lines(logs), audiences.members(audience_lists)
    )


CAR_OWNER_DOMAINS_SQL = f"with {sql.CAR_OWNER_RANKING} select * from ranking"


def relevance_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank domains for car owners, excluding users with over 20 times the mean log line count."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return relevance.relevance_without_crawlers(
        log_lines(logs), audiences.members(audience_lists)
    )


RELEVANCE_WITHOUT_CRAWLERS_SQL = f"""
with {sql.LOG_LINES}, {sql.CAR_OWNERS},
flagged as (
    select domain, uid in (from car_owners) as is_member,
           count(*) over (partition by uid) > 20 * (count(*) over () / count(distinct uid) over ())
           as is_crawler
    from log_lines)
select domain, count(*) filter (is_member and not is_crawler) as n_member_rows,
       count(*) filter (not is_crawler) as n_rows, count(*) filter (is_crawler) as n_crawler_rows,
       n_member_rows * n_member_rows / nullif(n_rows * sum(n_member_rows) over (), 0) as relevance
from flagged group by domain having n_rows > 0 order by relevance desc, domain limit 200"""


def relevance_all_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most relevant domains for each audience."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return relevance.relevance_by_audience(
        log_lines(logs), audiences.memberships(audience_lists)
    )


RELEVANCE_ALL_AUDIENCES_SQL = f"""
with {sql.LOG_LINES}, {sql.MEMBERSHIPS}, {_RANKED_BY_AUDIENCE_CTES}
select * from ranked"""


def relevance_for_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains most relevant to each shop category's buyers, for ad placement."""
    logs, archive = read_tables(spark, data_dir, "web_logs", "shop_archive")
    ranked = relevance.relevance_by_audience(
        log_lines(logs), audiences.category_buyers(archive)
    )
    return ranked.selectExpr("audience as category", "domain", "relevance", "place")


RELEVANCE_FOR_CATEGORY_BUYERS_SQL = f"""
with {sql.LOG_LINES},
memberships as (
    select distinct {sql.normalized("category")} as audience, uid
    from shop_archive where event_type = 'buy' and category is not null),
{_RANKED_BY_AUDIENCE_CTES}
select audience as category, domain, relevance, place from ranked"""


def audience_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relevance and lift per audience and site category."""
    logs, audience_lists, domain_cats = read_tables(
        spark, data_dir, "web_logs", "audience_lists", "domain_cats"
    )
    return relevance.category_profile(
        log_lines(logs), audiences.memberships(audience_lists), domain_cats
    )


AUDIENCE_CATEGORY_PROFILE_SQL = f"""
with {sql.LOG_LINES}, {sql.MEMBERSHIPS}, {sql.DOMAIN_CATEGORIES},
categorized as (select uid, category from log_lines join domain_categories using (domain)),
by_category as (select category, count(*) as n_rows from categorized group by category),
by_audience as (
    select audience, count(*) as total from log_lines join memberships using (uid) group by 1)
select audience, category, count(*) as n_member_rows, n_rows,
       count(*) * count(*) / (n_rows * total) as relevance,
       count(*) * (select count(*) from log_lines) / (n_rows * total) as lift
from categorized join memberships using (uid) join by_category using (category)
     join by_audience using (audience)
group by audience, category, n_rows, total"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap between audiences."""
    return audiences.pairwise_overlap(
        audiences.memberships(read_table(spark, data_dir, "audience_lists"))
    )


AUDIENCE_OVERLAP_SQL = f"""
with {sql.MEMBERSHIPS}, lists as (select audience, list(uid) as uids from memberships group by 1)
select a.audience as audience_a, b.audience as audience_b, len(a.uids) as n_a, len(b.uids) as n_b,
       len(list_intersect(a.uids, b.uids)) as n_both, n_both / (n_a + n_b - n_both) as jaccard
from lists a join lists b on a.audience < b.audience"""


def audience_lookalike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users outside the car-owner audience by the relevance of the domains they visit."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return relevance.lookalike_scores(
        log_lines(logs), audiences.members(audience_lists)
    )


AUDIENCE_LOOKALIKE_SCORES_SQL = f"""
with {sql.CAR_OWNER_RANKING}
select uid, count(n_rows) as n_domains, coalesce(sum(relevance), 0) as score
from (select distinct uid, domain from log_lines) left join ranking using (domain)
where uid not in (from car_owners) group by uid"""


def domain_demographic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender and age distribution of the clients who visit each domain."""
    logs, profiles = read_tables(spark, data_dir, "web_logs", "client_profiles")
    return clients.domain_demographics(log_visits(logs), profiles)


DOMAIN_DEMOGRAPHIC_PROFILE_SQL = f"""
with {sql.LOG_VISITS}
select domain, count(*) as n_users, count(c.uid) as n_clients,
       count(*) filter (gender = 'M') as n_male, count(*) filter (gender = 'F') as n_female,
       [count(*) filter (age < 25), count(*) filter (age between 25 and 34),
        count(*) filter (age between 35 and 44), count(*) filter (age between 45 and 54),
        count(*) filter (age >= 55)] as by_age
from (select distinct uid, domain from log_visits) v left join client_profiles c on v.uid = c.uid
group by domain"""
