"""Queries on user and domain graphs."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators import graphs
from trailmart.operators.audiences import members
from trailmart.operators.histories import site_visits
from trailmart.operators.weblogs import log_visits
from trailmart.queries import sql
from trailmart.sources.tables import read_table, read_tables

_USER_PAIRS_CTES = f"""{sql.LOG_VISITS},
links as (
    select uid, domain, count(*) over (partition by uid) as size
    from log_visits group by uid, domain qualify size >= 8),
user_pairs as (
    select a.uid as uid_a, b.uid as uid_b, count(*) as n_shared,
           count(*) / (a.size + b.size - count(*)) as jaccard
    from links a join links b on a.domain = b.domain and a.uid <> b.uid
    group by a.uid, b.uid, a.size, b.size)"""


def domain_covisitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary domain's ten nearest neighbours by Jaccard similarity of visitors."""
    return graphs.covisited_domains(
        site_visits(read_table(spark, data_dir, "web_histories"))
    )


DOMAIN_COVISITATION_SQL = f"""
with {sql.STRICT_VISITS}, {sql.VOCABULARY},
links as (
    select uid, domain, count(*) over (partition by domain) as users
    from strict_visits join vocabulary using (domain) group by uid, domain)
select a.domain, b.domain as neighbour, count(*) as n_shared,
       count(*) / (a.users + b.users - count(*)) as jaccard,
       (row_number() over (partition by a.domain order by jaccard desc, b.domain))::int as place
from links a join links b on a.uid = b.uid and a.domain <> b.domain
group by a.domain, b.domain, a.users, b.users qualify place <= 10"""


def web_category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between site categories for consecutive visits within 30 minutes."""
    histories, domain_cats = read_tables(
        spark, data_dir, "web_histories", "domain_cats"
    )
    return graphs.category_transitions(
        graphs.domain_transitions(site_visits(histories)), domain_cats
    )


WEB_CATEGORY_TRANSITIONS_SQL = f"""
with {sql.STRICT_VISITS}, {sql.DOMAIN_CATEGORIES},
moves as (
    select domain as target, lag(domain) over in_order as source
    from strict_visits window in_order as (partition by uid order by ms, domain)
    qualify source <> target and ms - lag(ms) over in_order <= 1800000)
select a.category as from_category, b.category as to_category, count(*) as n_moves,
       count(*) / sum(count(*)) over (partition by a.category) as share
from moves join domain_categories a on source = a.domain
           join domain_categories b on target = b.domain
group by 1, 2"""


def domain_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the domain transition graph."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    return graphs.pagerank(graphs.domain_transitions(visits))


def audience_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate car-owner membership through the graph to score users without direct evidence."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return graphs.propagate_membership(log_visits(logs), members(audience_lists))


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with similar sets of visited domains. Despite the name, the join is exact."""
    return graphs.similar_users(log_visits(read_table(spark, data_dir, "web_logs")))


SIMILAR_USERS_APPROX_SQL = f"""
with {_USER_PAIRS_CTES}
select * from user_pairs where uid_a < uid_b and jaccard >= 0.5"""


def browsing_twin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uids that likely belong to one person, linked transitively by near-identical browsing."""
    return graphs.near_duplicate_user_groups(
        log_visits(read_table(spark, data_dir, "web_logs"))
    )


BROWSING_TWIN_GROUPS_SQL = f"""
with recursive {_USER_PAIRS_CTES},
twins as materialized (select uid_a, uid_b from user_pairs where jaccard >= 0.6),
reached (uid, other) as (
    select uid_a, uid_a from twins
    union select uid, uid_b from reached join twins on other = uid_a)
select uid, min(other) as group_uid, count(*) as group_size from reached group by uid"""
