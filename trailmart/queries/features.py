"""Queries on per-user features and their domain vocabulary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmart.functions.times import DAY_MS, midnight_ms
from trailmart.operators import features, vocabulary
from trailmart.operators.histories import site_visits
from trailmart.operators.weblogs import log_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.queries import sql
from trailmart.sources.tables import read_table


def visit_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user weekday, hour, working-hours and evening features from the flat logs."""
    return features.time_features(log_visits(read_table(spark, data_dir, "web_logs")))


VISIT_TIME_FEATURES_SQL = f"with {sql.LOG_VISITS} {sql.time_features('log_visits')}"


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most visited domains and their feature vector indices."""
    return vocabulary.top_domains(
        site_visits(read_table(spark, data_dir, "web_histories"))
    )


TOP_DOMAINS_SQL = f"""
with {sql.STRICT_VISITS}, {sql.VOCABULARY}
select domain, n_visits, (row_number() over ranked)::int as visit_rank, vector_index,
       sum(n_visits) over ranked / (select count(*) from strict_visits) as coverage
from vocabulary window ranked as (order by n_visits desc, domain)"""


def domain_vectors_frozen_vocabulary(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 23)
) -> DataFrame:
    """Save a vocabulary built from visits before ``cutoff_date`` and vectorize the later visits."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    before_cutoff = col("visit_ms") < midnight_ms(cutoff_date)
    path = scratch_folder(spark, "vocabulary")
    vocabulary.build_vocabulary(visits.filter(before_cutoff)).write.parquet(path)
    return features.sparse_vectors(
        visits.filter(~before_cutoff), spark.read.parquet(path)
    )


DOMAIN_VECTORS_FROZEN_VOCABULARY_SQL = f"""
with {sql.STRICT_VISITS},
frozen as (
    select domain, (row_number() over (order by domain) - 1)::int as i
    from (select domain from strict_visits where {sql.utc_timestamp("ms")} < '2024-12-23'
          group by domain order by count(*) desc, domain limit 1000)),
later as (
    select uid, i, count(*) as n from strict_visits left join frozen using (domain)
    where {sql.utc_timestamp("ms")} >= '2024-12-23' group by uid, i)
select uid, (select count(*) from frozen)::int as vector_size,
       coalesce(list(i order by i) filter (i is not null), []) as indices,
       coalesce(list(n order by i) filter (i is not null), []) as counts,
       coalesce(max(n) filter (i is null), 0) as n_unknown
from later group by uid"""


def vocabulary_drift(
    spark: SparkSession, data_dir: str, split_date: date = date(2024, 12, 16)
) -> DataFrame:
    """Compare each domain's feature vector index before and after ``split_date``."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    return vocabulary.vocabulary_drift(visits, midnight_ms(split_date))


VOCABULARY_DRIFT_SQL = f"""
with {sql.STRICT_VISITS},
counts as (
    select domain, {sql.utc_timestamp("ms")} >= '2024-12-16' as is_new, count(*) as n,
           row_number() over (partition by is_new order by n desc, domain) <= 1000 as listed
    from strict_visits where ms is not null group by 1, 2),
numbered as (
    select *, if(listed, row_number() over (partition by is_new, listed order by domain) - 1, null)
              as i
    from counts)
select domain, (max(i) filter (not is_new))::int as old_index,
       (max(i) filter (is_new))::int as new_index,
       coalesce(max(n) filter (not is_new), 0) as old_visits,
       coalesce(max(n) filter (is_new), 0) as new_visits,
       if(old_index is null, 'entered', if(new_index is null, 'dropped', 'kept')) as status
from numbered group by domain having bool_or(listed)"""


def time_feature_drift(
    spark: SparkSession,
    data_dir: str,
    split_date: date = date(2024, 12, 16),
    days: int = 21,
) -> DataFrame:
    """Measure weekday and hour feature drift between two periods, which can make models stale."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    return features.time_feature_drift(visits, midnight_ms(split_date), days * DAY_MS)


TIME_FEATURE_DRIFT_SQL = f"""
with {sql.STRICT_VISITS},
dated as (select *, {sql.utc_timestamp("ms")}::date - date '2024-12-16' as day from strict_visits),
users as (
    select false as is_new, * from ({sql.time_features("dated where day between -21 and -1")})
    union all select true, * from ({sql.time_features("dated where day between 0 and 20")})),
bins as (
    select feature, count(*) filter (not is_new) as n_old, count(*) filter (is_new) as n_new,
           (n_old + 0.5) / sum(n_old + 0.5) over (partition by feature) as p_old,
           (n_new + 0.5) / sum(n_new + 0.5) over (partition by feature) as p_new
    from (unpivot users on columns('^web_') into name feature value v)
    group by feature, case when contains(feature, 'fraction') then floor(v * 10)
                           else length(ltrim(bin(v::bigint), '0')) end)
select feature, sum(n_old)::bigint as old_users, sum(n_new)::bigint as new_users,
       case when old_users > 0 and new_users > 0 then sum((p_new - p_old) * ln(p_new / p_old)) end
       as psi
from bins group by feature"""
