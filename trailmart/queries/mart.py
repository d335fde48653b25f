"""Queries on clients and the client mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from trailmart.functions.names import column_name
from trailmart.functions.times import midnight_ms
from trailmart.jobs.mart import merge_increment
from trailmart.operators import clients, mart, quality
from trailmart.operators.histories import all_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.plans.pivot import count_pivot, positive_cells, align_cell_counts
from trailmart.queries import sql
from trailmart.sources.tables import read_table, read_tables
from trailmart.sources.versions import VersionedTable

DECLARED_CATEGORIES = (
    "baby_care",
    "car_parts",
    "game_consoles",
    "garden_tools",
    "pet_food",
    "skin_care",
)


def client_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by gender and age band."""
    return clients.segment_sizes(read_table(spark, data_dir, "client_profiles"))


CLIENT_AGE_BANDS_SQL = f"""
select gender, {sql.AGE_CAT} as age_cat, count(*) as n_clients, min(age) as min_age,
       max(age) as max_age, count(*) / sum(count(*)) over () as share
from client_profiles group by 1, 2"""


def shop_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-user shop visit counts into one column per category found in the data."""
    shop_visits = read_table(spark, data_dir, "shop_visits")
    return count_pivot(shop_visits, "uid", column_name(lit("shop"), "category"))


SHOP_CATEGORY_PIVOT_SQL = f"""
pivot (select uid, 'shop_' || {sql.normalized("category")} as name
       from shop_visits where uid is not null and category is not null)
on name using count(*) group by uid"""


def shop_category_pivot_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-user shop visit counts on the fixed list ``DECLARED_CATEGORIES``."""
    shop_visits = read_table(spark, data_dir, "shop_visits")
    return mart.declared_shop_counts(shop_visits, DECLARED_CATEGORIES)


SHOP_CATEGORY_PIVOT_DECLARED_SQL = f"""
select uid, {", ".join(f"count(*) filter (name = '{c}') as shop_{c}" for c in DECLARED_CATEGORIES)},
       count(*) filter (name not in {DECLARED_CATEGORIES}) as n_undeclared
from (select uid, {sql.normalized("category")} as name from shop_visits)
where uid is not null and name is not null group by uid"""


def client_mart_upsert(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 12, 23)
) -> DataFrame:
    """Write the mart as of ``cutoff_date``, upsert later visits and report each cell's outcome."""
    profiles, shop, histories, domain_cats = read_tables(
        spark,
        data_dir,
        "client_profiles",
        "shop_visits",
        "web_histories",
        "domain_cats",
    )
    web = all_visits(histories).withColumnRenamed("visit_ms", "timestamp")
    is_newer = coalesce(col("timestamp") >= midnight_ms(cutoff_date), lit(False))
    mart_table = VersionedTable(spark, scratch_folder(spark, "mart"))

    snapshots = []
    for increment_id, predicate in {
        "initial": ~is_newer,
        str(cutoff_date): is_newer,
    }.items():
        cells = mart.mart_cells(
            shop.filter(predicate), web.filter(predicate), domain_cats
        )
        revision = merge_increment(mart_table, increment_id, profiles, cells)
        snapshots.append(positive_cells(mart_table.read(revision), mart.ATTRIBUTES))

    outcome = (
        when(col("n_before") == 0, "inserted")
        .when(col("n_before") == col("n"), "unchanged")
        .otherwise("updated")
    )
    return align_cell_counts(n=snapshots[1], n_before=snapshots[0]).withColumn(
        "outcome", outcome
    )


CLIENT_MART_UPSERT_SQL = f"""
with {sql.MART_VISITS}
select uid, column_name, count(*) as n,
       count(*) filter (ms is null or {sql.utc_timestamp("ms")} < '2024-12-23') as n_before,
       if(n_before = 0, 'inserted', if(n_before = n, 'unchanged', 'updated')) as outcome
from mart_visits join client_profiles using (uid) group by uid, column_name"""


def mart_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart's category counts by gender and age band, with all subtotals."""
    profiles = read_table(spark, data_dir, "client_profiles")
    return mart.segment_rollup(profiles, _load_mart_cells(spark, data_dir))


MART_SEGMENT_ROLLUP_SQL = f"""
with {sql.MART_VISITS},
segments as (select uid, gender, {sql.AGE_CAT} as age_cat from client_profiles)
select column_name, ['gender_age', 'gender', 'age', 'all'][grouping(gender, age_cat) + 1] as grain,
       gender, age_cat, count(distinct uid) as n_clients, count(*) as n_visits
from mart_visits join segments using (uid) group by column_name, cube (gender, age_cat)"""


def shop_web_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user co-occurrence counts and lift for pairs of shop and web categories."""
    return mart.category_affinity(_load_mart_cells(spark, data_dir))


SHOP_WEB_CATEGORY_AFFINITY_SQL = f"""
with {sql.MART_VISITS},
held as (select distinct uid, side, column_name from mart_visits),
shop as (select uid, column_name[6:] as shop_category from held where side = 'shop'),
web as (select uid, column_name[5:] as web_category from held where side = 'web'),
pairs as (from shop join web using (uid))
select shop_category, web_category, count(*) as n_both, n_shop, n_web,
       count(*) * (select count(distinct uid) from pairs) / (n_shop * n_web) as lift
from pairs
natural join (select shop_category, count(distinct uid) as n_shop from pairs group by 1)
natural join (select web_category, count(distinct uid) as n_web from pairs group by 1)
group by shop_category, web_category, n_shop, n_web"""


def column_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct raw category and item values that normalize to the same column name."""
    shop, web, archive = read_tables(
        spark, data_dir, "shop_visits", "domain_cats", "shop_archive"
    )
    return quality.name_collisions(
        {
            "shop": shop.select("category"),
            "web": web.select("category"),
            "item": archive.select("item_id"),
        }
    )


COLUMN_NAME_COLLISIONS_SQL = f"""
with spellings as (
    select 'shop' as source, category as name, count(*) as n from shop_visits group by 2
    union all select 'web', category, count(*) from domain_cats group by 2
    union all select 'item', item_id, count(*) from shop_archive group by 2)
select source, {sql.normalized("name")} as normalized, list(name order by name) as spellings,
       first(name order by n desc, name) as main_spelling, sum(n)::bigint as n_rows
from spellings where name is not null group by 1, 2 having count(*) > 1"""


def source_uid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the combination of sources they appear in, to show how many the joins drop."""
    sources = {
        "profiles": "client_profiles",
        "shop_visits": "shop_visits",
        "archive": "shop_archive",
        "histories": "web_histories",
    }
    tables = {
        name: read_table(spark, data_dir, table) for name, table in sources.items()
    }
    return quality.uid_coverage(tables)


SOURCE_UID_COVERAGE_SQL = """
with users as (
    select uid from client_profiles union select uid from shop_visits
    union select uid from shop_archive union select uid from web_histories)
select exists (from client_profiles t where t.uid = u.uid) as in_profiles,
       exists (from shop_visits t where t.uid = u.uid) as in_shop_visits,
       exists (from shop_archive t where t.uid = u.uid) as in_archive,
       exists (from web_histories t where t.uid = u.uid) as in_histories, count(*) as n_users
from users u where uid is not null group by 1, 2, 3, 4"""


def _load_mart_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    shop, histories, domain_cats = read_tables(
        spark, data_dir, "shop_visits", "web_histories", "domain_cats"
    )
    return mart.mart_cells(shop, all_visits(histories), domain_cats)
