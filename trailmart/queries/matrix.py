"""Queries on the user-item matrix and item co-occurrence."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from trailmart.functions.times import day_key
from trailmart.jobs.matrix import build_matrix, merge_topic, roll_matrix, update_matrix
from trailmart.operators import baskets, matrix
from trailmart.operators.events import parse_records
from trailmart.plans.lineage import scratch_folder
from trailmart.plans.pivot import positive_cells, align_cell_counts
from trailmart.queries import sql
from trailmart.sources.tables import read_table, read_tables, table_path
from trailmart.sources.versions import VersionedTable

WEEKLY_RUNS = (20241201, 20241208, 20241215)

_ARCHIVED_ITEM_EVENTS = sql.item_events("shop_archive")
_GROWTH_SCHEMA = (
    "version int, n_users bigint, n_columns bigint, n_cells bigint, n_events bigint, "
    "new_users bigint, new_columns bigint"
)


def users_items_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weekly incremental updates to the matrix and report the growth of each version."""
    dated_events = read_table(spark, data_dir, "shop_archive").filter(
        "p_date is not null"
    )
    matrix_table = _create_matrix_table(spark)
    for events in [
        *(dated_events.filter(col("p_date") <= day) for day in WEEKLY_RUNS),
        dated_events,
    ]:
        if matrix_table.latest() is not None:
            update_matrix(matrix_table, events)
        elif not matrix.user_events(events).isEmpty():
            build_matrix(matrix_table, events)
    snapshots = {
        version: matrix_table.read(version) for version in matrix_table.versions()
    }
    return (
        matrix.version_growth(snapshots)
        if snapshots
        else spark.createDataFrame([], _GROWTH_SCHEMA)
    )


USERS_ITEMS_VERSION_HISTORY_SQL = f"""
with versions as (
    select distinct max(p_date) as version
    from (select unnest({[*WEEKLY_RUNS, 2**31 - 1]}) as cutoff)
         join shop_archive on p_date <= cutoff
    where uid is not null and event_type in ('view', 'buy') group by cutoff),
sizes as (
    select version, count(distinct uid) as n_users, count(distinct column_name) as n_columns,
           count(distinct (uid, column_name)) filter (uid is not null) as n_cells,
           count(uid) as n_events
    from versions left join {_ARCHIVED_ITEM_EVENTS} on p_date <= version group by version)
select *, n_users - lag(n_users, 1, 0) over (order by version) as new_users,
       n_columns - lag(n_columns, 1, 0) over (order by version) as new_columns
from sizes"""


def users_items_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the archive's matrix and count late and new events per updated cell."""
    archive, records = read_tables(spark, data_dir, "shop_archive", "shop_topic")
    base_table = _create_matrix_table(spark)
    merged_table = _create_matrix_table(spark)
    base_version = build_matrix(base_table, archive)
    merge_topic(base_table, merged_table, table_path(data_dir, "shop_topic"))

    is_new = coalesce(day_key(col("timestamp")) > base_version, lit(False))
    increments = (
        matrix.item_events(parse_records(records))
        .groupBy("uid", "column_name")
        .agg(count_if(~is_new).alias("n_late"), count_if(is_new).alias("n_new"))
    )
    cells = align_cell_counts(
        n_before=positive_cells(base_table.read()),
        n=positive_cells(merged_table.read()),
    )
    return increments.join(cells, ["uid", "column_name"]).select(
        "uid", "column_name", "n_before", "n_late", "n_new", "n"
    )


USERS_ITEMS_LATE_REPAIR_SQL = f"""
with {sql.ROUTED_EVENTS},
stored as (
    select max(p_date) from shop_archive where uid is not null and event_type in ('view', 'buy')),
counted as (
    select uid, column_name, 'before' as kind from {_ARCHIVED_ITEM_EVENTS}
    union all
    select uid, column_name, if(p_date > coalesce((from stored), 0), 'new', 'late')
    from {sql.item_events("routed_events")})
select uid, column_name, count(*) filter (kind = 'before') as n_before,
       count(*) filter (kind = 'late') as n_late, count(*) filter (kind = 'new') as n_new,
       count(*) as n
from counted group by uid, column_name having n > n_before"""


def users_items_rolling_window(
    spark: SparkSession, data_dir: str, last_day: date = date(2024, 12, 22)
) -> DataFrame:
    """Build a 14-day rolling matrix, advance the window by a week and compare cell counts."""
    archive = read_table(spark, data_dir, "shop_archive")
    matrix_table = _create_matrix_table(spark)
    previous_cells, current_cells = (
        positive_cells(
            matrix_table.read(roll_matrix(matrix_table, archive, day, days=14))
        )
        for day in (last_day - timedelta(weeks=1), last_day)
    )
    return align_cell_counts(n=current_cells, n_before=previous_cells).filter("n > 0")


USERS_ITEMS_ROLLING_WINDOW_SQL = f"""
select uid, column_name, count(*) filter (p_date between 20241209 and 20241222) as n,
       count(*) filter (p_date between 20241202 and 20241215) as n_before
from {_ARCHIVED_ITEM_EVENTS} group by uid, column_name having n > 0"""


def users_items_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide matrix and profile each count column using only the written files."""
    matrix_table = _create_matrix_table(spark)
    build_matrix(matrix_table, read_table(spark, data_dir, "shop_archive"))
    return matrix.column_totals(matrix_table.read())


USERS_ITEMS_COLUMN_TOTALS_SQL = f"""
with cells as (select uid, column_name, count(*) as n from {_ARCHIVED_ITEM_EVENTS} group by uid, column_name)
select column_name, sum(n)::bigint as total, max(n) as max_cell, count(*) as n_users,
       (select count(distinct uid) from cells) - count(*) as n_zero
from cells group by column_name"""


def users_items_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix as one sparse vector per user, indexed in column name order."""
    cells = matrix.count_cells(read_table(spark, data_dir, "shop_archive"))
    return matrix.sparse_matrix(cells).rows


USERS_ITEMS_SPARSE_SQL = f"""
with cells as (
    select uid, (dense_rank() over (order by column_name) - 1)::int as i, count(*) as n
    from {_ARCHIVED_ITEM_EVENTS} group by uid, column_name)
select uid, (select max(i) + 1 from cells) as vector_size, list(i order by i) as indices,
       list(n order by i) as counts
from cells group by uid"""


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by Jaccard similarity of their user sets."""
    return baskets.item_neighbours(read_table(spark, data_dir, "shop_archive"))


ITEM_NEIGHBOURS_SQL = f"""
with links as (
    select uid, item, count(*) over (partition by item) as users from {_ARCHIVED_ITEM_EVENTS} group by 1, 2)
select a.item, b.item as neighbour, count(*) as n_shared,
       count(*) / (a.users + b.users - count(*)) as jaccard,
       (row_number() over (partition by a.item order by jaccard desc, b.item))::int as place
from links a join links b on a.uid = b.uid and a.item <> b.item
group by a.item, b.item, a.users, b.users qualify place <= 10"""


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five items per buyer based on co-purchase counts."""
    return baskets.also_bought(read_table(spark, data_dir, "shop_archive"))


ITEM_RECOMMENDATIONS_SQL = f"""
with owned as (select distinct uid, item from {_ARCHIVED_ITEM_EVENTS} where event_type = 'buy'),
weights as (
    select a.item as source, b.item, count(*) as weight
    from owned a join owned b on a.uid = b.uid and a.item <> b.item group by 1, 2),
scores as (
    select uid, w.item, sum(weight)::bigint as score
    from owned o join weights w on o.item = w.source group by 1, 2)
select *, (row_number() over (partition by uid order by score desc, item))::int as place
from scores anti join owned using (uid, item) qualify place <= 5"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets in daily purchase baskets."""
    return baskets.frequent_item_sets(read_table(spark, data_dir, "shop_archive"))


def _create_matrix_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, scratch_folder(spark, "matrix"))
