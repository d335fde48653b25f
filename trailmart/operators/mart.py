"""The client mart: gender, age band and visit counts per shop and web category."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    lit,
    posexplode,
    substr,
    when,
)

from trailmart.functions.names import column_name, normalize_name
from trailmart.operators.clients import SEGMENT, client_segments
from trailmart.operators.dictionary import categories_by_domain
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.pivot import (
    sum_cells,
    column_names,
    count_columns,
    positive_cells,
    to_wide,
)

ATTRIBUTES = ("uid", *SEGMENT)
SIDES = ("shop", "web")


def mart_cells(
    shop_visits: DataFrame, web_visits: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Count visits for all users, including non-clients, as ``uid``, ``column_name`` and ``n``.

    A web visit counts once for every dictionary row that matches its domain.
    """
    shop_cells = shop_visits.filter("uid is not null and category is not null").select(
        "uid",
        column_name(lit("shop"), "category").alias("column_name"),
        lit(1).alias("n"),
    )
    categorized = categories_by_domain(domain_cats).join_counted(
        web_visits.select("uid", "domain")
    )
    web_cells = categorized.selectExpr(
        "uid", "'web_' || category as column_name", "n * n_entries as n"
    )
    return sum_cells(shop_cells, web_cells)


def client_mart(
    clients: DataFrame, cells: DataFrame, fill_missing: bool = False
) -> DataFrame:
    """Build one row per client: attributes, sorted ``shop_`` columns and sorted ``web_`` columns.

    Missing cells are 0, but a client with no shop activity has null in all shop columns, and
    likewise for web. This distinguishes no activity at all from activity in other categories only.
    ``fill_missing`` replaces those nulls with 0.
    """
    cells = materialize(cells)
    return _assemble_mart(
        clients, cells, column_names(cells, sides=SIDES), fill_missing
    )


def add_to_mart(mart: DataFrame, clients: DataFrame, cells: DataFrame) -> DataFrame:
    """Add incremental counts to the mart, returning rows for the current client list."""
    cells = materialize(cells)
    count_cols = column_names(cells, known=count_columns(mart, ATTRIBUTES), sides=SIDES)
    existing_cells = positive_cells(mart, ATTRIBUTES).drop(*SEGMENT)
    return _assemble_mart(
        clients, existing_cells.unionByName(cells), count_cols, fill_missing=False
    )


def declared_shop_counts(
    shop_visits: DataFrame, categories: Collection[str]
) -> DataFrame:
    """Count shop visits per user for the given normalized categories, others in ``n_undeclared``.

    The output schema is the same on every run and needs no extra scan to infer.
    """
    normalized_visits = shop_visits.filter(
        "uid is not null and category is not null"
    ).select("uid", normalize_name("category").alias("name"))
    return normalized_visits.groupBy("uid").agg(
        *[
            count_if(col("name") == category).alias(f"shop_{category}")
            for category in categories
        ],
        count_if(~col("name").isin(*categories)).alias("n_undeclared"),
    )


def segment_rollup(clients: DataFrame, cells: DataFrame) -> DataFrame:
    """Count clients and visits per mart column by gender and age band, each alone, and overall."""
    # Aggregate the cells once at the finest grain, then derive subtotals from that small result.
    segment_counts = (
        cells.join(client_segments(clients), "uid")
        .groupBy("column_name", *SEGMENT)
        .agg(count("*").alias("clients"), F.sum("n").alias("visits"))
    )
    grains = {
        "gender_age": SEGMENT,
        "gender": ["gender"],
        "age": ["age_cat"],
        "all": [],
    }
    grouping_sets = [["column_name", *columns] for columns in grains.values()]
    totals = segment_counts.groupingSets(grouping_sets, "column_name", *SEGMENT).agg(
        get(lit(list(grains)), grouping_id().cast("int")).alias("grain"),
        F.sum("clients").alias("n_clients"),
        F.sum("visits").alias("n_visits"),
    )
    return totals.select("column_name", "grain", *SEGMENT, "n_clients", "n_visits")


def category_affinity(cells: DataFrame) -> DataFrame:
    """Compute lift between shop and web categories among users with activity in both.

    Category cardinality is low, so each user's pairs are exploded and counted before the shuffle.
    """
    name = col("column_name")
    category_lists = (
        collect_list(
            when(name.startswith(f"{side}_"), substr(name, lit(len(side) + 2)))
        )
        for side in SIDES
    )
    user_categories = (
        cells.groupBy("uid").agg(*category_lists).toDF("uid", *SIDES).drop("uid")
    )
    user_categories, totals = materialize_with_aggregates(
        user_categories.filter("size(shop) * size(web) > 0"), users=count("*")
    )

    # To count a user once per category, use only its pair with the other side's first category.
    pair_counts = (
        user_categories.select(
            posexplode("shop").alias("shop_place", "shop_category"), "web"
        )
        .select("*", posexplode("web").alias("web_place", "web_category"))
        .groupBy("shop_category", "web_category")
        .agg(
            count("*").alias("n_both"),
            expr("count_if(web_place = 0) as n_shop"),
            expr("count_if(shop_place = 0) as n_web"),
        )
    )
    category_totals = {
        f"n_{side}": F.sum(f"n_{side}").over(Window.partitionBy(f"{side}_category"))
        for side in SIDES
    }
    marginal_product = col("n_shop").cast("double") * col("n_web")
    lift = col("n_both") * float(totals["users"]) / marginal_product
    return pair_counts.withColumns(category_totals).withColumn("lift", lift)


def _assemble_mart(
    clients: DataFrame, cells: DataFrame, count_cols: list[str], fill_missing: bool
) -> DataFrame:
    # Column names come from the data, so use SQL-safe aliases and restore the names at the end.
    aliases = {name: f"n_{position}" for position, name in enumerate(count_cols)}
    mart = client_segments(clients).join(
        to_wide(cells, count_cols).toDF("uid", *aliases.values()), "uid", "left"
    )
    count_exprs = []
    for side in SIDES:
        side_aliases = [
            aliases[name] for name in count_cols if name.startswith(f"{side}_")
        ]
        zero_fill_condition = (
            "true"
            if fill_missing
            else f"array_max(array({', '.join(side_aliases)})) > 0"
        )
        mart = mart.withColumn(side, expr(zero_fill_condition))
        count_exprs += [
            f"if({side}, zeroifnull({alias}), null)" for alias in side_aliases
        ]
    return mart.selectExpr(*ATTRIBUTES, *count_exprs).toDF(*ATTRIBUTES, *count_cols)
