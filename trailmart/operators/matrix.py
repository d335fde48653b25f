"""The user-item matrix: view and purchase counts per user and item."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from trailmart.functions.names import column_name, normalize_name
from trailmart.functions.shop import BUY, VIEW, is_view_or_buy
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.pivot import (
    WideTable,
    sum_cells,
    column_names,
    count_columns,
    positive_cells,
    unpivot_cells,
    to_wide,
)
from trailmart.plans.ranking import index_distinct_values

Table = TypeVar("Table")

# Pivots cells into the given columns: ``to_wide``, or ``to_storable`` for writing.
Layout = Callable[[DataFrame, Sequence[str]], Table]


class DatedCells(NamedTuple):
    """Materialized cells and the latest date of their source events, if any had a date."""

    cells: DataFrame
    last_day: int | None


class SparseMatrix(NamedTuple):
    """A ``column_name`` to ``position`` index, plus each user's ``indices`` and ``counts``."""

    columns: DataFrame
    rows: DataFrame


def user_events(events: DataFrame) -> DataFrame:
    """Filter to views and buys with a user ID; add the normalized ``item`` and ``column_name``."""
    derived_cols = {
        "item": normalize_name("item_id"),
        "column_name": column_name(col("event_type"), "item_id"),
    }
    return events.filter(is_view_or_buy() & col("uid").isNotNull()).withColumns(
        derived_cols
    )


def item_events(events: DataFrame) -> DataFrame:
    """Return user events with a non-null ``item_id``; only these contribute to the matrix."""
    return user_events(events).filter("item_id is not null")


def count_cells(events: DataFrame) -> DataFrame:
    """Aggregate events into the non-zero cells of the matrix."""
    return item_events(events).groupBy("uid", "column_name").agg(count("*").alias("n"))


def dated_cells(events: DataFrame) -> DatedCells:
    """Compute the cells and the latest event date in a single scan.

    Events without an item produce no cell but still count towards the date.
    """
    cell_counts = (
        user_events(events)
        .groupBy("uid", "column_name")
        .agg(count("*").alias("n"), F.max("p_date").alias("p_date"))
    )
    cell_counts, aggregates = materialize_with_aggregates(
        cell_counts, last_day=F.max("p_date")
    )
    return DatedCells(
        cell_counts.filter("column_name is not null").drop("p_date"),
        aggregates["last_day"],
    )


def wide_matrix(cells: DataFrame, layout: Layout[Table] = to_wide) -> Table:
    """Pivot to ``uid``, sorted ``view_`` and sorted ``buy_`` columns. Scans the cells twice."""
    return layout(cells, column_names(cells, sides=(VIEW, BUY)))


def sparse_matrix(cells: DataFrame) -> SparseMatrix:
    """Build one sparse vector per user, for catalogues too large for the wide format."""
    cells = materialize(cells)
    column_lookup = Lookup(
        index_distinct_values(cells, "column_name", "position"), "column_name"
    )
    user_vectors = (
        column_lookup.join(cells, stored=True)
        .groupBy("uid")
        .agg(sort_array(collect_list(struct("position", "n"))).alias("cells"))
        .withColumn("vector_size", lit(column_lookup.n_rows))
        .selectExpr(
            "uid", "vector_size", "cells.position as indices", "cells.n as counts"
        )
    )
    return SparseMatrix(column_lookup.table, user_vectors)


def add_to_matrix(
    matrix: WideTable, cells: DataFrame, layout: Layout[Table] = to_wide
) -> Table:
    """Add incremental counts. Scans the cells twice, but the much larger matrix only once."""
    count_cols = column_names(cells, known=count_columns(matrix), sides=(VIEW, BUY))
    return layout(positive_cells(matrix).unionByName(cells), count_cols)


def adjust_matrix(
    matrix: WideTable, deltas: DataFrame, layout: Layout[Table] = to_wide
) -> Table:
    """Apply signed deltas, adding or dropping users and columns based on the resulting counts."""
    return wide_matrix(materialize(sum_cells(positive_cells(matrix), deltas)), layout)


def column_totals(matrix: WideTable) -> DataFrame:
    """Compute the sum, maximum and number of non-zero and zero cells for each count column."""
    return (
        unpivot_cells(matrix)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("total"),
            F.max("n").alias("max_cell"),
            count_if(col("n") != 0).alias("n_users"),
            count_if(col("n") == 0).alias("n_zero"),
        )
    )


def with_row_totals(df: DataFrame) -> DataFrame:
    """Replace the matrix columns with the row totals ``n_views``, ``n_buys`` and ``n_cells``."""

    def get_nonzero_counts(event_type: str) -> Column:
        cells = array(df.colRegex(f"`(?s){event_type}_.*`")).cast("array<bigint>")
        return array_remove(cells, 0).alias(event_type)

    def sum_counts(event_type: str) -> Column:
        return aggregate(event_type, lit(0).cast("bigint"), lambda acc, n: acc + n)

    passthrough_cols = [
        name for name in df.columns if not name.startswith((f"{VIEW}_", f"{BUY}_"))
    ]
    return df.select(
        *passthrough_cols, get_nonzero_counts(VIEW), get_nonzero_counts(BUY)
    ).select(
        *passthrough_cols,
        sum_counts(VIEW).alias("n_views"),
        sum_counts(BUY).alias("n_buys"),
        (array_size(VIEW) + array_size(BUY)).cast("bigint").alias("n_cells"),
    )


def version_growth(matrices: Mapping[int, DataFrame]) -> DataFrame:
    """Report each matrix version's size and the users and columns added since the previous one."""
    versioned_cells = [
        positive_cells(matrices[version]).withColumn("step", lit(step))
        for step, version in enumerate(sorted(matrices))
    ]
    marginal_totals = (
        reduce(DataFrame.union, versioned_cells)
        .groupingSets(
            [["step", "uid"], ["step", "column_name"]], "step", "uid", "column_name"
        )
        .agg(count("*").alias("cells"), F.sum("n").alias("events"))
    )
    last_seen_step = lag("step").over(
        Window.partitionBy("uid", "column_name").orderBy("step")
    )
    is_user = col("uid").isNotNull()
    is_column = col("uid").isNull()
    version_stats = (
        marginal_totals.withColumn(
            "is_new", ~last_seen_step.eqNullSafe(col("step") - 1)
        )
        .groupBy("step")
        .agg(
            count_if(is_user).alias("n_users"),
            count_if(is_column).alias("n_columns"),
            F.sum(when(is_column, col("cells"))).alias("n_cells"),
            F.sum(when(is_column, col("events"))).alias("n_events"),
            count_if(is_user & col("is_new")).alias("new_users"),
            count_if(is_column & col("is_new")).alias("new_columns"),
        )
    )
    indexed_versions = posexplode(lit(sorted(matrices))).alias("step", "version")
    versions = version_stats.sparkSession.range(1).select(indexed_versions)
    return versions.join(version_stats, "step", "left").drop("step").na.fill(0)
