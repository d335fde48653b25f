"""Pivot and unpivot helpers for count tables with data-dependent columns.

All arithmetic is done in long format on cells, rows of ``(uid, column_name, n)``. Zeros need no
storage, and tables with different columns merge with a plain union. Wide format is used only for
input and output.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from trailmart.functions.vectors import densify, literal_array
from trailmart.plans.lineage import materialize
from trailmart.plans.wide_files import (
    ParquetFiles,
    to_parquet_files,
    read_positive_cells,
)

# A single DataFrame, or groups of count columns that each include all attribute columns.
WideTable = DataFrame | list[DataFrame]

_COLUMNS_PER_SCAN = 1000
_MOST_COLUMNS_BY_ROW = 1000
_MOST_BYTES_AT_ONCE = 64 << 20


class _FileBackedColumnGroups(list):
    """Column groups of a table whose ``files`` each fit in a single task's memory."""

    def __init__(self, groups: Iterable[DataFrame], files: ParquetFiles):
        super().__init__(groups)
        self.files = files


def count_pivot(
    rows: DataFrame,
    key: str,
    pivot_col: Column | str,
    values: Sequence[str] | None = None,
    null_name: str | None = None,
) -> DataFrame:
    """Pivot to one row per key with a row count per ``pivot_col`` value, filling gaps with 0.

    The output columns are ``values``, defaulting to all distinct values in sorted order. Nulls are
    counted in the column ``null_name``, or dropped if it isn't given.
    """
    projected = rows.select(key, coalesce(pivot_col, lit(null_name))).toDF(
        "uid", "column_name"
    )
    cells = projected.na.drop().groupBy("uid", "column_name").agg(count("*").alias("n"))
    if values is None:
        cells = materialize(cells)
        values = column_names(cells)
    return to_wide(cells, values, key)


def column_names(
    cells: DataFrame, known: Iterable[str] = (), sides: Sequence[str] = ("",)
) -> list[str]:
    """Return the column names in ``cells`` and ``known``, grouped by prefix and sorted per group.

    ``sides`` lists the prefixes. As in a pivot, each allows ``spark.sql.pivotMaxValues`` columns.
    """
    limit = int(cells.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_names = cells.select("column_name").distinct().orderBy("column_name")
    names = sorted(
        {
            *known,
            *(row.column_name for row in distinct_names.take(limit * len(sides) + 1)),
        }
    )
    prefix_groups = [
        [name for name in names if name.startswith(prefix)] for prefix in sides
    ]
    prefix_groups.append([name for name in names if not name.startswith(tuple(sides))])
    if len(names) > limit * len(sides) or max(map(len, prefix_groups)) > limit:
        raise ValueError(
            f"the wide table would have over {limit} count columns of one kind; "
            "raise spark.sql.pivotMaxValues or keep the counts in long form"
        )
    return [name for group in prefix_groups for name in group]


def read_column_groups(
    spark: SparkSession, path: str, attributes: Sequence[str] = ("uid",)
) -> list[DataFrame]:
    """Read a wide Parquet table as several scans, each with a schema for one group of columns.

    Spark's planning time is quadratic in a table's width, even when few columns are selected, and
    a reader's memory use grows with the width of its scan.
    """
    full_df = spark.read.parquet(path)
    attribute_fields = [field for field in full_df.schema if field.name in attributes]
    count_fields = [field for field in full_df.schema if field.name not in attributes]
    if len(count_fields) <= _COLUMNS_PER_SCAN:
        return [full_df]
    groups = (
        count_fields[i : i + _COLUMNS_PER_SCAN]
        for i in range(0, len(count_fields), _COLUMNS_PER_SCAN)
    )
    scans = [
        spark.read.schema(StructType(attribute_fields + group)).parquet(path)
        for group in groups
    ]

    files = spark.read.format("binaryFile").load(path)
    is_plain_matrix = (
        [(field.name, field.dataType) for field in attribute_fields]
        == [("uid", StringType())]
        and all(isinstance(field.dataType, LongType) for field in count_fields)
        and set(files.columns).isdisjoint(full_df.columns)
    )
    if is_plain_matrix and files.filter(col("length") > _MOST_BYTES_AT_ONCE).isEmpty():
        return _FileBackedColumnGroups(scans, ParquetFiles(files.select("content")))
    return scans


def count_columns(wide: WideTable, attributes: Sequence[str] = ("uid",)) -> list[str]:
    """Return a wide table's count column names, regardless of the attribute columns' positions."""
    groups = wide if isinstance(wide, list) else [wide]
    return [
        name for group in groups for name in group.columns if name not in attributes
    ]


def sum_cells(*tables: DataFrame) -> DataFrame:
    """Sum count tables cell by cell, keeping only positive totals."""
    cells = reduce(
        DataFrame.union, (table.select("uid", "column_name", "n") for table in tables)
    )
    return (
        cells.groupBy("uid", "column_name").agg(F.sum("n").alias("n")).filter("n > 0")
    )


def align_cell_counts(**tables: DataFrame) -> DataFrame:
    """Return one row per cell with each table's count (0 if missing), named after its keyword."""
    aliased = (
        table.select("uid", "column_name", col("n").alias(name))
        for name, table in tables.items()
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aliased
    )
    counts = [coalesce(F.sum(name), lit(0)).alias(name) for name in tables]
    return unioned.groupBy("uid", "column_name").agg(*counts)


def to_wide(cells: DataFrame, names: Sequence[str], key: str = "uid") -> DataFrame:
    """Pivot to one row per uid with the count columns ``names``, in order; missing cells are 0.

    ``pivot`` would buffer, spill and shuffle a slot for every column of every user. This shuffles
    only the cells, once. The input may be a union of a few count tables, whose cells are summed.
    Each of those has at most one cell per user and column, so no user is a hot key.
    """
    sparse = _sparse_rows(cells, names)
    dense = sparse.select(
        "uid", densify(col("position"), col("n"), len(names)).alias("counts")
    )
    columns = [f"get(counts, {position})" for position in range(len(names))]
    return dense.selectExpr("uid", *columns).toDF(key, *names)


def to_storable(cells: DataFrame, names: Sequence[str]) -> DataFrame | ParquetFiles:
    """Return the ``to_wide`` table in whichever representation is faster to write at its width."""
    if len(names) <= _MOST_COLUMNS_BY_ROW:
        return to_wide(cells, names)
    return to_parquet_files(_sparse_rows(cells, names), names)


def unpivot_cells(wide: WideTable, attributes: Sequence[str] = ("uid",)) -> DataFrame:
    """Unpivot a wide table to one row per cell, including zeros and nulls.

    All columns except ``attributes`` are counts, regardless of position, and their names are never
    parsed. Exploding one array is about three times as fast as ``unpivot``, which plans a
    projection per column.
    """
    if isinstance(wide, list):
        return reduce(
            DataFrame.union, (unpivot_cells(group, attributes) for group in wide)
        )
    names = count_columns(wide, attributes)
    counts = expr(f"array(* except ({', '.join(attributes)}))").cast("array<bigint>")
    # Pack in a separate projection so the row is narrow enough for whole-stage code generation.
    packed = wide.select(*attributes, counts.alias("_counts"))
    exploded = packed.select(*attributes, posexplode("_counts").alias("position", "n"))
    column_name = get(literal_array(names, "string"), col("position"))
    return exploded.select(*attributes, column_name.alias("column_name"), "n")


def positive_cells(wide: WideTable, attributes: Sequence[str] = ("uid",)) -> DataFrame:
    """Unpivot a wide table, keeping only cells with a positive count."""
    if isinstance(wide, _FileBackedColumnGroups):
        return read_positive_cells(wide.files, count_columns(wide))
    return unpivot_cells(wide, attributes).filter("n > 0")


def _sparse_rows(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return a sparse vector per uid: sorted ``position`` indices into ``names``, counts ``n``."""
    column_positions = cells.sparkSession.range(1, numPartitions=1).select(
        posexplode(literal_array(names, "string")).alias("position", "column_name")
    )
    entry = when(col("position").isNotNull(), struct("position", "n"))
    return (
        cells.join(broadcast(column_positions), "column_name", "left")
        .select("uid", "position", "n")
        .repartition("uid")
        .groupBy("uid", "position")
        .agg(F.sum("n").alias("n"))
        .groupBy("uid")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select("uid", "entries.position", "entries.n")
    )
