"""The domain vocabulary: the most visited domains and their feature vector indices.

Indices are assigned in domain name order, so they are stable when only the counts change. Indexing
runs after the limit is applied and therefore processes at most ``size`` rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from trailmart.plans.lineage import materialize, materialize_with_aggregates

VOCABULARY_SIZE = 1000


def most_visited(
    counts: DataFrame, size: int, count_col: str = "n_visits"
) -> DataFrame:
    """Return the top ``size`` visited domains by ``count_col``, breaking ties by domain name."""
    return (
        counts.filter(col(count_col) > 0).orderBy(desc(count_col), "domain").limit(size)
    )


def build_vocabulary(visits: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return ``domain`` and ``vector_index`` for the most visited domains."""
    return build_vocabulary_from_counts(_visit_counts(visits), size)


def build_vocabulary_from_counts(
    counts: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the vocabulary from pre-aggregated ``n_visits`` per domain."""
    return _index_top_domains(counts, size).select("domain", "vector_index")


def top_domains(visits: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the vocabulary with each domain's visit count, rank and cumulative share of visits."""
    counts, totals = materialize_with_aggregates(
        _visit_counts(visits), visits=F.sum("n_visits")
    )
    entry = struct(
        (-col("n_visits")).alias("order"), "domain", "n_visits", "vector_index"
    )
    ranked = _index_top_domains(counts, size).agg(
        sort_array(collect_list(entry)).alias("ranked")
    )
    cumulative_visits = expr(
        "aggregate(slice(counts, 1, place + 1), 0L, (sum, n) -> sum + n)"
    )
    return (
        ranked.withColumn("counts", col("ranked.n_visits"))
        .select("counts", posexplode("ranked").alias("place", "entry"))
        .select(
            "entry.domain",
            "entry.n_visits",
            (col("place") + 1).alias("visit_rank"),
            "entry.vector_index",
            (cumulative_visits / lit(totals["visits"]).cast("double")).alias(
                "coverage"
            ),
        )
    )


def vocabulary_drift(
    visits: DataFrame, split_ms: int, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compare, per domain, the vocabulary before ``split_ms`` with the one at or after it."""
    counts = materialize(
        visits.groupBy("domain").agg(
            count_if(col("visit_ms") < split_ms).alias("old_visits"),
            count_if(col("visit_ms") >= split_ms).alias("new_visits"),
        )
    )
    old_vocab, new_vocab = (
        _index_top_domains(counts, size, f"{period}_visits").withColumnRenamed(
            "vector_index", period
        )
        for period in ("old", "new")
    )
    status = (
        when(col("old_index").isNull(), "entered")
        .when(col("new_index").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        old_vocab.unionByName(new_vocab, allowMissingColumns=True)
        .groupBy("domain", "old_visits", "new_visits")
        .agg(F.max("old").alias("old_index"), F.max("new").alias("new_index"))
        .select("domain", "old_index", "new_index", "old_visits", "new_visits")
        .withColumn("status", status)
    )


def _visit_counts(visits: DataFrame) -> DataFrame:
    return visits.groupBy("domain").agg(count("*").alias("n_visits"))


def _index_top_domains(
    counts: DataFrame, size: int, count_col: str = "n_visits"
) -> DataFrame:
    """Index the top domains in name order. ``domain`` must be the first column of ``counts``."""
    top_counts = most_visited(counts, size, count_col)
    sorted_rows = top_counts.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    indexed = sorted_rows.select(posexplode("rows").alias("vector_index", "row"))
    return indexed.select("row.*", "vector_index")
