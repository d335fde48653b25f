"""Incremental domain relevance ranking over a stream of web logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from trailmart.operators.audiences import build_member_lookup
from trailmart.operators.relevance import RANKING_SIZE, rank_domains
from trailmart.operators.weblogs import log_lines
from trailmart.plans.lineage import materialize
from trailmart.streaming.schedule import Schedule
from trailmart.streaming.state import large_state
from trailmart.streaming.tables import StreamTable

_CANDIDATES_PER_RANK = 5
_COUNT_COLUMNS = ("n_member_rows", "n_rows")

# Gives the same order as relevance without needing the total. The grand total row ranks first.
_RELEVANCE_SCORE_EXPR = (
    "if(domain is null, double('inf'), pow(n_member_rows, 2) / n_rows)"
)


def start_domain_relevance(
    logs: DataFrame,
    members: DataFrame,
    path: str,
    schedule: Schedule,
    size: int = RANKING_SIZE,
) -> StreamingQuery:
    """Overwrite the published ranking after each micro-batch, without reprocessing old logs.

    The state store holds two counts per domain, with grand totals under the null domain. Each batch
    upserts its updated counts and ranks them with the stored top candidates. A full scan of the
    counts is needed only when too few candidates still meet the cutoff to fill the ranking.
    """
    spark = logs.sparkSession
    flagged_df = build_member_lookup(members).join_stream(log_lines(logs), "left")
    counts_df = flagged_df.rollup("domain").agg(
        count("is_member").alias("n_member_rows"), count("*").alias("n_rows")
    )
    traffic_table = StreamTable(spark, f"{schedule.checkpoint}/traffic", schedule)
    candidates_table = StreamTable(spark, f"{schedule.checkpoint}/leaders", schedule)
    ranking_table = StreamTable(spark, path, schedule)

    def select_top_candidates(df: DataFrame) -> DataFrame:
        sorted_df = df.orderBy(expr(_RELEVANCE_SCORE_EXPR).desc(), "domain")
        return materialize(sorted_df.limit(1 + size * _CANDIDATES_PER_RANK))

    def update_ranking(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        previous_df = candidates_table.before(batch_id)
        traffic_table.upsert(updates_df, batch_id, ["domain"])
        candidates_df = select_top_candidates(
            updates_df
            if previous_df is None
            else _filter_by_previous_cutoff(updates_df, previous_df)
        )
        if candidates_df.count() <= size:
            candidates_df = select_top_candidates(traffic_table.read())
        candidates_table.replace(candidates_df, batch_id)
        total_member_rows = candidates_df.agg(
            zeroifnull(F.max("n_member_rows"))
        ).first()[0]
        ranking_table.replace(
            rank_domains(
                candidates_df.filter("domain is not null"), size, total_member_rows
            ),
            batch_id,
        )

    with large_state(spark):
        return schedule.each_batch(counts_df, update_ranking)


def _filter_by_previous_cutoff(
    updates_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Keep domains at or above the lowest prior candidate; unchanged non-candidates rank lower."""
    cutoff = (
        previous_df.select(expr(_RELEVANCE_SCORE_EXPR), "domain")
        .orderBy(1, desc("domain"))
        .first()
    )
    if cutoff is None:
        return updates_df
    by_domain = updates_df.unionByName(previous_df).groupBy("domain")
    score = expr(_RELEVANCE_SCORE_EXPR)
    latest_df = by_domain.agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
    return latest_df.filter(
        (score > cutoff[0]) | (score == cutoff[0]) & (col("domain") <= cutoff[1])
    )
