"""Domain relevance scores for audiences.

Relevance is a * a / (d * A), where d is the domain's log line count, a is the number of those lines
from audience members, and A is the members' total line count. This is the members' share of the
domain's traffic times the domain's share of the members' traffic, and ranges from 0 to 1.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from trailmart.operators.audiences import build_member_lookup, with_membership
from trailmart.operators.dictionary import categories_by_domain
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.ranking import top_per_group

RANKING_SIZE = 200


def domain_relevance(
    lines: DataFrame, members: DataFrame, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Return the ``top_n`` most relevant domains in rank order, scanning the log lines once."""
    return rank_domains(member_traffic(lines, build_member_lookup(members)), top_n)


def member_traffic(lines: DataFrame, member_lookup: Lookup) -> DataFrame:
    """Compute ``n_member_rows`` and ``n_rows`` per domain. Counts are additive across logs."""
    return _count_by_domain(member_lookup.replace_key(lines.select("uid", "domain")))


def rank_domains(
    traffic: DataFrame, top_n: int = RANKING_SIZE, member_total: int | None = None
) -> DataFrame:
    """Rank domains by relevance, which is null if the members have no traffic.

    Pass ``member_total``, the members' total line count, if ``traffic`` covers only some domains.
    """
    if member_total is None:
        traffic, totals = materialize_with_aggregates(
            traffic, members=F.sum("n_member_rows")
        )
        member_total = totals["members"]
    relevance = _relevance(lit(member_total).cast("bigint"))
    return (
        traffic.withColumn("relevance", relevance).orderBy(*_rank_order()).limit(top_n)
    )


def relevance_by_audience(
    lines: DataFrame, memberships: DataFrame, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Return the most relevant visited domains for every audience in a single scan."""
    traffic = materialize(_audience_traffic(lines, memberships))
    scored = _join_overall_counts(traffic, traffic, "domain").select(
        "audience", "domain", "n_member_rows", "n_rows", "relevance"
    )
    return top_per_group(scored, "audience", _rank_order(), top_n)


def category_profile(
    lines: DataFrame, memberships: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Compute the relevance and lift of each site category for each audience that visits it."""
    traffic, totals = materialize_with_aggregates(
        _audience_traffic(lines, memberships),
        lines=F.sum(when(col("audience").isNull(), col("n"))),
    )
    categorized = categories_by_domain(domain_cats).join(traffic, stored=True)
    by_category = categorized.groupBy("category", "audience").agg(F.sum("n").alias("n"))
    lift = (
        col("n_member_rows")
        * float(totals["lines"] or 0)
        / _relevance_denominator(col("total"))
    )
    return _join_overall_counts(by_category, traffic, "category").select(
        "audience",
        "category",
        "n_member_rows",
        "n_rows",
        "relevance",
        lift.alias("lift"),
    )


def lookalike_scores(
    lines: DataFrame, members: DataFrame, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Score each non-member by summing the relevance of the top domains they visited."""
    flagged = with_membership(
        lines.select("uid", "domain"), build_member_lookup(members)
    )
    user_domains = materialize(
        flagged.groupBy("uid", "domain", "is_member").agg(F.sum("n").alias("n"))
    )
    top_domains = rank_domains(_count_by_domain(user_domains), top_n)
    weights = Lookup(
        top_domains.select("domain", zeroifnull("relevance").alias("weight")), "domain"
    )
    return (
        weights.join(
            user_domains.filter("not is_member").select("uid", "domain"),
            "left",
            stored=True,
        )
        .groupBy("uid")
        .agg(
            count("weight").alias("n_domains"),
            zeroifnull(F.sum("weight")).alias("score"),
        )
    )


def relevance_without_crawlers(
    lines: DataFrame,
    members: DataFrame,
    top_n: int = RANKING_SIZE,
    mean_multiplier: int = 20,
) -> DataFrame:
    """Rank domains by relevance, excluding crawler traffic.

    A crawler is a user with more than ``mean_multiplier`` times the mean line count per user.
    Crawlers dilute the relevance of every domain they visit, or inflate it if they are members.
    ``n_crawler_rows`` is the number of lines excluded per domain.
    """
    user_domains = materialize(
        lines.groupBy("uid", "domain").agg(count("*").alias("n"))
    )
    user_counts = user_domains.groupBy("uid").agg(F.sum("n").alias("n"))
    user_counts, stats = materialize_with_aggregates(user_counts, mean=avg("n"))
    outliers = user_counts.filter(col("n") > mean_multiplier * (stats["mean"] or 0))
    crawlers = Lookup(outliers.select("uid", lit(True).alias("is_crawler")), "uid")
    flagged = build_member_lookup(members).join(
        crawlers.join(user_domains, "left", stored=True), "left"
    )
    traffic = flagged.groupBy("domain").agg(
        expr("sum(if(is_crawler is null and is_member, n, 0)) as n_member_rows"),
        expr("sum(if(is_crawler, 0, n)) as n_rows"),
        expr("sum(if(is_crawler, n, 0)) as n_crawler_rows"),
    )
    return rank_domains(traffic.filter("n_rows > 0"), top_n)


def _count_by_domain(flagged: DataFrame) -> DataFrame:
    member_rows = when(col("is_member"), col("n")).otherwise(0)
    return flagged.groupBy("domain").agg(
        F.sum(member_rows).alias("n_member_rows"), F.sum("n").alias("n_rows")
    )


def _audience_traffic(lines: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count lines as ``n`` per domain and audience; a null audience represents all users."""
    user_audiences = memberships.groupBy("uid").agg(
        collect_set("audience").alias("audiences")
    )
    enriched = Lookup(user_audiences, "uid").replace_key(lines.select("uid", "domain"))
    audience = expr(
        "explode(array_append(coalesce(audiences, array()), cast(null as string)))"
    )
    exploded = enriched.select("domain", audience.alias("audience"), "n")
    return exploded.groupBy("domain", "audience").agg(F.sum("n").alias("n"))


def _join_overall_counts(
    counts: DataFrame, traffic: DataFrame, group_col: str
) -> DataFrame:
    """Add the all-user count per ``group_col``, the audience's ``total`` and the relevance."""
    totals = Lookup(
        traffic.groupBy("audience").agg(F.sum("n").alias("total")), "audience"
    )
    overall_count = F.max(when(col("audience").isNull(), col("n")))
    with_overall = counts.select(
        "audience",
        group_col,
        col("n").alias("n_member_rows"),
        overall_count.over(Window.partitionBy(group_col)).alias("n_rows"),
    )
    return totals.join(with_overall).withColumn("relevance", _relevance(col("total")))


def _relevance_denominator(member_total: Column) -> Column:
    # Cast to double because multiplying two counts of a few billion overflows a bigint.
    return col("n_rows").cast("double") * member_total


def _relevance(member_total: Column) -> Column:
    member_rows = col("n_member_rows").cast("double")
    return try_divide(member_rows * member_rows, _relevance_denominator(member_total))


def _rank_order() -> list[Column]:
    return [desc("relevance"), asc("domain")]
