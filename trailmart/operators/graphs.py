"""Browsing graphs: domains linked by transitions and visitors, users linked by shared domains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_subtract,
    when,
)

from trailmart.operators.audiences import build_member_lookup, with_membership
from trailmart.operators.dictionary import entries
from trailmart.operators.sessions import SESSION_GAP_MS
from trailmart.operators.vocabulary import VOCABULARY_SIZE, most_visited
from trailmart.plans.components import connected_components
from trailmart.plans.cooccurrence import nearest_by_jaccard
from trailmart.plans.joins import Lookup, shuffle_partitions
from trailmart.plans.lineage import materialize, materialize_with_aggregates
from trailmart.plans.ranking import with_previous_row
from trailmart.plans.similarity import SimilarityJoin

MIN_DOMAINS = 8


def covisited_domains(
    visits: DataFrame, vocabulary_size: int = VOCABULARY_SIZE, top_k: int = 10
) -> DataFrame:
    """Find each vocabulary domain's ``top_k`` neighbors by Jaccard similarity of their visitors."""
    user_domain_counts = materialize(visits.groupBy("uid", "domain").count())
    domain_totals = user_domain_counts.groupBy("domain").agg(
        F.sum("count").alias("n_visits")
    )
    vocabulary_lookup = Lookup(most_visited(domain_totals, vocabulary_size), "domain")
    return nearest_by_jaccard(
        vocabulary_lookup.join(user_domain_counts, "semi", stored=True), "domain", top_k
    )


def domain_transitions(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count direct transitions from a ``source`` domain to a different ``domain``.

    Session starts and consecutive visits to the same domain have a null source, so every domain
    with a timestamped visit appears in the result.
    """
    timestamped_visits = visits.filter("visit_ms is not null").select(
        "uid", "visit_ms", "domain"
    )
    is_transition = (
        (col("previous.uid") == col("uid"))
        & (try_subtract("visit_ms", "previous.visit_ms") <= gap_ms)
        & (col("previous.domain") != col("domain"))
    )
    return (
        with_previous_row(timestamped_visits, "previous")
        .groupBy(when(is_transition, col("previous.domain")).alias("source"), "domain")
        .agg(count("*").alias("weight"))
    )


def category_transitions(transitions: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Aggregate ``domain_transitions`` by category pair, with its share of the source category.

    A transition counts once for every combination of its source and target categories.
    """
    category_lookup = Lookup(entries(domain_cats).distinct(), "domain")
    domain_to_category = (
        category_lookup.join(transitions.filter("source is not null"))
        .groupBy(col("source").alias("domain"), col("category").alias("to_category"))
        .agg(F.sum("weight").alias("weight"))
    )
    outgoing_total = F.sum("n_moves").over(Window.partitionBy("from_category"))
    return (
        category_lookup.join(domain_to_category)
        .groupBy(col("category").alias("from_category"), "to_category")
        .agg(F.sum("weight").alias("n_moves"))
        .withColumn("share", col("n_moves") / outgoing_total)
    )


def pagerank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over ``domain_transitions``, redistributing dangling node scores evenly."""
    transitions = materialize(transitions)
    # Zero-weight self-loops keep domains with no incoming edges in the result.
    self_loops = transitions.selectExpr(
        "domain as source", "domain", "0L as weight"
    ).distinct()
    edges = transitions.filter("source is not null").unionByName(self_loops)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    nodes = Lookup.with_ids(out_weights, "source", "node")
    normalized_edges = nodes.join(edges).selectExpr(
        "node as origin",
        "domain as source",
        "zeroifnull(try_divide(weight, outflow)) as share",
    )
    indexed_edges = materialize(
        nodes.join(normalized_edges).selectExpr(
            "origin as node", "node as target", "share"
        )
    )

    n_nodes = max(nodes.n_rows, 1)
    scores = nodes.table.select("node", lit(1 / n_nodes).alias("score"))
    with nodes.keyed_by("node").repeated_join(indexed_edges) as join_edges:
        for _ in range(iterations):
            contributions = join_edges(scores).groupBy(col("target").alias("node"))
            incoming_scores = contributions.agg(
                (damping * expr("sum(score * share)")).alias("score")
            )
            incoming_scores, aggregates = materialize_with_aggregates(
                incoming_scores, total=F.sum("score")
            )
            # Redistribute the rank mass lost to dangling nodes and damping across all nodes.
            residual_per_node = (1 - (aggregates["total"] or 0)) / n_nodes
            scores = incoming_scores.withColumn(
                "score", col("score") + residual_per_node
            )
    return nodes.table.join(scores, "node").selectExpr("source as domain", "score")


def propagate_membership(
    visits: DataFrame, members: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run label propagation on the user-domain graph by averaging scores, with members fixed at 1.

    The members' contribution to a domain is constant, so only non-member edges are iterated over.
    """
    flagged_visits = with_membership(
        visits.select("uid", "domain"), build_member_lookup(members)
    )
    user_domains = materialize(
        flagged_visits.select("uid", "domain", "is_member").distinct()
    )
    seed_scores = user_domains.groupBy("domain").agg(
        avg(col("is_member").cast("double")).alias("seed"), count("*").alias("n_users")
    )
    non_member_edges = user_domains.filter("not is_member")
    domains = Lookup.with_ids(seed_scores, "domain", "site")
    users = Lookup.with_ids(non_member_edges.select("uid").distinct(), "uid", "visitor")
    seeded_edges = domains.join(non_member_edges, stored=True).select(
        "uid", "site", "seed", "n_users"
    )
    indexed_edges = materialize(users.join(seeded_edges).drop("uid"))

    scores = users.table.select("visitor", lit(0.0).alias("score"))
    site_score_expr = expr("max(seed) + sum(score) / max(n_users)").alias("score")
    with (
        users.keyed_by("visitor").repeated_join(indexed_edges) as join_edges_on_user,
        domains.keyed_by("site").repeated_join(
            indexed_edges.select("visitor", "site")
        ) as join_edges_on_site,
    ):
        for _ in range(iterations):
            site_scores = (
                join_edges_on_user(scores).groupBy("site").agg(site_score_expr)
            )
            user_scores = (
                join_edges_on_site(site_scores)
                .groupBy("visitor")
                .agg(avg("score").alias("score"))
            )
            scores = materialize(user_scores)
    member_scores = (
        user_domains.filter("is_member")
        .selectExpr("uid", "is_member", "1D as score")
        .distinct()
    )
    return member_scores.union(
        users.table.join(scores, "visitor").selectExpr("uid", "false", "score")
    )


def similar_users(
    visits: DataFrame, threshold: float = 0.5, min_domains: int = MIN_DOMAINS
) -> DataFrame:
    """Find all user pairs whose domain sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison, but every pair of their users still gets an
    output row. For large groups of duplicates, ``near_duplicate_user_groups`` is a more compact
    alternative with one row per user.
    """
    members, pairs = SimilarityJoin(threshold, min_domains).run(visits, "domain")
    member_lookup = Lookup(members, "leader")
    identical_set_pairs = member_lookup.table.filter("uid <> leader").selectExpr(
        "leader as a", "leader as b", "size as n_shared", "1D as jaccard"
    )

    def expand_to_users(df: DataFrame, side: str) -> DataFrame:
        joined = member_lookup.join(df.withColumn("leader", col(side)))
        return joined.withColumnRenamed("uid", f"user_{side}").drop("leader", "size")

    pairs = expand_to_users(pairs.unionByName(identical_set_pairs.distinct()), "a")
    pairs = expand_to_users(
        pairs.repartition(shuffle_partitions(visits.sparkSession), "user_a"), "b"
    )
    return pairs.filter("a <> b or user_a < user_b").selectExpr(
        "least(user_a, user_b) as uid_a",
        "greatest(user_a, user_b) as uid_b",
        "n_shared",
        "jaccard",
    )


def near_duplicate_user_groups(
    visits: DataFrame, threshold: float = 0.6, min_domains: int = MIN_DOMAINS
) -> DataFrame:
    """Group user IDs into connected components linked by near-identical domain sets."""
    members, pairs = SimilarityJoin(threshold, min_domains, spanning=True).run(
        visits, "domain"
    )
    components = Lookup(
        connected_components(pairs).toDF("leader", "component"), "leader"
    )
    group_uid = coalesce("component", "leader").alias("group_uid")
    assignments = materialize(components.join(members, "left").select("uid", group_uid))
    group_sizes = assignments.groupBy("group_uid").agg(count("*").alias("group_size"))
    duplicate_groups = Lookup(group_sizes.filter("group_size > 1"), "group_uid")
    return duplicate_groups.join(assignments, stored=True).select(
        "uid", "group_uid", "group_size"
    )
