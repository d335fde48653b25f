"""Exact Jaccard similarity join over per-user sets.

Identical sets are deduplicated to one representative user, ``candidates`` generates candidate pairs
from the distinct sets, and each pair is verified against the two full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import floor
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from trailmart.plans import candidates
from trailmart.plans.components import connected_components
from trailmart.plans.cooccurrence import Links, cooccurrence_counts
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize


class SimilarSets(NamedTuple):
    """Compact join result that doesn't grow quadratically with the number of duplicate sets."""

    members: DataFrame
    """``uid``, its set's ``size`` and ``leader``, the smallest uid with an identical set."""

    pairs: DataFrame
    """Leaders ``a`` < ``b`` of similar sets, with ``n_shared`` and ``jaccard``."""


@dataclass(frozen=True)
class SimilarityJoin:
    """Finds pairs of sets with at least ``min_size`` items each and Jaccard index >= ``threshold``.

    With ``spanning``, a pair may be omitted if the returned pairs connect it transitively. This is
    enough for clustering, and keeps large groups of near-duplicates linear instead of quadratic.

    ``bucket_capacity`` and ``longest_array`` only affect performance. Sets larger than
    ``longest_array`` are compared as user-item rows and never collected into a single array.
    """

    threshold: float
    min_size: int
    spanning: bool = False
    bucket_capacity: int = 512
    longest_array: int = 50_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.min_size < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and min_size must be positive"
            )

    @property
    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def run(self, rows: DataFrame, item_col: str) -> SimilarSets:
        """Compare users by their sets of distinct values in ``item_col``."""
        links = materialize(rows.select("uid", col(item_col).alias("thing")).distinct())
        set_sizes = links.groupBy("uid").agg(count("*").alias("size"))
        min_comparable_size = max(
            self.min_size, floor(self._share * self.longest_array)
        )
        large_sets = Lookup(set_sizes.filter(col("size") >= min_comparable_size), "uid")
        if not large_sets.n_rows:
            return self._compare_arrays(links)

        sized_links = materialize(large_sets.join(links, "left", stored=True))
        is_oversized = coalesce(col("size") > self.longest_array, lit(False))
        regular = self._compare_arrays(sized_links.filter(~is_oversized).drop("size"))
        oversized = large_sets.table.filter(is_oversized).withColumn(
            "leader", col("uid")
        )
        oversized_pairs = self._compare_links(sized_links.filter("size is not null"))
        return SimilarSets(
            regular.members.unionByName(oversized),
            regular.pairs.unionByName(oversized_pairs),
        )

    def _compare_arrays(self, links: DataFrame) -> SimilarSets:
        user_sets = materialize(
            _frequency_ordered_sets(links).filter(col("size") >= self.min_size)
        )
        set_cols = ("things", "size", "signature")
        leaders = Lookup(
            user_sets.groupBy(*set_cols).agg(F.min("uid").alias("leader")), *set_cols
        )
        sets = leaders.keyed_by("leader")

        buckets = candidates.assign_buckets(
            sets, self._share, self.min_size, self.bucket_capacity
        )
        members = leaders.join(user_sets, stored=True).select("uid", "size", "leader")
        return SimilarSets(members, self._check(self._propose(buckets, sets), sets))

    def _propose(self, buckets: candidates.Buckets, sets: Lookup) -> DataFrame:
        if not self.spanning or buckets.crowded is None:
            unlabelled = buckets.map(
                lambda entries: entries.withColumn("component", lit(None))
            )
            return candidates.cross_component_pairs(unlabelled, self._share)
        # A few comparisons per set are enough to connect almost all of a near-duplicate cluster.
        edges = materialize(
            self._check(
                candidates.pivot_candidate_pairs(buckets.crowded, self._share), sets
            )
        )
        components = Lookup(
            connected_components(edges).toDF("leader", "component"), "leader"
        )
        labelled = buckets.map(
            lambda entries: components.join(entries, "left", stored=True)
        )
        return edges.select("a", "b").union(
            candidates.cross_component_pairs(labelled, self._share)
        )

    def _check(self, candidate_pairs: DataFrame, sets: Lookup) -> DataFrame:
        pairs = candidate_pairs.distinct()
        for side in "ab":
            pairs = sets.join(pairs.withColumn("leader", col(side))).drop(
                "leader", "signature"
            )
            pairs = pairs.withColumnsRenamed(
                {"things": f"things_{side}", "size": f"size_{side}"}
            )
        n_shared = array_size(array_intersect("things_a", "things_b")).cast("bigint")
        return self._similar(pairs.withColumn("n_shared", n_shared))

    def _compare_links(self, links: DataFrame) -> DataFrame:
        """Find similar pairs that include an oversized set, among the few sets of comparable size.

        Swapping users and items turns this into a co-occurrence count, avoiding pair enumeration.
        """
        swapped = Links(links.selectExpr("thing as uid", "uid as owner"), "owner")
        pairs = cooccurrence_counts(swapped, swapped).withColumnsRenamed(
            {"n_a": "size_a", "n_b": "size_b"}
        )
        has_oversized_set = greatest("size_a", "size_b") > self.longest_array
        return self._similar(pairs.filter(expr("a < b") & has_oversized_set))

    def _similar(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(
            candidates.meets_jaccard_threshold(col("n_shared"), self._share)
        ).selectExpr(
            "a", "b", "n_shared", "n_shared / (size_a + size_b - n_shared) as jaccard"
        )


def _frequency_ordered_sets(links: DataFrame) -> DataFrame:
    """Collect each user's item IDs into the sorted array ``things``; rarer items get lower IDs."""
    by_frequency = links.groupBy("thing").count().orderBy("count", "thing")
    item_ids = by_frequency.select(
        "thing", monotonically_increasing_id().alias("number")
    )
    return (
        Lookup(item_ids, "thing")
        .join(links, stored=True)
        .groupBy("uid")
        .agg(
            sort_array(collect_list("number")).alias("things"),
            count("*").alias("size"),
            candidates.signature("number").alias("signature"),
        )
    )
