"""Candidate pair generation for a set similarity join, without an all-pairs comparison.

This uses prefix filtering. Tokens are ordered by ascending frequency. If two sets must share k
tokens, their first common token is among all but the last k - 1 of either set, so only these
prefix tokens serve as bucket keys (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Further steps avoid quadratic cost without introducing false negatives:

* Sets are compared only with sets of a similar size.
* An oversized bucket is split by the pair's next common token, repeatedly while that reduces work.
* In a bucket that stays oversized, entries are grouped and whole groups are pruned at once.
* A 64-bit parity signature bounds the overlap of two sets before their tokens are fetched (Sandes
  et al., "Bitmap Filter", 2017).

An *entry* is a set in a bucket: its ``leader``, ``size`` and ``signature``, plus ``possibly``, an
upper bound on its overlap with any set that it is first paired with in that bucket.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from math import floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    call_function,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from trailmart.plans.joins import Lookup, shuffle_partitions
from trailmart.plans.lineage import materialize, materialize_as_table
from trailmart.plans.ranking import top_per_group

_PIVOTS_PER_BUCKET = 4
_ENTRY_GROUP_KEY = ("bucket", "size", "guest", "possibly", "component")


class Buckets(NamedTuple):
    """Bucketed entries in which any two similar sets share at least one bucket.

    ``roomy`` holds the buckets within capacity and ``crowded`` the oversized ones, if any.
    """

    roomy: DataFrame
    crowded: DataFrame | None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Buckets":
        """Return the buckets with ``transform`` applied to all entries."""
        return Buckets(
            transform(self.roomy),
            None if self.crowded is None else transform(self.crowded),
        )


def signature(token: Column | str) -> Column:
    """Aggregate a set into a 64-bit bitmap; each bit is the parity of the tokens hashed to it."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(F.hash(token), 64))
    return bit_xor(bit)


def meets_jaccard_threshold(n_shared: Column, threshold: Fraction) -> Column:
    """Check whether an overlap of ``n_shared`` meets the threshold, using integer arithmetic."""
    union_size = col("size_a") + col("size_b") - n_shared
    return n_shared * threshold.denominator >= union_size * threshold.numerator


def assign_buckets(
    sets: Lookup, threshold: Fraction, min_size: int, capacity: int
) -> Buckets:
    """Assign sets to buckets, treating those with more than ``capacity`` entries as oversized."""
    entries = materialize(
        _extend_prefix(_assign_size_classes(sets.table, threshold, min_size))
    )
    small_dfs, oversized_dfs = [], []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            count("*").alias("load"),
            bool_and(expr("matched < needed")).alias("divisible"),
        )
        oversized_buckets = Lookup(
            bucket_stats.filter(col("load") > capacity), "bucket"
        )
        if not oversized_buckets.n_rows:
            return Buckets(
                _union_all([*small_dfs, entries]),
                _union_all(oversized_dfs) if oversized_dfs else None,
            )
        small_dfs.append(oversized_buckets.join(entries, "anti", stored=True))
        oversized_entries = materialize(oversized_buckets.join(entries, stored=True))
        splittable = oversized_entries.filter("divisible").drop("size", "signature")
        child_entries = materialize(_extend_prefix(sets.join(splittable, stored=True)))

        to_split = _find_buckets_to_split(oversized_buckets.table, child_entries)
        if to_split.n_rows < oversized_buckets.n_rows:
            unsplit = to_split.join(
                oversized_entries.withColumn("parent", col("bucket")),
                "anti",
                stored=True,
            )
            oversized_dfs.append(materialize(unsplit.select(*entries.columns)))
        entries = materialize_as_table(
            to_split.join(child_entries, "semi", stored=True)
        )


def pivot_candidate_pairs(
    oversized_entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs between each entry and a few arbitrary pivots from its bucket."""
    pivots = top_per_group(
        oversized_entries, "bucket", [xxhash64("bucket", "leader")], _PIVOTS_PER_BUCKET
    )
    pairs = Lookup(_suffix_columns(pivots, "b"), "bucket").join(
        _suffix_columns(oversized_entries, "a"), stored=True
    )
    return _filter_by_signature(pairs, threshold)


def cross_component_pairs(buckets: Buckets, threshold: Fraction) -> DataFrame:
    """Return candidate pairs ``a`` < ``b``, excluding those known to share a ``component``."""
    pairs = _small_bucket_pairs(buckets.roomy, threshold)
    return (
        pairs
        if buckets.crowded is None
        else pairs.union(_oversized_bucket_pairs(buckets.crowded, threshold))
    )


def _small_bucket_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by self-joining buckets of bounded size."""
    partitioned = entries.repartition(
        shuffle_partitions(entries.sparkSession), "bucket"
    )
    pairs = _suffix_columns(partitioned, "a").join(
        _suffix_columns(partitioned, "b").hint("merge"), "bucket"
    )
    return _filter_by_signature(
        pairs.filter("leader_a < leader_b").filter(_is_eligible_pair(threshold)),
        threshold,
    )


def _oversized_bucket_pairs(
    oversized_entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs from buckets of any size by comparing groups of entries.

    Entries that the filters cannot distinguish form a group, and even a large bucket has few
    groups. For each eligible pair of groups, the smaller one is the lookup side of the join.
    """
    entries = materialize(
        oversized_entries.withColumn("kind", xxhash64(*_ENTRY_GROUP_KEY))
    )
    groups = entries.groupBy("kind", *_ENTRY_GROUP_KEY).count()
    group_pairs = (
        _suffix_columns(groups, "a")
        .join(_suffix_columns(groups, "b").hint("merge"), "bucket")
        .filter("count_a > count_b or (count_a = count_b and kind_a >= kind_b)")
        .filter(_is_eligible_pair(threshold))
        .select("kind_a", "kind_b")
    )
    small_side = Lookup(group_pairs, "kind_b").join(
        _suffix_columns(entries, "b").drop("bucket"), stored=True
    )
    return _filter_by_signature(
        Lookup(small_side, "kind_a").join(_suffix_columns(entries, "a"), stored=True),
        threshold,
    )


def _assign_size_classes(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Assign each set to its own size class and, flagged as ``guest``, to the next smaller one.

    Classes are wide enough that similar sets fall in the same or adjacent classes. ``needed`` is
    the minimum overlap the set must have with any match in the class.
    """
    lower_bounds = [min_size]
    while lower_bounds[-1] < 2**31:
        lower_bounds.append(
            max(floor(lower_bounds[-1] / threshold), lower_bounds[-1] * 9 // 8) + 1
        )
    bounds_expr = f"filter(array({', '.join(map(str, reversed(lower_bounds)))}), floor -> floor <= size)"
    p, q = threshold.numerator, threshold.denominator
    return sets.selectExpr(
        "*", f"posexplode(slice({bounds_expr}, 1, 2)) (guest, bucket)"
    ).selectExpr(
        "*",
        "0 as matched",
        "0 as passed",
        f"greatest(ceil({p} * size / {q}), ceil({p} * (size + bucket) / {p + q})) as needed",
    )


def _extend_prefix(entries: DataFrame) -> DataFrame:
    """Emit one entry per possible next common token that keeps the minimum overlap reachable."""
    prefix_expr = (
        "slice(things, passed + 1, cast(size - passed - (needed - matched) + 1 as int))"
    )
    return entries.selectExpr(
        "*", f"posexplode({prefix_expr}) as (skipped, thing)"
    ).selectExpr(
        "leader",
        "size",
        "signature",
        "guest",
        "needed",
        "bucket as parent",
        "xxhash64(bucket, thing) as bucket",
        "matched + size - passed - skipped as possibly",
        "matched + 1 as matched",
        "passed + skipped + 1 as passed",
    )


def _find_buckets_to_split(bucket_stats: DataFrame, child_entries: DataFrame) -> Lookup:
    """Return the ``parent`` buckets for which splitting more than halves the number of pairs.

    Near-duplicate sets stay together in every child bucket, so splitting only repeats their pairs.
    """
    child_sizes = child_entries.groupBy("parent", "bucket").count()
    split_costs = child_sizes.groupBy("parent").agg(
        F.sum(F.pow("count", 2)).alias("work")
    )
    parent_stats = split_costs.join(
        bucket_stats.withColumnRenamed("bucket", "parent"), "parent"
    )
    return Lookup(
        parent_stats.filter("work < pow(load, 2) / 2").select("parent"), "parent"
    )


def _suffix_columns(entries: DataFrame, suffix: str) -> DataFrame:
    names = [
        name if name == "bucket" else f"{name}_{suffix}" for name in entries.columns
    ]
    return entries.toDF(*names)


def _is_eligible_pair(threshold: Fraction) -> Column:
    eligible = expr("guest_a + guest_b < 2 and (component_a = component_b) is not true")
    return eligible & meets_jaccard_threshold(
        least("possibly_a", "possibly_b"), threshold
    )


def _filter_by_signature(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the bitmap filter: each differing signature bit implies a token in only one set."""
    max_overlap = expr("(size_a + size_b - bit_count(signature_a ^ signature_b)) div 2")
    return pairs.filter(
        expr("leader_a <> leader_b") & meets_jaccard_threshold(max_overlap, threshold)
    ).selectExpr("least(leader_a, leader_b) as a", "greatest(leader_a, leader_b) as b")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
