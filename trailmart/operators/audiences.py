"""Audiences: named sets of users built from exported lists or purchase history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from trailmart.functions.names import normalize_name
from trailmart.functions.shop import is_buy
from trailmart.plans.blocks import with_salt
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize

CAR_OWNERS = "autousers"
LIST_SIZE = 10_000


def memberships(audience_lists: DataFrame) -> DataFrame:
    """Explode audience lists into non-null ``audience`` and ``uid`` rows, keeping duplicates."""
    exploded = audience_lists.select("audience", explode("uids").alias("uid"))
    return exploded.filter("audience is not null and uid is not null")


def members(audience_lists: DataFrame, audience: str = CAR_OWNERS) -> DataFrame:
    """Return the ``uid`` of each member of the given audience."""
    return memberships(audience_lists.filter(col("audience") == audience)).select("uid")


def to_audience_lists(membership: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """Split each audience's distinct members into sorted ``uids`` arrays of about ``list_size``."""
    deduplicated = materialize(membership.select("audience", "uid").distinct())
    salted_groups = with_salt(deduplicated, ["audience"], list_size).groupBy(
        "audience", "part"
    )
    return salted_groups.agg(sort_array(collect_list("uid")).alias("uids")).drop("part")


def category_buyers(events: DataFrame) -> DataFrame:
    """Return memberships with one audience of buyers per shop category."""
    buys = events.filter(is_buy()).filter("category is not null and uid is not null")
    return buys.select(normalize_name("category").alias("audience"), "uid")


def build_member_lookup(member_uids: DataFrame) -> Lookup:
    """Build a deduplicated lookup of audience members for ``with_membership``."""
    return Lookup(
        member_uids.select("uid", lit(True).alias("is_member")).distinct(), "uid"
    )


def with_membership(df: DataFrame, member_lookup: Lookup) -> DataFrame:
    """Add an ``is_member`` flag and a row count ``n``, since identical rows may be collapsed."""
    joined = member_lookup.join_counted(df, "left")
    return joined.withColumn("is_member", col("is_member").isNotNull())


def pairwise_overlap(membership: DataFrame) -> DataFrame:
    """Compute sizes, overlap and Jaccard index for all audience pairs, including disjoint ones.

    Audiences have low cardinality, so users are pre-aggregated by their set of audiences.
    """
    by_user = membership.groupBy("uid").agg(
        sort_array(collect_set("audience")).alias("names")
    )
    combinations = materialize(by_user.groupBy("names").count())

    def explode_pairs(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("a", explode("names"))
        return exploded.withColumn("b", explode("names")).filter("a < b")

    join_keys = ["audience_a", "audience_b"]
    overlaps = (
        explode_pairs(combinations)
        .groupBy("a", "b")
        .sum("count")
        .toDF(*join_keys, "n_both")
    )
    sizes = (
        combinations.withColumn("name", explode("names")).groupBy("name").sum("count")
    )
    all_sizes = sizes.toDF("name", "n").agg(
        collect_list(struct("name", "n")).alias("names")
    )
    return (
        explode_pairs(all_sizes)
        .selectExpr(
            "a.name as audience_a", "b.name as audience_b", "a.n as n_a", "b.n as n_b"
        )
        .join(overlaps, join_keys, "left")
        .withColumn("n_both", zeroifnull("n_both"))
        .withColumn("jaccard", expr("n_both / (n_a + n_b - n_both)"))
    )
