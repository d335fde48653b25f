"""Compare plan helpers with brute-force results, using low limits to exercise every code path."""

import random
from collections import Counter
from itertools import accumulate, combinations, product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, spark_partition_id, xxhash64

from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows
from trailmart.plans import pivot
from trailmart.plans.bloom import with_bloom_match
from trailmart.plans.components import connected_components
from trailmart.plans.cooccurrence import Links, count_shared_users
from trailmart.plans.joins import Lookup, broadcast_limit
from trailmart.plans.kernels import by_taste
from trailmart.plans.lineage import materialize_with_aggregates, scratch_folder
from trailmart.plans.ranking import with_running_total, top_per_group, with_previous_row
from trailmart.plans.scoring import top_k_unseen_items
from trailmart.plans.similarity import SimilarityJoin
from trailmart.plans.timeline import as_of_join, with_session_start

LINKS_SCHEMA = "uid string, thing string"
CELLS_SCHEMA = "uid string, column_name string, n bigint"


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, join_strategy, how):
    keys = ["hot"] * 40 + ["a", "b", "unknown", None, None]
    facts = make_df(
        spark, "key string, i int", [(key, i) for i, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark, "key string, v int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    lookup = Lookup(lookup_df, "key")
    assert lookup.fits_broadcast == (join_strategy == "broadcast")
    assert_rows(
        lookup.join(facts, how), collect_sorted_rows(facts.join(lookup_df, "key", how))
    )


def test_skewed_key_is_spread_across_partitions(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    facts = spark.range(9000).selectExpr("id", "if(id % 3 > 0, 0, id) as key")
    joined = Lookup(spark.range(9000).toDF("key"), "key").join(facts)
    assert "Broadcast" not in get_physical_plan(joined)
    partition_sizes = [
        n for _, n in collect_sorted_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1.5 * 9000 / 4


def test_skewed_join_with_mismatched_key_types_keeps_all_rows(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = spark.range(3000).selectExpr("id", "int(id % 2) as key")
    assert Lookup(spark.range(5).toDF("key"), "key").join(facts).count() == 3000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(9000)
    lookup_df = spark.range(1000)
    flagged = with_bloom_match(df, lookup_df, xxhash64("id"), 250, "hit")
    matched_keys = {
        key for (key,) in collect_sorted_rows(flagged.filter("hit").select("id"))
    }
    assert matched_keys >= set(range(1000)) and len(matched_keys) < 1000 + 0.02 * 8000


@pytest.mark.parametrize(
    "limit", ["10m", "2k", "-1"], ids=["table", "filter", "nothing"]
)
def test_replace_key_matches_left_join_at_any_broadcast_threshold(
    spark, set_conf, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    df = spark.range(6000).selectExpr("nullif(id % 3000, 7) as key", "id % 2 as site")
    lookup_df = spark.range(1000).selectExpr("id as key", "id % 3 as kind")
    replaced = Lookup(lookup_df, "key").replace_key(df).groupBy("site", "kind").sum("n")
    assert_rows(
        replaced,
        collect_sorted_rows(
            df.join(lookup_df, "key", "left").groupBy("site", "kind").count()
        ),
    )


@pytest.mark.parametrize(
    "setting, size", [("10MB", 10 << 20), ("512b", 512), ("1g", 1 << 30)]
)
def test_broadcast_limit(spark, set_conf, setting, size):
    set_conf("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == size


def test_materialize_returns_rows_and_aggregates(spark):
    df, aggregates = materialize_with_aggregates(
        spark.range(5), total=F.sum("id"), mean=avg("id")
    )
    assert df.count() == 5 and aggregates == {"total": 10, "mean": 2.0}
    assert materialize_with_aggregates(spark.range(0), total=F.sum("id"))[1] == {
        "total": None
    }


def test_retried_task_is_not_double_counted(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    flaky_df = spark.range(100_000).mapInArrow(fail_first_attempt, "id long")
    df, aggregates = materialize_with_aggregates(flaky_df, n=count("*"))
    assert df.count() == aggregates["n"] == 100_000


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "anything")


def test_group_limit_is_applied_before_shuffle(spark):
    top = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 as g"), "g", [desc("id")], 2
    )
    assert_rows(top, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "Partial" in get_physical_plan(top).split("Exchange")[1]


def test_running_total_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(200).selectExpr("id", "id % 7 as n").repartition(3)
    sums = accumulate(i % 7 for i in range(200))
    assert_rows(
        with_running_total(df, "id", "n", "sum"),
        [(i, i % 7, s) for i, s in enumerate(sums)],
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3, 300])
def test_previous_row_across_range_partitions(spark, set_conf, n_rows):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted((i % 3, f"{i:03}") for i in range(n_rows))
    rows = [(None, "first"), (0, None), *rows][:n_rows]
    lagged = with_previous_row(
        make_df(spark, "key int, v string", rows[::-1] * 2), "before"
    )
    expected = [(*row, *previous) for row, previous in zip(rows, [(None, None), *rows])]
    assert_rows(
        lagged.selectExpr("key", "v", "before.key as k0", "before.v as v0"), expected
    )


@pytest.mark.parametrize("per_scan", [4, 1000])
def test_pivot_preserves_arbitrary_column_names(spark, tmp_path, monkeypatch, per_scan):
    monkeypatch.setattr(pivot, "_COLUMNS_PER_SCAN", per_scan)
    names = ["a.b", "`x`", "it's", 'q"', "${v}", "c0", "n", "ü (1), 2%", "back\\slash"]
    cells = [(f"u{i % 2}", name, i + 1) for i, name in enumerate(names)]
    pivot.to_wide(make_df(spark, CELLS_SCHEMA, cells), names).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert wide_df.columns == ["uid", *names]
    assert_rows(
        wide_df, [("u0", 1, 0, 3, 0, 5, 0, 7, 0, 9), ("u1", 0, 2, 0, 4, 0, 6, 0, 8, 0)]
    )
    assert_rows(pivot.positive_cells(wide_df), cells)
    groups = pivot.read_column_groups(spark, str(tmp_path / "wide"))
    assert max(len(group.columns) for group in groups) <= 1 + per_scan
    assert pivot.count_columns(groups) == names
    assert_rows(pivot.positive_cells(groups), cells)


def test_unpivot_accepts_uid_in_any_column_position(spark):
    wide_df = make_df(spark, "a int, uid string, b bigint", [(0, "u", 2)])
    assert_rows(pivot.unpivot_cells(wide_df), [("u", "a", 0), ("u", "b", 2)])


def test_exceeding_pivot_column_limit_raises(spark, set_conf):
    set_conf("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="over 2 count columns"):
        pivot.column_names(
            make_df(spark, CELLS_SCHEMA, [("u", name, 1) for name in "abc"])
        )
    cells = make_df(
        spark, CELLS_SCHEMA, [("u", name, 1) for name in ("a1", "a2", "b1")]
    )
    assert pivot.column_names(cells, ["b2"], sides="ba") == ["b1", "b2", "a1", "a2"]
    with pytest.raises(ValueError, match="over 2 count columns"):
        pivot.column_names(cells, ["a3"], sides="ba")


def test_sessions_merge_nested_intervals_and_intervals_within_gap(spark):
    intervals = [
        ("u", 0, 100),
        ("u", 5, 6),
        ("u", 110, 111),
        ("u", 122, 122),
        ("v", 112, 113),
    ]
    df = make_df(spark, "uid string, start_ms long, end_ms long", intervals)
    sessionized = with_session_start(df, ["uid"], 10)
    assert_rows(
        sessionized,
        [(*interval, start) for interval, start in zip(intervals, [0, 0, 0, 122, 112])],
    )


def test_as_of_join_matches_linear_search(spark):
    rng = random.Random(1)
    right_rows = [
        (key, ms, f"{key}{ms}")
        for key in "ab"
        for ms in rng.sample(range(-50, 200), 25)
    ]
    left_rows = [(rng.choice("abc"), rng.randrange(-60, 260)) for _ in range(200)]

    def get_latest_value(key, ms):
        return max(
            ((t, v) for k, t, v in right_rows if k == key and t <= ms),
            default=(0, None),
        )[1]

    joined = as_of_join(
        make_df(spark, "key string, ms long", left_rows),
        make_df(spark, "key string, ms long, v string", right_rows),
        ["key"],
        bucket_ms=7,
    )
    assert_rows(
        joined.select("key", "ms", "mark.v"),
        [(*row, get_latest_value(*row)) for row in left_rows],
    )


@pytest.mark.parametrize("tile_size", [4, 2048])
def test_shared_user_counts_match_brute_force(spark, tile_size):
    rng = random.Random(2)
    all_items = [f"t{i}" for i in range(13)] + ["", "ж"]
    items_by_user = {
        f"u{i}": rng.sample(all_items, rng.randrange(1, 5)) for i in range(1200)
    } | {"all": all_items}
    link_rows = [(uid, item) for uid, items in items_by_user.items() for item in items]
    counts = Counter(
        pair for items in items_by_user.values() for pair in product(items, items)
    )
    links = Links(make_df(spark, LINKS_SCHEMA, link_rows * 2), "thing", tile_size)
    assert_rows(
        count_shared_users(links, links), [(*pair, n) for pair, n in counts.items()]
    )


def test_top_k_unseen_items_across_tiles_and_shards(spark):
    rng = np.random.default_rng(0)
    item_factors = {f"i{i}": rng.normal(size=3) for i in range(9)}
    users = [(f"u{i}", rng.normal(size=3), list(item_factors)[:i]) for i in range(20)]
    expected = []
    for uid, user_factors, seen in users:
        scores = [
            (float(user_factors @ v), item)
            for item, v in item_factors.items()
            if item not in seen
        ]
        top_scores = sorted(scores, reverse=True)[:3]
        expected += [
            (uid, item, score, rank) for rank, (score, item) in enumerate(top_scores, 1)
        ]
    ranked = top_k_unseen_items(
        make_df(spark, "uid string, taste array<double>, seen array<string>", users),
        make_df(spark, "item string, taste array<double>", item_factors.items()),
        by_taste,
        size=3,
        n_users=len(users),
        tiles=5,
        users_per_shard=range(1, 4),
    )
    assert_rows(ranked, expected)


def generate_overlapping_sets() -> dict[str, set[int]]:
    """Generate random sets, plus near-duplicates of half of them that differ by up to six items."""
    rng = random.Random(3)
    item_sets = [set(rng.sample(range(40), rng.randrange(3, 22))) for _ in range(120)]
    item_sets += [
        base ^ set(rng.sample(range(40), rng.randrange(7)))
        for base in item_sets[:60] * 2
    ]
    return {f"u{i:03}": items for i, items in enumerate(item_sets)}


def make_links_df(spark, items_by_user):
    return make_df(
        spark,
        LINKS_SCHEMA,
        [(uid, str(item)) for uid in items_by_user for item in items_by_user[uid]],
    )


@pytest.mark.parametrize(
    "threshold, limits",
    [
        (0.5, {}),
        (0.6, {"bucket_capacity": 3}),
        (0.5, {"bucket_capacity": 10, "longest_array": 12}),
    ],
)
def test_similarity_join_finds_all_pairs(spark, threshold, limits):
    items_by_user = generate_overlapping_sets()
    members, pairs = SimilarityJoin(threshold, 6, **limits).run(
        make_links_df(spark, items_by_user), "thing"
    )

    canonical_uids = {
        uid: canonical_uid for uid, _, canonical_uid in collect_sorted_rows(members)
    }
    eligible = {uid: items for uid, items in items_by_user.items() if len(items) >= 6}
    assert {
        uid: eligible[canonical_uid] for uid, canonical_uid in canonical_uids.items()
    } == eligible
    expected = [
        (a, b, len(eligible[a] & eligible[b]), jaccard)
        for a, b in combinations(sorted(set(canonical_uids.values())), 2)
        if (jaccard := len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]))
        >= threshold
    ]
    assert len(expected) > 50
    assert_rows(pairs, expected)


def test_spanning_pairs_preserve_connected_components(spark):
    links = make_links_df(spark, generate_overlapping_sets())
    all_pairs = SimilarityJoin(0.6, 6).run(links, "thing").pairs
    spanning_pairs = (
        SimilarityJoin(0.6, 6, spanning=True, bucket_capacity=2)
        .run(links, "thing")
        .pairs
    )
    assert_rows(
        connected_components(spanning_pairs),
        collect_sorted_rows(connected_components(all_pairs)),
    )


def test_spanning_join_connects_near_duplicates_with_few_pairs(spark):
    near_duplicates = {f"u{i:03}": {*range(10), 100 + i} for i in range(300)}
    join = SimilarityJoin(0.6, 8, spanning=True, bucket_capacity=20)
    pairs = join.run(make_links_df(spark, near_duplicates), "thing").pairs
    assert pairs.count() < 20 * len(near_duplicates)
    assert_rows(connected_components(pairs), [(uid, "u000") for uid in near_duplicates])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((150, leaf) for leaf in range(100, 120))]
    edges += [(200, 201), (201, 202), (202, 200), (201, 200)]
    nodes = {node for edge in edges for node in edge}
    components = connected_components(make_df(spark, "a int, b int", edges))
    assert_rows(components, [(node, node // 100 * 100) for node in nodes])


def test_connected_components_converges_on_long_chain(spark):
    components = connected_components(
        spark.range(40_000).selectExpr("id as a", "id + 1 as b")
    )
    assert_rows(components.groupBy("component").count(), [(0, 40_001)])
