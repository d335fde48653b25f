import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    TEXTS_SCHEMA,
    lower_ascii,
    generate_words,
    read_texts,
    text_of,
    split_words,
)
from tests.support import assert_rows, make_df, get_physical_plan
from trailmart.llm import linking
from trailmart.llm.components import connected_components
from trailmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from trailmart.llm.queries import near_duplicate_components
from trailmart.llm.sketches import (
    SimilarityConfig,
    estimate_jaccard,
    hamming_distances,
    sketch_texts,
)


def group_by_brute_force(docs: list[tuple], shingle_size: int) -> list[tuple]:
    """Return each document's id, shingle count and the minimum id in its near-duplicate group."""
    shingle_sets = []
    for _, text in docs:
        words = split_words(lower_ascii(text or ""))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    groups = [{i} for i in range(len(docs))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(a & b)
        if (
            n_shared
            and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)
            and j not in groups[i]
        ):
            for member in (merged_group := groups[i] | groups[j]):
                groups[member] = merged_group
    group_ids = [
        min({docs[j][0] for j in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc[0], len(shingles), group_id)
        for doc, shingles, group_id in zip(docs, shingle_sets, group_ids)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), n_edits)
    return text_of(
        [f"edit{rng.random()}" if i in positions else w for i, w in enumerate(words)]
    )


def assert_groups(spark, texts: list[str], **options):
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))
    groups = near_duplicate_groups(make_df(spark, TEXTS_SCHEMA, docs), **options)
    assert_rows(
        groups.select("doc_id", "n_shingles", "group_id"), group_by_brute_force(docs, 5)
    )


def test_components_match_brute_force(spark, corpus_dir):
    expected = [
        (*row, row[0] == row[2])
        for row in group_by_brute_force(read_texts(corpus_dir), 4)
    ]
    assert_rows(near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize("shared, error", [(80, 0.035), (95, 0.017)])
def test_sketches_estimate_high_jaccard_similarity_without_false_negatives(
    shared, error
):
    config = SimilarityConfig()
    texts = [
        text_of(generate_words(i, n + 4)) for i in range(1000) for n in (100, shared)
    ]
    sketch_rows = sketch_texts(config, pa.array(texts)).to_pylist()
    sketches = np.array(
        [np.frombuffer(row["sketch"], np.uint64) for row in sketch_rows]
    )
    distances = hamming_distances(sketches[::2], sketches[1::2])
    errors = estimate_jaccard(distances) - shared / 100
    assert abs(errors.mean()) < 0.005 and errors.std() < error
    assert distances.max() <= config.max_odd_bits
    assert all(
        set(a["bands"]) & set(b["bands"])
        for a, b in zip(sketch_rows[::2], sketch_rows[1::2])
    )


def test_connected_components_handles_long_paths_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(0, 600, 2), 300)
    edges = [
        *pairwise(shuffled_nodes),
        *pairwise(range(1, 600, 2)),
        (1, 599),
        (3, 1),
        (701, 700),
    ]
    expected = [(node, node % 2) for node in range(600)] + [(700, 700), (701, 700)]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)


def test_similarity_threshold_is_exact(spark):
    texts = [
        text_of(generate_words(i, n + 4)) for i in range(40) for n in (100, 79 + i % 2)
    ]
    assert_groups(spark, texts)


def test_clusters_near_threshold_are_exact_across_blocks(spark, join_strategy):
    rng = random.Random(1)
    base_docs = [
        generate_words("base", 120),
        generate_words("base", 104) + generate_words("other end", 16),
        generate_words("third", 120),
    ]
    texts = [
        apply_random_edits(rng.choice(base_docs), rng.randint(1, 4), rng)
        for _ in range(240)
    ]
    assert_groups(spark, texts + texts[:30], block_size=12)


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the number of rows assigned to tiles in each ``Linker._search`` call."""
    row_counts = []
    original_search = linking.Linker._search

    def search_spy(*args, **kwargs):
        trees = original_search(*args, **kwargs)
        row_counts.append(trees.count())
        return trees

    monkeypatch.setattr(linking.Linker, "_search", search_spy)
    return row_counts


def test_chain_exceeding_block_size_is_regrouped_without_missing_duplicates(
    spark, searched
):
    words = generate_words("chain", 5000)
    starts = [10 * i + 3 * (i // 50) for i in range(400)]
    assert_groups(spark, [text_of(words[i : i + 94]) for i in starts], block_size=4)
    assert sum(searched) < 400 * 400 / 4 / 2


def test_templated_pages_avoid_all_pairs_comparison(spark, searched):
    page_bodies = [generate_words(i, 13 + i % 20) for i in range(900)]
    texts = [text_of(generate_words("template", 100), words) for words in page_bodies]
    texts += [
        text_of(generate_words("template", 100)[i:], page_bodies[i])
        for i in range(15, 35)
    ]
    assert_groups(spark, texts, block_size=4)
    assert sum(searched) < 50 * 900


def test_large_cluster_needs_about_one_edge_per_document(spark, searched):
    rng = random.Random(2)
    docs = make_df(
        spark,
        TEXTS_SCHEMA,
        [
            (i, apply_random_edits(generate_words("base", 200), 1, rng))
            for i in range(2000)
        ],
    )
    groups = near_duplicate_groups(docs, block_size=100)
    assert_rows(groups.groupBy("group_id").count(), [(0, 2000)])
    assert sum(searched) < 33 * 2000 and searched[-1] < 1.2 * 2000


def test_keeps_one_row_per_group(spark):
    a = generate_words("a", 100)
    b = generate_words("b", 100)
    rows = [(3, text_of(a)), (2, text_of(a[:95]).upper()), (None, text_of(a))]
    rows += [
        (5, text_of(b)),
        (5, text_of(b)),
        (6, ""),
        (7, ""),
        (8, None),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(make_df(spark, TEXTS_SCHEMA, rows))
    assert_rows(deduplicated, [rows[1], *rows[4:]])


def test_shuffles_only_duplicate_rows_after_map_side_deduplication(spark):
    unique_rows = [(i, text_of(generate_words(i, 30))) for i in range(1, 21)]
    duplicate_row = (None, text_of(generate_words("repeated", 30)))
    deduplicated = drop_near_duplicates(
        make_df(spark, TEXTS_SCHEMA, [*unique_rows, *[duplicate_row] * 10])
    )
    assert_rows(deduplicated.select("*"), [*unique_rows, duplicate_row])
    unique_plan, duplicate_plan = get_physical_plan(deduplicated).split("Window [")
    assert "Union" in unique_plan and "hashpartitioning" not in unique_plan
    assert "Partial" in duplicate_plan.split("hashpartitioning")[1]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="31 to 100"):
        SimilarityConfig(min_percent=10)
