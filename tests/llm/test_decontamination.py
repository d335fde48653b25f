from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import BENCHMARK_SCHEMA, TEXTS_SCHEMA, generate_words, text_of
from tests.support import assert_rows, make_df, collect_sorted_rows
from trailmart.llm.automaton import (
    build_automaton,
    longest_matches,
    find_suffix_windows,
)
from trailmart.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    with_contamination,
)
from trailmart.llm.queries import read_corpus_table

ITEMS_STRATEGY = st.lists(
    st.binary(min_size=1, max_size=12).map(lambda s: bytes(b % 3 for b in s))
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    ITEMS_STRATEGY,
    st.lists(st.integers(0, 3), max_size=30).map(bytes),
    st.integers(1, 6),
)
def test_automaton_matches_brute_force(items, text, window_size):
    automaton = build_automaton(items, window_size)
    assert len(automaton["link"]) <= 2 * sum(map(len, items)) + 1
    for end, (state, match_length) in enumerate(longest_matches(automaton, text), 1):
        suffix_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in item for item in items)
        ]
        assert match_length == max(suffix_lengths, default=0)
        widths = [(min(window_size, len(item)), i) for i, item in enumerate(items)]
        expected = [
            (w, i) for w, i in widths if w <= end and text[end - w : end] in items[i]
        ]
        assert sorted(find_suffix_windows(automaton, state, match_length)) == sorted(
            expected
        )


def test_strips_long_matches_and_drops_contaminated_documents(spark):
    item = generate_words("item", 20)
    filler = generate_words("filler", 248)
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(1, text_of(item)), (2, "Short, item!")]
    )
    texts = {
        "twelve words are no window": text_of(item[:12]),
        "exactly a twentieth": text_of(filler[:247], item[:13]),
        "just less": f"{text_of(filler)} [{'-'.join(item[:13]).upper()}]",
        "a short item is hit but not cut": f"{text_of(filler)} short item",
        "nothing": None,
    }
    docs = make_df(spark, "doc_id string, text string", texts.items())
    del texts["exactly a twentieth"]
    texts["just less"] = f"{text_of(filler)} []"
    assert_rows(decontaminate(docs, benchmark), texts.items())


def test_reports_hit_spans_item_ids_and_longest_match(spark):
    a = generate_words("a", 20)
    b = generate_words("b", 15)
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(10, text_of(a)), (9, text_of(b)), (8, text_of(a[3:]))],
    )
    docs = make_df(spark, TEXTS_SCHEMA, [(1, text_of(["x"], a[:14], b, ["y"], a[:12]))])
    [row] = with_contamination(docs, benchmark).collect()
    assert (row.n_words, row.n_hit, row.hit_spans) == (43, 29, [(1, 30)])
    assert (row.item_ids, row.longest_match) == (["10", "9"], 15)


def test_matches_windows_throughout_long_benchmark_item(spark):
    item = generate_words("book", 9000)
    starts = [0, 4083, 4084, 4095, 4096, 8180, 8987]
    docs = make_df(
        spark, TEXTS_SCHEMA, [(i, text_of(item[i : i + 13])) for i in starts]
    )
    result = with_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, text_of(item))])
    )
    assert_rows(result.select("doc_id", "n_hit"), [(i, 13) for i in starts])


def test_sharded_benchmark_matches_unsharded_result(spark, awkward_corpus):
    tables = [
        read_corpus_table(spark, awkward_corpus, name)
        for name in ("documents", "benchmark")
    ]
    sharded = with_contamination(*tables, ContaminationLimits(shard_bytes=100))
    assert collect_sorted_rows(sharded) == collect_sorted_rows(
        with_contamination(*tables)
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs = make_df(spark, TEXTS_SCHEMA, [(1, "some words")])
    assert_rows(
        decontaminate(docs, make_df(spark, BENCHMARK_SCHEMA, [])), [(1, "some words")]
    )
