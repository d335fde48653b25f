import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import TEXTS_SCHEMA, generate_words, text_of, split_words
from tests.support import assert_rows, make_df
from trailmart.llm.recompression import parse, find_window_anchors
from trailmart.llm.substrings import drop_repeated_passages
from trailmart.llm.words import TokenizedTexts


def hash_words(words: list[str]) -> np.ndarray:
    return TokenizedTexts(pa.array([text_of(words)])).hashes()


def generate_repetitive_words(
    rng: random.Random, vocab_size: int, n_words: int
) -> list[str]:
    """Generate words with runs, short periodic patterns and repeated spans in varying contexts."""
    words = generate_words(rng.random(), 20, vocab_size)
    while len(words) < n_words:
        start = rng.randrange(len(words))
        new_words = generate_words(rng.random(), rng.randint(1, 5), vocab_size)
        words += rng.choice(
            [new_words, new_words * rng.randint(2, 12), words[start : start + 70]]
        )
    return words


@pytest.mark.parametrize("window", [1, 5, 12, 20, 35, 50])
@pytest.mark.parametrize("alphabet", [2, 3, 10, 1000])
def test_identical_windows_have_same_anchor(window, alphabet):
    words = generate_repetitive_words(random.Random(window), alphabet, 20_000)
    keys_by_window = defaultdict(set)
    for segment in (words, words[7:5000], words[333 : 333 + window]):
        anchor_indices, keys = find_window_anchors(hash_words(segment), window)
        for start, key in enumerate(
            keys[anchor_indices][: len(segment) - window + 1].tolist()
        ):
            keys_by_window[text_of(segment[start : start + window])].add(key)
    assert max(map(len, keys_by_window.values())) == 1


def test_anchors_are_sparse_and_rarely_collide():
    anchor_indices, keys = find_window_anchors(
        hash_words(generate_words(0, 100_000, vocabulary=50)), 35
    )
    anchors = keys[np.unique(anchor_indices)]
    assert len(anchors) < 10_000 and len(np.unique(anchors)) > 0.99 * len(anchors)


def test_run_is_compressed_to_single_symbol():
    _, runs, _ = parse(hash_words(list("xaaayaaazaa")), levels=1)
    assert (
        runs.length.tolist() == [3, 3, 2]
        and runs.name[0] == runs.name[1] != runs.name[2]
    )
    assert (runs.context_first[1], runs.context_end[1]) == (4, 9)


@pytest.mark.parametrize("window", [3, 35])
def test_passage_deduplication_matches_brute_force(spark, window):
    rng = random.Random(0)
    words = generate_repetitive_words(rng, 30, 20_000)
    bounds = sorted(rng.choices(range(len(words)), k=150))
    texts = [words[first:end] for first, end in zip(bounds, bounds[1:])]
    windows = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(ngram for doc_windows in windows for ngram in doc_windows)

    docs = make_df(
        spark, TEXTS_SCHEMA, [(i, text_of(text)) for i, text in enumerate(texts)]
    )
    for row in drop_repeated_passages(docs, window).collect():
        starts = [i for i, ngram in enumerate(windows[row.doc_id]) if counts[ngram] > 1]
        removed_indices = {start + i for start in starts for i in range(window)}
        assert split_words(row.text) == [
            w for i, w in enumerate(texts[row.doc_id]) if i not in removed_indices
        ]
        assert {
            i for span in row.removed_spans for i in range(*span)
        } == removed_indices


def test_preserves_formatting_outside_removed_spans(spark):
    texts = ["é\ta b\nc\n\nend", " a  b c ", "A b c", "x y", "z", "x y z", None]
    result = drop_repeated_passages(
        make_df(spark, TEXTS_SCHEMA, list(enumerate(texts))), window=3
    )
    assert_rows(result["doc_id", "text"], enumerate(["é\t\n\nend", "  ", *texts[2:]]))


def test_words_with_long_common_prefix_have_distinct_hashes():
    words = [
        ("a" * n + suffix)[:99]
        for n in range(99)
        for suffix in ("b", "\x00", "ba" * 50)
    ]
    assert len(set(hash_words(words).tolist())) == len(set(words))


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError, match="window"):
        drop_repeated_passages(make_df(spark, TEXTS_SCHEMA, []), window=0)
