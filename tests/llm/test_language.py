import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_edge_case_documents,
    read_texts,
    write_corpus,
)
from tests.support import assert_rows, make_df, collect_sorted_rows, require_sample_dir
from trailmart.llm.language import keep_identified, learn_profiles, with_language
from trailmart.llm.queries import predicted_languages, read_corpus_table

LABELLED_SCHEMA = "lang string, text string"
EXAMPLES = [
    (
        "en",
        "The weather is rather nice there, and the other thing is that they think so.",
    ),
    (
        "de",
        "Das Wetter ist schön, und die Bäume sind grün. Ich möchte nicht schon schlafen.",
    ),
    ("ru", "Сегодня хорошая погода, и деревья уже зелёные."),
    ("zh", "今天天气很好，树都绿了。𠀀"),
    ("en", None),
    ("none", "123"),
    (None, "unlabelled"),
]


def profile(texts, size: int) -> list[str]:
    words = [
        f" {word} " for text in texts for word in regex.findall(r"\p{L}+", text.lower())
    ]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def find_nearest_profile(text, profiles, size: int, penalty: int) -> tuple[str, float]:
    doc_profile = profile([text or ""], size)
    if not doc_profile:
        return "und", 0.0
    distances = {
        lang: sum(
            abs(i - ngrams.index(g)) if g in ngrams else penalty
            for i, g in enumerate(doc_profile)
        )
        for lang, ngrams in sorted(profiles.items())
    }
    nearest_lang = min(distances, key=distances.get)
    return nearest_lang, 1 - distances[nearest_lang] / (penalty * len(doc_profile))


def test_profiles_and_distances_match_brute_force(spark):
    profiles = learn_profiles(
        make_df(spark, LABELLED_SCHEMA, EXAMPLES), profile_size=60
    )
    assert profiles == {lang: profile([text], 60) for lang, text in EXAMPLES[:4]}

    rng = random.Random(0)
    words = " ".join(text for _, text in EXAMPLES[:4]).split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS[:9], "ⴀⴁ", "".join(map(chr, range(0x4E00, 0x6000)))]
    predicted = with_language(
        make_df(spark, TEXTS_SCHEMA, list(enumerate(texts))), profiles, 25
    )
    expected = [
        (i, text, *find_nearest_profile(text, profiles, 25, 60))
        for i, text in enumerate(texts)
    ]
    assert_rows(predicted, expected)


def test_held_out_accuracy(spark):
    data_dir = require_sample_dir("sf0.01")
    labels = read_corpus_table(spark, data_dir).select("doc_id", "lang")
    held_out = (
        predicted_languages(spark, data_dir).join(labels, "doc_id").filter("held_out")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out.collect()]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.98 * len(is_correct)


def test_every_document_gets_a_prediction(spark, corpus_dir):
    result = predicted_languages(spark, corpus_dir).filter("score between 0 and 1")
    expected = [
        (
            i,
            i is not None and zlib.crc32(b"%d" % i) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for i, text in read_texts(corpus_dir)
    ]
    assert_rows(result.selectExpr("doc_id", "held_out", "lang_pred <> 'und'"), expected)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_corpus, tmp_path):
    relabelled_rows = [
        (
            (*row[:2], "leak")
            if zlib.crc32(str(row[0]).encode()) % 4 == 2 and row[0]
            else row
        )
        for row in make_edge_case_documents()
    ]
    expected = collect_sorted_rows(predicted_languages(spark, awkward_corpus))
    assert_rows(
        predicted_languages(spark, write_corpus(tmp_path, relabelled_rows)), expected
    )


def test_filter_keeps_high_quality_documents_and_drops_unknown_languages(spark):
    data_dir = require_sample_dir("sf0.01")
    docs = read_corpus_table(spark, data_dir)
    unknown_lang_docs = make_df(
        spark, TEXTS_SCHEMA, [(-1, None), (-2, "12 34"), (-3, EXAMPLES[2][1])]
    )
    filtered = keep_identified(
        docs.select("doc_id", "text").union(unknown_lang_docs), learn_profiles(docs)
    )
    ids = {doc_id for (doc_id,) in collect_sorted_rows(filtered.select("doc_id"))}
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert min(ids) >= 0 and ids >= {row["doc_id"] for row in labels if row["quality"]}


def test_empty_profiles_predict_undetermined_and_drop_only_texts_without_letters(spark):
    docs = make_df(spark, TEXTS_SCHEMA, [(1, "word"), (2, "42"), (3, None)])
    assert (
        collect_sorted_rows(with_language(docs, {})["lang_pred", "score"])
        == [("und", 0.0)] * 3
    )
    assert_rows(keep_identified(docs, {}), [(1, "word")])


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        learn_profiles(make_df(spark, LABELLED_SCHEMA, EXAMPLES), max_languages=3)
