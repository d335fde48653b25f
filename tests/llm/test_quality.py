import random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from tests.llm.corpus import TEXTS_SCHEMA, generate_words, text_of
from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows
from trailmart.functions.urls import strict_domain
from trailmart.llm.quality import (
    QualityRules,
    fit_beta_prior,
    compute_document_signals,
    evaluate_documents,
)

GOOD = text_of(generate_words("good", 20))
BAD = "too short"


def test_repeated_word_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(200)]

    def count_repeated_words(words):
        ngrams = [words[i : i + 8] for i in range(len(words) - 7)]
        starts = [i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1]
        return len({start + i for start in starts for i in range(8)})

    docs = make_df(
        spark, TEXTS_SCHEMA, [(i, text_of(words)) for i, words in enumerate(texts)]
    )
    signals = compute_document_signals(docs, lit("site"), 8).select(
        "doc_id", "n_repeat_words"
    )
    assert_rows(signals, enumerate(map(count_repeated_words, texts)))


def test_each_rule_has_its_own_flag(spark):
    words = generate_words("words", 60)
    texts = {
        "too_short": text_of(words[:19]),
        "repetitive": text_of(words[:50], words[:9]),
        "many_symbols": text_of([f"#{word}" for word in words[:16]], words[16:]),
        "many_dup_lines": text_of(words) + "\nagain" * 4,
        "long_words": text_of([word * 9 for word in words]),
        "exactly 30% repeated": text_of(words[:51], words[:9]),
    }
    evaluated = evaluate_documents(
        make_df(spark, "doc_id string, text string", texts.items()), lit("s")
    )
    for row in evaluated.collect():
        assert [flag for flag in QualityRules().failures() if row[flag]] == [
            row.doc_id
        ] * row.failed
    assert evaluated.filter("not failed").count() == 1


def test_high_failure_rate_rejects_host_only_with_enough_samples(spark, join_strategy):
    counts_by_host = {
        "spam": (10, 90),
        "unlucky": (1, 2),
        **{f"ok{i}": (45, 5) for i in range(20)},
    }
    pages = [
        (0, text, f"https://www.{host}.example/")
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [GOOD] * n_good + [BAD] * n_bad
    ]
    docs = make_df(
        spark, f"{TEXTS_SCHEMA}, url string", [*pages, (1, GOOD, None), (2, BAD, None)]
    )
    evaluated = evaluate_documents(docs, strict_domain(col("url")))
    retained_counts = dict(
        collect_sorted_rows(evaluated.groupBy("host").agg(count_if("kept")))
    )
    expected = {
        f"{host}.example": n_good for host, (n_good, _) in counts_by_host.items()
    }
    assert retained_counts == expected | {"spam.example": 0, None: 1}


def test_fit_beta_prior_recovers_distribution_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    assert fit_beta_prior(
        rates.mean(), rates.var(), (1 / sizes).mean()
    ) == pytest.approx((2, 8), 0.05)


def test_signals_require_no_python_udf_or_shuffle(spark, awkward_corpus):
    docs = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    plan = get_physical_plan(compute_document_signals(docs, "source", 8))
    assert "Python" not in plan and "Exchange" not in plan
