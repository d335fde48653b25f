import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, read_texts
from tests.support import assert_rows, make_df, collect_sorted_rows
from trailmart.llm.queries import COUNTING_TOKENIZER, document_token_counts
from trailmart.llm.token_counts import count_tokens
from trailmart.llm.words import split_before_spaces


def make_reference_counter(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_reference_tokenizer(spark, corpus_dir):
    count = make_reference_counter(COUNTING_TOKENIZER)
    sizes = [
        (i, len((text or "").encode()), count(text))
        for i, text in read_texts(corpus_dir)
    ]
    assert_rows(
        document_token_counts(spark, corpus_dir),
        [(*row, row[2] > 1024) for row in sizes],
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    docs = make_df(spark, TEXTS_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    for name in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        counts = count_tokens(docs, name, str(tmp_path)).filter("not cached")
        assert_rows(
            counts["doc_id", "n_tokens"],
            enumerate(map(make_reference_counter(name), EDGE_CASE_TEXTS)),
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, join_strategy
):
    def run(*texts):
        docs = make_df(spark, TEXTS_SCHEMA, list(enumerate(texts)))
        counts = count_tokens(docs, COUNTING_TOKENIZER, str(tmp_path), normalise=trim)
        return [row[2:] for row in collect_sorted_rows(counts)]

    assert run("a b", " a b ", None, "") == [
        (2, False),
        (2, False),
        (0, False),
        (0, False),
    ]
    cache_df = spark.read.parquet(str(tmp_path))
    assert cache_df.count() == 2

    # Add a duplicate entry with a wrong count to verify that cache hits are not re-encoded
    # and that duplicate cache keys do not duplicate output rows.
    incorrect_df = cache_df.filter("n_tokens = 2").withColumn(
        "n_tokens", lit(1).cast("long")
    )
    incorrect_df.write.partitionBy("tokenizer").parquet(str(tmp_path), mode="append")
    assert run("a b", "a b c", "a b c") == [(1, True), (3, False), (3, False)]
    files = set(tmp_path.rglob("*.parquet"))
    assert run("a b c") == [(3, True)]
    assert set(tmp_path.rglob("*.parquet")) == files
    assert spark.read.parquet(str(tmp_path)).count() == 4


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("  \n\x1c\x85\xa0 　aàé's1.", max_size=12), min_size=1))
def test_chunk_boundaries_align_with_byte_level_pre_tokenizer(texts):
    def pre_tokenize(text):
        pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [piece for piece, _ in pieces]

    chunks, bounds = split_before_spaces(pa.array(texts))
    for text, start, end in zip(texts, bounds, bounds[1:]):
        assert [
            p for chunk in chunks.to_pylist()[start:end] for p in pre_tokenize(chunk)
        ] == pre_tokenize(text)


def test_rejects_unsupported_tokenizer_file_type(spark, tmp_path):
    with pytest.raises(ValueError, match=r"\.json or \.model"):
        count_tokens(make_df(spark, TEXTS_SCHEMA, []), "vocabulary.txt", str(tmp_path))
