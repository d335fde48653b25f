import base64
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, TEXTS_SCHEMA, read_texts
from tests.support import assert_rows, make_df
from trailmart.llm.bpe import SPLIT_PATTERN, BytePairCodec, encode_texts
from trailmart.llm.merging import BpeMerger, build_merge_table
from trailmart.llm.queries import ENCODING_RANKS, encoded_documents
from trailmart.llm.tokenizer_files import read_tokenizer_file

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    lines = map(bytes.split, read_tokenizer_file(ENCODING_RANKS).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@pytest.fixture(scope="module")
def assert_like_library(ranks):
    tokens = pa.array(list(ranks), pa.binary())
    merger = BpeMerger(ranks, build_merge_table(ranks))
    encode = make_tiktoken_encoding(ranks).encode_ordinary

    def assert_matches_tiktoken(texts):
        encoded = encode_texts(tokens, merger, pa.array(texts, pa.string())).to_pylist()
        assert [
            text
            for text, ids in zip(texts, encoded, strict=True)
            if ids != encode(text)
        ] == []

    return assert_matches_tiktoken


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir, ranks):
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        ids = np.array(encode(text or ""), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids, (text or "").encode()))
        expected.append((doc_id, len(ids), *digests))
    assert_rows(encoded_documents(spark, corpus_dir), expected)


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.text("  \n\r\x1c\x85\xa0 aàé'stl1.")))
def test_encoding_matches_tiktoken_for_arbitrary_text(assert_like_library, texts):
    assert_like_library(texts)


def test_pretokenization_matches_tiktoken_across_unicode_scripts(assert_like_library):
    code_points = [*range(0xD800), *range(0xF900, 0x20000), *range(0x20000, 0x34000, 7)]
    assert_like_library([f"{chr(code_point)}'s " for code_point in code_points])


@pytest.mark.parametrize("seed", range(5))
def test_batch_and_single_piece_merges_match_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    )
    ranks = BYTE_RANKS | {
        token: 256 + i
        for i, token in enumerate(rng.sample(merged_tokens, len(merged_tokens)))
    }
    pieces = ["".join(rng.choices("aab", k=rng.randint(7, 40))) for _ in range(400)] + [
        "a" * 999
    ]
    expected = list(map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, pieces))
    merger = BpeMerger(ranks, build_merge_table(ranks))
    assert merger.encode(pa.array(pieces)).to_pylist() == expected
    assert [merger.merge(piece.encode()) for piece in pieces] == expected


def test_long_piece_merges_left_to_right():
    ranks = BYTE_RANKS | {b"aa": 256, b"aaaa": 257}
    assert BpeMerger(ranks, build_merge_table(ranks)).merge(b"a" * 100_003) == [
        257
    ] * 25_000 + [256, 97]


def test_codec_round_trips_text_column(spark):
    codec = BytePairCodec.from_file(spark, ENCODING_RANKS)
    docs = make_df(spark, TEXTS_SCHEMA, list(enumerate(EDGE_CASE_TEXTS))).withColumn(
        "ids", codec.encode("text")
    )
    decoded = docs.select("doc_id", codec.decode("ids").cast("string"))
    assert_rows(decoded, enumerate(text or "" for text in EDGE_CASE_TEXTS))


def test_unknown_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, BYTE_RANKS | {b"ab": 300})
    rows = [([300, 255], b"ab\xff"), ([], b""), (None, None), ([97, 299], None)]
    rows += [([301], None), ([-1], None), ([None], None), ([98], b"b")]
    ids_df = make_df(spark, "ids array<int>", rows)
    assert_rows(ids_df.select("ids", codec.decode("ids")), rows)


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec(spark, {b"a": 0})
