"""Cached token counting, so that each distinct text in a corpus is encoded only once.

The cache is an append-only Parquet dataset with the columns ``content`` and ``n_tokens``,
partitioned by ``tokenizer``. Both keys are digests: ``content`` of the normalised text, and
``tokenizer`` of the tokenizer file and library version.
"""

import hashlib
import os
from collections.abc import Callable
from functools import partial
from importlib.metadata import version

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, octet_length, sha2, unhex

from trailmart.llm.batches import (
    map_texts,
    lengths_to_offsets,
    to_valid_utf8,
    iter_slices,
)
from trailmart.llm.documents import materialize
from trailmart.llm.tokenizer_files import read_tokenizer_file
from trailmart.llm.words import split_before_spaces
from trailmart.plans.joins import Lookup
from trailmart.sources.filesystem import Folder

CACHE_SCHEMA = "content binary, n_tokens long"

_SLICE_BYTES, _SLICE_ROWS = 8 << 20, 1 << 16
_ENCODE_BYTES, _ENCODE_ROWS = 1 << 18, 1 << 12


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``cached`` flag for each input row.

    A ``.json`` file is loaded with the tokenizers library and a ``.model`` file with sentencepiece.
    Special tokens, truncation and padding are disabled.

    Null texts are treated as empty and invalid UTF-8 is repaired. Further normalisation, such as
    standardising line endings, changes the counts and is left to ``normalise``; bytes and tokens are
    counted on its output. Duplicate texts are encoded once, regardless of their IDs. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    tokenizer = _Tokenizer(spark, tokenizer_path)
    text = (
        to_valid_utf8(normalise(to_valid_utf8("text")))
        if normalise
        else to_valid_utf8("text")
    )
    texts = docs.select("doc_id", text.alias("text"))
    texts = texts.withColumn("content", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(texts.select("doc_id", n_bytes, "content"))

    partition = f"tokenizer={tokenizer.digest}"
    cache_keys = digests.select("content").distinct()
    cache_results = cache_keys.join(
        _read_cached_counts(spark, cache_dir, partition), "content", "left"
    )
    # Deduplicate, since concurrent runs may each have appended the same text.
    cache_results = materialize(
        cache_results.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    )

    misses = materialize(cache_results.filter("n_tokens is null").select("content"))
    new_texts = _deduplicate_texts(texts).join(misses, "content", "left_semi")
    encoded = materialize(
        new_texts.select("content", tokenizer.count("text").alias("n_tokens"))
    )
    if not encoded.isEmpty():
        encoded.write.parquet(f"{cache_dir}/{partition}", mode="append")

    hits = cache_results.filter("n_tokens is not null").withColumn("cached", lit(True))
    counts = Lookup(hits.union(encoded.withColumn("cached", lit(False))), "content")
    return counts.join(digests, stored=True).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, partition: str
) -> DataFrame:
    paths = (
        [f"{cache_dir}/{partition}"]
        if Folder(spark, cache_dir).contains(partition)
        else []
    )
    return spark.read.schema(CACHE_SCHEMA).parquet(*paths)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate by digest, using partial aggregation so each task shuffles a text at most once.

    A semi join with a table small enough to broadcast is pushed below this aggregate, so with a
    warm cache only new texts are shuffled.
    """
    return texts.groupBy("content").agg(first("text").alias("text"))


class _Tokenizer:
    def __init__(self, spark: SparkSession, path: str):
        if not path.endswith((".json", ".model")):
            raise ValueError(f"expected a .json or .model tokenizer, not {path}")
        content = read_tokenizer_file(path)
        library = "tokenizers" if path.endswith(".json") else "sentencepiece"
        version_tag = f"{library} {version(library)} ".encode()
        self.digest = hashlib.sha256(version_tag + content).hexdigest()
        self._load = (
            _load_json_counter
            if library == "tokenizers"
            else _load_sentencepiece_counter
        )
        self._content = spark.sparkContext.broadcast(content)

    def count(self, text_col: str) -> Column:
        load, content = self._load, self._content
        return map_texts(
            lambda: load(content.value),
            "long",
            text_col,
            slice_bytes=_SLICE_BYTES,
            slice_rows=_SLICE_ROWS,
        )


def _load_sentencepiece_counter(content: bytes) -> Callable[[pa.Array], pa.Array]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return partial(_encoded_lengths, partial(model.encode, num_threads=1))


def _load_json_counter(content: bytes) -> Callable[[pa.Array], pa.Array]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = partial(
        _encoded_lengths, partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    )
    return (
        partial(_count_tokens_chunked, count)
        if _is_plain_byte_level_bpe(tokenizer)
        else count
    )


def _is_plain_byte_level_bpe(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check for plain byte-level BPE, for which ``split_before_spaces`` preserves token counts."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            " " in t.content or t.lstrip or t.rstrip or t.single_word
            for t in added_tokens
        )
    )


def _count_tokens_chunked(
    count: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    chunks, bounds = split_before_spaces(texts)
    counts = count(chunks.dictionary).to_numpy()[chunks.indices.to_numpy()]
    return pa.array(np.diff(lengths_to_offsets(counts)[bounds]))


def _encoded_lengths(encode: Callable[[list[str]], list], texts: pa.Array) -> pa.Array:
    lengths = []
    for rows in iter_slices(texts, _ENCODE_BYTES, _ENCODE_ROWS):
        lengths.extend(
            map(len, encode(texts[rows].to_numpy(zero_copy_only=False).tolist()))
        )
    return pa.array(lengths, pa.int64())
