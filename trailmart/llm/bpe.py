"""Byte-level BPE encoding and decoding between text and token id columns, without a shuffle."""

import base64
import hashlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from trailmart.llm.batches import (
    from_utf8_buffers,
    make_list_array,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    make_struct_array,
    to_utf8_buffers,
)
from trailmart.llm.merging import BpeMerger, build_merge_table
from trailmart.llm.tokenizer_files import read_tokenizer_file
from trailmart.llm.words import split_before_spaces

# Matches contractions, words, numbers, punctuation and whitespace; tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated per slice, so larger slices avoid more repeated work.
_SLICE_BYTES, _SLICE_ROWS = 4 << 20, 1 << 16
_SPLIT_CHUNKS = 1 << 12
_DECODE_ROWS = 256


class BytePairCodec:
    """A BPE encoder and decoder that produces the same ids as tiktoken for a given rank table.

    Special tokens are treated as ordinary text. The vocabulary is broadcast once.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._merges = spark.sparkContext.broadcast(
            (dict(ranks), build_merge_table(ranks))
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a codec from a ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, read_tokenizer_file(path).splitlines()))
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids; null or empty text gives an empty array.

        When pairs have equal rank, the leftmost is merged first.
        """
        tokens, merges = self._tokens, self._merges
        return map_texts(
            lambda: partial(encode_texts, tokens.value, BpeMerger(*merges.value)),
            "array<int>",
            text,
            slice_bytes=_SLICE_BYTES,
            slice_rows=_SLICE_ROWS,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; return null if the array is null or has an unknown id."""
        tokens = self._tokens

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_ROWS):
                    yield _decode(tokens.value, batch[start : start + _DECODE_ROWS])

        return decode(ids)

    def round_trip(self, text: Column | str, with_ids: bool = True) -> Column:
        """Encode and decode text in a single UDF, avoiding two JVM-Python transfers of the ids.

        Returns a struct with ``n_tokens``, the hex digests ``ids_sha256`` (of the ids as
        little-endian 32-bit integers) and ``decoded_sha256``, plus ``token_ids`` if ``with_ids``.
        """
        tokens, merges = self._tokens, self._merges
        fields = "n_tokens: long, ids_sha256: string, decoded_sha256: string"
        return map_texts(
            lambda: partial(
                _round_trip, tokens.value, BpeMerger(*merges.value), with_ids
            ),
            (
                f"struct<{fields}, token_ids: array<int>>"
                if with_ids
                else f"struct<{fields}>"
            ),
            text,
            slice_bytes=_SLICE_BYTES,
            slice_rows=_SLICE_ROWS,
        )


def encode_texts(tokens: pa.Array, merger: BpeMerger, texts: pa.Array) -> pa.ListArray:
    """Encode texts as token ids, processing each distinct chunk and piece only once."""
    chunks, row_offsets = split_before_spaces(texts)
    is_word = pc.match_substring_regex(chunks.dictionary, r"^ ?\pL+$")
    chunk_pieces = _singleton_or_fallback(
        pc.if_else(is_word, chunks.dictionary, None), chunks.dictionary, _pretokenize
    )
    pieces = chunk_pieces.flatten().cast(pa.binary()).dictionary_encode()
    # A piece in the vocabulary maps directly to its id, even if no merge sequence would produce it.
    ids_by_piece = _singleton_or_fallback(
        pc.index_in(pieces.dictionary, tokens), pieces.dictionary, merger.encode
    )
    ids_by_chunk = _concat_lists(
        ids_by_piece.take(pieces.indices), _get_list_offsets(chunk_pieces)
    )
    return _concat_lists(ids_by_chunk.take(chunks.indices), row_offsets)


def _pretokenize(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into pieces matching ``SPLIT_PATTERN``.

    Uses the ``tokenizers`` regex engine because it matches the same Unicode letters as tiktoken;
    the ``regex`` module also matches letters from newer Unicode versions.
    """
    pre_tokenize = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    parts = [pa.array([], pa.list_(pa.string()))]
    for row_slice in iter_slices(chunks, _SLICE_BYTES, _SPLIT_CHUNKS):
        matches = map(pre_tokenize, chunks[row_slice].to_numpy(zero_copy_only=False))
        parts.append(
            pa.array(
                [[piece for piece, _ in chunk_matches] for chunk_matches in matches],
                parts[0].type,
            )
        )
    return pa.concat_arrays(parts)


def _singleton_or_fallback(
    values: pa.Array, inputs: pa.Array, fallback: Callable
) -> pa.ListArray:
    """Wrap each non-null value in a list; for nulls, apply ``fallback`` to the matching inputs."""
    has_value = values.is_valid().to_numpy(zero_copy_only=False)
    singletons = make_list_array(np.arange(has_value.sum() + 1), values.drop_null())
    indices = (
        np.where(
            has_value, np.cumsum(has_value), len(singletons) + np.cumsum(~has_value)
        )
        - 1
    )
    return pa.concat_arrays([singletons, fallback(inputs.filter(~has_value))]).take(
        indices
    )


def _decode(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    row_offsets = _get_list_offsets(id_lists)
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, byte_offsets = to_utf8_buffers(token_bytes)
    unknown_indices = pc.indices_nonzero(token_bytes.is_null()).to_numpy()
    all_ids_known = np.diff(np.searchsorted(unknown_indices, row_offsets)) == 0
    decoded = from_utf8_buffers(data, byte_offsets[row_offsets], pa.binary())
    return pc.if_else(pc.and_(id_lists.is_valid(), all_ids_known), decoded, None)


def _round_trip(
    tokens: pa.Array, merger: BpeMerger, with_ids: bool, texts: pa.Array
) -> pa.Array:
    ids = encode_texts(tokens, merger, texts)
    offsets = _get_list_offsets(ids)
    return make_struct_array(
        n_tokens=np.diff(offsets),
        ids_sha256=_sha256(ids.flatten().to_numpy().astype("<i4", copy=False), offsets),
        decoded_sha256=_sha256(*to_utf8_buffers(_decode(tokens, ids))),
        **({"token_ids": ids} if with_ids else {}),
    )


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    rows = (values[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list boundary offsets into ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return make_list_array(_get_list_offsets(lists)[group_offsets], lists.flatten())
