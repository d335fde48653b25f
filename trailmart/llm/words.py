"""Vectorized word tokenization for batches of texts, and hashing of words and word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trailmart.llm.batches import (
    ranges_to_mask,
    from_utf8_buffers,
    make_list_array,
    lengths_to_offsets,
    find_runs,
    make_struct_array,
    to_utf8_buffers,
)
from trailmart.llm.documents import WHITE_SPACE

# Zero-based, end-exclusive ranges of word positions within a text.
SPANS_SCHEMA = "array<struct<first: int, end: int>>"

# The odd constants of the SplitMix64 generator.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def byte_mask_excluding(excluded: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps excluded bytes to 0 and all others to 1."""
    return bytes(byte not in excluded for byte in range(256))


_NON_ASCII_SPACE_TABLE = byte_mask_excluding(WHITE_SPACE.encode())
_NON_UNICODE_SPACE_END_TABLE = byte_mask_excluding(
    bytes(c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace())
)


class TokenizedTexts:
    """A batch of texts split into words (runs of word bytes), indexed across the whole batch.

    Text ``i`` contains the words in ``bounds[i]:bounds[i + 1]``. ``fold_case`` lowercases ASCII
    letters in ``array`` and ``hashes``.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = _NON_ASCII_SPACE_TABLE,
        fold_case: bool = False,
    ):
        self._data, self._offsets = to_utf8_buffers(texts)
        self._bytes = (
            self._data.tobytes().lower() if fold_case else self._data.tobytes()
        )
        self._in_word = np.frombuffer(self._bytes.translate(word_bytes), bool)
        self._starts, self._ends = find_runs(self._in_word, self._offsets)
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def array(self) -> pa.StringArray:
        """Return all words as a flat string array."""
        data = np.frombuffer(self._bytes, np.uint8)[self._in_word]
        return from_utf8_buffers(data, lengths_to_offsets(self._ends - self._starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = self._bytes + bytes(8)
        blocks = np.ndarray(len(self._bytes), "<u8", padded, strides=1)
        lengths = self._ends - self._starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIERS[0]
        hashes = mix64(
            hashes ^ (blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending, offset = np.flatnonzero(lengths > 8), 8
        while len(pending) and offset < _LONG_WORD_BYTES:
            remaining = lengths[pending] - offset
            block = (
                blocks[self._starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
            offset = offset + 8
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                padded[self._starts[i] : self._ends[i]]
            )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of words selected by ``mask``, as ``SPANS_SCHEMA``."""
        starts, ends = find_runs(mask, self.bounds)
        text_starts = self.bounds[self.text_of(starts)]
        spans = make_struct_array(
            first=np.int32(starts - text_starts), end=np.int32(ends - text_starts)
        )
        return make_list_array(np.searchsorted(starts, self.bounds), spans)

    def flags(self, spans: pa.ListArray) -> np.ndarray:
        """Convert spans back to a word mask. Spans may overlap, and null lists count as empty."""
        text_starts = self.bounds[pc.list_parent_indices(spans).to_numpy()]
        starts, ends = (
            text_starts + bound.to_numpy() for bound in spans.flatten().flatten()
        )
        return ranges_to_mask(starts, ends, len(self))

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Return the texts with each run of masked words removed, or null for unchanged texts.

        Separators on either side of a run are preserved.
        """
        starts, ends = find_runs(mask, self.bounds)
        byte_ranges = np.column_stack([self._starts[starts], self._ends[ends - 1]])
        lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(self._data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_before = lengths_to_offsets(lengths[1::2])[
            np.searchsorted(starts, self.bounds)
        ]
        filtered = from_utf8_buffers(
            self._data[keep_mask], self._offsets - removed_before
        )
        return pc.if_else(np.diff(removed_before) > 0, filtered, None)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values = (values ^ (values >> 27)) * HASH_MULTIPLIERS[2]
    return values ^ (values >> 31)


def hash_word_ranges(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute a 64-bit polynomial hash per word range from prefix sums. ``base`` must be odd."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces, returning dictionary-encoded chunks and per-text chunk offsets.

    Splits only before a space that cannot be preceded by other whitespace. The byte-level BPE
    pattern always splits there too, so each distinct chunk needs to be tokenized only once.
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    after_non_space = np.frombuffer(
        data[:-1].tobytes().translate(_NON_UNICODE_SPACE_END_TABLE), bool
    )
    is_boundary[1:-1] = (data[1:] == ord(" ")) & after_non_space
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, offsets
    )
