"""Recompression: locally consistent parsing of words into progressively longer symbols.

Based on Jeż, "Recompression: a simple and powerful technique for word equations" (2016). Each level
compresses runs of a repeated symbol, then partitions the symbols into left and right sets and
merges adjacent left-right pairs. A symbol's name is a hash of its content and one bit of that hash
determines its side, so all tasks parse consistently without sharing a dictionary.

Each symbol tracks its context: the range of words it depends on. Identical contexts always produce
the same symbol. A window's interior symbols (those whose context lies inside it) are therefore the
same in every occurrence of the window, as is the highest-priority one, the window's anchor.
"""

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np

from trailmart.llm.batches import find_run_starts
from trailmart.llm.words import HASH_MULTIPLIERS, hash_word_ranges, mix64

_OUTSIDE = 1 << 30
_NUMBER_BITS, _NAME_BITS, _SIZE_BITS = 32, 12, 10

MAX_WINDOW = (1 << _SIZE_BITS) - 1


class Symbols(NamedTuple):
    """Parallel arrays of symbol names (hashes), lengths in words and context boundaries."""

    name: np.ndarray
    length: np.ndarray
    context_first: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return a copy of the selected symbols."""
        return self._make(column[indices] for column in self)


def find_window_anchors(
    hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor ID of the window starting at each word, and anchor keys indexed by ID.

    Identical windows have anchors with the same key and relative position. A key hashes both the
    symbol and its context. Adjacent windows usually share an anchor.
    """
    # Longer symbols are more selective, but narrower contexts fit inside more windows.
    target_length = max(window // 6, 1)
    levels = ceil(log(target_length, 4 / 3))
    candidates = (
        s.take(s.context_end - s.context_first <= window) for s in parse(hashes, levels)
    )
    symbols = Symbols._make(map(np.concatenate, zip(*candidates)))

    slack = window - (symbols.context_end - symbols.context_first)
    priority = (np.minimum(symbols.length, target_length) << _SIZE_BITS | slack).astype(
        np.uint64
    )
    priority = priority << _NAME_BITS | symbols.name >> (64 - _NAME_BITS)
    # IDs are ordered by level, then position, so ties break the same way in every occurrence.
    priority = priority << _NUMBER_BITS | np.arange(len(priority), dtype=np.uint64)
    first_window = np.maximum(symbols.context_end - window, 0)
    max_priority = _range_maxima(
        first_window, symbols.context_first + 1, priority, len(hashes)
    )

    anchor_ids = max_priority.astype(np.uint32)
    selected = anchor_ids[find_run_starts(anchor_ids)]
    anchors = symbols.take(selected)
    keys = np.zeros(len(priority), np.uint64)
    keys[selected] = anchors.name ^ hash_word_ranges(
        hashes, anchors.context_first, anchors.context_end
    )
    return anchor_ids, keys


def parse(hashes: np.ndarray, levels: int) -> Iterator[Symbols]:
    """Yield the word-level symbols, then the new symbols created by each compression step."""
    positions = np.arange(len(hashes), dtype=np.int32)
    symbols = Symbols(hashes, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for level in range(levels if len(hashes) else 0):
        symbols, new_idx = _compress_runs(symbols, hashes)
        yield symbols.take(new_idx)
        symbols, new_idx = _compress_pairs(symbols, level)
        yield symbols.take(new_idx)


def _compress_runs(symbols: Symbols, hashes: np.ndarray) -> tuple[Symbols, np.ndarray]:
    # One word of context distinguishes adjacent symbols, unless they share a first or last word.
    end = np.cumsum(symbols.length, dtype=np.int32)
    start = end - symbols.length
    context_first = np.minimum(symbols.context_first, start - 1)
    context_end = np.maximum(symbols.context_end, end + 1)
    first_word = hashes.take(start)
    last_word = hashes.take(end - 1)
    matches = np.flatnonzero(last_word[:-1] == last_word[1:])
    context_first[matches + 1] = np.minimum(
        context_first[matches + 1], symbols.context_first[matches]
    )
    context_end[matches + 1] = np.maximum(
        context_end[matches + 1], symbols.context_end[matches]
    )
    matches = np.flatnonzero(first_word[:-1] == first_word[1:])
    context_first[matches] = np.minimum(
        context_first[matches], symbols.context_first[matches + 1]
    )
    context_end[matches] = np.maximum(
        context_end[matches], symbols.context_end[matches + 1]
    )
    context_first[0], context_end[-1] = -MAX_WINDOW, _OUTSIDE

    run_starts = find_run_starts(symbols.name)
    run_lengths = np.diff(run_starts, append=len(end))
    new_idx = np.flatnonzero(run_lengths > 1)
    merged = Symbols(symbols.name, symbols.length, context_first, context_end).take(
        run_starts
    )
    merged.name[new_idx] = mix64(
        mix64(merged.name[new_idx]) + run_lengths[new_idx].astype(np.uint64)
    )
    merged.length[new_idx] *= run_lengths[new_idx].astype(np.int32)
    repeat_idx = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    run_idx = np.repeat(new_idx, run_lengths[new_idx] - 1)
    np.minimum.at(merged.context_first, run_idx, context_first[repeat_idx])
    np.maximum.at(merged.context_end, run_idx, context_end[repeat_idx])
    return merged, new_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    # A left symbol's context includes the next symbol's; a right symbol's includes the previous one's.
    is_left = (symbols.name & (1 << level)).astype(bool)
    neighbours = np.arange(-1, len(is_left) - 1) + 2 * is_left
    start = np.minimum(
        symbols.context_first, symbols.context_first.take(neighbours, mode="clip")
    )
    end = np.maximum(
        symbols.context_end, symbols.context_end.take(neighbours, mode="clip")
    )

    keep_mask = np.ones(len(start), bool)
    keep_mask[1:] = ~is_left[:-1] | is_left[1:]
    right_idx = np.flatnonzero(~keep_mask)
    new_idx = right_idx - 1 - np.arange(len(right_idx))
    merged = Symbols(symbols.name, symbols.length, start, end).take(
        np.flatnonzero(keep_mask)
    )
    merged.name[new_idx] = mix64(
        merged.name[new_idx] * HASH_MULTIPLIERS[0] + symbols.name[right_idx]
    )
    merged.length[new_idx] += symbols.length[right_idx]
    return merged, new_idx


def _range_maxima(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each of ``size`` positions.

    Uses a reverse sparse table: each range is stored as two power-of-two blocks, and each block's
    maximum is then propagated down to its halves.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max(initial=0) + 1, size), np.uint64)
    np.maximum.at(table.ravel(), levels * size + starts, values)
    np.maximum.at(table.ravel(), levels * size + ends - (1 << levels), values)
    for level in range(len(table) - 1, 0, -1):
        parents = table[level]
        children = table[level - 1]
        half = 1 << (level - 1)
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return table[0]
