"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

The leaf at a token's first byte packs the rank of merging that token with the next into its high
bits and the position into its low bits. Each internal node holds the minimum of its children, so
the root is the leftmost pair with the lowest rank. A merge updates three leaves and their paths to
the root, so a piece of n bytes takes O(n log n) time, even on highly repetitive input.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from trailmart.llm.batches import make_list_array, lengths_to_offsets, to_utf8_buffers

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _POSITION_BITS

_LOCKSTEP_LEAVES = 1 << 16
_LOCKSTEP_MIN_PIECES = 32


class BpeMerger:
    """Encodes pieces using a vocabulary's merge ranks. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], merge_table: np.ndarray):
        self._ranks = ranks
        self._n_ids = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(merge_table[:, 0] * self._n_ids + merge_table[:, 1])
        self._pair_ranks = np.append(merge_table[:, 2], _NO_RANK)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids, vectorizing large batches of similar length with NumPy."""
        data, offsets = to_utf8_buffers(pieces)
        lengths = np.diff(offsets)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(_LOCKSTEP_LEAVES // width, 1)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                if len(rows) < _LOCKSTEP_MIN_PIECES:
                    ids = [
                        self.merge(data[offsets[i] : offsets[i + 1]].tobytes())
                        for i in rows
                    ]
                    chunks.append(pa.array(ids, pa.list_(pa.int32())))
                else:
                    padded = data.take(
                        offsets[rows, None] + np.arange(width), mode="clip"
                    )
                    chunks.append(self.merge_in_lockstep(padded, lengths[rows]))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a single piece and return its token ids."""
        size, ranks = len(piece), self._ranks
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def compute_leaf(start: int) -> int:
            if next_pos[start] >= size:
                return _NO_PAIR
            pair = piece[start : next_pos[next_pos[start]]]
            return ranks.get(pair, _NO_RANK) << _POSITION_BITS | start

        def update_leaf(start: int, value: int) -> None:
            node = size + start
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node = node >> 1

        tree = [_NO_PAIR] * size + [compute_leaf(start) for start in range(size)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while size > 1 and tree[1] < _NO_PAIR:
            start = tree[1] & _POSITION_MASK
            right_start = next_pos[start]
            next_pos[start] = next_pos[right_start]
            prev_pos[next_pos[start]] = start
            update_leaf(right_start, _NO_PAIR)
            update_leaf(start, compute_leaf(start))
            if start:
                update_leaf(prev_pos[start], compute_leaf(prev_pos[start]))

        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return ids

    def merge_in_lockstep(
        self, padded: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        """Run a vectorized ``merge`` over a byte matrix, applying one merge per row in each step."""
        n_rows, width = padded.shape
        positions = np.arange(width)
        ids = np.where(positions < lengths[:, None], self._byte_ids[padded], -1)
        trees = np.full((n_rows, 2 * width), _NO_PAIR)
        row, start = np.nonzero(ids[:, 1:] >= 0)
        trees[row, width + start] = self._leaves(
            ids[row, start], ids[row, start + 1], start
        )
        for level in (width >> depth for depth in range(1, width.bit_length())):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        trees, ids = trees.ravel(), ids.ravel()
        next_pos = np.tile(positions + 1, n_rows)
        prev_pos = np.tile(positions - 1, n_rows)

        def update_leaves(
            offsets: np.ndarray, start: np.ndarray, value: np.ndarray | int
        ) -> None:
            tree_offsets, node = 2 * offsets, width + start
            for _ in range(1, width.bit_length()):
                trees[tree_offsets + node] = value
                value = np.minimum(value, trees[tree_offsets + (node ^ 1)])
                node = node >> 1
            trees[tree_offsets + 1] = value

        def link_tokens(
            offsets: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> np.ndarray:
            prev_pos[offsets + right] = left
            return self._leaves(ids[offsets + left], ids[offsets + right], left)

        offsets = np.arange(n_rows) * width
        while len(offsets := offsets[trees[2 * offsets + 1] < _NO_PAIR]):
            best = trees[2 * offsets + 1]
            start = best & _POSITION_MASK
            right_start = next_pos[offsets + start]
            next_start = next_pos[offsets + start] = next_pos[offsets + right_start]
            ids[offsets + start], ids[offsets + right_start] = (
                best >> _POSITION_BITS,
                -1,
            )
            update_leaves(offsets, right_start, _NO_PAIR)

            leaves = np.full(len(offsets), _NO_PAIR)
            has_next = next_start < lengths[offsets // width]
            leaves[has_next] = link_tokens(
                offsets[has_next], start[has_next], next_start[has_next]
            )
            update_leaves(offsets, start, leaves)

            offsets_with_prev, start = offsets[start > 0], start[start > 0]
            prev_start = prev_pos[offsets_with_prev + start]
            update_leaves(
                offsets_with_prev,
                prev_start,
                link_tokens(offsets_with_prev, prev_start, start),
            )

        is_token = ids >= 0
        return make_list_array(
            lengths_to_offsets(is_token.reshape(n_rows, width).sum(axis=1)),
            np.int32(ids[is_token]),
        )

    def _leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        ranks = self._pair_ranks[
            self._pairs.get_indexer(left_ids * self._n_ids + right_ids)
        ]
        return ranks << _POSITION_BITS | start


def build_merge_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return a (left id, right id, merged id) row for every token pair that forms another token."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(merges, np.int64).reshape(-1, 3)
