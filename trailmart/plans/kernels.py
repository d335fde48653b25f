"""Matrix multiplication kernels that run inside Spark tasks, each on one block of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USERS_PER_BATCH = 512

# Takes a tile of items and returns a function that maps a batch of users to a score matrix.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]


def count_shared(users: pa.Table) -> pa.Table:
    """Count the users ``n`` for each pair of items from the list columns ``a`` and ``b``."""
    items_a, items_b = (pc.unique(pc.list_flatten(users[side])) for side in "ab")
    counts = np.zeros((len(items_a), len(items_b)))
    for start in range(0, len(users), _USERS_PER_BATCH):
        batch = users.slice(start, _USERS_PER_BATCH)
        (indices_a, x), (indices_b, y) = _indicator_matrix(
            batch["a"], items_a
        ), _indicator_matrix(batch["b"], items_b)
        counts[np.ix_(indices_a, indices_b)] += x.T @ y
    a, b = counts.nonzero()
    n = counts[a, b].astype(np.int64)
    return pa.table({"a": items_a.take(a), "b": items_b.take(b), "n": n})


def top_k_items(users: pa.Table, items: pa.Table, scorer: Scorer, k: int) -> pa.Table:
    """Return each user's top ``k`` items not in their ``seen`` list, breaking ties by item name."""
    items = items.sort_by("item")
    item_names = items["item"].combine_chunks()
    results = [
        pa.table({"uid": item_names[:0], "item": item_names[:0], "score": np.empty(0)})
    ]
    if not len(items):
        return results[0]
    score_batch = scorer(items)
    for start in range(0, len(users), _USERS_PER_BATCH):
        batch = users.slice(start, _USERS_PER_BATCH)
        scores = score_batch(batch)
        user_indices = np.arange(len(batch))
        scores[_find_positions(batch["seen"], item_names)] = -np.inf
        for _ in range(k):
            top_indices = scores.argmax(axis=1)
            columns = {
                "uid": batch["uid"],
                "item": item_names.take(top_indices),
                "score": scores[user_indices, top_indices],
            }
            results.append(pa.table(columns).filter(np.isfinite(columns["score"])))
            scores[user_indices, top_indices] = -np.inf
    return pa.concat_tables(results).combine_chunks()


def by_taste(items: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score by the dot product of the user and item factor vectors in ``taste``."""

    def to_factor_matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["taste"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )

    item_factors = to_factor_matrix(items).T
    return lambda users: to_factor_matrix(users) @ item_factors


def _find_positions(
    item_lists: pa.ChunkedArray, item_names: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and item index of each list element found in ``item_names``."""
    row_indices = np.repeat(
        np.arange(len(item_lists)),
        pc.list_value_length(item_lists).fill_null(0).to_numpy(),
    )
    item_indices = (
        pc.index_in(pc.list_flatten(item_lists), item_names).fill_null(-1).to_numpy()
    )
    return row_indices[item_indices >= 0], item_indices[item_indices >= 0]


def _indicator_matrix(
    item_lists: pa.ChunkedArray, item_names: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the items that occur and a binary matrix of lists by those items."""
    row_indices, item_indices = _find_positions(item_lists, item_names)
    unique_indices, col_indices = np.unique(item_indices, return_inverse=True)
    matrix = np.zeros((len(item_lists), len(unique_indices)), dtype=np.float32)
    matrix[row_indices, col_indices] = 1
    return unique_indices, matrix
