"""Columnar Parquet encoding and decoding of very wide count tables, using Arrow inside tasks.

Spark processes data row by row. With thousands of columns, every cell causes a CPU cache miss, and
the row groups it writes are so small that files contain more metadata than data.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Soft limits: a new file starts after the batch that reaches either one.
_USERS_PER_FILE = 100_000
_CELLS_PER_FILE = 1_000_000

_USERS_PER_STEP, _COLUMNS_PER_STEP = 32_768, 128


class ParquetFiles(NamedTuple):
    """A table represented as one row per Parquet file, with the file's bytes in ``content``."""

    rows: DataFrame


def to_parquet_files(sparse_df: DataFrame, names: Sequence[str]) -> ParquetFiles:
    """Encode sparse per-user counts as the Parquet files of a wide table.

    Each input row has ``uid``, an array ``position`` of indices into ``names``, and the matching
    counts ``n``. The first file has no rows, so the schema is preserved even for an empty table.
    """
    schema = pa.schema([("uid", pa.string()), *((name, pa.int64()) for name in names)])

    def encode_schema(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_parquet(schema.empty_table()) for _ in batches)

    def encode_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _encode_parquet(_to_wide_table(block, schema))
            for block in _iter_blocks(batches)
        )

    single_row_df = sparse_df.sparkSession.range(1, numPartitions=1)
    schema_file = single_row_df.mapInArrow(encode_schema, "content binary")
    return ParquetFiles(
        schema_file.union(sparse_df.mapInArrow(encode_data, "content binary"))
    )


def read_positive_cells(files: ParquetFiles, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns to ``uid``, ``column_name`` and ``n``, keeping positive counts."""
    requested_cols = set(names)

    def decode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            count_cols = [
                name for name in file.schema_arrow.names if name in requested_cols
            ]
            for start in (
                range(0, len(count_cols), _COLUMNS_PER_STEP)
                if file.num_row_groups
                else ()
            ):
                columns = ["uid", *count_cols[start : start + _COLUMNS_PER_STEP]]
                file_batches = file.iter_batches(
                    _USERS_PER_STEP, columns=columns, use_threads=False
                )
                yield from map(_extract_positive_cells, file_batches)

    return files.rows.mapInArrow(
        decode_cells, "uid string, column_name string, n bigint"
    )


def _extract_positive_cells(step: pa.RecordBatch) -> pa.RecordBatch:
    counts = step.drop_columns("uid")
    columns = [column.fill_null(0).to_numpy() for column in counts.columns]
    row_indices = [np.flatnonzero(column > 0) for column in columns]
    col_indices = np.repeat(np.arange(len(row_indices)), list(map(len, row_indices)))
    return pa.record_batch(
        {
            "uid": step["uid"].take(np.concatenate(row_indices)),
            "column_name": pa.array(counts.column_names).take(col_indices),
            "n": np.concatenate(
                [column[indices] for column, indices in zip(columns, row_indices)]
            ),
        }
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    block, n_users, n_cells = [], 0, 0
    for batch in batches:
        block.append(batch)
        n_users = n_users + len(batch)
        n_cells = n_cells + len(batch["n"].flatten())
        if n_users >= _USERS_PER_FILE or n_cells >= _CELLS_PER_FILE:
            yield pa.Table.from_batches(block)
            block, n_users, n_cells = [], 0, 0
    if n_users:
        yield pa.Table.from_batches(block)


def _to_wide_table(users: pa.Table, schema: pa.Schema) -> pa.Table:
    """Pivot sparse counts to a wide table. Runs of zeros are views of one array to save memory."""
    row_indices = np.repeat(
        np.arange(len(users)), pc.list_value_length(users["n"]).to_numpy()
    )
    col_indices, counts = (
        pc.list_flatten(users[name]).to_numpy() for name in ("position", "n")
    )
    order = col_indices.argsort(kind="stable")
    col_offsets = np.searchsorted(col_indices[order], np.arange(len(schema)))

    zeros = pa.array(np.zeros(len(users), np.int64))
    get_zeros = cache(lambda n: zeros[:n])
    get_cell = cache(lambda n: pa.array([n], pa.int64()))

    def build_column(indices: np.ndarray) -> pa.ChunkedArray:
        gaps = np.diff(row_indices[indices], prepend=-1, append=len(users)) - 1
        chunks = [None] * (len(gaps) + len(indices))
        chunks[::2], chunks[1::2] = map(get_zeros, gaps.tolist()), map(
            get_cell, counts[indices].tolist()
        )
        return pa.chunked_array(chunks, pa.int64())

    columns = (build_column(order[start:end]) for start, end in pairwise(col_offsets))
    return pa.table([users["uid"], *columns], schema=schema)


def _encode_parquet(table: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pq.ParquetWriter(sink, table.schema, store_schema=False) as writer:
        if len(table):
            writer.write_table(table)
    return pa.record_batch({"content": [sink.getvalue().to_pybytes()]})
