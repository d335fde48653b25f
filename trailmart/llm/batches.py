"""Helpers for running NumPy code over a text column in slices to bound memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

MAX_SLICE_ROWS = 512


def map_texts(
    func_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    text: Column | str,
    *extra_columns: Column,
    slice_bytes: int = 1 << 19,
    slice_rows: int = MAX_SLICE_ROWS,
) -> Column:
    """Apply a vectorized function to Arrow slices of a text column and any extra columns.

    Each task calls ``func_factory`` once to create the function. Null texts are passed to it as
    empty strings, and invalid UTF-8 as replacement characters.
    """

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func, columns = func or func_factory(), batch.flatten()
            for row_slice in iter_slices(columns[0], slice_bytes, slice_rows):
                yield func(*(column[row_slice] for column in columns))

    columns = [to_valid_utf8(text), *extra_columns]
    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in every filter on its result.
    return apply_in_slices.asNondeterministic()(arguments)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits; an oversized text gets its own slice."""
    offsets, start = to_utf8_buffers(texts)[1], 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their boundary offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting the values at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` covering the ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of runs of true values, splitting runs at the offsets."""
    current = np.append(mask, False)
    previous = np.append(False, mask)
    continues_run = current & previous
    continues_run[offsets] = False
    return np.flatnonzero(current ^ continues_run), np.flatnonzero(
        previous ^ continues_run
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
