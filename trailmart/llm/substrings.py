"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Shuffling every sliding window of words would move many times the size of the corpus. Instead:

1. Recompression assigns each window an anchor, a high-level symbol common to all occurrences of the
   window. Consecutive windows with the same anchor, typically about a dozen, form a segment.
2. Segments are counted by anchor and content hash. If a segment occurs more than once, all of its
   windows are duplicates, which covers exact copies and the interior of long repeats. If its anchor
   occurs nowhere else, all of its windows are unique (``cleared``).
3. This leaves the boundaries of repeats, where different segments share an anchor. Only these
   windows are counted individually, by 128-bit fingerprint, and marked unique if they occur once.
4. The words of all windows not marked unique are removed.

Counts are partially aggregated before the shuffle, and only unique ranges are joined back to their
documents. A passage found in a third of all documents thus reduces to a few rows and causes no
join skew.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    pmod,
    sort_array,
)

from trailmart.llm.batches import (
    find_run_starts,
    ranges_to_mask,
    map_texts,
    to_valid_utf8,
    iter_slices,
    make_struct_array,
)
from trailmart.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    materialize,
    texts_with_findings,
    with_struct_fields,
    with_findings,
    make_temp_column_name,
)
from trailmart.llm.recompression import MAX_WINDOW, find_window_anchors
from trailmart.llm.words import (
    HASH_MULTIPLIERS,
    SPANS_SCHEMA,
    TokenizedTexts,
    hash_word_ranges,
)
from trailmart.plans.joins import salts_per_key

_SLICE_BYTES = 1 << 18
_SPAN_FIELDS = ("first", "end")
_RESULT_TYPE = f"struct<text: string, n_words: long, n_removed: long, removed_spans: {SPANS_SCHEMA}>"


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original
    input, and all occurrences are removed, including those within one document. Whitespace around a
    removed span is preserved. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``.

    No rows are dropped. Null texts and texts shorter than a window are unchanged. Duplicate rows
    count as repeats of each other, regardless of their IDs.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {MAX_WINDOW} words")
    classified = materialize(_classify_spans(docs, window))
    unique_spans = classified.select(*DOC_KEY_COLUMNS, "cleared").union(
        _resolve_uncertain_windows(docs, classified, window)
    )
    findings = materialize(
        unique_spans.groupBy(*DOC_KEY_COLUMNS).agg(
            flatten(collect_list("cleared")).alias("cleared")
        )
    )

    temp_col = make_temp_column_name()
    result = map_texts(
        lambda: partial(_remove_repeated_spans, window),
        _RESULT_TYPE,
        "text",
        col(temp_col)["cleared"],
    )
    docs = with_findings(docs, findings, temp_col).withColumn(temp_col, result)
    text = coalesce(col(temp_col)["text"], col("text"))
    return with_struct_fields(docs, col(temp_col).withField("text", text)).drop(
        temp_col
    )


def _classify_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's unique (``cleared``) and uncertain (``doubtful``) window starts.

    An uncertain window may have its duplicate inside a repeated segment, so ``witnesses`` lists one
    occurrence of each repeated segment that shares its anchor with another segment.
    """
    segments = _aggregate_ranges_by_key(
        docs, partial(_emit_segments, window), ["anchor", "words"]
    )
    segments = materialize(segments.drop("words"))
    # An anchor frequent enough to be salted is already known to be shared.
    n_salts = salts_per_key(segments, col("anchor"))
    by_anchor = Window.partitionBy(
        "anchor", pmod(F.hash(*DOC_KEY_COLUMNS, "first"), n_salts)
    )
    flagged = segments.withColumn(
        "shared", (n_salts > 1) | (count("*").over(by_anchor) > 1)
    )
    return _merge_ranges_by_document(
        flagged,
        cleared="not shared and n = 1",
        doubtful="shared and n = 1",
        witnesses="shared and n > 1",
    )


def _resolve_uncertain_windows(
    docs: DataFrame, classified: DataFrame, window: int
) -> DataFrame:
    """Return each document's uncertain window starts that prove unique, as ``cleared``."""
    candidates = classified.filter("size(doubtful) + size(witnesses) > 0").drop(
        "cleared"
    )
    texts = texts_with_findings(docs, candidates, "of")
    range_cols = ("of.doubtful", "of.witnesses")
    windows = _aggregate_ranges_by_key(
        texts, partial(_emit_windows, window), ["high", "low"], *range_cols
    )
    return _merge_ranges_by_document(windows.filter("n = 1"), cleared="true")


def _aggregate_ranges_by_key(
    docs: DataFrame, emit: Callable, keys: list[str], *extra_cols: str
) -> DataFrame:
    """Return the count ``n`` and one representative range of window starts per emitted key."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                doc_id, text_hash, texts, *extra_arrays = batch[rows].columns
                words = TokenizedTexts(texts)
                starts, ends, *counts_and_keys = emit(words, *extra_arrays)
                text_idx = words.text_of(starts)
                positions = (
                    np.int32(pos - words.bounds[text_idx]) for pos in (starts, ends)
                )
                columns = [doc_id.take(text_idx), text_hash.take(text_idx), *positions]
                columns += [values.view(np.int64) for values in counts_and_keys]
                yield pa.record_batch(
                    columns, [*DOC_KEY_COLUMNS, "first", "end", "n", *keys]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, text_hash long, first int, end int, n long"
    df = docs.select(*doc_key_exprs(), to_valid_utf8("text").alias("text"), *extra_cols)
    df = df.mapInArrow(
        emit_occurrences, ", ".join([fields, *(f"{key} long" for key in keys)])
    )
    location_aggs = [
        first(column).alias(column) for column in (*DOC_KEY_COLUMNS, "first", "end")
    ]
    return df.groupBy(*keys).agg(F.sum("n").alias("n"), *location_aggs)


def _merge_ranges_by_document(ranges: DataFrame, **conditions: str) -> DataFrame:
    """Collect each document's matching ranges into a column per condition, merging adjacent ones."""

    def merge_ranges(condition: str) -> Column:
        starts, ends = (
            expr(f"collect_list({e}) filter (where {condition})") for e in _SPAN_FIELDS
        )
        bounds = (
            sort_array(array_except(a, b)) for a, b in ((starts, ends), (ends, starts))
        )
        return arrays_zip(*bounds).cast(SPANS_SCHEMA)

    agg_exprs = (
        merge_ranges(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        ranges.repartition(*DOC_KEY_COLUMNS).groupBy(*DOC_KEY_COLUMNS).agg(*agg_exprs)
    )


def _window_start_mask(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return a mask of the words that start a full window within their own text."""
    starts = words.bounds[:-1]
    return ranges_to_mask(
        starts, np.maximum(words.bounds[1:] - window + 1, starts), len(words)
    )


def _emit_segments(window: int, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
    hashes = words.hashes()
    window_starts = np.flatnonzero(_window_start_mask(words, window))
    anchor_ids, anchor_keys = find_window_anchors(hashes, window)
    run_starts = find_run_starts(anchor_ids[window_starts])
    starts = window_starts[run_starts]
    ends = starts + np.diff(run_starts, append=len(window_starts))
    content_hashes = hash_word_ranges(
        hashes, starts, ends + window - 1, HASH_MULTIPLIERS[2]
    )
    return (
        starts,
        ends,
        np.ones_like(starts),
        anchor_keys[anchor_ids[starts]],
        content_hashes,
    )


def _emit_windows(
    window: int, words: TokenizedTexts, doubtful: pa.ListArray, witnesses: pa.ListArray
) -> tuple[np.ndarray, ...]:
    counts = words.flags(doubtful) + 2 * words.flags(witnesses)
    hashes = words.hashes()
    starts = np.flatnonzero(counts)
    hash_halves = (
        hash_word_ranges(hashes, starts, starts + window, base)
        for base in HASH_MULTIPLIERS[::2]
    )
    return starts, starts + 1, counts[starts], *hash_halves


def _remove_repeated_spans(
    window: int, texts: pa.Array, cleared: pa.ListArray
) -> pa.Array:
    words = TokenizedTexts(texts)
    starts = np.flatnonzero(_window_start_mask(words, window) & ~words.flags(cleared))
    is_repeated = ranges_to_mask(starts, starts + window, len(words))
    return make_struct_array(
        text=words.without(is_repeated),
        n_words=words.counts,
        n_removed=words.count(is_repeated),
        removed_spans=words.spans(is_repeated),
    )
