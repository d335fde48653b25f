"""Detect and remove evaluation benchmark passages in training documents.

Each document's words are streamed through a suffix automaton built from the benchmark, which tracks
the longest match at every word. The automaton is broadcast to avoid shuffling the documents.
"""

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trailmart.llm.automaton import (
    build_automaton,
    longest_matches,
    find_suffix_windows,
)
from trailmart.llm.batches import (
    ranges_to_mask,
    make_list_array,
    map_texts,
    find_runs,
    make_struct_array,
)
from trailmart.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    materialize,
    with_struct_fields,
    with_findings,
    make_temp_column_name,
)
from trailmart.llm.words import SPANS_SCHEMA, TokenizedTexts, byte_mask_excluding
from trailmart.plans.lineage import materialize_with_aggregates

# Words are runs of letters, digits and non-ASCII characters.
_WORD_BYTES = byte_mask_excluding(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_PASSAGE_WINDOWS = 4096

_HIT_FIELDS = f"hit_spans: {SPANS_SCHEMA}, item_ids: array<string>, longest_match: long"
_RESULT_TYPE = f"struct<n_words: long, n_hit: long, {_HIT_FIELDS}, clean_text: string>"


@dataclass(frozen=True)
class ContaminationLimits:
    """Thresholds for the minimum match length and the percentage of a document that may match.

    Each automaton indexes about ``shard_bytes`` of benchmark items. Larger benchmarks are sharded,
    which costs one pass over the documents per shard and does not affect the result.
    """

    window: int = 13
    max_hit_percent: int = 5
    shard_bytes: int = 4 << 20


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Drop contaminated documents and clean the text of the rest, without adding columns."""
    temp_col = make_temp_column_name()
    clean_docs = _with_contamination_struct(docs, benchmark, limits, temp_col).filter(
        ~col(temp_col)["contaminated"]
    )
    return clean_docs.withColumn("text", col(temp_col)["clean_text"]).drop(temp_col)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark rows ``(item_id, text)``.

    Texts are compared word by word, ignoring ASCII punctuation and ASCII case. A window is
    ``limits.window`` consecutive words of an item, or the whole item if it is shorter. A hit is a
    document word covered by a matching window. The added columns are:

    * ``n_words``, ``n_hit`` and ``hit_spans``: the word count, hit count and runs of hits;
    * ``item_ids``: the ids of items with a matching window, as sorted strings;
    * ``longest_match``: the length of the longest sequence of hits found in a single item; items
      over 4096 words are matched in overlapping passages of about that length;
    * ``contaminated``: whether there are hits and they reach ``max_hit_percent`` of all words;
    * ``clean_text``: the text with runs of ``window`` or more hits removed.

    Null and empty texts have no words, in both documents and items. Items with a null id produce
    hits but are not listed. Duplicate items count once, and duplicate documents are preserved.
    """
    temp_col = make_temp_column_name()
    return with_struct_fields(
        _with_contamination_struct(docs, benchmark, limits, temp_col), col(temp_col)
    ).drop(temp_col)


def _with_contamination_struct(
    docs: DataFrame, benchmark: DataFrame, limits: ContaminationLimits, output_col: str
) -> DataFrame:
    total_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "words")))
    passages, stats = materialize_with_aggregates(
        _split_into_passages(benchmark, limits.window), size=total_bytes
    )
    n_shards = max(ceil((stats["size"] or 0) / limits.shard_bytes), 1)
    shard_id = pmod(xxhash64("item_id", "words"), n_shards)
    *earlier_shards, last_shard = (
        passages.filter(shard_id == i) for i in range(n_shards)
    )

    result, earlier_hits = col(output_col), None
    if earlier_shards:
        docs = with_findings(
            docs, _scan_shards(docs, earlier_shards, limits.window), output_col
        )
        earlier_hits = result.dropFields(*DOC_KEY_COLUMNS)
    scanned = docs.withColumn(
        output_col, _scan(_broadcast_index(last_shard, limits.window), earlier_hits)
    )

    meets_threshold = (
        100 * result["n_hit"] >= limits.max_hit_percent * result["n_words"]
    )
    flagged_result = result.withField(
        "contaminated", (result["n_hit"] > 0) & meets_threshold
    )
    clean_text = coalesce(result["clean_text"], col("text"))
    return scanned.withColumn(
        output_col, flagged_result.withField("clean_text", clean_text)
    )


def _split_into_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into distinct ``(item_id, words)`` passages, overlapping so no window is lost."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, _WORD_BYTES, fold_case=True)
        return make_list_array(words.bounds, words.array())

    words = map_texts(lambda: tokenize, "array<string>", "text").alias("words")
    items = benchmark.select(col("item_id").cast("string"), words).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - window + 1, lit(1))
    start = explode(sequence(lit(1), last_start, lit(_PASSAGE_WINDOWS)))
    passage = F.slice("words", "start", _PASSAGE_WINDOWS + window - 1)
    return (
        items.withColumn("start", start)
        .select("item_id", passage.alias("words"))
        .distinct()
    )


def _broadcast_index(shard: DataFrame, window: int) -> Broadcast:
    rows, vocabulary = shard.collect(), {}
    items = [
        [vocabulary.setdefault(word, len(vocabulary)) for word in row["words"]]
        for row in rows
    ]
    index = {
        "automaton": build_automaton(items, window),
        "vocabulary": pa.array(list(vocabulary), pa.string()),
        "item_ids": [row["item_id"] for row in rows],
        "window": window,
        "shortest_window": min([window, *map(len, items)]),
    }
    return shard.sparkSession.sparkContext.broadcast(index)


def _scan_shards(docs: DataFrame, shards: list[DataFrame], window: int) -> DataFrame:
    """Aggregate hits across shards for each matching document, broadcasting one shard at a time."""
    shard_hits = []
    for shard in shards:
        index = _broadcast_index(shard, window)
        scanned = docs.select(*doc_key_exprs(), _scan(index).alias("found")).filter(
            "found.n_hit > 0"
        )
        shard_hits.append(
            materialize(scanned.select(*DOC_KEY_COLUMNS, "found.*").drop("clean_text"))
        )
        index.destroy()
    hits_by_doc = (
        reduce(DataFrame.union, shard_hits).distinct().groupBy(*DOC_KEY_COLUMNS)
    )
    return materialize(
        hits_by_doc.agg(
            flatten(collect_list("hit_spans")).alias("hit_spans"),
            flatten(collect_list("item_ids")).alias("item_ids"),
            F.max("longest_match").alias("longest_match"),
        )
    )


def _scan(index: Broadcast, earlier: Column | None = None) -> Column:
    earlier = lit(earlier).cast(f"struct<{_HIT_FIELDS}>")
    return map_texts(
        lambda: partial(_scan_slice, index.value), _RESULT_TYPE, "text", earlier
    )


def _scan_slice(index: dict, texts: pa.Array, earlier: pa.StructArray) -> pa.Array:
    """Find this shard's hits and merge in earlier ones; ``clean_text`` is null if unchanged."""
    words = TokenizedTexts(texts, _WORD_BYTES, fold_case=True)
    automaton = index["automaton"]
    spans, item_ids, max_lengths = earlier.flatten()
    hit_mask = words.flags(spans)
    item_ids = [set(ids or ()) for ids in item_ids.to_pylist()]
    max_lengths = max_lengths.fill_null(0).to_pylist()

    # An out-of-vocabulary word resets the automaton to its root, so only runs of in-vocabulary
    # words that are at least one window long need to be scanned.
    word_ids = pc.index_in(words.array(), index["vocabulary"]).fill_null(-1).to_numpy()
    starts, ends = _find_long_runs(
        word_ids >= 0, words.bounds, index["shortest_window"]
    )
    for text_idx, start, end in zip(
        words.text_of(starts).tolist(), starts.tolist(), ends.tolist()
    ):
        matches = longest_matches(automaton, word_ids[start:end].tolist())
        for match_end, (state, match_length) in enumerate(matches, start + 1):
            if match_length >= index["shortest_window"]:
                for width, item_idx in find_suffix_windows(
                    automaton, state, match_length
                ):
                    hit_mask[match_end - width : match_end] = True
                    item_ids[text_idx].add(index["item_ids"][item_idx])
                    hit_length = match_length if width == index["window"] else width
                    max_lengths[text_idx] = max(max_lengths[text_idx], hit_length)

    drop_mask = ranges_to_mask(
        *_find_long_runs(hit_mask, words.bounds, index["window"]), len(words)
    )
    return make_struct_array(
        n_words=words.counts,
        n_hit=words.count(hit_mask),
        hit_spans=words.spans(hit_mask),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        longest_match=pa.array(max_lengths, pa.int64()),
        clean_text=words.without(drop_mask),
    )


def _find_long_runs(
    mask: np.ndarray, bounds: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_runs(mask, bounds)
    is_long = ends - starts >= min_length
    return starts[is_long], ends[is_long]
