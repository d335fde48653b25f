"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. A single pass reduces each text to a digest of its shingle set, 32 band keys and a 64-byte odd
   sketch. Identical sets are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes that share a band are candidate pairs. Odd sketches prune the dissimilar pairs, and the
   connected components of the remaining pairs form candidate clusters.
3. Text is fetched only for clustered nodes. Within each cluster, edges are verified against the
   full shingle sets, and the verified edges define the final groups.

Pages built from the same template land in the same buckets without being near-duplicates. Oversized
buckets are regrouped by their rarest shingles, which excludes the boilerplate and loses no edges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from trailmart.llm.batches import (
    make_list_array,
    map_texts,
    lengths_to_offsets,
    to_valid_utf8,
    expand_ranges,
    to_utf8_buffers,
)
from trailmart.llm.components import connected_components
from trailmart.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    sized_for,
    materialize,
    texts_with_findings,
    with_findings,
    make_temp_column_name,
)
from trailmart.llm.linking import Linker
from trailmart.llm.sketches import (
    SKETCH_TYPE,
    SimilarityConfig,
    hamming_distances,
    compute_shingle_sets,
    sketch_texts,
)
from trailmart.plans.joins import Lookup

# When sizing blocks, a long text counts as one document per this many bytes.
_BYTES_PER_MEMBER = 4096


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``group_id`` and
    ``kept``.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. A text shorter than
    the shingle size is a single shingle. A group is a connected component of similar pairs. Its
    ``group_id`` is its smallest document id, and that document is marked ``kept``.

    A null text, or one with no words, forms a singleton group. Null ids sort last when choosing the
    group id. If different texts share the smallest id, only one is kept. Duplicate rows get the
    same result. Other columns are ignored.

    Every edge is verified, and the false negative rate for a pair exactly at the threshold is at
    most about 1 in 100,000. A task holds about twice ``block_size`` documents at a time.
    """
    sketch = map_texts(lambda: partial(sketch_texts, similarity), SKETCH_TYPE, "text")
    weight = ceil(octet_length("text") / _BYTES_PER_MEMBER).alias("weight")
    sketches = docs.select(*doc_key_exprs(), weight, sketch.alias("made"))
    sketches = materialize(sketches.select(*DOC_KEY_COLUMNS, "weight", "made.*"))
    compact = partial(sized_for, n_rows=sketches.count())
    nodes = materialize(compact(_deduplicate_shingle_sets(sketches)))

    search = _ComponentSearch(docs, nodes, similarity, block_size)
    components = search.confirmed(search.clusters())

    group = coalesce("component", "node").alias("group")
    duplicates = nodes.join(components, "node", "left").filter(
        "component is not null or copies > 1"
    )
    duplicates = materialize(compact(duplicates.select("digest", "first", group)))
    canonical_by_group = Lookup(
        compact(duplicates.groupBy("group").agg(F.min("first").alias("head"))), "group"
    )
    canonical_by_digest = Lookup(
        canonical_by_group.join(duplicates, stored=True).select("digest", "head"),
        "digest",
    )
    joined = canonical_by_digest.join(
        sketches.select(*DOC_KEY_COLUMNS, "n_shingles", "digest"), "left", stored=True
    )
    canonical = coalesce("head", _doc_sort_key())
    return joined.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        canonical["doc_id"].alias("group_id"),
        (canonical == _doc_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, without adding columns.

    Rows with the same id and text are reduced to one per task, and only those rows are shuffled.
    """
    key_counts = (
        near_duplicate_groups(docs, similarity)
        .groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
    )
    findings = materialize(key_counts.filter("not kept or count > 1"))
    temp_col = make_temp_column_name()
    unique_docs = (
        with_findings(docs, findings, temp_col)
        .filter(col(temp_col).isNull())
        .drop(temp_col)
    )
    if (duplicate_keys := findings.filter("kept")).isEmpty():
        return unique_docs
    duplicates = (
        with_findings(docs, materialize(duplicate_keys), temp_col)
        .filter(col(temp_col).isNotNull())
        .drop(temp_col)
    )
    # Rows with the same id and text may differ in other columns, so break ties deterministically.
    key_window = Window.partitionBy("doc_id", xxhash64("text"))
    row_number = F.row_number().over(
        key_window.orderBy(xxhash64(struct("*").cast("string")))
    )
    return unique_docs.union(
        duplicates.withColumn(temp_col, row_number)
        .filter(col(temp_col) == 1)
        .drop(temp_col)
    )


def _doc_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), *DOC_KEY_COLUMNS)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(_doc_sort_key()).alias("first"),
            count("*").alias("copies"),
            F.max("weight").alias("weight"),
            first("bands").alias("bands"),
            first("sketch").alias("sketch"),
        )
    )
    # Node ids depend on row order, but they are materialized before anything uses them.
    return distinct_sets.withColumn("node", monotonically_increasing_id())


@dataclass(frozen=True)
class _ComponentSearch:
    """Groups distinct shingle sets into components, as rows of ``node`` and ``component``."""

    docs: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig
    block_size: int

    def clusters(self) -> DataFrame:
        """Return the connected components of pairs that share a band and have similar sketches."""
        band_members = self.nodes.selectExpr(
            "explode(bands) as group", "node", "1 as weight"
        )
        linker = Linker(
            self.nodes.select("node", "sketch"),
            partial(_make_sketch_predicate, self.similarity),
        )
        edges = linker.links(
            self._in_blocks(band_members),
            lambda skewed_nodes: self._by_rare_shingle(self._texts(skewed_nodes)),
        )
        return connected_components(edges)

    def confirmed(self, clusters: DataFrame) -> DataFrame:
        """Return the connected components within each cluster, using exact Jaccard similarity."""
        texts = self._texts(clusters.withColumnRenamed("component", "group"))
        linker = Linker(
            texts["node", "sketch", "text"],
            partial(_make_exact_predicate, self.similarity),
        )
        edges = linker.links(
            self._in_blocks(texts),
            lambda skewed_nodes: self._by_rare_shingle(
                texts.join(skewed_nodes, "node")
            ),
        )
        return connected_components(edges)

    def _texts(self, target_nodes: DataFrame) -> DataFrame:
        """Add ``weight``, ``sketch`` and ``text`` to distinct nodes and materialize the result."""
        columns = [
            *target_nodes.columns,
            "weight",
            "sketch",
            "first.doc_id",
            "first.text_hash",
        ]
        metadata = self.nodes.join(target_nodes, "node").select(columns)
        metadata = materialize(sized_for(metadata, self.nodes.count()))
        matched = texts_with_findings(self.docs, metadata, "of")
        return materialize(
            matched.select("of.*", to_valid_utf8("text").alias("text")).dropDuplicates(
                ["node"]
            )
        )

    def _in_blocks(
        self, members: DataFrame, group_filter: Column | None = None
    ) -> DataFrame:
        """Return the members of multi-node groups, deduplicating groups with identical members."""
        group_stats = members.groupBy("group").agg(
            count("*").alias("size"),
            least(ceil(F.sum("weight") / self.block_size), count("*")).alias("blocks"),
            bit_xor(xxhash64("node")).alias("members"),
            (lit(True) if group_filter is None else group_filter).alias("needed"),
        )
        by_membership = group_stats.filter("size > 1 and needed").groupBy(
            "size", "blocks", "members"
        )
        groups = Lookup(
            by_membership.agg(F.min("group").alias("group")).drop("members"), "group"
        )
        return groups.join(members.select("group", "node"), stored=True)

    def _by_rare_shingle(self, texts: DataFrame) -> DataFrame:
        """Regroup texts by prefix filtering (Xiao et al., 2008); every similar pair shares a group.

        With shingles ordered from rare to common, the first shingle that two similar sets share
        falls within a prefix of both, and within an even shorter prefix of the smaller set.
        """
        to_shingles = partial(_shingle_lists, self.similarity)
        shingle_sets = texts.select(
            "node", "weight", map_texts(lambda: to_shingles, "array<long>", "text")
        )
        node_shingles = materialize(
            shingle_sets.toDF("node", "weight", "shingles").selectExpr(
                "node", "weight", "size(shingles) as n", "explode(shingles) as group"
            )
        )
        shared_shingles = Lookup(
            node_shingles.groupBy("group").count().filter("count > 1"), "group"
        )

        # Unshared shingles are the rarest, so ranking by descending frequency can ignore them.
        by_frequency_desc = Window.partitionBy("node").orderBy(desc("count"), "group")
        suffix_length = F.row_number().over(by_frequency_desc).cast("long")
        min_percent = self.similarity.min_percent
        prefixes = shared_shingles.join(node_shingles, stored=True).withColumn(
            "onwards", suffix_length
        )
        prefixes = materialize(prefixes.filter(f"100 * onwards >= {min_percent}L * n"))
        in_short_prefix = expr(
            f"{100 + min_percent} * onwards >= {2 * min_percent}L * n"
        )
        return self._in_blocks(prefixes, bool_or(in_short_prefix))


def _shingle_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, offsets = compute_shingle_sets(texts, similarity.shingle_words)
    return make_list_array(offsets, shingles.view(np.int64))


def _make_sketch_predicate(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Callable:
    sketches = to_utf8_buffers(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
    max_distance = similarity.max_odd_bits
    return (
        lambda row, candidates: hamming_distances(sketches[row], sketches[candidates])
        <= max_distance
    )


def _make_exact_predicate(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> Callable:
    sketch_predicate = _make_sketch_predicate(similarity, tile)
    shingles, offsets = compute_shingle_sets(tile["text"], similarity.shingle_words)
    distinct, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(distinct), -1, np.int32)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        mask = sketch_predicate(row, candidates)
        if len(candidates := candidates[mask]):
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            in_both = (
                last_seen_row[
                    shingles[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection = np.add.reduceat(
                in_both, lengths_to_offsets(sizes[candidates])[:-1]
            )
            union = sizes[row] + sizes[candidates] - intersection
            mask[np.flatnonzero(mask)] = (
                100 * intersection >= similarity.min_percent * union
            )
        return mask

    return is_similar
