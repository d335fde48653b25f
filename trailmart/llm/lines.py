"""Deduplicate boilerplate lines shared by many documents, such as menus, notices and signatures.

Duplicate detection shuffles only line hashes. They are range-partitioned and sorted by document and
position, so a single pass over each partition sees the retained occurrence before its duplicates.
The result is one bitmap per document. Only built-in Spark functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    col,
    collect_list,
    dense_rank,
    desc_nulls_last,
    floor,
    length,
    lit,
    lower,
    map_from_entries,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from trailmart.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    doc_key_exprs,
    materialize,
    text_or_empty,
    with_findings,
    make_temp_column_name,
)
from trailmart.plans.joins import salts_per_key

_BLOCK_LINES = 64


def drop_repeated_lines(
    docs: DataFrame, with_counts: bool = True, **limits: int
) -> DataFrame:
    """Remove the duplicate lines that ``build_keep_bitmaps`` identifies with the given limits.

    No rows are dropped. A null or empty text counts as one line and is left unchanged.
    """
    return apply_keep_bitmaps(
        docs, materialize(build_keep_bitmaps(docs, **limits)), with_counts
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` per document with lines to drop.

    Lines are compared after trimming whitespace and lower-casing ASCII letters. If a line has at
    least ``min_chars`` characters and appears under at least ``min_documents`` ids, only its
    occurrences under the largest id are kept. Rows with the same id count as one document, and
    null is treated as the smallest id.

    ``keep`` maps the index of each 64-line block to a bitmask with a bit set for each retained
    line. Blocks with no dropped lines are omitted.
    """
    lines = materialize(_hash_lines(docs, min_chars))

    # Salt hot lines that would skew a partition and rank them per bucket first. Rows with enough
    # larger ids in their bucket are definite duplicates, so only the few others are ranked globally.
    n_salts = salts_per_key(lines, xxhash64("hash"))
    salt = pmod(F.hash(*DOC_KEY_COLUMNS, "position"), n_salts)
    hot_lines = materialize(
        _ranked(lines.filter(n_salts > 1).withColumn("piece", salt), "hash", "piece")
    )
    is_pruned = col("rank") > min_documents

    candidates = lines.filter(n_salts == 1).union(
        hot_lines.filter(~is_pruned).select(lines.columns)
    )
    doc_count = F.max("rank").over(Window.partitionBy("hash"))
    ranked = _ranked(candidates, "hash").withColumn("holders", doc_count)
    duplicates = ranked.filter((col("rank") > 1) & (col("holders") >= min_documents))
    line_key_cols = [*DOC_KEY_COLUMNS, "position"]
    return _aggregate_bitmaps(
        duplicates.select(line_key_cols).union(
            hot_lines.filter(is_pruned).select(line_key_cols)
        )
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter lines by bitmap, optionally adding ``n_lines`` (original count) and ``n_dropped``."""
    bitmap_col = make_temp_column_name()
    bitmap = col(bitmap_col)
    lines = split(text_or_empty(), "\n")

    def should_keep(_: Column, position: Column) -> Column:
        bitmask = try_element_at(bitmap["keep"], _block_index(position))
        return bitmask.isNull() | (bit_get(bitmask, position % _BLOCK_LINES) == 1)

    filtered_text = array_join(F.filter(lines, should_keep), "\n")
    columns = {"text": when(bitmap.isNull(), col("text")).otherwise(filtered_text)}
    if with_counts:
        columns["n_lines"] = size(lines).cast("long")
        columns["n_dropped"] = zeroifnull(bitmap["n_dropped"])
    return (
        with_findings(docs, bitmaps, bitmap_col).withColumns(columns).drop(bitmap_col)
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    split_docs = docs.select(*doc_key_exprs(), split("text", "\n").alias("lines"))
    lines = split_docs.select(
        *DOC_KEY_COLUMNS, posexplode_outer("lines").alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    digest = unhex(md5(_lower_ascii(stripped))).alias("hash")
    return lines.filter(length(stripped) >= min_chars).select(
        digest, *DOC_KEY_COLUMNS, "position"
    )


def _lower_ascii(line: Column) -> Column:
    """Lower-case A to Z, using the much slower ``translate`` only where ``lower`` is unsafe."""
    has_non_ascii = length(line) < octet_length(line)
    needs_translate = has_non_ascii & line.rlike(r"[^\x00-\x7F\p{Ll}\p{Lo}\p{P}]")
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(needs_translate, translated).otherwise(lower(line))


def _ranked(lines: DataFrame, *group: str) -> DataFrame:
    """Add ``rank``, the dense rank of each line within its group by descending ``doc_id``."""
    id_desc = desc_nulls_last("doc_id")
    partitioned = lines.repartitionByRange(*group).sortWithinPartitions(
        *group, id_desc, "position"
    )
    return partitioned.withColumn(
        "rank", dense_rank().over(Window.partitionBy(*group).orderBy(id_desc))
    )


def _block_index(position: Column) -> Column:
    return floor(position / _BLOCK_LINES).cast("int")


def _aggregate_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    position = col("position")
    bit = call_function("shiftleft", lit(1).cast("long"), position % _BLOCK_LINES)
    blocks = dropped_lines.groupBy(
        *DOC_KEY_COLUMNS, _block_index(position).alias("block")
    ).agg(bit_or(bit).alias("gone"))
    entries = sort_array(collect_list(struct("block", bitwise_not("gone"))))
    return blocks.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sum(bit_count("gone")).alias("n_dropped"),
        map_from_entries(entries).alias("keep"),
    )
