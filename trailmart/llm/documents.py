"""Shared helpers for document operators: document keys and joining findings back to documents.

A document table has at least the columns ``doc_id`` and ``text``. Ids may be null or duplicated,
so documents are keyed by id and text hash, and rows with the same key are treated identically.
Operators that add columns overwrite existing columns of the same name and preserve the rest.
"""

import uuid
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from trailmart.plans.bloom import KEYS_PER_WORD, with_bloom_match
from trailmart.plans.joins import broadcast_limit
from trailmart.plans.lineage import materialize_as_table

DOC_KEY_COLUMNS = ("doc_id", "text_hash")

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOOM_FILTER_ROW_BYTES = 32
_ROWS_PER_FILE = 250_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` for a document table."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage so they survive executor loss and have accurate size stats.

    Upstream shuffle files are cleaned up immediately instead of at a later garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sized_for(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce to a partition count suited to ``n_rows``, but not below one per core.

    Assumes narrow, evenly distributed rows. Every task writes a file, and for a small table
    hundreds of files cost more than the computation itself.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, ceil(n_rows / _ROWS_PER_FILE)))


def with_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join materialized findings as the struct ``output_col``, which is null if unmatched.

    ``findings`` must be unique on ``DOC_KEY_COLUMNS``. If its files are below the broadcast
    threshold, no text is shuffled. Otherwise texts are shuffled by that key, which avoids skew from
    duplicate texts or documents from the same source.
    """
    finding = col(output_col)
    join_condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        xxhash64("text") == finding["text_hash"]
    )
    return docs.join(
        findings.select(F.struct("*").alias(output_col)), join_condition, "left"
    )


def texts_with_findings(
    docs: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the struct ``output_col`` for documents that have findings.

    If a Bloom filter of their keys fits below the broadcast threshold, it is used to drop most
    other texts before the shuffle.
    """
    texts = docs.select(*doc_key_exprs(), "text")
    n_keys = findings.count()
    max_bloom_words = broadcast_limit(docs.sparkSession) // _BLOOM_FILTER_ROW_BYTES
    n_bloom_words = min(max_bloom_words, ceil(n_keys / KEYS_PER_WORD.start))
    if n_keys < n_bloom_words * KEYS_PER_WORD.stop:
        texts = with_bloom_match(
            texts, findings, xxhash64(*DOC_KEY_COLUMNS), n_bloom_words, output_col
        ).filter(output_col)
    return with_findings(texts["doc_id", "text"], findings, output_col).filter(
        col(output_col).isNotNull()
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a column."""
    temp_col = make_temp_column_name()
    docs_with_struct = docs.withColumn(temp_col, struct)
    fields = docs_with_struct.schema[temp_col].dataType.names
    return docs_with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
