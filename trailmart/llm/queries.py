"""Named queries: functions of ``(spark, data_dir)`` over a directory of corpus Parquet tables.

Each query reports on every document. Long outputs are returned as SHA-256 digests, so two runs or
two implementations are cheap to compare. Where a query can be expressed in SQL, the constant next
to it holds a DuckDB version that the tests use as an independent reference.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from trailmart.llm.bpe import BytePairCodec
from trailmart.llm.decontamination import with_contamination
from trailmart.llm.documents import text_or_empty
from trailmart.llm.language import learn_profiles, with_language
from trailmart.llm.lines import drop_repeated_lines
from trailmart.llm.near_duplicates import near_duplicate_groups
from trailmart.llm.quality import evaluate_documents
from trailmart.llm.sketches import SimilarityConfig
from trailmart.llm.substrings import drop_repeated_passages
from trailmart.llm.surrogates import pseudonymize
from trailmart.llm.token_counts import count_tokens
from trailmart.plans.lineage import scratch_folder
from trailmart.sources.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report their positions.

    The key is read from the ``TRAILMART_SURROGATE_KEY`` environment variable. The default key is
    public, so it is only suitable for experimentation.
    """
    key = os.environ.get("TRAILMART_SURROGATE_KEY", "not a secret").encode()
    docs = pseudonymize(read_corpus_table(spark, data_dir), key)
    return docs.select("doc_id", "text", "n_replaced", "replaced")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
with texts as (
    select 'document' as side, doc_id, null as item_id, text from documents
    union all select 'item', null, item_id::varchar, text from benchmark
), split as materialized (
    select row_number() over () as n, side, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), widths as (
    select distinct least(len(words), 13) as width from split where side = 'item' and len(words) > 0
), placed as (
    select n, side, item_id, width, len(words) as n_words, unnest(words) as word,
        unnest(range(len(words))) as place
    from split join widths on side = 'document' or width = least(len(words), 13)
), windows as materialized (
    select *, string_agg(word, ' ') over (partition by n, width order by place
        rows between current row and width - 1 following) as content
    from placed qualify place + width <= n_words
), hit as (
    select d.n, i.item_id, unnest(range(d.place, d.place + d.width)) as place
    from windows d join windows i using (content) where d.side = 'document' and i.side = 'item'
), hits as (
    select n, count(distinct place) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hit group by n
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) as contaminated
from split left join hits using (n) where side = 'document'
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rule and host filters."""
    return evaluate_documents(read_corpus_table(spark, data_dir), "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (col("too_short") | col("repetitive")).alias("base_failed"),
        "kept",
        "host_failure_rate",
    )


QUALITY_VERDICTS_SQL = r"""
with split as materialized (
    select row_number() over () as n, doc_id, source,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
        [line for line in string_split(coalesce(text, ''), chr(10))
            if regexp_matches(line, '[^\x20\x09-\x0D]')] as lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) as n_symbols
    from documents
), placed as (
    select n, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place
    from split
), windows as (
    select *, string_agg(word, ' ') over (
        partition by n order by place rows between current row and 7 following) as content
    from placed qualify place + 8 <= n_words
), repeated as (
    select n, unnest(range(place, place + 8)) as place
    from (from windows qualify count(*) over (partition by n, content) > 1)
), repeats as (
    select n, count(distinct place) as places from repeated group by n
), signals as (
    select doc_id, source, len(words) as n_words, len(lines) as n_lines,
        coalesce(length(array_to_string(words, '')), 0) as word_chars, n_symbols,
        n_lines - len(list_distinct(lines)) as n_dup_lines, coalesce(places, 0) as n_repeat_words,
        n_words < 20 or 100 * n_repeat_words > 30 * n_words as base_failed,
        base_failed or 4 * n_symbols > n_words or 2 * n_dup_lines > n_lines
            or word_chars > 20 * n_words as failed
    from split left join repeats using (n)
), hosts as (
    select source, count(*) as size, count(*) filter (failed) / count(*) as rate
    from signals where source is not null group by source
), moments as (
    select avg(rate) as mean, avg(1 / size) as inverse,
        var_pop(rate) - mean * (1 - mean) * inverse as spread,
        if(spread > 0, mean * (1 - mean) * (1 - inverse) / spread - 1, 1000) as fitted,
        least(greatest(fitted, 2), 1000) as strength
    from hosts
), shrunk as (
    select source, (rate * size + mean * strength) / (size + strength) as host_failure_rate
    from hosts, moments
)
select doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    not failed and coalesce(host_failure_rate <= 0.5, true) as kept, host_failure_rate
from signals left join shrunk using (source)
"""


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1024-token context.

    The cache directory is ``spark.trailmart.tokenCache``, or a new empty one if that is not set.
    """
    cache_dir = spark.conf.get("spark.trailmart.tokenCache", None) or scratch_folder(
        spark, "tokens"
    )
    counts = count_tokens(
        read_corpus_table(spark, data_dir), COUNTING_TOKENIZER, cache_dir
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate connected component.

    Two texts are connected if their 4-word shingles have a Jaccard similarity of at least 80%.
    """
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "group_id as component_id",
        "doc_id <=> group_id as kept",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with 25% of documents held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = with_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = BytePairCodec.from_file(spark, ENCODING_RANKS).round_trip(
        "text", with_ids=False
    )
    encoded = read_corpus_table(spark, data_dir).select(
        "doc_id", round_trip.alias("trip")
    )
    return encoded.select("doc_id", "trip.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line counts and text digest after line deduplication.

    A long line that appears in three or more documents is kept only in the one with the highest id.
    """
    docs = drop_repeated_lines(read_corpus_table(spark, data_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
with split as materialized (
    select row_number() over () as n, doc_id, string_split(coalesce(text, ''), chr(10)) as lines
    from documents
), keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from (select n, doc_id, unnest(lines) as line, unnest(range(len(lines))) as place from split)
), common as (
    select key, max(doc_id) as keeper from (select distinct key, doc_id from keyed)
    where length(key) >= 20 group by key having count(*) >= 3
), judged as (
    select *, keeper is not null and doc_id is distinct from keeper as dropped
    from keyed left join common using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by place) filter (not dropped), ''))
        as kept_sha256
from judged group by n, doc_id
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and text digest after removing all repeated 35-grams."""
    docs = drop_repeated_passages(read_corpus_table(spark, data_dir), window=35)
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", digest)


DEDUPLICATED_PASSAGES_SQL = r"""
with split as materialized (
    select row_number() over () as n, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select n, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place
    from split
), windows as (
    select *, string_agg(word, ' ') over (
        partition by n order by place rows between current row and 34 following) as content
    from placed
), starts as (
    select *, place + 35 <= n_words and count(*) over (partition by content) > 1 as repeats
    from windows
), marked as (
    select *, bool_or(repeats) over (partition by n order by place rows 34 preceding) as removed
    from starts
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from (select n, doc_id from split) left join marked using (n) group by n, doc_id
"""
