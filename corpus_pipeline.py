"""From raw documents to token ids: the stages that prepare a training corpus.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

The data directory contains ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes the
full output of the previous stage, and every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from trailmart.llm.bpe import BytePairCodec
from trailmart.llm.decontamination import decontaminate
from trailmart.llm.documents import WORD_PATTERN, materialize, text_or_empty
from trailmart.llm.language import keep_identified, learn_profiles
from trailmart.llm.lines import drop_repeated_lines
from trailmart.llm.near_duplicates import drop_near_duplicates
from trailmart.llm.queries import ENCODING_RANKS, read_corpus_table
from trailmart.session import start_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in ``lang``."""
    return keep_identified(docs, learn_profiles(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents from all but the last such document.

    Documents with no remaining words are dropped.
    """
    deduplicated = drop_repeated_lines(docs, with_counts=False)
    return _recompute_n_chars(deduplicated.filter(col("text").rlike(WORD_PATTERN)))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; strip benchmark passages from the rest."""
    return _recompute_n_chars(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    round_trip = (
        BytePairCodec.from_file(spark, ENCODING_RANKS).round_trip("text").alias("trip")
    )
    encoded = docs.select(
        "doc_id", round_trip, sha2(text_or_empty(), 256).alias("original")
    )
    return encoded.selectExpr(
        "doc_id",
        "trip.token_ids",
        "trip.n_tokens",
        "trip.decoded_sha256 = original as lossless",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result to shared storage, and return the final output.

    The first stage drops null and empty texts, and the third keeps one copy of duplicate rows. An
    empty input table produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(start_session("corpus_pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
