"""Test corpus queries against reference SQL and all operators against shared edge cases."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from tests.llm.corpus import BENCHMARK_SCHEMA, TEXTS_SCHEMA, generate_words, text_of
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from trailmart.llm import queries
from trailmart.llm.decontamination import decontaminate, with_contamination
from trailmart.llm.language import keep_identified, with_language
from trailmart.llm.lines import drop_repeated_lines
from trailmart.llm.near_duplicates import drop_near_duplicates
from trailmart.llm.quality import evaluate_documents
from trailmart.llm.substrings import drop_repeated_passages
from trailmart.llm.surrogates import pseudonymize
from trailmart.llm.token_counts import count_tokens
from trailmart.plans.lineage import scratch_folder

# Output and intermediate column names, plus some names that require quoting.
CONFLICTING_COLUMNS = """text_hash hash position rank keep kept n_words n_lines n_dropped n_hit n_removed score
    host words lines content n_tokens group node first digest found kind value cleared replaced
    count contaminated clean_text of _salt _0 a.b a`b""".split()

PROFILES = {"xx": ["w", " w", *"abcdefghij"]}


def make_benchmark(docs):
    return make_df(
        docs.sparkSession, BENCHMARK_SCHEMA, [(1, text_of(generate_words(3, 20)))]
    )


OPERATORS = {
    "surrogates": lambda docs: pseudonymize(docs, b"made-up key"),
    "contamination": lambda docs: with_contamination(docs, make_benchmark(docs)),
    "decontaminate": lambda docs: decontaminate(docs, make_benchmark(docs)),
    "quality": lambda docs: evaluate_documents(docs, lit("site")),
    "token_counts": lambda docs: count_tokens(
        docs, queries.COUNTING_TOKENIZER, scratch_folder(docs.sparkSession, "cache")
    ),
    "near_duplicates": drop_near_duplicates,
    "language": lambda docs: with_language(docs, PROFILES),
    "language_filter": lambda docs: keep_identified(docs, PROFILES, min_score=0.01),
    "lines": drop_repeated_lines,
    "passages": drop_repeated_passages,
}


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "quality_verdicts",
        "deduplicated_lines",
        "deduplicated_passages",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    result = getattr(queries, name)(spark, corpus_dir)
    assert_matches_sql(result, corpus_dir, getattr(queries, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_extra_columns_do_not_affect_results(spark, operator):
    texts = [text_of(generate_words(seed, 60)) for seed in (1, 1, 1, 2, 3)]
    docs = make_df(spark, TEXTS_SCHEMA, list(enumerate([*texts, None])))
    baseline_df = operator(docs)
    wide_df = operator(
        docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit(1), "doc_id"))
        )
    )
    assert (
        collect_sorted_rows(wide_df.select(baseline_df.columns))
        == collect_sorted_rows(baseline_df)
        != []
    )
    if "text" in baseline_df.columns:
        assert sorted(wide_df.columns) == sorted(
            {*baseline_df.columns, *CONFLICTING_COLUMNS}
        )


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_large_texts_and_invalid_utf8(spark, operator):
    # The second text is deliberately not valid UTF-8.
    texts = [
        text_of(generate_words("long", 200_000)).encode(),
        b"wa \xff\xc3 wb",
        b"wa " * 100_000,
    ]
    docs = make_df(spark, "doc_id long, text binary", list(enumerate(texts)))
    result = operator(docs.withColumn("text", col("text").cast("string")))
    assert (
        collect_sorted_rows(result.select("doc_id", F.hash("*")))[-1][0] == 2
        and result.count() == 3
    )


def lose_executor_after(step, spark):
    """Wrap ``step`` to drop all shuffle output and cached blocks after it runs."""

    def wrapper(*args, **kwargs):
        result = step(*args, **kwargs)
        context = spark.sparkContext._jsc
        context.env().mapOutputTracker().removeOutputsOnExecutor("driver")
        for rdd_id in context.getPersistentRDDs():
            context.env().blockManager().removeRdd(rdd_id)
        return result

    return wrapper


@pytest.mark.parametrize(
    "name",
    "surrogates decontaminate quality token_counts near_duplicates lines passages".split(),
)
def test_task_failures_and_executor_loss_do_not_affect_results(
    spark, monkeypatch, name
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a deliberate failure")

    texts = [
        text_of(generate_words(i % 4, 90 + i // 8), [f"made.up{i % 2}@a.example"])
        for i in range(20)
    ]
    docs = make_df(spark, TEXTS_SCHEMA, list(enumerate(texts * 2)))
    expected = collect_sorted_rows(OPERATORS[name](docs))
    for cls, method_name in ((DataFrameWriter, "parquet"), (type(docs), "checkpoint")):
        monkeypatch.setattr(
            cls, method_name, lose_executor_after(getattr(cls, method_name), spark)
        )
    result = OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema))
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.predicted_languages,
        queries.encoded_documents,
    ],
)
def test_query_runs_in_single_pass_without_shuffle(spark, awkward_corpus, query):
    plan = get_physical_plan(query(spark, awkward_corpus).filter("doc_id > 3"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
