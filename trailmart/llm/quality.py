"""Rule-based quality filtering of documents and their source hosts.

If a host serves mostly low-quality pages, even the pages that pass the rules are rejected. Failure
rates are noisy for small hosts, so each rate is shrunk towards a beta prior fitted to all hosts.
Only built-in Spark functions are used, and no text is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from trailmart.llm.documents import WORD_PATTERN, materialize, text_or_empty
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize_with_aggregates

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed for a host."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when a row's signals violate it."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "many_symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "many_dup_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "long_words": col("word_chars") > self.max_mean_word_length * n_words,
        }


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality signals, rule violations, host result and ``kept`` for each input row.

    A document is kept if it passes every rule and its host is kept. For documents with URLs, pass a
    domain function from ``trailmart.functions.urls`` as the host. If the host is null, only the
    document rules apply. Null and empty texts fail as too short. Duplicate rows each count towards
    their host's failure rate. Other columns are ignored.
    """
    flags = rules.failures()
    flagged_docs = compute_document_signals(
        docs, host, rules.repeat_window
    ).withColumns(flags)
    flagged_docs = materialize(
        flagged_docs.withColumn("failed", reduce(or_, map(col, flags)))
    )
    host_results = evaluate_hosts(flagged_docs, rules).select(
        "host", "host_failure_rate", "host_kept"
    )
    joined = Lookup(host_results, "host").join(flagged_docs, "left", stored=True)
    return joined.withColumn("kept", ~col("failed") & coalesce("host_kept", lit(True)))


def compute_document_signals(
    docs: DataFrame, host: Column | str, repeat_window: int
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the counts used by the rules. Blank lines are not counted."""
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        (col(host) if isinstance(host, str) else host).alias("host"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(
            col("words"), lambda words: _count_repeated_words(words, repeat_window)
        ),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )


def evaluate_hosts(
    flagged_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each host's document count, failures per rule, smoothed rate and ``host_kept``."""
    host_stats = (
        flagged_docs.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_documents"),
            *(
                count_if(flag).alias(f"n_{flag}")
                for flag in ["failed", *rules.failures()]
            ),
        )
    )
    n_docs = col("n_documents")
    n_failed = col("n_failed")
    host_stats, moments = materialize_with_aggregates(
        host_stats,
        mean=avg(n_failed / n_docs),
        variance=var_pop(n_failed / n_docs),
        mean_inverse_size=avg(1 / n_docs),
    )
    alpha, beta = fit_beta_prior(
        **{name: value or 0.0 for name, value in moments.items()}
    )
    smoothed_rate = (n_failed + alpha) / (n_docs + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_kept": smoothed_rate <= rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(
    mean: float, variance: float, mean_inverse_size: float
) -> tuple[float, float]:
    """Fit a beta prior for the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so that the largest does not dominate the prior. Only variance in
    excess of sampling variance reflects real differences between hosts.
    """
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_size
    strength = (
        bernoulli_var * (1 - mean_inverse_size) / excess_var - 1
        if excess_var > 0
        else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    A linear-time hash check rules out most texts. The rest sort their n-grams as strings.
    """
    starts = sequence(lit(0), size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(ngram_size)]

    def make_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(ngrams, i - 1)["text"], get(ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        lengths = transform(
            positions,
            lambda pos, i: least(get(positions, i + 1) - pos, lit(ngram_size)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    repeat_starts = _let(
        sort_array(transform(starts, make_ngram_struct)), find_repeat_starts
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(size(array_distinct(hashes)) > size(words) - ngram_size, 0)
        .otherwise(_let(repeat_starts, count_covered_words))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for each element visited."""
    return transform(array(value), body)[0]
