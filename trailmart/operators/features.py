"""Per-user browsing features from visits with ``uid``, ``visit_ms`` and ``domain`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    log,
    sort_array,
    struct,
    when,
)

from trailmart.functions.times import DAY_NAMES, hour_of_day, weekday
from trailmart.functions.vectors import densify
from trailmart.operators.vocabulary import VOCABULARY_SIZE, build_vocabulary_from_counts
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize_as_table

# Inclusive UTC hour range of each day part.
DAY_PARTS = {"work": (9, 17), "evening": (18, 23)}

_TIME_COUNTS = {
    **{f"web_day_{name}": f"day = {day}" for day, name in enumerate(DAY_NAMES)},
    **{f"web_hour_{hour}": f"hour = {hour}" for hour in range(24)},
}


def time_features(visits: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Compute visit counts per UTC weekday and hour, and the shares in working and evening hours.

    Visits without a timestamp count only towards the shares' denominator. All 33 columns come from
    a single aggregation with a map-side combine.
    """
    return _time_counts(visits, keys).select(*keys, *_day_part_shares(), *_TIME_COUNTS)


def time_feature_drift(visits: DataFrame, split_ms: int, period_ms: int) -> DataFrame:
    """Measure drift in each time feature's distribution over users between consecutive periods.

    ``psi`` is the population stability index, using bins of width 0.1 for shares and log2 bins for
    counts, with additive smoothing of 0.5 per bin. A value above 0.25 usually calls for retraining.
    It is null if either period has no users.
    """
    visit_ms = col("visit_ms")
    period_visits = visits.filter(
        visit_ms.between(split_ms - period_ms, split_ms + period_ms - 1)
    )
    features = time_features(
        period_visits.withColumn("is_new", visit_ms >= split_ms), ["uid", "is_new"]
    )
    bin_expr = "floor(if(feature like 'web_fraction%', value * 10, log2(value + 0.5)))"
    bin_counts = (
        features.drop("uid")
        .unpivot("is_new", None, "feature", "value")
        .groupBy("feature", expr(bin_expr))
        .agg(expr("count_if(not is_new) as old"), expr("count_if(is_new) as new"))
    )
    old_share, new_share = (
        (col(period) + 0.5)
        / F.sum(col(period) + 0.5).over(Window.partitionBy("feature"))
        for period in ("old", "new")
    )
    return (
        bin_counts.withColumn(
            "shift", (new_share - old_share) * log(new_share / old_share)
        )
        .groupBy("feature")
        .agg(
            F.sum("old").alias("old_users"),
            F.sum("new").alias("new_users"),
            expr("if(least(sum(old), sum(new)) > 0, sum(shift), null) as psi"),
        )
    )


def sparse_vectors(visits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a sparse visit vector per user: ascending vocabulary ``indices`` and their ``counts``.

    Out-of-vocabulary visits are summed in ``n_unknown``. Visits are aggregated before being
    collected into arrays, so the vocabulary size bounds the number of entries per user.
    """
    vocabulary_lookup = Lookup(vocabulary.select("domain", "vector_index"), "domain")
    in_vocabulary = col("vector_index").isNotNull()
    return (
        vocabulary_lookup.join_counted(visits.select("uid", "domain"), "left")
        .groupBy("uid", "vector_index")
        .agg(F.sum("n").alias("n"))
        .groupBy("uid")
        .agg(
            sort_array(
                collect_list(when(in_vocabulary, struct("vector_index", "n")))
            ).alias("all"),
            F.sum(when(in_vocabulary, 0).otherwise(col("n"))).alias("n_unknown"),
        )
        .select(
            "uid",
            lit(vocabulary_lookup.n_rows).alias("vector_size"),
            col("all.vector_index").alias("indices"),
            col("all.n").alias("counts"),
            "n_unknown",
        )
    )


def user_features(
    visits: DataFrame, matrix: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Join time features, ``domain_features`` and all matrix columns for users in both inputs.

    Visits are scanned once and aggregated by user and domain. The vocabulary reads two columns of
    that result, and one further aggregation produces all features.
    """
    user_domain_counts = materialize_as_table(_time_counts(visits, ["uid", "domain"]))
    domain_totals = user_domain_counts.groupBy("domain").agg(
        F.sum("n_visits").alias("n_visits")
    )
    vocabulary_lookup = Lookup(
        build_vocabulary_from_counts(domain_totals, vocabulary_size), "domain"
    )
    vector_entry = when(
        col("vector_index").isNotNull(), struct("vector_index", "n_visits")
    )
    browsing_features = (
        vocabulary_lookup.join(user_domain_counts, "left", stored=True)
        .groupBy("uid")
        .agg(
            *(expr(f"sum({name}) as {name}") for name in ("n_visits", *_TIME_COUNTS)),
            sort_array(collect_list(vector_entry)).alias("domain_features"),
        )
        .select("uid", *_day_part_shares(), *_TIME_COUNTS, "domain_features")
    )
    # Keep the vectors sparse until after the join.
    sparse = col("domain_features")
    dense = densify(
        sparse["vector_index"], sparse["n_visits"], vocabulary_lookup.n_rows
    )
    # Force a sort-merge join. Zeros take almost no space on disk, so Spark would underestimate the
    # matrix from its file size and broadcast it.
    joined = browsing_features.join(matrix.hint("merge"), "uid")
    return joined.withColumn("domain_features", dense.cast("array<double>"))


def _time_counts(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    visit_ms = col("visit_ms")
    visit_times = visits.select(
        *keys, weekday(visit_ms).alias("day"), hour_of_day(visit_ms).alias("hour")
    )
    count_exprs = (
        expr(f"count_if({condition}) as {name}")
        for name, condition in _TIME_COUNTS.items()
    )
    return visit_times.groupBy(*keys).agg(count("*").alias("n_visits"), *count_exprs)


def _day_part_shares() -> list[Column]:
    shares = []
    for day_part, (first_hour, last_hour) in DAY_PARTS.items():
        sum_expr = " + ".join(
            f"web_hour_{hour}" for hour in range(first_hour, last_hour + 1)
        )
        shares.append(expr(f"({sum_expr}) / n_visits as web_fraction_{day_part}_hours"))
    return shares
