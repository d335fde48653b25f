"""Test that estimates stay within their stated error bounds, even when sketches are at capacity."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    DAY_MS,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_sql,
    require_sample_dir,
)
from trailmart import schemas
from trailmart.operators import reach, sales
from trailmart.queries import estimates


def test_reach_is_exact_for_small_counts(spark, awkward_dir, join_strategy):
    result = estimates.domain_reach_approx(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, estimates.EXACT_DOMAIN_REACH_SQL)
    result = estimates.rolling_reach_approx(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, estimates.EXACT_ROLLING_REACH_SQL)


def test_large_reach_is_within_tolerance_and_ignores_duplicates_and_order(spark):
    visits = spark.range(120_000).selectExpr(
        "string(id) as uid", "string(id % 2) as domain"
    )
    audience_df = spark.range(40_000).selectExpr("string(id) as uid")
    baseline, with_duplicates = (
        collect_sorted_rows(reach.domain_reach(df, audience_df).drop("n_rows"))
        for df in (visits, visits.union(visits).repartition(7))
    )
    assert baseline == with_duplicates
    for _, n_users, n_audience_users in baseline:
        assert (n_users, n_audience_users) == pytest.approx((60_000, 20_000), rel=0.05)


def test_daily_sketches_are_bounded_in_size_and_mergeable(spark):
    visits = spark.range(400_000).selectExpr(
        "string(id) as uid", "'a' as domain", f"id div 50000 * {DAY_MS} as visit_ms"
    )
    categories = make_df(spark, schemas.DOMAIN_CATEGORY, [("a", "news")])
    sketches = reach.daily_reach_summaries(visits, categories)
    assert sketches.selectExpr("max(length(users))").first()[0] < 17_000
    weekly_reach = [
        row.reach_7d
        for row in reach.rolling_reach(sketches).orderBy("log_day").collect()
    ]
    assert weekly_reach == pytest.approx(
        [50_000 * min(day, 7) for day in range(1, 9)], rel=0.05
    )


def check_heavy_domains(result, counts):
    total = sum(counts.values())
    reported = {
        domain: (estimate, n_total)
        for domain, estimate, n_total in collect_sorted_rows(result)
    }
    assert reported.keys() >= {
        domain for domain, n in counts.items() if n >= 0.002 * total
    }
    for domain, (estimate, n_total) in reported.items():
        assert n_total == total and counts[domain] >= 0.001 * total
        assert abs(estimate - counts[domain]) <= 0.001 * total


def test_heavy_domains_on_sample_data(spark):
    data_dir = require_sample_dir("sf0.01")
    counts = dict(
        collect_sorted_rows(run_sql(data_dir, estimates.EXACT_DOMAIN_ROWS_SQL))
    )
    check_heavy_domains(estimates.heavy_domains_approx(spark, data_dir), counts)


def test_heavy_domains_when_cardinality_exceeds_sketch_capacity(spark):
    visits = spark.range(200_000).selectExpr(
        """case when id % 500 = 0 then 'just heavy' when id % 1100 = 1 then 'just light'
           when id % 3 = 0 then 'portal' else string(id) end as domain"""
    )
    counts = dict(collect_sorted_rows(visits.groupBy("domain").count()))
    check_heavy_domains(reach.heavy_domains(visits), counts)


def check_quantiles(result, prices_by_category):
    rows = collect_sorted_rows(result)
    assert {row[0] for row in rows} == prices_by_category.keys()
    for category, n, *values in rows:
        prices = prices_by_category[category]
        tolerance = 0.005 * n + 1
        assert n == len(prices) and values == sorted(values)
        for q, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(prices, value) + 1
            max_rank = bisect_right(prices, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def test_price_quantiles(spark, awkward_dir):
    prices = dict(
        collect_sorted_rows(run_sql(awkward_dir, estimates.SORTED_PRICES_SQL))
    )
    check_quantiles(estimates.order_value_quantiles_approx(spark, awkward_dir), prices)


def test_price_quantiles_with_high_cardinality(spark):
    buys = spark.range(100_000).selectExpr(
        "'buy' as event_type",
        "'a' as category",
        "string(id * 7919 % 100000) as item_price",
    )
    check_quantiles(sales.order_value_quantiles(buys), {"a": range(100_000)})
