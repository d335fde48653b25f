"""Tests for operator options and invariants, using small hand-verifiable datasets."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    MINUTE_MS,
    MONDAY_MS,
    assert_rows,
    make_df,
    get_physical_plan,
    make_record,
    collect_sorted_rows,
)
from trailmart import schemas
from trailmart.operators import (
    baskets,
    matrix,
    monitoring,
    ratings,
    sales,
    sessions,
    traffic,
)
from trailmart.operators.mart import client_mart
from trailmart.operators.urls import with_domain
from trailmart.plans.pivot import count_pivot, positive_cells

CELLS_SCHEMA = "uid string, column_name string, n bigint"

EVENTS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("abc"),
        st.sampled_from(["view", "buy"]),
        st.none(),
        st.sampled_from(["x", "y.z", "`"]),
    ),
    max_size=8,
)


@settings(max_examples=5, deadline=None, database=None)
@given(earlier=EVENTS_STRATEGY, later=EVENTS_STRATEGY)
def test_incremental_matrix_update_matches_full_rebuild(spark, earlier, later):
    old_df, new_df = (
        matrix.count_cells(make_df(spark, schemas.SHOP_EVENT, events))
        for events in (earlier, later)
    )
    updated_df = matrix.add_to_matrix(matrix.wide_matrix(old_df), new_df)
    expected_counts = Counter(
        (uid, f"{event_type}_{item}") for uid, event_type, _, item in earlier + later
    )
    assert updated_df.columns == matrix.wide_matrix(old_df.union(new_df)).columns
    assert_rows(
        positive_cells(updated_df), [(*cell, n) for cell, n in expected_counts.items()]
    )


@pytest.mark.parametrize(
    "options, columns, expected",
    [
        ({}, ["x", "y"], [("a", 2, 0), ("b", 0, 1)]),
        ({"values": ["z", "x"]}, ["z", "x"], [("a", 0, 2), ("b", 0, 0)]),
        ({"null_name": "none"}, ["none", "x", "y"], [("a", 1, 2, 0), ("b", 0, 0, 1)]),
    ],
)
def test_count_pivot(spark, options, columns, expected):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("b", "y"), (None, "w")]
    wide_df = count_pivot(
        make_df(spark, "who string, what string", rows), "who", "what", **options
    )
    assert wide_df.columns == ["who", *columns]
    assert_rows(wide_df, expected)


def test_client_mart_fills_zeros_for_inactive_clients(spark):
    clients_df = make_df(spark, schemas.CLIENT, [("web", "F", 30), ("unseen", "M", 54)])
    cells_df = make_df(
        spark, CELLS_SCHEMA, [("web", "web_a.b", 2), ("guest", "shop_toys", 1)]
    )
    mart_df = client_mart(clients_df, cells_df, fill_missing=True)
    assert_rows(mart_df, [("web", "F", "25-34", 0, 2), ("unseen", "M", "45-54", 0, 0)])


def test_lenient_and_strict_url_parsing(spark):
    urls_df = make_df(
        spark, "url string", [("http%3A//www.A.example",), ("//www.B.example",)]
    )
    assert collect_sorted_rows(with_domain(urls_df, reading="lenient").drop("url")) == [
        ("A.example",),
        (None,),
    ]
    assert collect_sorted_rows(with_domain(urls_df, reading="strict").drop("url")) == [
        ("b.example",),
        (None,),
    ]
    with pytest.raises(ValueError, match="unknown reading"):
        with_domain(urls_df, reading="loose")


def test_film_histograms_with_custom_rating_scale(spark):
    ratings_df = make_df(
        spark, schemas.FILM_RATING, [(1, 9, rating) for rating in (0, 0, 2, 3)]
    )
    assert_rows(
        ratings.film_histograms(ratings_df, range(3)), [(9, [2, 0, 1], 3, 1, 2 / 3, 0)]
    )


def test_sales_with_one_minute_windows_and_invalid_prices(spark):
    events = [
        ("u", "buy", None, None, "2.50", 0),
        (None, "buy", None, None, "n/a", MINUTE_MS - 1),
    ]
    events += [
        ("u", "buy", None, None, "n/a", MINUTE_MS),
        ("u", "view", None, None, "9", -1),
    ]
    assert_rows(
        sales.hourly_sales(
            make_df(spark, schemas.SHOP_EVENT, events), window_seconds=60
        ),
        [
            (-60, 0, 0.0, 1, 0, None),
            (0, 60, 2.5, 1, 2, 1.25),
            (60, 120, None, 1, 1, None),
        ],
    )


def test_continuous_activity_forms_single_session(spark):
    visits = [
        ("crawler", MONDAY_MS + i * 30 * MINUTE_MS, f"site{i % 7}") for i in range(500)
    ]
    sessions_df = sessions.web_sessions(
        make_df(spark, "uid string, visit_ms long, domain string", visits)
    )
    assert_rows(
        sessions_df, [("crawler", MONDAY_MS, visits[-1][1], 500, 7, "site0", "site2")]
    )


def test_peak_concurrency_counts_session_in_every_hour_it_spans(spark):
    intervals = [
        (10 * MINUTE_MS, 130 * MINUTE_MS),
        (130 * MINUTE_MS, 130 * MINUTE_MS),
        (0, 10 * MINUTE_MS - 1),
    ]
    peaks_df = traffic.peak_concurrency(
        make_df(spark, "start_ms long, end_ms long", intervals)
    )
    assert_rows(
        peaks_df, [(0, 1, 0), (3600, 1, 60 * MINUTE_MS), (7200, 2, 130 * MINUTE_MS)]
    )


def test_offset_gaps_within_and_between_blocks(spark):
    records = [make_record(offset, None) for offset in (3, 4, 7, 9, 10, 35)]
    gaps_df = monitoring.offset_gaps(
        make_df(spark, schemas.TOPIC_RECORD, records), block_size=10
    )
    assert_rows(gaps_df, [(0, 3, 35, 27, 3, 24)])


def test_duplicate_offset_does_not_mask_gap(spark):
    records_df = make_df(
        spark,
        schemas.TOPIC_RECORD,
        [make_record(offset, None) for offset in (1, 1, 2, 4)],
    )
    assert_rows(monitoring.offset_gaps(records_df), [(0, 1, 4, 1, 1, 1)])


def test_only_copurchased_items_are_scored_in_large_sparse_catalogue(spark):
    # User n buys items n and n + 1, modulo the catalogue size.
    purchases_df = spark.range(40_000).selectExpr(
        "string(id div 2) uid",
        "'buy' event_type",
        "string((id + 1) div 2 % 20000) item_id",
    )
    scores_df = baskets.copurchase_scores(purchases_df)
    assert scores_df.count() == 40_000 and "Python" not in get_physical_plan(scores_df)
    assert_rows(
        baskets.also_bought(purchases_df).filter("uid = '5'"),
        [("5", "4", 1, 1), ("5", "7", 1, 2)],
    )


def test_scores_are_summed_in_bounded_shards_and_never_shuffled(
    spark, monkeypatch, join_strategy
):
    monkeypatch.setattr(baskets, "_SCORES_PER_SHARD", range(100, 200), raising=False)
    # User n buys nine of the ten items: all except item n % 10.
    purchases_df = spark.range(2000).filter("id div 10 % 10 <> id % 10")
    scores_df = baskets.copurchase_scores(
        purchases_df.selectExpr(
            "string(id div 10) uid", "'buy' event_type", "string(id % 10) item_id"
        )
    )
    downstream_plan, generate_node, _ = get_physical_plan(scores_df).partition(
        "Generate inline"
    )
    assert generate_node and "Exchange" not in downstream_plan
    assert scores_df.rdd.getNumPartitions() == 10
    assert_rows(scores_df, [(str(n), str(n % 10), 9 * 160) for n in range(200)])


def test_wide_matrix_has_view_and_buy_columns_for_5001_items(spark):
    events_df = spark.range(10_002).selectExpr(
        "'u' uid",
        "if(id % 2 = 0, 'view', 'buy') event_type",
        "string(id div 2) item_id",
    )
    wide_df = matrix.wide_matrix(matrix.count_cells(events_df))
    assert wide_df.columns[5001:5003] == ["view_999", "buy_0"]
    assert tuple(wide_df.collect()[0]) == ("u", *[1] * 10_002)
