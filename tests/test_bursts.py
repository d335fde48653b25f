"""Test that order-dependent operators stay correct and distributed under data skew.

A burst of events from one user accounts for a third of all rows.
"""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    HOUR_MS,
    MINUTE_MS,
    MONDAY_MS,
    assert_rows,
    make_df,
    collect_sorted_rows,
)
from trailmart.operators import buyers, graphs, sessions
from trailmart.plans.ranking import with_previous_row
from trailmart.plans.timeline import with_session_start

VISITS_SCHEMA = "uid string, visit_ms long, domain string"
RECORDS_SCHEMA = (
    "topic_partition long, topic_offset long, uid string, event_type string, item_id string, "
    "timestamp long"
)

BURST_MS = MONDAY_MS + 2 * HOUR_MS
BURST_VISITS = [("crawler", BURST_MS + i % 2, f"site{i:04}") for i in range(3000)]
REGULAR_VISITS = [
    (f"u{i // 2}", MONDAY_MS + i * MINUTE_MS, f"site{i % 5}") for i in range(6000)
]


@pytest.fixture(autouse=True)
def many_tasks(set_conf):
    set_conf("spark.sql.shuffle.partitions", "12")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_max_group_size(df, *keys) -> int:
    return max(
        n for (n,) in collect_sorted_rows(df.groupBy(*keys).count().select("count"))
    )


def test_burst_is_sorted_across_multiple_partitions(spark):
    lagged_df = with_previous_row(
        make_df(spark, VISITS_SCHEMA, BURST_VISITS + REGULAR_VISITS), "previous"
    )
    assert (
        get_max_group_size(
            lagged_df.filter("previous is not null"), spark_partition_id()
        )
        < 1500
    )


def test_domain_transitions_within_burst(spark):
    visits = sorted(BURST_VISITS + REGULAR_VISITS)
    transitions = Counter(
        (source if previous_uid == uid else None, domain)
        for (previous_uid, _, source), (uid, _, domain) in pairwise(
            [(None,) * 3, *visits]
        )
    )
    result = graphs.domain_transitions(
        make_df(spark, VISITS_SCHEMA, visits + BURST_VISITS)
    )
    assert_rows(result, [(*transition, n) for transition, n in transitions.items()])


def test_split_block_produces_complete_sessions(spark, join_strategy, monkeypatch):
    window_sizes = []

    def session_start_spy(spans, keys, gap_ms):
        window_sizes.append(get_max_group_size(spans, *keys))
        return with_session_start(spans, keys, gap_ms)

    monkeypatch.setattr(sessions, "with_session_start", session_start_spy)
    within_gap_ms = BURST_MS - 30 * MINUTE_MS
    beyond_gap_ms = BURST_MS + 30 * MINUTE_MS + 2
    boundary_visits = [
        ("crawler", within_gap_ms, "site0007"),
        ("crawler", beyond_gap_ms, "later"),
    ]
    result = sessions.web_sessions(
        make_df(spark, VISITS_SCHEMA, BURST_VISITS + REGULAR_VISITS + boundary_visits)
    )

    expected = [
        (uid, start, end, 2, 2, first, last)
        for (uid, start, first), (_, end, last) in zip(
            REGULAR_VISITS[::2], REGULAR_VISITS[1::2]
        )
    ]
    expected += [
        ("crawler", within_gap_ms, BURST_MS + 1, 3001, 3000, "site0007", "site2999")
    ]
    expected += [("crawler", beyond_gap_ms, beyond_gap_ms, 1, 1, "later", "later")]
    assert_rows(result, expected)
    assert max(window_sizes) < 300


def test_duplicate_purchases_are_matched_across_multiple_partitions(
    spark, join_strategy
):
    events = [("stuck", "view", "lamp", MONDAY_MS - 1)] * 2 + [
        ("stuck", "buy", "lamp", MONDAY_MS)
    ] * 3000
    events += [(f"u{i}", "view", "lamp", MONDAY_MS) for i in range(6000)]
    records = make_df(
        spark,
        RECORDS_SCHEMA,
        [(0, offset, *event) for offset, event in enumerate(events)],
    )
    result = buyers.views_before_buys(buyers.bucket_views_and_buys(records))
    assert_rows(
        result,
        [(0, i, "stuck", "lamp", MONDAY_MS, 2, MONDAY_MS - 1) for i in range(2, 3002)],
    )
    assert get_max_group_size(result, spark_partition_id()) < 1000
