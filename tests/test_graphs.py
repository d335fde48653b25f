"""Test iterative and combinatorial queries against pure-Python references on edge-case tables."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

from tests.support import MINUTE_MS, assert_rows, make_df, collect_sorted_rows, run_sql
from trailmart import schemas
from trailmart.operators import baskets
from trailmart.queries import graphs, matrix, sql


def test_pagerank(spark, awkward_dir, join_strategy):
    statement = f"with {sql.STRICT_VISITS} from strict_visits where ms is not null"
    visits = sorted(collect_sorted_rows(run_sql(awkward_dir, statement)))
    transitions = defaultdict(Counter)
    for (uid, ms, source), (next_uid, next_ms, target) in pairwise(visits):
        if uid == next_uid and source != target and next_ms - ms <= 30 * MINUTE_MS:
            transitions[source][target] += 1
    nodes = {domain for _, _, domain in visits}
    assert set(transitions) < nodes

    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for source, score in scores.items():
            targets = transitions.get(source) or Counter(nodes)
            for target, weight in targets.items():
                contributions[target] += score * weight / targets.total()
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_rows(graphs.domain_pagerank(spark, awkward_dir), scores.items())


def test_membership_propagation(spark, awkward_dir, join_strategy):
    statement = f"""with {sql.LOG_VISITS}, {sql.CAR_OWNERS}
        select distinct uid, domain, uid in (from car_owners) from log_visits"""
    users_by_domain = defaultdict(list)
    domains_by_user = defaultdict(list)
    is_member = {}
    for uid, domain, in_audience in collect_sorted_rows(
        run_sql(awkward_dir, statement)
    ):
        users_by_domain[domain].append(uid)
        domains_by_user[uid].append(domain)
        is_member[uid] = in_audience

    scores = {uid: float(in_audience) for uid, in_audience in is_member.items()}
    for _ in range(10):
        domain_scores = {
            domain: fmean(map(scores.get, uids))
            for domain, uids in users_by_domain.items()
        }
        for uid, domains in domains_by_user.items():
            scores[uid] = (
                1.0 if is_member[uid] else fmean(map(domain_scores.get, domains))
            )
    expected = [(uid, is_member[uid], score) for uid, score in scores.items()]
    assert_rows(graphs.audience_propagation(spark, awkward_dir), expected)


def test_frequent_item_sets(spark, awkward_dir):
    statement = f"""select list(distinct item order by item) from {sql.item_events("shop_archive")}
        where event_type = 'buy' and p_date is not null group by uid, p_date"""
    transactions = [
        items for (items,) in collect_sorted_rows(run_sql(awkward_dir, statement))
    ]
    counts = Counter(
        subset
        for items in transactions
        for n in range(len(items))
        for subset in combinations(items, n + 1)
    )
    expected = [
        (list(s), len(s), n, n / len(transactions)) for s, n in counts.items() if n >= 3
    ]
    assert max(size for _, size, _, _ in expected) > 3
    assert_rows(matrix.frequent_item_sets(spark, awkward_dir), expected)


def test_support_threshold_is_inclusive(spark):
    items = ["seven"] * 7 + ["six"] * 6 + [f"single{i}" for i in range(87)]
    events = [
        (f"u{i}", "buy", None, item, None, None, 1) for i, item in enumerate(items)
    ]
    archive = make_df(spark, schemas.ARCHIVED_EVENT, events)
    result = baskets.frequent_item_sets(archive, min_support=0.07)
    assert_rows(result, [(["seven"], 1, 7, 0.07)])
