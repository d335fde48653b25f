"""Test audience exports and media plans against pure-Python reference results."""

import json
from collections import defaultdict

from tests.support import (
    MONDAY_MS,
    assert_rows,
    make_df,
    make_message,
    collect_sorted_rows,
    run_sql,
    topic,
)
from trailmart.jobs.cli import run_job
from trailmart.operators.audiences import to_audience_lists, members, memberships
from trailmart.operators.campaigns import media_plan
from trailmart.operators.events import routed_events
from trailmart.queries import campaigns, sql
from trailmart.sources.files import read_audience, read_audiences, write_audiences
from trailmart.sources.routed import write_routed


def test_large_audience_is_exported_in_chunks(spark, tmp_path):
    membership_rows = [("large", f"u{i}") for i in range(500)] + [
        ('odd "name".', ""),
        ("", "u1"),
    ]
    audience_lists = to_audience_lists(
        make_df(spark, "audience string, uid string", membership_rows * 2), list_size=50
    )
    write_audiences(audience_lists, str(tmp_path))
    documents = [
        json.loads(line)
        for (line,) in collect_sorted_rows(spark.read.text(str(tmp_path)))
    ]
    assert max(len(document.get("large", [])) for document in documents) < 100
    assert_rows(memberships(read_audiences(spark, str(tmp_path))), membership_rows)


def test_retargeting_selects_repeat_viewers_with_no_purchase_after_last_view(
    spark, tmp_path
):
    event_types_by_uid = {
        "looking": ["view", "view"],
        "looking again": ["view", "buy", "view"],
        "bought": ["view", "view", "buy"],
        "passing by": ["view"],
    }
    messages = [
        make_message(uid, event_type, timestamp=MONDAY_MS + i, category="Pet food")
        for uid in event_types_by_uid
        for i, event_type in enumerate(event_types_by_uid[uid])
    ]
    messages += [
        make_message("long ago", timestamp=MONDAY_MS - 1, category="Pet food")
    ] * 2
    input_dir = str(tmp_path / "events")
    output_path = str(tmp_path / "audiences")
    write_routed(routed_events(topic(spark, messages)), input_dir)
    run_job(
        spark,
        "retargeting",
        {"input_dir": input_dir, "output_path": output_path, "since": "2024-12-02"},
    )
    audience_df = members(read_audience(spark, output_path, "pet_food"), "pet_food")
    assert_rows(audience_df, [("looking",), ("looking again",)])


def test_media_plan_prioritizes_incremental_reach_over_site_size(spark, join_strategy):
    visitors = {
        "portal": "abcd",
        "mirror": "abcxyz",
        "niche": "eee",
        "other niche": "e",
    }
    visits = [(uid, domain) for domain, uids in visitors.items() for uid in uids]
    audience_df = make_df(spark, "uid string", [(uid,) for uid in "abcdefghaa"])
    plan = media_plan(make_df(spark, "uid string, domain string", visits), audience_df)
    assert_rows(plan, [(1, "portal", 4, 4, 0.5), (2, "niche", 1, 5, 0.625)])


def test_car_owner_media_plan(spark, awkward_dir):
    ctes = f"with {sql.LOG_VISITS}, {sql.CAR_OWNERS}"
    audience = {
        uid
        for (uid,) in collect_sorted_rows(
            run_sql(awkward_dir, f"{ctes} from car_owners")
        )
    }
    visitors = defaultdict(set)
    for uid, _, _, domain in collect_sorted_rows(
        run_sql(awkward_dir, f"{ctes} from log_visits")
    ):
        visitors[domain] |= {uid} & audience

    expected, reached = [], set()
    while any(uids - reached for uids in visitors.values()):
        domain = max(sorted(visitors), key=lambda name: len(visitors[name] - reached))
        newly_reached = visitors[domain] - reached
        reached |= newly_reached
        coverage = len(reached) / len(audience)
        expected.append(
            (len(expected) + 1, domain, len(newly_reached), len(reached), coverage)
        )
    assert_rows(campaigns.car_owner_media_plan(spark, awkward_dir), expected[:10])
