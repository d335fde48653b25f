"""Check that the most expensive operators prune columns and minimize shuffles."""

import re

import pytest

from tests.support import MONDAY_MS, make_df, get_physical_plan
from trailmart.operators import audiences, features, matrix, relevance
from trailmart.operators.events import timed_events
from trailmart.operators.weblogs import log_lines, log_visits
from trailmart.sources.tables import read_table, read_tables


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )


def test_small_audience_join_does_not_shuffle_log_lines(spark, awkward_dir):
    logs, audience_lists = read_tables(spark, awkward_dir, "web_logs", "audience_lists")
    audience = audiences.build_member_lookup(audiences.members(audience_lists))
    traffic = relevance.member_traffic(log_lines(logs), audience)
    plan = get_physical_plan(traffic)
    assert count_shuffles(plan) == 1 and "hashpartitioning(domain" in plan
    assert get_scanned_columns(plan) == {"uid", "url"}
    assert "TakeOrderedAndProject" in get_physical_plan(relevance.rank_domains(traffic))


def test_filters_do_not_duplicate_parsing(spark, awkward_dir):
    logs, records = read_tables(spark, awkward_dir, "web_logs", "shop_topic")
    assert get_physical_plan(log_visits(logs)).count("regexp_extract") == 1
    n_primary_and_fallback_parses = 2
    plan = get_physical_plan(timed_events(records, "buy").filter("uid is not null"))
    assert plan.count("from_json") == n_primary_and_fallback_parses


def test_update_scans_and_shuffles_stored_matrix_once(spark, awkward_dir, tmp_path):
    cells = matrix.dated_cells(read_table(spark, awkward_dir, "shop_archive")).cells
    matrix.wide_matrix(cells).write.parquet(str(tmp_path / "matrix"))
    plan = get_physical_plan(
        matrix.add_to_matrix(spark.read.parquet(str(tmp_path / "matrix")), cells)
    )
    assert plan.count("FileScan") == 1 and count_shuffles(plan) == 1


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))

    def checkpoint_spy(df, checkpoint=df_class.checkpoint):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


def test_features_checkpoint_counts_and_join_only_vocabulary_and_matrix(
    spark, checkpointed_plans
):
    rows = [("u", MONDAY_MS + i, f"site{i % 3}") for i in range(300)]
    visits = make_df(spark, "uid string, visit_ms long, domain string", rows)
    result = features.user_features(
        visits, make_df(spark, "uid string, view_a long", [("u", 1)])
    )
    assert spark.read.parquet(*result.inputFiles()).count() == 3
    assert not any("visit_ms" in plan for plan in checkpointed_plans)
    join_keys = re.findall(r"\w+Join \[(\w+)", get_physical_plan(result))
    assert join_keys == ["uid", "domain"]
