"""Tests that erasure and compaction write the expected output and leave source data unchanged."""

import json
from collections import Counter
from math import ceil
from pathlib import Path

import pytest

from tests.support import assert_rows, make_df
from trailmart.jobs import compaction, erasure
from trailmart.jobs.matrix import store_matrix
from trailmart.sources.versions import VersionedTable

NULL_DATE_PARTITION = "p_date=__HIVE_DEFAULT_PARTITION__"


def write_lines(path: Path, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*"))


def count_lines(directory: Path) -> Counter:
    return Counter(
        line
        for file in list_data_files(directory)
        for line in file.read_text().splitlines()
    )


def get_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in list_data_files(directory)}


def event(uid, item_id="lamp", **fields) -> str:
    return json.dumps({"uid": uid, "item_id": item_id, **fields})


def fail_after_first_write(monkeypatch, module, writer_name):
    """Patch a writer to fail on its second call, after the write but before the directory rename."""
    original_write = getattr(module, writer_name)
    calls = []

    def failing_write(*args):
        original_write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(module, writer_name, failing_write)


@pytest.fixture
def erase(spark, tmp_path):
    def run_erasure(uids, *datasets):
        uids_path = str(tmp_path / "uids")
        make_df(spark, "uid string", zip(uids)).write.parquet(
            uids_path, mode="overwrite"
        )
        paths = {name: str(tmp_path / "in" / name) for name in datasets}
        return erasure.erase_users(spark, uids_path, str(tmp_path / "out"), **paths)

    return run_erasure


def test_erasure_preserves_unmatched_lines_and_array_elements(
    erase, tmp_path, join_strategy
):
    # Synthetic test data, including the malformed lines.
    logs = ["bo\t1\tann", "bo\t1\tann", " ann\t2\tx", "\t\t", "anna"]
    histories = ['{"visits": [],  "extra": "ann"}', '{"uid": "bo"}', "no json"]
    unmatched_audiences = ['{"cars":  ["bo", null]}', '{"none": null}', "{}"]
    matched_audiences = [
        '{"cars": ["zed", "Ann", null, "bo", "zed"], "pets": ["ann"], "a": null, "b": []}'
    ]
    write_lines(tmp_path / "in/logs/part-0", [*logs, "ANN\t1\tx", "ann\t1\tx", "cy"])
    write_lines(
        tmp_path / f"in/histories/{NULL_DATE_PARTITION}/part-0",
        [*histories, '{"uid": "\\u0041nn"}'],
    )
    write_lines(
        tmp_path / "in/audiences/part-0", unmatched_audiences + matched_audiences
    )
    source_mtimes = get_mtimes(tmp_path / "in")

    report = erase(
        ["aNN", "ann", "cy", None, "unknown"], "logs", "histories", "audiences"
    )

    expected_counts = [
        ("logs", None, 8, 5, 2),
        ("histories", None, 4, 3, 1),
        ("audiences", None, 8, 6, 1),
    ]
    assert_rows(report, expected_counts)
    assert count_lines(tmp_path / "out/logs") == Counter(logs)
    assert count_lines(tmp_path / "out/histories" / NULL_DATE_PARTITION) == Counter(
        histories
    )
    cleaned_audience = '{"cars":["zed",null,"bo","zed"],"pets":[],"a":null,"b":[]}'
    assert count_lines(tmp_path / "out/audiences") == Counter(
        [*unmatched_audiences, cleaned_audience]
    )
    assert get_mtimes(tmp_path / "in") == source_mtimes


def test_erasure_covers_all_event_types_partitions_and_versions(spark, erase, tmp_path):
    write_lines(
        tmp_path / "in/routed/view/p_date=20240101/part-0",
        [event("ann"), event("bo", new=1)],
    )
    write_lines(
        tmp_path / "in/routed/cart/p_date=20240101/part-0", [event("Ann"), event(None)]
    )
    write_lines(
        tmp_path / f"in/routed/buy/{NULL_DATE_PARTITION}/part-0", [event("ann")]
    )
    source_table = VersionedTable(spark, str(tmp_path / "in/matrix"))
    schema = "uid string, `a.b` long"
    source_table.write(1, make_df(spark, schema, [("ann", 1)]), {"window": [0, 1]})
    source_table.write(2, make_df(spark, schema, [("ann", 2), ("ANN", 1), ("bo", 0)]))

    report = erase(["ann"], "routed", "matrix")

    daily_counts = [("routed", 20240101, 4, 2, 1), ("routed", None, 1, 0, 1)]
    assert_rows(report, [*daily_counts, ("matrix", None, 3, 1, 1)])
    assert count_lines(tmp_path / "out/routed/view/p_date=20240101") == {
        event("bo", new=1): 1
    }
    assert count_lines(tmp_path / "out/routed").total() == 2
    target_table = VersionedTable(spark, str(tmp_path / "out/matrix"))
    assert target_table.read(1).isEmpty() and target_table.notes(1) == {
        "window": [0, 1]
    }
    assert target_table.read(2).columns == ["uid", "a.b"]
    assert_rows(target_table.read(2), [("bo", 0)])


def test_erasure_resumes_but_rejects_different_users(erase, tmp_path, monkeypatch):
    write_lines(tmp_path / "in/logs/part-0", ["ann\t1\tx", "bo\t1\tx"])
    write_lines(tmp_path / "in/histories/part-0", [event("ann"), event("bo")])
    fail_after_first_write(monkeypatch, erasure, "_write_lines")
    with pytest.raises(InterruptedError):
        erase(["ann"], "logs", "histories")
    committed_mtimes = get_mtimes(tmp_path / "out/logs")
    assert committed_mtimes and not (tmp_path / "out/histories").exists()

    report = erase(["ann"], "logs", "histories")
    assert_rows(report, [("logs", None, 2, 1, 1), ("histories", None, 2, 1, 1)])
    assert get_mtimes(tmp_path / "out/logs") == committed_mtimes
    with pytest.raises(RuntimeError, match="other users"):
        erase(["bo"], "logs")


def test_erasure_rerun_detects_users_remaining_in_older_version(spark, erase, tmp_path):
    source_table = VersionedTable(spark, str(tmp_path / "in/matrix"))
    source_table.write(1, make_df(spark, "uid string, a long", [("cy", 1)]))
    source_table.write(2, make_df(spark, "uid string, a long", [("bo", 1)]))
    erase(["ann"], "matrix")
    with pytest.raises(RuntimeError, match="other users"):
        erase(["cy"], "matrix")


@pytest.mark.parametrize("line", ['{"cars": ["ann"', '{"at": 1, "cars": ["ann"]}'])
def test_erasure_rejects_malformed_audience_document(erase, tmp_path, line):
    # Intentionally malformed: a line that cannot be parsed may still contain a user to erase.
    write_lines(tmp_path / "in/audiences/part-0", [line])
    with pytest.raises(Exception, match="no audience document"):
        erase(["ann"], "audiences")


def test_compaction_preserves_lines_and_respects_file_limits(
    spark, tmp_path, join_strategy
):
    source, target = tmp_path / "in", tmp_path / "out"
    for batch_id in range(6):
        skewed_events = [event("ann")] * 7 + [
            event(f"u{i}", new=batch_id) for i in range(3)
        ]
        write_lines(source / f"view/p_date=20240101/part-{batch_id}", skewed_events)
        write_lines(
            source / f"view/p_date=20240102/part-{batch_id}",
            [event(None)] * (batch_id % 2),
        )
        write_lines(
            source / f"buy/{NULL_DATE_PARTITION}/part-{batch_id}",
            [event("bo", "" if batch_id else None)],
        )
    source_mtimes = get_mtimes(source)

    report = compaction.compact_routed(spark, str(source), str(target), max_lines=8)

    expected = []
    partition_stats = [
        ("view", 20240101, 60, 4, 4),
        ("view", 20240102, 3, 1, 0),
        ("buy", None, 6, 2, 1),
    ]
    for event_type, p_date, *counts in partition_stats:
        partition_dir = Path(
            event_type, f"p_date={p_date}" if p_date else NULL_DATE_PARTITION
        )
        line_counts = [
            len(file.read_text().splitlines())
            for file in list_data_files(target / partition_dir)
        ]
        assert count_lines(target / partition_dir) == count_lines(
            source / partition_dir
        )
        assert (
            0 < min(line_counts)
            and max(line_counts) <= 8
            and len(line_counts) <= ceil(sum(line_counts) / 4)
        )
        expected.append(
            (event_type, p_date, *counts, len(line_counts), max(line_counts))
        )
    assert_rows(report, expected)
    assert get_mtimes(source) == source_mtimes
    assert (
        store_matrix(spark, str(target), str(tmp_path / "matrix"), update=0) == 20240101
    )


def test_compaction_resumes_but_rejects_changed_input(spark, tmp_path, monkeypatch):
    source, target = tmp_path / "in", tmp_path / "out"
    for event_type in ("buy", "view"):
        write_lines(source / event_type / "p_date=20240101/part-0", [event("ann")] * 2)
    fail_after_first_write(monkeypatch, compaction, "_write_compact")
    with pytest.raises(InterruptedError):
        compaction.compact_routed(spark, str(source), str(target))
    committed_mtimes = get_mtimes(target / "buy")

    compaction.compact_routed(spark, str(source), str(target))
    assert committed_mtimes and get_mtimes(target / "buy") == committed_mtimes
    assert count_lines(target / "view") == count_lines(source / "view")
    write_lines(source / "buy/p_date=20240101/part-1", [event("bo")])
    with pytest.raises(RuntimeError, match="differs from the input"):
        compaction.compact_routed(spark, str(source), str(target))


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="outside the input"):
        compaction.compact_routed(spark, f"file:{tmp_path}/", str(tmp_path / "copy"))
    with pytest.raises(ValueError, match="outside the input"):
        erasure.erase_users(spark, "uids", str(tmp_path), logs=str(tmp_path / "logs"))
