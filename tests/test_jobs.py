"""End-to-end job tests with file input and output, using small hand-verifiable datasets."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY_MS,
    HOUR_MS,
    MONDAY_MS,
    assert_rows,
    make_df,
    make_message,
    get_physical_plan,
    make_record,
    collect_sorted_rows,
    topic,
)
from trailmart import schemas
from trailmart.jobs import features, matrix
from trailmart.jobs.chain import topic_to_features
from trailmart.jobs.cli import JOBS, SettingError, main, run_job
from trailmart.jobs.ratings import write_rating_histogram
from trailmart.jobs.relevance import write_domain_ranking
from trailmart.jobs.routing import audit_topic, route_events
from trailmart.jobs.weblogs import load_web_logs, nest_web_logs
from trailmart.plans import pivot, wide_files
from trailmart.sources.files import read_histories
from trailmart.sources.routed import read_routed
from trailmart.sources.versions import VersionedTable


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def write_lines(path: Path, *lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{x if isinstance(x, str) else json.dumps(x)}\n" for x in lines)
    )
    return str(path)


def read_single_file(directory: str) -> str:
    [file] = Path(directory).glob("part-*")
    return file.read_text()


def write_dataset(df, path: Path) -> str:
    df.write.parquet(str(path))
    return str(path)


def history(uid, *visits):
    return {"uid": uid, "visits": [{"timestamp": ms, "url": url} for ms, url in visits]}


def write_event_partition(base_dir: Path, event_type: str, p_date, *user_items) -> None:
    events = [{"uid": uid, "item_id": item} for uid, item in user_items]
    write_lines(base_dir / event_type / f"p_date={p_date}" / "events.json", *events)


def test_rating_histogram_overwrites_output(spark, tmp_path, out):
    lines = [
        "1\t9\t5\t0",
        "1\t9\t5\t0",
        "2\t8\t1\t0",
        "3\t\t2\t0",
        "3\t9\t6\t0",
        "3\t9\tx\t0",
    ]
    ratings_path = write_lines(tmp_path / "ratings", *lines)
    assert write_rating_histogram(spark, 9, ratings_path, out).first().n_invalid == 2
    assert json.loads(read_single_file(out)) == {
        "hist_film": [0, 0, 0, 0, 2],
        "hist_all": [1, 1, 0, 0, 2],
    }
    write_rating_histogram(spark, 9, write_lines(tmp_path / "empty"), out)
    assert json.loads(read_single_file(out)) == {
        "hist_film": [0] * 5,
        "hist_all": [0] * 5,
    }


def test_domain_ranking_output(spark, tmp_path, out, join_strategy):
    logs_path = write_lines(
        tmp_path / "logs",
        "m\t1\thttp://www.cars.example/",
        "m\t1\thttp%3A%2F%2Fcars.example",
        "m\t-\thttp://news.example/",
        'm\t1\t"broken',
        "x\t1\thttp://news.example/",
        "x\t1\thttp://b.example/",
        "x\t1\thttp://a.example/",
        "-\t1\thttp://cars.example/",
        "m\t1\t-",
    )
    audience_path = write_lines(
        tmp_path / "audience", {"autousers": ["m", "m"]}, {"gamers": ["x"]}
    )
    write_domain_ranking(spark, logs_path, audience_path, out, size=4)
    assert (
        read_single_file(out)
        == 'cars.example\t0.5\n""\t0.25\nnews.example\t0.125\na.example\t0.0\n'
    )
    empty_audience_df = write_domain_ranking(
        spark, logs_path, audience_path, out, size=2, audience="parents"
    )
    assert_rows(empty_audience_df, [("", None), ("a.example", None)])
    valid_domains_df = write_domain_ranking(
        spark, logs_path, audience_path, out, size=2, drop_empty=True
    )
    assert_rows(valid_domains_df, [("cars.example", 2 / 3), ("news.example", 1 / 6)])


def test_load_and_nest_web_logs(spark, tmp_path, out):
    valid_lines = ["u\t86400.5\thttp://b.example", "u\t86400.5\thttp://a.example"]
    valid_lines += ["u\t90000\thttp://a.example"]
    logs_path = write_lines(
        tmp_path / "logs", *valid_lines, "-\t1\tx", "u\tunknown\thttp://a.example"
    )
    report = load_web_logs(spark, logs_path, out, str(tmp_path / "bad"))
    assert_rows(report, [("ok", 3, 3), ("no_uid", 1, 1), ("bad_time", 1, 1)])
    loaded_df = spark.read.parquet(out).selectExpr(
        "unix_millis(time)", "domain", "p_date"
    )
    assert collect_sorted_rows(loaded_df)[0] == (86_400_500, "a.example", 19700102)
    rejected = [
        ("-", "1", "x", "no_uid"),
        ("u", "unknown", "http://a.example", "bad_time"),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "bad")), rejected)

    nest_web_logs(spark, logs_path, str(tmp_path / "nested"))
    assert json.loads(
        read_single_file(tmp_path / "nested" / "p_date=19700102")
    ) == history(
        "u",
        (86_400_500, "http://a.example"),
        (86_400_500, "http://b.example"),
        (90_000_000, "http://a.example"),
    )


def test_nesting_splits_skewed_user_into_multiple_documents(
    spark, tmp_path, out, join_strategy
):
    visits = [("crawler", 1, "same")] * 300 + [
        ("crawler", i, "other") for i in range(300)
    ]
    visits += [("person", 2, "b"), ("person", 1, "a")]
    logs_path = write_lines(
        tmp_path / "logs", *(f"{uid}\t{ts}\t{url}" for uid, ts, url in visits)
    )
    nest_web_logs(spark, logs_path, out, list_size=50)
    histories_df = read_histories(spark, out)
    sizes = collect_sorted_rows(histories_df.selectExpr("size(visits)", "uid"))
    assert max(sizes)[0] < 100 and (2, "person") in sizes
    exploded_df = histories_df.selectExpr("uid", "inline(visits)")
    assert_rows(exploded_df, [(uid, ts * 1000, url) for uid, ts, url in visits])


@pytest.fixture
def mart_sources(spark, tmp_path):
    clients = [("both", "F", 25), ("shop", "M", None), ("none", None, 60)]
    shop_events = [
        ("both", "view", "Pet-food"),
        ("shop", "cart", "Pet food"),
        ("guest", "view", "Toys"),
    ]
    categories = [
        ("a.example", "News"),
        ("a.example", "NEWS"),
        ("unvisited.example", "Sport"),
    ]
    return {
        "clients": write_dataset(
            make_df(spark, schemas.CLIENT, clients), tmp_path / "clients"
        ),
        "shop_visits": write_dataset(
            make_df(spark, schemas.SHOP_EVENT, shop_events), tmp_path / "shop"
        ),
        "histories": write_lines(
            tmp_path / "web", history("both", (0, "http://www.a.example/"))
        ),
        "domain_cats": write_dataset(
            make_df(spark, schemas.DOMAIN_CATEGORY, categories), tmp_path / "cats"
        ),
    }


def test_routing_layout_and_save_modes(spark, tmp_path, out):
    end_of_day_message = make_message(
        "a", "buy", timestamp=MONDAY_MS + DAY_MS - 1, item_price=1.5
    )
    messages = [
        end_of_day_message,
        make_message(None, timestamp=None),
        make_message(event_type="BUY"),
        "{",
    ]
    source = write_dataset(topic(spark, messages), tmp_path / "topic")
    route_events(spark, source, out)
    routed_event = json.loads(read_single_file(f"{out}/buy/p_date=20241202"))
    assert routed_event == json.loads(end_of_day_message) | {
        "item_price": "1.5",
        "date": "20241202",
    }
    with pytest.raises(FileExistsError):
        route_events(spark, source, out)
    for mode, expected in [("append", 4), ("overwrite", 2)]:
        route_events(spark, source, out, mode=mode)
        assert read_routed(spark, out).count() == expected


def test_routing_accepts_empty_range_and_writes_nothing_on_invalid_offset(
    spark, tmp_path, out
):
    source = write_dataset(topic(spark, [make_message()]), tmp_path / "topic")
    with pytest.raises(ValueError):
        route_events(spark, source, out, offset="latest")
    assert not Path(out).exists()
    route_events(spark, source, out, offset=1)
    assert read_routed(spark, out).count() == 0


def test_routing_resumes_from_returned_offsets(spark, tmp_path, out):
    source = str(tmp_path / "topic")
    offsets = "earliest"
    for batch in (
        [make_record(5, make_message()), make_record(0, make_message(), 1)],
        [make_record(6, make_message())],
        [],
    ):
        make_df(spark, schemas.TOPIC_RECORD, batch).write.parquet(source, mode="append")
        offsets = json.dumps(route_events(spark, source, out, offsets, mode="append"))
    assert json.loads(offsets) == {"0": 7, "1": 1}
    assert read_routed(spark, out).count() == 3


def test_invalid_messages_are_quarantined(spark, tmp_path, out):
    messages = [
        make_message(),
        " ",
        "ping",
        "{}",
        make_message(None),
        make_message(event_type="cart"),
    ]
    report = audit_topic(
        spark, write_dataset(topic(spark, messages), tmp_path / "topic"), out
    )
    statuses = ["ok", "empty", "malformed", "no_time", "anonymous", "other_type"]
    assert_rows(report, [(0, status, 1, i, i) for i, status in enumerate(statuses)])
    assert_rows(
        spark.read.parquet(out), [(0, i, messages[i], statuses[i]) for i in (1, 2, 3)]
    )


def test_matrix_full_build_and_incremental_update(spark, tmp_path, out):
    events_dir = tmp_path / "events"
    table = VersionedTable(spark, out)
    write_event_partition(
        events_dir,
        "view",
        20240101,
        ("a", "Z-1"),
        ("a", "z 1"),
        ("a", "2.5 m"),
        (None, "x"),
    )
    write_event_partition(events_dir, "view", 20240109, (None, "x"))
    with pytest.raises(FileNotFoundError):
        matrix.store_matrix(spark, str(events_dir), out, update=1)
    with pytest.raises(ValueError):
        matrix.store_matrix(spark, str(events_dir), out, update=2)
    assert matrix.store_matrix(spark, str(events_dir), out, update=0) == 20240101

    write_event_partition(
        events_dir, "view", 20240101, ("a", "an old day is not read again")
    )
    write_event_partition(events_dir, "buy", 20240102, ("b", "Kite"), ("c", None))
    # Simulate partial output from an interrupted write.
    write_lines(Path(out) / "20240102" / "part-0.parquet", "half")
    for _ in range(2):
        assert matrix.store_matrix(spark, str(events_dir), out, update=1) == 20240102
    assert table.versions() == [20240101, 20240102]
    assert table.read().columns == ["uid", "view_2.5_m", "view_z_1", "buy_kite"]
    assert_rows(table.read(), [("a", 1, 2, 0), ("b", 0, 0, 1)])
    assert_rows(table.read(20240101), [("a", 1, 2)])


def test_sparse_matrix_writes_column_index_mapping(spark, tmp_path, out):
    write_event_partition(
        tmp_path, "view", 20240101, ("a", "Kite"), ("a", "Kite"), ("b", "Ball")
    )
    write_event_partition(tmp_path, "buy", 20240102, ("a", "Kite"))
    matrix.store_sparse_matrix(spark, str(tmp_path), out)
    columns = ["buy_kite", "view_ball", "view_kite"]
    assert_rows(spark.read.parquet(f"{out}/columns"), zip(columns, range(3)))
    assert_rows(
        spark.read.parquet(f"{out}/rows"),
        [("a", 3, [0, 2], [1, 2]), ("b", 3, [1], [1])],
    )


def test_date_filter_prunes_partitions(spark, tmp_path):
    write_event_partition(tmp_path, "view", 20240101, ("a", "x"))
    filtered_df = read_routed(spark, str(tmp_path)).filter("p_date > 20240101")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "> 20240101" in plan.split("PartitionFilters")[1]


def test_undated_version_precedes_dated_versions(spark, tmp_path, out):
    write_event_partition(tmp_path, "view", "__HIVE_DEFAULT_PARTITION__", ("a", "x"))
    assert (
        matrix.store_matrix(spark, str(tmp_path), out, update=0)
        == matrix.UNDATED_VERSION
    )
    write_event_partition(tmp_path, "view", 19700121, ("a", "x"))
    assert matrix.store_matrix(spark, str(tmp_path), out, update=1) == 19700121
    assert_rows(VersionedTable(spark, out).read(), [("a", 2)])


def test_rolling_matrix_drops_expired_users_and_columns(spark, tmp_path, out):
    write_event_partition(tmp_path, "view", 20241230, ("gone", "old"), ("stays", "x"))
    write_event_partition(tmp_path, "view", 20241231, ("stays", "x"))
    write_event_partition(tmp_path, "buy", 20250101, ("new", "x"))
    matrix.store_rolling_matrix(spark, str(tmp_path), out, date(2024, 12, 31), days=2)
    write_event_partition(
        tmp_path, "view", 20241231, ("stays", "a day that stays is not read again")
    )
    settings = {"input_dir": str(tmp_path), "output_dir": out}
    settings |= {"last_day": "2025-01-01", "days": "2"}
    for _ in range(2):
        assert run_job(spark, "users_items_window", settings) == 20250101
    updated_df = VersionedTable(spark, out).read()
    assert updated_df.columns == ["uid", "view_x", "buy_x"]
    assert_rows(updated_df, [("stays", 1, 0), ("new", 0, 1)])


def test_repair_merges_each_record_once(spark, tmp_path, out):
    write_event_partition(tmp_path / "events", "view", 20241202, ("u", "Lamp"))
    seed_path = str(tmp_path / "seed")
    matrix.store_matrix(spark, str(tmp_path / "events"), seed_path, update=0)
    records = [
        make_record(5, make_message(timestamp=MONDAY_MS - DAY_MS)),
        make_record(6, make_message(timestamp=None)),
    ]
    initial_dump = write_dataset(
        make_df(spark, schemas.TOPIC_RECORD, records), tmp_path / "first"
    )
    records.append(make_record(0, make_message("v", "buy"), partition=1))
    extended_dump = write_dataset(
        make_df(spark, schemas.TOPIC_RECORD, records), tmp_path / "longer"
    )
    dumps = [initial_dump, initial_dump, extended_dump, initial_dump]
    assert [
        matrix.store_repaired_matrix(spark, dump, seed_path, out) for dump in dumps
    ] == [1, 1, 2, 2]
    assert_rows(VersionedTable(spark, out).read(), [("u", 3, 0), ("v", 0, 1)])


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, out):
    source = write_dataset(
        topic(spark, [make_message("a"), make_message("shop only", "buy")]),
        tmp_path / "topic",
    )
    histories_path = tmp_path / "histories"
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        topic_to_features(spark, source, str(histories_path), out)

    hourly_visits = [
        (MONDAY_MS + hour * HOUR_MS, "http://WWW.B.example")
        for hour in (0, 8, 9, 17, 18, 23)
    ]
    incomplete_visits = [
        (None, "http://c.example"),
        (None, "http://c.example"),
        (MONDAY_MS, "no host"),
    ]
    write_lines(
        histories_path,
        history("a", *hourly_visits, *incomplete_visits),
        history("web only", (0, "//a.example")),
    )
    assert topic_to_features(spark, source, str(histories_path), out) == ["features"]
    assert topic_to_features(spark, source, str(histories_path), out) == []

    [row] = spark.read.parquet(f"{out}/features").collect()
    assert len(row) == 1 + 2 + 7 + 24 + 1 + 2
    assert {name: value for name, value in row.asDict().items() if value} == {
        "uid": "a",
        "web_fraction_work_hours": 0.25,
        "web_fraction_evening_hours": 0.25,
        "web_day_mon": 6,
        **{f"web_hour_{hour}": 1 for hour in (0, 8, 9, 17, 18, 23)},
        "domain_features": [0, 6, 2],
        "view_lamp": 1,
    }


def test_features_reject_partially_written_matrix(spark, tmp_path, out):
    write_lines(tmp_path / "matrix" / "20240101" / "part-0.parquet", "half")
    histories_path = write_lines(tmp_path / "histories", history("a"))
    with pytest.raises(FileNotFoundError):
        features.store_user_features(
            spark, histories_path, str(tmp_path / "matrix" / "20240101"), out
        )


def test_domain_vectors_use_frozen_vocabulary_indices(spark, tmp_path, out):
    def make_visits(*hosts):
        return [(0, f"http://{host}.example") for host in hosts]

    vocabulary_path = str(tmp_path / "vocabulary")
    initial_path = write_lines(
        tmp_path / "early", history("a", *make_visits("z", "z", "c", "b"))
    )
    features.store_vocabulary(spark, initial_path, vocabulary_path, size=2)
    documents = [history("a", *make_visits("z", "c")), history("b", *make_visits("c"))]
    updated_path = write_lines(tmp_path / "late", *documents)
    features.store_domain_vectors(spark, updated_path, vocabulary_path, out)
    assert_rows(spark.read.parquet(out), [("a", 2, [1], [1], 1), ("b", 2, [], [], 1)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        features.store_vocabulary(spark, updated_path, vocabulary_path)


def test_settings_resolve_from_arguments_or_spark_conf(spark, tmp_path, out, set_conf):
    set_conf(
        "spark.filter.topic_name",
        write_dataset(topic(spark, [make_message()] * 3), tmp_path / "topic"),
    )
    set_conf("spark.filter.offset", "earliest")
    with pytest.raises(ValueError, match="spark.filter.output_dir_prefix"):
        run_job(spark, "filter", {})
    run_job(spark, "filter", {"output_dir_prefix": out, "offset": "1"})

    set_conf("spark.users_items.input_dir", out)
    set_conf("spark.users_items.output_dir", str(tmp_path / "matrix"))
    set_conf("spark.users_items.update", "0")
    assert run_job(spark, "users_items", {}) == 20241202
    assert_rows(spark.read.parquet(str(tmp_path / "matrix" / "20241202")), [("u", 2)])


@pytest.mark.parametrize("job", JOBS)
def test_job_help_lists_required_settings(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "required" in capsys.readouterr().out


@pytest.mark.parametrize("setting", [{"size": "ten"}, {"drop_empty": "yes"}])
def test_invalid_setting_error_includes_option_name(spark, setting):
    paths = dict.fromkeys(["logs_path", "audience_path", "output_path"], "unused")
    with pytest.raises(SettingError, match="is not a value for --"):
        run_job(spark, "domain_relevance", paths | setting)


def test_zeros_do_not_shrink_wide_matrix_row_groups(spark, out, set_conf):
    set_conf("parquet.block.size", str(1 << 20))
    events_df = spark.range(1200).selectExpr(
        "string(id) uid",
        "'view' event_type",
        "string(1000 + id) item_id",
        "20241202 p_date",
    )
    table = VersionedTable(spark, out)
    matrix.build_matrix(table, events_df)
    matrix.update_matrix(table, events_df.withColumn("p_date", events_df.p_date + 1))
    assert table.versions() == [20241202, 20241203]
    for expected_count, version in enumerate(table.versions(), 1):
        files = Path(table.path(version)).glob("*.parquet")
        assert max(pq.read_metadata(file).num_row_groups for file in files) == 1
        cells_df = pivot.positive_cells(table.read_column_groups(version))
        assert_rows(
            cells_df,
            [(str(i), f"view_{1000 + i}", expected_count) for i in range(1200)],
        )


@pytest.mark.parametrize("n_users", [0, 7])
def test_column_wise_write_matches_row_wise_write(
    spark, out, set_conf, monkeypatch, n_users
):
    monkeypatch.setattr(pivot, "_MOST_COLUMNS_BY_ROW", 1)
    monkeypatch.setattr(wide_files, "_USERS_PER_FILE", 3)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    columns = ["a.b", "`x`", "it's", "n", "ü (1), 2%", "back\\slash", "unused"]
    rows = [
        (f"ü{i}", name, 1 << 8 * i)
        for i in range(n_users)
        for name in [*columns[i:6], "other"]
    ]
    cells_df = make_df(spark, "uid string, column_name string, n bigint", rows * 2)
    table = VersionedTable(spark, out)
    table.write(1, pivot.to_wide(cells_df, columns))
    for _ in range(2):
        table.write(2, pivot.to_storable(cells_df, columns))
    assert table.read().schema == table.read(1).schema and table.latest() == 2
    expected = collect_sorted_rows(table.read(1))
    assert (
        collect_sorted_rows(table.read(2))
        == collect_sorted_rows(pq.read_table(table.path(2)))
        == expected
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(table.path(2)).glob("*.parquet")
    ]
    assert sum(row_counts) == n_users and max(row_counts) <= 4

    monkeypatch.setattr(pivot, "_COLUMNS_PER_SCAN", 4)
    for max_bytes, expect_arrow in ((1 << 20, True), (1, False)):
        monkeypatch.setattr(pivot, "_MOST_BYTES_AT_ONCE", max_bytes)
        actual_df = pivot.positive_cells(table.read_column_groups(2))
        assert ("MapInArrow" in get_physical_plan(actual_df)) == expect_arrow
        assert_rows(
            actual_df, [(uid, name, 2 * n) for uid, name, n in rows if name in columns]
        )
