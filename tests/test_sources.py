import json
import uuid

import pytest
from pyspark.sql import functions as F

from tests import stand_ins
from tests.support import (
    MONDAY_MS,
    assert_rows,
    make_df,
    make_message,
    get_physical_plan,
    make_record,
    collect_sorted_rows,
)
from trailmart import schemas
from trailmart.jobs.ledger import read_ledger, route_new_events
from trailmart.jobs.matrix import store_repaired_matrix
from trailmart.jobs.routing import route_events
from trailmart.jobs.streams import follow_topic
from trailmart.jobs.transfer import copy_table, publish_client_activity
from trailmart.sources import connectors, routed
from trailmart.sources.connectors import Endpoint
from trailmart.sources.files import read_web_logs
from trailmart.sources.filesystem import Folder
from trailmart.sources.routed import read_routed
from trailmart.sources.topic import (
    build_kafka_starting_offsets,
    parse_offsets,
    read_topic,
    stream_topic,
)
from trailmart.sources.versions import VersionedTable
from trailmart.streaming.sales import start_hourly_sales, start_sliding_category_sales
from trailmart.streaming.schedule import Schedule
from trailmart.streaming.tables import StreamTable

KAFKA_RECORD_SCHEMA = "offset bigint, partition int, timestamp timestamp, value binary"
# Host names here are placeholders and are never contacted.
BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.invalid:9092"}


@pytest.mark.parametrize("file_format", ["tsv", "csv", "json", "orc"])
def test_copy_table_is_lossless(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        " pad ",
        '"',
        '""',
        'a"b',
        "a\tb",
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    texts += ["two\nlines", "cr\r\nlf", "\r", "#hash", "ёж 🦔"]
    rows = [(text, 2**63 - 1 - i, text) for i, text in enumerate(texts)] + [
        (None, None, None)
    ]
    schema = "first string, n bigint, last string"
    make_df(spark, schema, rows).write.parquet(str(tmp_path / "source"))
    target = {"format": file_format, "path": str(tmp_path / "copy"), "schema": schema}
    copy_table(spark, str(tmp_path / "source"), json.dumps(target))
    assert_rows(connectors.read(spark, Endpoint.of(target)), rows)


@pytest.mark.parametrize(
    "target, complaint",
    [
        ({"format": "excel"}, "unknown format"),
        ({"mode": "merge"}, "unknown save mode"),
        ({"format": "cassandra", "options": {"table": "t"}}, "keyspace"),
        ({"path": None}, "needs a path"),
    ],
)
def test_invalid_settings_are_rejected_before_writing(
    spark, tmp_path, target, complaint
):
    with pytest.raises(ValueError, match=complaint):
        copy_table(
            spark, str(tmp_path / "absent"), {"path": str(tmp_path / "copy")} | target
        )
    assert not list(tmp_path.iterdir())


def test_credentials_are_resolved_from_environment_and_hidden_in_repr(monkeypatch):
    options = {
        "url": "jdbc:x",
        "user": "etl",
        "password": "${env:TEST_SECRET}",
        "ssl": True,
    }
    endpoint = Endpoint("jdbc", options=options)
    with pytest.raises(ValueError, match="TEST_SECRET"):
        endpoint.resolved_options()
    # Dummy password.
    monkeypatch.setenv("TEST_SECRET", "not-a-real-one")
    assert endpoint.resolved_options() == options | {
        "password": "not-a-real-one",
        "ssl": "true",
    }
    assert "etl" not in repr(endpoint)


def test_every_log_line_becomes_a_row(spark, tmp_path):
    (tmp_path / "log").write_text('"u\t1\t"http://a\n\t\t\nshort\nv\t2\ta\tb\n')
    rows = [
        ('"u', "1", '"http://a'),
        (None,) * 3,
        ("short", None, None),
        ("v", "2", "a\tb"),
    ]
    assert_rows(read_web_logs(spark, str(tmp_path)), rows)


def test_offset_settings():
    assert parse_offsets("earliest") == {}
    assert parse_offsets("100") == parse_offsets(100) == {0: 100}
    assert (
        parse_offsets('{"0": 5, "2": 7}') == parse_offsets({0: 5, 2: 7}) == {0: 5, 2: 7}
    )
    for setting in [
        "latest",
        "the earliest",
        "",
        "-2",
        "1.5",
        True,
        '{"a": 1}',
        "{",
        {0: None},
    ]:
        with pytest.raises(ValueError):
            parse_offsets(setting)
    assert json.loads(build_kafka_starting_offsets("shop", {1: 5}, None)) == {
        "shop": {"0": -2, "1": 5}
    }


def test_only_complete_eight_digit_folders_are_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.write(20240102, spark.range(1), {"note": 1})
    for name in ["20240105", "null", "202401099", "20240106.bak"]:
        (tmp_path / name).mkdir()
        (tmp_path / name / ("part-0" if name == "20240105" else "_SUCCESS")).touch()
    (tmp_path / "20240107").touch()
    assert table.versions() == [20240102]
    assert table.notes(20240102) == {"note": 1}


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    values = [
        make_message("a", "buy", item_price=5),
        make_message("a", "view"),
        make_message("b", "buy"),
    ]
    records = [
        make_record(offset, value.encode()) for offset, value in enumerate(values)
    ]
    # Spark reserves the name "kafka" even where the connector is not installed.
    monkeypatch.setitem(connectors.STORE_FORMATS, "kafka", "broker")
    stand_ins.register(
        spark, "broker", KAFKA_RECORD_SCHEMA, records, tmp_path / "kafka"
    )
    return tmp_path / "kafka"


def test_client_activity_is_published_to_kafka_from_three_sources(
    spark, tmp_path, broker
):
    clients = [("a", "F", 30, "unused")]
    cassandra = "org.apache.spark.sql.cassandra"
    elasticsearch = "org.elasticsearch.spark.sql"
    stand_ins.register(
        spark, cassandra, f"{schemas.CLIENT}, x string", clients, tmp_path / "c"
    )
    visits = [("d1", "a", "view", "Toys", "Kite", "1", MONDAY_MS)]
    stand_ins.register(spark, elasticsearch, schemas.SHOP_VISIT, visits, tmp_path / "e")
    publish_client_activity(
        spark,
        clients={
            "format": "cassandra",
            "options": {"keyspace": "crm", "table": "clients"},
        },
        shop_visits={
            "format": "elasticsearch",
            "path": "visits",
            "options": {"es.port": 9200},
        },
        topic={"format": "kafka", "options": BROKER_OPTIONS | {"subscribe": "shop"}},
        target={"format": "kafka", "options": BROKER_OPTIONS | {"topic": "activity"}},
    )
    [(key, value)] = stand_ins.read_recorded(broker, "written")
    segment = {"uid": "a", "gender": "F", "age_cat": "25-34"}
    assert key == "a"
    assert json.loads(value) == segment | {"n_visits": 1, "purchases": 1, "revenue": 5}
    assert stand_ins.read_recorded(tmp_path / "c", "options")[0] == {
        "keyspace": "crm",
        "table": "clients",
    }
    assert stand_ins.read_recorded(tmp_path / "e", "options")[0] == {
        "path": "visits",
        "es.port": "9200",
    }


def test_routing_sets_starting_offset_for_every_partition(spark, tmp_path, broker):
    output_path = str(tmp_path / "out")
    route_events(
        spark,
        "shop",
        output_path,
        offset="1",
        brokers="broker.invalid:9092",
        partitions=2,
    )
    starting_offsets = stand_ins.read_recorded(broker, "options")[0]["startingoffsets"]
    assert json.loads(starting_offsets) == {"shop": {"0": 1, "1": -2}}
    assert collect_sorted_rows(
        read_routed(spark, output_path).select("uid", "event_type")
    ) == [
        ("a", "view"),
        ("b", "buy"),
    ]


@pytest.mark.parametrize(
    "start, key, n_messages",
    [
        (start_hourly_sales, str(MONDAY_MS // 1000), 1),
        (start_sliding_category_sales, f'{{"start_ts":{MONDAY_MS // 1000}}}', 4),
    ],
)
def test_streams_read_from_and_write_to_kafka(
    spark, tmp_path, broker, start, key, n_messages
):
    records = stream_topic(
        spark, {"format": "kafka", "options": BROKER_OPTIONS | {"subscribe": "shop"}}
    )
    target = {"format": "kafka", "options": BROKER_OPTIONS | {"topic": "sales"}}
    query = start(
        records, target, Schedule(str(tmp_path / "checkpoint"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    messages = dict(stand_ins.read_recorded(broker, "written"))
    assert len(messages) == n_messages
    assert (
        json.loads(messages[key]).items()
        >= {"purchases": 2, "revenue": 5, "aov": 2.5}.items()
    )


@pytest.fixture
def dump(spark, tmp_path):
    path = str(tmp_path / "topic")
    make_df(
        spark, schemas.TOPIC_RECORD, [make_record(0, make_message())]
    ).write.parquet(path)
    return path


def test_routing_materializes_topic_before_any_shuffle(
    spark, tmp_path, dump, monkeypatch
):
    plans, materialize = [], routed.materialize

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(routed, "materialize", materialize_spy)
    assert route_events(spark, dump, str(tmp_path / "out")) == {0: 1}
    assert "FileScan" in plans[0] and "Exchange" not in plans[0]


def test_file_sink_stream_accepts_parquet_target_and_rejects_kafka(
    spark, tmp_path, dump
):
    settings = str(tmp_path / "checkpoint"), "trending_items", "available-now"
    with pytest.raises(ValueError, match="parquet folder"):
        follow_topic(
            spark, dump, {"format": "kafka", "options": BROKER_OPTIONS}, *settings
        )
    target = {"format": "parquet", "path": str(tmp_path / "out")}
    follow_topic(spark, dump, target, *settings)
    assert_rows(
        StreamTable(spark, target["path"]).read().select("item", "place"), [("lamp", 1)]
    )


def test_offset_filters_are_pushed_down_to_dump_scan(spark, dump, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    pushed_filters = get_physical_plan(
        read_topic(spark, dump, {0: 100, 2: 7})
    ).partition("PushedFilters")[2]
    assert (
        "And(EqualTo(topic_partition,0),GreaterThanOrEqual(topic_offset,100))"
        in pushed_filters
    )
    assert (
        "And(EqualTo(topic_partition,2),GreaterThanOrEqual(topic_offset,7))"
        in pushed_filters
    )


def test_routing_and_repair_seek_to_offsets_without_extra_config(
    spark, tmp_path, broker
):
    topic = {"format": "kafka", "options": BROKER_OPTIONS | {"subscribe": "shop"}}
    matrix_path, repaired_path, output_path, ledger_path = (
        str(tmp_path / name) for name in "mrol"
    )
    VersionedTable(spark, matrix_path).write(1, make_df(spark, "uid string", []))
    for job in (
        lambda: store_repaired_matrix(spark, topic, matrix_path, repaired_path),
        lambda: route_new_events(spark, topic, output_path, ledger_path),
        lambda: route_events(spark, topic, output_path, '{"0": 3}', "append"),
    ):
        job()
        job()
        starting_offsets = stand_ins.read_recorded(broker, "options")[-1][
            "startingoffsets"
        ]
        assert json.loads(starting_offsets) == {"shop": {"0": 3}}


def test_elasticsearch_sink_uses_key_as_document_id(spark, tmp_path, dump):
    index = tmp_path / "index"
    stand_ins.register(spark, "org.elasticsearch.spark.sql", "unused int", [], index)
    target = {"format": "elasticsearch", "path": "counts"}
    follow_topic(
        spark,
        dump,
        target,
        str(tmp_path / "checkpoint"),
        "item_counts",
        "available-now",
    )
    assert (
        stand_ins.read_recorded(index, "options")[-1]["es.mapping.id"] == "document_id"
    )
    [document] = stand_ins.read_recorded(index, "written")
    assert json.loads(document[-1]) == {"uid": "u", "column_name": "view_lamp"}


@pytest.mark.parametrize(
    "owner, step, n_before",
    [
        (Folder, "write_text", 0),
        (Folder, "move_files", 1),
        (VersionedTable, "write", 0),
    ],
)
def test_scheduled_routing_is_exactly_once_after_interruption(
    spark, tmp_path, dump, monkeypatch, owner, step, n_before
):
    def append_records(*records):
        make_df(spark, schemas.TOPIC_RECORD, records).write.parquet(dump, mode="append")

    def fail_after_n_calls(
        *args, allowed_calls=iter(range(n_before)), original=getattr(owner, step)
    ):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original(*args)

    output_path = str(tmp_path / "out")
    ledger_path = str(tmp_path / "ledger")
    append_records(make_record(4, make_message("a", "buy")), make_record(5, "broken"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, fail_after_n_calls)
        route_new_events(spark, dump, output_path, ledger_path)
    append_records(make_record(0, make_message("b"), partition=1))
    assert [
        route_new_events(spark, dump, output_path, ledger_path) for _ in range(2)
    ] == [1, 2]
    routed_events = read_routed(spark, output_path).select("uid", "event_type")
    assert_rows(routed_events, [("u", "view"), ("a", "buy"), ("b", "view")])
    entries = read_ledger(spark, ledger_path).drop("run_number")
    assert_rows(entries, [(0, 0, 5, 3, 1, 1), (1, 0, 0, 1, 1, 0)])
