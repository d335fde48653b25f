"""Check that streaming matches batch results across micro-batch splits, restarts and replays."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import awkward_tables
from tests.support import (
    HOUR_MS,
    MINUTE_MS,
    MONDAY_MS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    make_message,
    make_record,
    collect_sorted_rows,
)
from trailmart import schemas
from trailmart.jobs.cli import run_job
from trailmart.jobs.streams import await_streams
from trailmart.models.browsing import train_gender_model
from trailmart.operators.audiences import members
from trailmart.operators.events import timed_events
from trailmart.operators.histories import site_visits
from trailmart.queries import streams as definitions
from trailmart.queries.topic import ROUTE_EVENTS_JOB_SQL
from trailmart.sources.routed import read_routed
from trailmart.sources.tables import read_table
from trailmart.streaming import items, relevance, routing, sales, scoring, sessions
from trailmart.streaming.schedule import AVAILABLE_NOW, Schedule
from trailmart.streaming.state import DEFAULT_STATE_PARTITIONS
from trailmart.streaming.tables import StreamTable

TABLES = awkward_tables.build_tables()

READERS = {
    items.start_view_matches: items.read_view_matches,
    sessions.start_shop_sessions: sessions.read_shop_sessions,
}


class StreamFeeder:
    """Feeds rows to a streaming query one file at a time, restarting the query for each file."""

    def __init__(self, spark, folder: Path, start, *inputs, table="shop_topic"):
        self.spark = spark
        self.folder = folder
        self.schema = schemas.TABLES[table]
        self.path = str(folder / "result")
        self.start = lambda stream_df, schedule: start(
            stream_df, *inputs, self.path, schedule
        )
        self.reader = READERS.get(start)
        self.checkpoint = str(folder / "checkpoint")
        (folder / "input").mkdir()

    def deliver(self, rows):
        file_name = f"{len(list((self.folder / 'input').iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / "input" / file_name
        )
        return self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "input")
        )
        query = self.start(stream_df, Schedule(self.checkpoint, AVAILABLE_NOW))
        await_streams(query)
        return query

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = max((self.folder / "checkpoint").rglob("commits"))
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def deliver_roughly(self, rows):
        """Feed the rows in random order as three micro-batches, replaying the second."""
        rows = random.Random(5).sample(rows, len(rows))
        self.deliver(rows[0::3])
        self.deliver(rows[1::3])
        self.lose_last_commit()
        self.deliver(rows[2::3])
        return self

    def result(self):
        if self.reader:
            return self.reader(self.spark, self.path)
        df = StreamTable(self.spark, self.path).read()
        if df.columns == ["key", "value"]:
            return sales.decode_hourly_messages(df)
        if "revenue" in df.columns:
            return df.withColumn("revenue", col("revenue").cast("double"))
        return df


@pytest.mark.parametrize(
    "start, statement",
    [
        (sales.start_hourly_sales, definitions.HOURLY_SALES_STREAM_SQL),
        (
            sales.start_deduplicated_hourly_sales,
            definitions.HOURLY_SALES_DEDUP_STREAM_SQL,
        ),
        (
            sales.start_sliding_category_sales,
            definitions.SLIDING_CATEGORY_SALES_STREAM_SQL,
        ),
        (sales.start_unique_visitors, definitions.EXACT_UNIQUE_VISITORS_SQL),
        (items.start_item_counts, definitions.USERS_ITEMS_STREAM_SQL),
        (items.start_trending_items, definitions.TRENDING_ITEMS_STREAM_SQL),
        (items.start_view_matches, definitions.VIEW_TO_BUY_STREAM_SQL),
        (sessions.start_shop_sessions, definitions.SHOP_SESSIONS_STREAM_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_topic_streams(spark, tmp_path, awkward_dir, start, statement):
    feeder = StreamFeeder(spark, tmp_path, start).deliver_roughly(TABLES["shop_topic"])
    assert_matches_sql(feeder.result(), awkward_dir, statement)


def test_segment_sales(spark, tmp_path, awkward_dir):
    clients = read_table(spark, awkward_dir, "client_profiles")
    feeder = StreamFeeder(spark, tmp_path, sales.start_segment_sales, clients)
    feeder.deliver_roughly(TABLES["shop_topic"])
    assert_matches_sql(
        feeder.result(), awkward_dir, definitions.SEGMENT_SALES_STREAM_SQL
    )


def test_domain_ranking(spark, tmp_path, awkward_dir, join_strategy):
    audience = members(read_table(spark, awkward_dir, "audience_lists"))
    feeder = StreamFeeder(
        spark, tmp_path, relevance.start_domain_relevance, audience, table="web_logs"
    )
    feeder.deliver_roughly(TABLES["web_logs"])
    assert_matches_sql(
        feeder.result(), awkward_dir, definitions.DOMAIN_RELEVANCE_STREAM_SQL
    )


def test_routing_with_one_sink_replayed(spark, tmp_path, awkward_dir):
    feeder = StreamFeeder(spark, tmp_path, routing.start_routing).deliver_roughly(
        TABLES["shop_topic"]
    )
    routed = read_routed(spark, feeder.path).select(
        "event_type",
        "p_date",
        "date",
        "uid",
        "category",
        "item_id",
        "item_price",
        "timestamp",
    )
    assert_matches_sql(routed, awkward_dir, ROUTE_EVENTS_JOB_SQL)


def test_routing_coalesces_small_date_partitions_and_splits_large_ones(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    # Hash the two dates to different shuffle partitions; dates that share one are split together.
    set_conf("spark.sql.shuffle.partitions", "31")
    feeder = StreamFeeder(spark, tmp_path, routing.start_routing)
    timestamps = [MONDAY_MS] + [MONDAY_MS + 48 * HOUR_MS + i for i in range(3000)]
    for partition in range(4):
        rows = [
            make_record(i, make_message(f"u{i}", timestamp=ms), partition)
            for i, ms in enumerate(timestamps)
        ]
        pq.write_table(
            make_arrow_table(feeder.schema, rows),
            tmp_path / "input" / f"{partition}.parquet",
        )
    feeder.run()
    file_counts = Counter(
        path.parent.name for path in Path(feeder.path).glob("view/*/*.json")
    )
    assert file_counts["p_date=20241202"] == 1 and file_counts["p_date=20241204"] > 1
    assert read_routed(spark, feeder.path, ["view"]).count() == 4 * len(timestamps)


def test_streaming_scores_match_batch_scores(spark, tmp_path, awkward_dir):
    histories = read_table(spark, awkward_dir, "web_histories")
    model_path = str(tmp_path / "model")
    clients = read_table(spark, awkward_dir, "client_profiles")
    train_gender_model(site_visits(histories), clients, model_path)
    feeder = StreamFeeder(
        spark, tmp_path, scoring.start_gender_scoring, model_path, table="web_histories"
    )
    scores = spark.read.parquet(feeder.deliver_roughly(TABLES["web_histories"]).path)
    assert_rows(
        scores,
        collect_sorted_rows(
            scoring.score_documents(histories, PipelineModel.load(model_path))
        ),
    )
    assert scores.count() == sum(uid is not None for uid, _ in TABLES["web_histories"])
    assert scores.agg(F.sum("n_visits")).first()[0] == site_visits(histories).count()


def test_batch_emits_only_updated_hourly_windows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sales.start_hourly_sales)
    feeder.deliver(
        [
            make_record(0, make_message()),
            make_record(1, make_message(timestamp=MONDAY_MS + 99 * HOUR_MS)),
        ]
    )
    feeder.deliver([make_record(2, make_message())])
    [update] = spark.read.parquet(f"{feeder.path}/00000001-00000001").collect()
    window_start = MONDAY_MS // 1000
    assert update.key == str(window_start)
    assert list(json.loads(update.value).items()) == [
        ("revenue", 0),
        ("visitors", 2),
        ("purchases", 0),
        ("start_ts", window_start),
        ("end_ts", window_start + 3600),
    ]


def test_bounded_state_drops_only_late_events(spark, tmp_path, awkward_dir):
    feeder = StreamFeeder(spark, tmp_path, sales.start_recent_hourly_sales)
    for batch_start in range(0, 600, 200):
        query = feeder.deliver(TABLES["shop_topic"][batch_start : batch_start + 200])
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 3

    events_df = timed_events(read_table(spark, awkward_dir, "shop_topic"))
    events = collect_sorted_rows(
        events_df.selectExpr("unix_millis(append_time)", "timestamp", "uid is not null")
    )
    events = [event for event in events if event[1] <= event[0] + HOUR_MS]
    min_counts, max_counts = Counter(), Counter()
    for arrival, ms, has_uid in events:
        is_late = any(
            other_arrival <= arrival and other_ms >= ms + 2 * HOUR_MS
            for other_arrival, other_ms, _ in events
        )
        max_counts[ms // HOUR_MS * 3600] += has_uid
        min_counts[ms // HOUR_MS * 3600] += has_uid and not is_late
    actual_counts = Counter(
        dict(collect_sorted_rows(feeder.result().select("start_ts", "visitors")))
    )
    assert min_counts <= actual_counts < max_counts


def test_per_user_state_uses_rocksdb(spark, tmp_path):
    query = StreamFeeder(spark, tmp_path, items.start_item_counts).deliver(
        [make_record(0, make_message())]
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hourly_sales_use_default_state_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2000")
    query = StreamFeeder(spark, tmp_path, sales.start_hourly_sales).deliver(
        [make_record(0, make_message())]
    )
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == DEFAULT_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_late_event_merges_two_sessions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sessions.start_shop_sessions)
    feeder.deliver(
        [
            make_record(0, make_message()),
            make_record(1, make_message("u", "buy", timestamp=MONDAY_MS + HOUR_MS)),
        ]
    )
    assert collect_sorted_rows(feeder.result().select("abandoned")) == [
        (False,),
        (True,),
    ]
    feeder.deliver(
        [
            make_record(
                2, make_message("u", "cart", timestamp=MONDAY_MS + 30 * MINUTE_MS)
            )
        ]
    )
    assert_rows(
        feeder.result(), [("u", MONDAY_MS, MONDAY_MS + HOUR_MS, 3, 1, 1, False)]
    )


def test_item_reenters_top_k_with_cumulative_count(spark, tmp_path):
    feeder = StreamFeeder(
        spark, tmp_path, lambda *args: items.start_trending_items(*args, size=1)
    )
    for batch, expected_top in [("aa", ("a", 2)), ("bbb", ("b", 3)), ("aa", ("a", 4))]:
        feeder.deliver([make_record(0, make_message(item_id=item)) for item in batch])
        assert collect_sorted_rows(feeder.result().select("item", "n_views")) == [
            expected_top
        ]


def test_jobs_stream_from_topic_dump_and_log_folder(spark, tmp_path):
    for name in ("topic", "logs"):
        (tmp_path / name).mkdir()
    pq.write_table(
        make_arrow_table(schemas.TOPIC_RECORD, [make_record(0, make_message())]),
        tmp_path / "topic/0",
    )
    (tmp_path / "logs/0").write_text("m\t1\thttp://a.example\n")
    (tmp_path / "audience").write_text('{"autousers": ["m"]}')

    def run(job, **paths):
        settings = {name: str(tmp_path / path) for name, path in paths.items()}
        run_job(spark, job, settings | {"trigger": AVAILABLE_NOW})

    run("follow_topic", source="topic", target="hours", checkpoint="c1")
    assert StreamTable(spark, str(tmp_path / "hours")).read().count() == 1
    inputs = {"logs_path": "logs", "audience_path": "audience"}
    run("follow_web_logs", **inputs, output_path="top", checkpoint="c2")
    assert_rows(
        StreamTable(spark, str(tmp_path / "top")).read(), [("a.example", 1, 1, 1.0)]
    )


def test_small_batch_updates_state_and_output_incrementally(spark, tmp_path):
    initial_records = [
        make_record(i, make_message(f"u{i // 2}", ["view", "buy"][i % 2]))
        for i in range(100)
    ]
    streams = {"": sessions.start_shop_sessions, "views": items.start_view_matches}
    for table, start in streams.items():
        (tmp_path / start.__name__).mkdir()
        feeder = StreamFeeder(spark, tmp_path / start.__name__, start)
        feeder.deliver(initial_records)
        [state] = feeder.deliver(
            [make_record(100, make_message("u7"))]
        ).lastProgress.stateOperators
        assert state.numRowsTotal >= 50 and state.numRowsUpdated <= 2
        assert "rocksdbPutCount" in state.customMetrics
        written = spark.read.parquet(f"{feeder.path}/{table}/00000001-00000001")
        assert_rows(written.select("uid", "n_views"), [("u7", 2)])


def test_domain_outside_candidate_set_ranks_first_when_top_scores_drop(spark, tmp_path):
    def make_log_lines(uid, site, n):
        return [(uid, "1", f"http://{site}.example")] * n

    def start(*args):
        return relevance.start_domain_relevance(*args, size=1)

    feeder = StreamFeeder(
        spark, tmp_path, start, make_df(spark, "uid string", [("m",)]), table="web_logs"
    )
    feeder.deliver([line for n in range(1, 9) for line in make_log_lines("m", n, n)])
    assert_rows(feeder.result(), [("8.example", 8, 8, 8 / 36)])
    feeder.deliver(make_log_lines("other", 8, 99))
    assert_rows(feeder.result(), [("7.example", 7, 7, 7 / 36)])
    written = spark.read.parquet(f"{feeder.checkpoint}/traffic/00000001-00000001")
    assert_rows(written.select("domain"), [("8.example",), (None,)])
    feeder.deliver(
        [line for n in range(4, 8) for line in make_log_lines("other", n, 99)]
    )
    assert_rows(feeder.result(), [("3.example", 3, 3, 3 / 36)])


def test_table_rejects_writes_from_different_checkpoint(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sales.start_hourly_sales)
    feeder.deliver([make_record(0, make_message())])
    feeder.checkpoint = str(tmp_path / "another")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feeder.deliver([make_record(1, make_message(timestamp=MONDAY_MS + HOUR_MS))])


@pytest.fixture
def schedule(tmp_path):
    (tmp_path / "metadata").write_text('{"id": "made up"}')
    return Schedule(str(tmp_path))


def test_compaction_preserves_rows_and_deletes_only_current_run_folders(
    spark, tmp_path, schedule
):
    def upsert_key(table, batch_id, key):
        table.upsert(
            make_df(spark, "k string, v int", [(key, batch_id)]), batch_id, ["k"]
        )

    upsert_key(StreamTable(spark, str(tmp_path), schedule), 0, "from an earlier run")
    table = StreamTable(spark, str(tmp_path), schedule, merge_every=2)
    for batch_id, key in enumerate(["a", "b", "a", "b", None, None], start=1):
        upsert_key(table, batch_id, key)
    assert_rows(
        table.read(), [("from an earlier run", 0), ("a", 3), ("b", 4), (None, 6)]
    )
    assert_rows(
        table.before(6), [("from an earlier run", 0), ("a", 3), ("b", 4), (None, 5)]
    )
    batch_ranges = sorted(
        tuple(map(int, path.name.split("-"))) for path in tmp_path.glob("[0-9]*")
    )
    assert batch_ranges == [(0, 0), (0, 3), (4, 4), (4, 5), (5, 5), (6, 6)]
    assert table.superseded() == [f"{tmp_path}/00000000-00000000"]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        upsert_key(table, 0, "a")


def test_active_folder_count_stays_bounded_across_restarts(spark, tmp_path, schedule):
    for batch_id in range(40):
        table = StreamTable(spark, str(tmp_path), schedule, merge_every=2)
        table.replace(make_df(spark, "v int", [(batch_id,)]), batch_id)
    active_folders = {str(path) for path in tmp_path.glob("[0-9]*")} - set(
        table.superseded()
    )
    assert sorted(int(path[-8:]) for path in active_folders) == [36, 37, 38, 39]
    assert_rows(table.read(), [(39,)])
