"""Streaming user and item metrics computed from topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery

from trailmart.functions.names import normalize_name
from trailmart.functions.shop import BUY, VIEW
from trailmart.functions.times import utc_date
from trailmart.operators import buyers
from trailmart.operators.events import parse_records, timed_events
from trailmart.operators.matrix import item_events
from trailmart.plans.lineage import materialize
from trailmart.plans.ranking import top_per_group
from trailmart.sources.connectors import Location
from trailmart.streaming.schedule import Schedule
from trailmart.streaming.state import large_state
from trailmart.streaming.tables import StreamTable, publish_updates


def start_item_counts(
    records: DataFrame, target: Location, schedule: Schedule
) -> StreamingQuery:
    """Maintain the user-item matrix in long format, upserting only changed cells in each batch."""
    key_columns = ["uid", "column_name"]
    counts_df = (
        item_events(parse_records(records))
        .groupBy(*key_columns)
        .agg(count("*").alias("n"), F.max("timestamp").alias("last_ms"))
    )
    with large_state(records.sparkSession):
        return publish_updates(counts_df, key_columns, target, schedule)


def start_trending_items(
    records: DataFrame, path: str, schedule: Schedule, size: int = 10
) -> StreamingQuery:
    """Maintain a ranking of the ``size`` most viewed items per day.

    The state store holds the full counts. Counts only increase, so the new ranking can be computed
    from the previous ranking and the items updated in the current micro-batch.
    """
    counts_df = (
        timed_events(records, VIEW)
        .filter("item_id is not null")
        .groupBy(
            utc_date(col("timestamp")).alias("view_day"),
            normalize_name("item_id").alias("item"),
        )
        .agg(count("*").alias("n_views"))
    )
    table = StreamTable(records.sparkSession, path, schedule)

    def update_ranking(candidates_df: DataFrame, batch_id: int) -> None:
        previous_df = table.before(batch_id)
        if previous_df is not None:
            combined_df = candidates_df.unionByName(previous_df.drop("place"))
            candidates_df = combined_df.groupBy("view_day", "item").agg(
                F.max("n_views").alias("n_views")
            )
        order_by = [desc("n_views"), "item"]
        table.replace(
            top_per_group(candidates_df, "view_day", order_by, size), batch_id
        )

    return schedule.each_batch(counts_df, update_ranking)


def start_view_matches(
    records: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Match each purchase to the buyer's views of that item in the preceding hour.

    Views and purchases may arrive out of order and arbitrarily late. The state store holds event
    timestamps per user, item and hour, and each micro-batch recomputes only the updated buckets. A
    stream-stream join would instead emit every view-purchase pair. Read the result with
    ``read_view_matches``.
    """
    spark = records.sparkSession
    buys_table, views_table = (
        StreamTable(spark, f"{path}/{name}", schedule) for name in ("buys", "views")
    )

    def update_matches(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(updates_df)
        views_table.upsert(
            buyers.count_preceding_views(updates_df), batch_id, buyers.PURCHASE_KEY
        )
        buys_table.append(buyers.extract_buy_records(updates_df), batch_id)

    with large_state(spark):
        return schedule.each_batch(
            buyers.bucket_views_and_buys(timed_events(records, VIEW, BUY)),
            update_matches,
        )


def read_view_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read matched purchases. Duplicates share a views row, so a late view updates only one row."""
    buys_df, views_df = (
        StreamTable(spark, f"{path}/{name}").read() for name in ("buys", "views")
    )
    return buyers.join_buys_to_views(buys_df, views_df)
