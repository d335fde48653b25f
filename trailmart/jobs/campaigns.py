"""The job that builds retargeting audiences from shop activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trailmart.functions.times import to_day_key
from trailmart.operators.audiences import to_audience_lists
from trailmart.operators.campaigns import undecided_shoppers
from trailmart.sources.files import write_audiences
from trailmart.sources.routed import read_routed


def export_retargeting(
    spark: SparkSession, input_dir: str, output_path: str, since: date
) -> None:
    """Write, per shop category, the audience of users who repeatedly view it without buying.

    Only routed partitions dated ``since`` or later are read. The output matches the input format of
    the domain ranking job, which can then find where these users browse.
    """
    write_retargeting(read_routed(spark, input_dir), output_path, since)


def write_retargeting(events: DataFrame, path: str, since: date) -> None:
    """Overwrite ``path`` with the audiences built from events dated ``since`` or later."""
    recent_events = events.filter(col("p_date") >= to_day_key(since))
    write_audiences(to_audience_lists(undecided_shoppers(recent_events)), path)
