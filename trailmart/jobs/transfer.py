"""Jobs that move data between configured data stores."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from trailmart import schemas
from trailmart.functions.messages import build_keyed_message
from trailmart.jobs.mart import read_clients
from trailmart.operators.clients import client_activity
from trailmart.operators.events import parse_records
from trailmart.sources import connectors
from trailmart.sources.connectors import Endpoint, Location
from trailmart.sources.topic import read_topic


def copy_table(spark: SparkSession, source: Location, target: Location) -> None:
    """Copy a table, validating both endpoints before reading or writing."""
    source = Endpoint.of(source)
    target = Endpoint.of(target)
    connectors.write(connectors.read(spark, source), target)


def publish_client_activity(
    spark: SparkSession,
    clients: Location,
    shop_visits: Location,
    topic: Location,
    target: Location,
) -> None:
    """Publish one message per client, keyed by uid, with their segment and shop activity."""
    activity = client_activity(
        read_clients(spark, clients),
        connectors.read(spark, Endpoint.of(shop_visits, schema=schemas.SHOP_EVENT)),
        parse_records(read_topic(spark, topic)),
    )
    messages = activity.select(*build_keyed_message(col("uid"), *activity.columns))
    connectors.write(messages, Endpoint.of(target, mode="append"))
