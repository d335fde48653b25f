"""Trigger and checkpoint configuration for streaming queries."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailmart.sources.filesystem import Folder

EVERY_FIVE_SECONDS = "5 seconds"
AVAILABLE_NOW = "available-now"


@dataclass(frozen=True)
class Schedule:
    """``trigger`` is an interval, or ``available-now`` to work off what has arrived and stop.

    A stream that is started with the same ``checkpoint`` folder goes on where it stopped.
    """

    checkpoint: str
    trigger: str = EVERY_FIVE_SECONDS

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. The caller is responsible for awaiting or stopping it."""
        if self.trigger == AVAILABLE_NOW:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def each_batch(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows to ``batch_handler``."""
        return self.start(
            df.writeStream.outputMode("update").foreachBatch(batch_handler)
        )

    def stream_id(self, spark: SparkSession) -> str:
        """Return the query ID that Spark assigned on first start and stored in the checkpoint."""
        return json.loads(Folder(spark, self.checkpoint).read_text("metadata"))["id"]

    def branch(self, name: str) -> "Schedule":
        """Return a copy with its own checkpoint subdirectory, for a query in a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")
