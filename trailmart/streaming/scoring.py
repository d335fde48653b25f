"""Streaming inference on browsing history documents."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_size, coalesce, transform
from pyspark.sql.streaming import StreamingQuery

from trailmart.functions.urls import strict_domain
from trailmart.models.browsing import with_probability
from trailmart.models.evaluation import is_held_out
from trailmart.streaming.schedule import Schedule


def score_documents(histories: DataFrame, gender_model: PipelineModel) -> DataFrame:
    """Predict ``p_male`` for each document with a non-null uid, using only its own visits."""
    domains = array_compact(transform("visits.url", strict_domain))
    documents = histories.filter("uid is not null").select(
        "uid", coalesce(domains, array()).alias("domains")
    )
    return with_probability(documents, gender_model, "p_male").select(
        "uid",
        is_held_out().alias("held_out"),
        array_size("domains").cast("bigint").alias("n_visits"),
        "p_male",
    )


def start_gender_scoring(
    histories: DataFrame, model_path: str, path: str, schedule: Schedule
) -> StreamingQuery:
    """Load a saved gender model and append each document's score to a Parquet sink exactly once."""
    scores = score_documents(histories, PipelineModel.load(model_path))
    return schedule.start(scores.writeStream.format("parquet").option("path", path))
