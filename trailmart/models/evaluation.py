"""Holdout split, evaluation metrics and metric persistence for models."""

import json
import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, substring

from trailmart.sources.filesystem import Folder

QUALITY_FILE = "quality.json"

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether the user is in the holdout set, a deterministic 25% of all UUIDs."""
    return substring("uid", -1, 1).isin(*"0123")


def area_under_roc(df: DataFrame, score_col: str, label: Column) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present."""
    labeled_df = df.select(score_col, label.cast("double").alias("label")).na.drop()
    if labeled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(labeled_df)


def fraction_true(df: DataFrame, condition: Column) -> float | None:
    """Return the fraction of rows where the condition is true, ignoring nulls."""
    return df.agg(avg(condition.cast("double"))).first()[0]


def report_quality(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log the evaluation metrics and write them to the model directory."""
    _log.info("quality of %s: %s", model_dir, metrics)
    Folder(spark, model_dir).write_text(QUALITY_FILE, json.dumps(metrics))


def read_quality(spark: SparkSession, model_dir: str) -> dict[str, float | None]:
    """Read the evaluation metrics saved with a model."""
    return json.loads(Folder(spark, model_dir).read_text(QUALITY_FILE))
