"""Baseline film rating model: global mean plus item bias plus user bias."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    zeroifnull,
)

from trailmart.models.evaluation import report_quality
from trailmart.operators.ratings import RATING_SCALE, is_valid_rating
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize_with_aggregates
from trailmart.sources.filesystem import Folder

_MEAN_FILE = "mean.json"


@dataclass(frozen=True)
class RatingModel:
    """Global mean rating, with ``item_bias`` by ``item_id`` and ``user_bias`` by ``user_id``."""

    mean: float
    films: Lookup
    users: Lookup

    @classmethod
    def fit(
        cls, pairs: DataFrame, mean: float, damping: float = 3.0, n_iterations: int = 2
    ) -> "RatingModel":
        """Fit on materialized user-film pairs with rating count ``n`` and rating sum ``points``.

        Item and user biases are fitted alternately, each on the residuals of the other.
        ``damping`` is a pseudo-count that shrinks biases based on few ratings towards 0.
        """

        def fit_biases(df: DataFrame, side: str, fixed_side: str) -> Lookup:
            residual = col("points") - col("n") * (mean + col(f"{fixed_side}_bias"))
            bias = F.sum(residual) / (F.sum("n") + damping)
            return Lookup(
                df.groupBy(f"{side}_id").agg(bias.alias(f"{side}_bias")), f"{side}_id"
            )

        item_biases = fit_biases(
            pairs.withColumn("user_bias", lit(0.0)), "item", "user"
        )
        user_biases = fit_biases(item_biases.join(pairs, stored=True), "user", "item")
        for _ in range(n_iterations - 1):
            item_biases = fit_biases(
                user_biases.join(pairs, stored=True), "item", "user"
            )
            user_biases = fit_biases(
                item_biases.join(pairs, stored=True), "user", "item"
            )
        return cls(mean, item_biases, user_biases)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RatingModel":
        """Load a model written by ``save``."""
        return cls(
            json.loads(Folder(spark, model_dir).read_text(_MEAN_FILE)),
            Lookup(spark.read.parquet(f"{model_dir}/films"), "item_id"),
            Lookup(spark.read.parquet(f"{model_dir}/users"), "user_id"),
        )

    def save(self, model_dir: str) -> None:
        """Save the model, overwriting any existing one."""
        self.films.table.write.parquet(f"{model_dir}/films", mode="overwrite")
        self.users.table.write.parquet(f"{model_dir}/users", mode="overwrite")
        folder = Folder(self.films.table.sparkSession, model_dir)
        folder.write_text(_MEAN_FILE, json.dumps(self.mean))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to each pair; unseen users and films get a bias of 0."""
        estimate = self.mean + zeroifnull("user_bias") + zeroifnull("item_bias")
        clipped = least(greatest(estimate, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
        with_biases = self.users.join(self.films.join(pairs, "left"), "left")
        return with_biases.select(*pairs.columns, clipped.alias("predicted"))


def predict_ratings(
    ratings: DataFrame, split_seconds: int, model_dir: str
) -> DataFrame:
    """Train on ratings before ``split_seconds`` and predict the rest per user-film pair."""
    valid_ratings = ratings.filter(is_valid_rating()).na.drop(
        subset=["user_id", "item_id", "ts"]
    )
    pairs, stats = materialize_with_aggregates(
        valid_ratings.groupBy(
            "user_id", "item_id", (col("ts") < split_seconds).alias("past")
        ).agg(F.sum("rating").alias("points"), count("*").alias("n")),
        mean=expr("try_divide(sum(if(past, points, 0)), sum(if(past, n, 0)))"),
    )
    model = RatingModel.fit(
        pairs.filter("past"), stats["mean"] or sum(RATING_SCALE) / len(RATING_SCALE)
    )
    model.save(model_dir)

    test_df = pairs.filter("not past").selectExpr(
        "user_id", "item_id", "points / n as actual"
    )
    predictions, metrics = materialize_with_aggregates(
        model.predict(test_df),
        rmse=expr("sqrt(avg(pow(predicted - actual, 2)))"),
        rmse_of_mean=sqrt(avg(F.pow(col("actual") - model.mean, 2))),
    )
    report_quality(ratings.sparkSession, model_dir, **metrics)
    return predictions
