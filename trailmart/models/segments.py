"""User segmentation by hour-of-day browsing profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from trailmart.functions.times import hour_of_day
from trailmart.plans.lineage import materialize, materialize_with_aggregates

_HOURS = range(24)
_SQUARED_DISTANCE = "aggregate(zip_with(profile, mean_profile, (x, m) -> (x - m) * (x - m)), 0D, (s, d) -> s + d)"


def hour_profiles(visits: DataFrame) -> DataFrame:
    """Return each user's count of timestamped visits and their distribution over UTC hours."""
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    return (
        visits.filter("visit_ms is not null")
        .select("uid", hour_of_day(col("visit_ms")).alias("hour"))
        .groupBy("uid")
        .agg(
            count("*").alias("n_visits"), expr(f"array({shares_sql})").alias("profile")
        )
    )


def segment_users(visits: DataFrame, model_dir: str, n_segments: int = 8) -> DataFrame:
    """Cluster the profiles with k-means; ``distance`` is the squared distance to the centroid.

    Each segment's centroid and size are saved under ``segments``.
    """
    profiles_differ = F.min("profile") != F.max("profile")
    profiles, stats = materialize_with_aggregates(
        hour_profiles(visits), profiles_differ=profiles_differ
    )
    assignments = profiles.withColumn("segment", lit(0))
    if stats["profiles_differ"]:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        kmeans = KMeans(
            k=n_segments, predictionCol="segment", maxIter=30, tol=1e-3, seed=1
        )
        assignments = materialize(
            kmeans.fit(features_df).transform(features_df).drop("features")
        )

    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    )
    path = f"{model_dir}/segments"
    assignments.groupBy("segment").agg(
        mean_profile.alias("mean_profile"), count("*").alias("n_users")
    ).write.parquet(path, mode="overwrite")

    centroids = broadcast(visits.sparkSession.read.parquet(path))
    return assignments.join(centroids, "segment").select(
        "uid", "n_visits", "segment", expr(_SQUARED_DISTANCE).alias("distance")
    )
