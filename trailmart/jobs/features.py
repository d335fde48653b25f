"""Jobs that store per-user features."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trailmart.functions.urls import STRICT
from trailmart.operators.audiences import CAR_OWNERS, members
from trailmart.operators.features import sparse_vectors, user_features
from trailmart.operators.histories import site_visits
from trailmart.operators.screening import screen_features
from trailmart.operators.vocabulary import VOCABULARY_SIZE, build_vocabulary
from trailmart.sources.files import read_audience, read_histories
from trailmart.sources.versions import VersionedTable


def store_user_features(
    spark: SparkSession,
    histories_path: str,
    matrix_path: str,
    output_path: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    url_reading: str = STRICT,
) -> None:
    """Join browsing features to the user-item matrix and overwrite the feature table.

    ``matrix_path`` is either a version folder or the table root, which selects the latest version.
    With ``url_reading`` set to ``lenient``, percent-encoded URLs are decoded instead of skipped.
    """
    visits = site_visits(read_histories(spark, histories_path), url_reading)
    features = user_features(visits, _read_matrix(spark, matrix_path), vocabulary_size)
    features.write.parquet(output_path, mode="overwrite")


def store_vocabulary(
    spark: SparkSession,
    histories_path: str,
    vocabulary_path: str,
    size: int = VOCABULARY_SIZE,
) -> None:
    """Write the domain vocabulary. An existing one is never overwritten: vectors depend on it."""
    visits = site_visits(read_histories(spark, histories_path))
    build_vocabulary(visits, size).write.parquet(vocabulary_path)


def store_domain_vectors(
    spark: SparkSession, histories_path: str, vocabulary_path: str, output_path: str
) -> None:
    """Encode browsing histories as sparse count vectors over a fixed vocabulary."""
    visits = site_visits(read_histories(spark, histories_path))
    vectors = sparse_vectors(visits, spark.read.parquet(vocabulary_path))
    vectors.write.parquet(output_path, mode="overwrite")


def store_feature_screening(
    spark: SparkSession,
    features_path: str,
    audience_path: str,
    output_dir: str,
    audience: str = CAR_OWNERS,
) -> DataFrame:
    """Score each stored feature by its univariate AUC for predicting audience membership.

    Each run publishes a new numbered version of the report, which supersedes the previous one.
    Returns the report with the most predictive features first.
    """
    audience_members = members(read_audience(spark, audience_path, audience), audience)
    reports = VersionedTable(spark, output_dir)
    report = screen_features(spark.read.parquet(features_path), audience_members)
    reports.write((reports.latest() or 0) + 1, report)
    return reports.read().orderBy(F.abs(col("auc") - 0.5).desc(), "feature")


def _read_matrix(spark: SparkSession, path: str) -> DataFrame:
    version_match = re.fullmatch(r"(.+)/([0-9]{8})/*", path)
    if not version_match:
        return VersionedTable(spark, path).read()
    table = VersionedTable(spark, version_match[1])
    if int(version_match[2]) not in table.versions():
        raise FileNotFoundError(f"{path} is not a complete version")
    return table.read(int(version_match[2]))
