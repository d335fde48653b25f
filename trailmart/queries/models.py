"""Queries that train a model and save it to ``model_dir`` (default: a new scratch directory)."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trailmart.functions.times import to_day_key, midnight_ms
from trailmart.models import (
    browsing,
    categories,
    films,
    forecast,
    propensity,
    recommender,
    segments,
    topics,
)
from trailmart.operators.audiences import members
from trailmart.operators.histories import site_visits
from trailmart.operators.weblogs import log_visits
from trailmart.plans.lineage import scratch_folder
from trailmart.sources.tables import read_table, read_tables

LAST_SHOP_TRAINING_DAY = date(2024, 12, 15)
FIRST_FILM_TEST_DAY = date(2024, 11, 1)


def gender_age_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each web user's gender and age band from their browsing history."""
    histories, clients = read_tables(
        spark, data_dir, "web_histories", "client_profiles"
    )
    visits = site_visits(histories)
    return browsing.predict_gender_and_age(visits, clients, _folder(spark, model_dir))


def audience_lookalike_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of car ownership for each user in the web logs."""
    logs, audience_lists = read_tables(spark, data_dir, "web_logs", "audience_lists")
    return browsing.predict_membership(
        log_visits(logs), members(audience_lists), _folder(spark, model_dir)
    )


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each known shopper's probability of purchasing in the next week."""
    archive, histories = read_tables(spark, data_dir, "shop_archive", "web_histories")
    return propensity.predict_purchases(
        archive,
        site_visits(histories),
        LAST_SHOP_TRAINING_DAY,
        _folder(spark, model_dir),
    )


def item_recommender_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen items per user from latent user and item factors."""
    archive = read_table(spark, data_dir, "shop_archive")
    last_training_day = to_day_key(LAST_SHOP_TRAINING_DAY)
    return recommender.recommend_items(
        archive, last_training_day, _folder(spark, model_dir)
    )


def film_rating_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the last two months of film ratings with a model trained on earlier ratings."""
    ratings = read_table(spark, data_dir, "film_ratings")
    split_seconds = midnight_ms(FIRST_FILM_TEST_DAY) // 1000
    return films.predict_ratings(ratings, split_seconds, _folder(spark, model_dir))


def user_segments_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by their hour-of-day browsing activity."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    return segments.segment_users(visits, _folder(spark, model_dir))


def domain_category_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict categories for domains based on their visitors."""
    logs, domain_cats = read_tables(spark, data_dir, "web_logs", "domain_cats")
    return categories.predict_categories(
        log_visits(logs), domain_cats, _folder(spark, model_dir)
    )


def browsing_topics_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a topic model and return per-user topic weights with each topic's top domains."""
    visits = site_visits(read_table(spark, data_dir, "web_histories"))
    return topics.browsing_topics(visits, _folder(spark, model_dir))


def hourly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly purchases from the previous three weeks."""
    start_ms = midnight_ms(LAST_SHOP_TRAINING_DAY + timedelta(days=1))
    return forecast.forecast_purchases(
        read_table(spark, data_dir, "shop_archive"), start_ms
    )


def _folder(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or scratch_folder(spark, "model")
