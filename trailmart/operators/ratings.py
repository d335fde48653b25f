"""Histograms of film ratings."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, try_divide, when

RATING_SCALE = range(1, 6)


def is_valid_rating(scale: range = RATING_SCALE) -> Column:
    """Return whether ``rating`` is non-null and within the scale."""
    return col("rating").isNotNull() & col("rating").between(scale[0], scale[-1])


def rating_histogram(
    ratings: DataFrame, film_id: int, scale: range = RATING_SCALE
) -> DataFrame:
    """Return one row with the film's histogram, the overall histogram and the invalid count."""
    return ratings.agg(
        _histogram(col("item_id") == film_id, scale).alias("hist_film"),
        _histogram(lit(True), scale).alias("hist_all"),
        count_if(~is_valid_rating(scale)).alias("n_invalid"),
    )


def film_histograms(ratings: DataFrame, scale: range = RATING_SCALE) -> DataFrame:
    """Compute each film's histogram and derive the mean and exact median from it without a sort."""
    films = (
        ratings.filter("item_id is not null")
        .groupBy("item_id")
        .agg(
            _histogram(lit(True), scale).alias("hist"),
            count_if(is_valid_rating(scale)).alias("n_ratings"),
            count_if(~is_valid_rating(scale)).alias("n_invalid"),
        )
    )
    n_ratings = col("n_ratings")
    counts = [col("hist")[i] for i in range(len(scale))]
    rating_sum = sum(rating * count for rating, count in zip(scale, counts))
    median_index = sum(
        (2 * cum_count < n_ratings).cast("int") for cum_count in accumulate(counts)
    )
    return films.withColumns(
        {
            "mean_rating": try_divide(rating_sum, n_ratings),
            "median_rating": when(n_ratings > 0, scale[0] + median_index),
        }
    )


def _histogram(condition: Column, scale: range) -> Column:
    return array(*[count_if(condition & (col("rating") == rating)) for rating in scale])
