"""The rating histogram job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from trailmart.operators.ratings import RATING_SCALE, rating_histogram
from trailmart.plans.lineage import materialize
from trailmart.sources.files import read_film_ratings, write_report


def write_rating_histogram(
    spark: SparkSession,
    film_id: int,
    input_path: str,
    output_path: str,
    lowest: int = RATING_SCALE[0],
    highest: int = RATING_SCALE[-1],
) -> DataFrame:
    """Write one JSON document with the rating histograms of a film and of all films.

    Returns the two histograms with the number of lines that had no valid rating.
    """
    ratings = read_film_ratings(spark, input_path)
    histograms = materialize(
        rating_histogram(ratings, film_id, range(lowest, highest + 1))
    )
    write_report(histograms, to_json(struct("hist_film", "hist_all")), output_path)
    return histograms
