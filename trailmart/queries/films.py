"""Queries on film ratings."""

from pyspark.sql import DataFrame, SparkSession

from trailmart.operators.ratings import film_histograms
from trailmart.sources.tables import read_table


def film_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram, mean and median for each film."""
    return film_histograms(read_table(spark, data_dir, "film_ratings"))


FILM_RATING_HISTOGRAMS_SQL = """
select item_id,
       [count(*) filter (r = 1), count(*) filter (r = 2), count(*) filter (r = 3),
        count(*) filter (r = 4), count(*) filter (r = 5)] as hist,
       count(r) as n_ratings, count(*) - count(r) as n_invalid, avg(r) as mean_rating,
       quantile_disc(r, 0.5) as median_rating
from (select item_id, if(rating between 1 and 5, rating, null) as r from film_ratings)
where item_id is not null group by item_id"""
