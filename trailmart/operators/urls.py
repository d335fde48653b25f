"""Domain extraction for any DataFrame with a URL column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailmart.functions.urls import LENIENT, domain_or_null
from trailmart.plans.lineage import evaluate_once


def with_domain(
    df: DataFrame, url_col: str = "url", reading: str = LENIENT
) -> DataFrame:
    """Add a ``domain`` column, which is null if the URL has no domain.

    ``reading`` is the parsing mode: ``lenient`` decodes the URL first and preserves host case, and
    ``strict`` accepts only valid URIs and lowercases the host. Both strip one leading ``www.``.
    """
    return df.withColumn("domain", evaluate_once(domain_or_null(col(url_col), reading)))
