"""Data quality reports for the marts: name normalization collisions and join key coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from trailmart.functions.names import normalize_name


def name_collisions(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find raw spellings that normalize to the same column name.

    ``sources`` maps each source name to a DataFrame with a single string column.
    """
    spelling_counts = (
        _union_sources(sources, "spelling").groupBy("source", "spelling").count()
    )
    frequency_sort_key = struct((-col("count")).alias("order"), "spelling")
    return (
        spelling_counts.groupBy(
            "source", normalize_name("spelling").alias("normalized")
        )
        .agg(
            sort_array(collect_list("spelling")).alias("spellings"),
            F.min(frequency_sort_key)["spelling"].alias("main_spelling"),
            F.sum("count").alias("n_rows"),
        )
        .filter(array_size("spellings") > 1)
    )


def uid_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count users by the combination of sources they appear in, flagged as ``in_<source>``."""
    source_uids = _union_sources(
        {name: df.select("uid") for name, df in sources.items()}, "uid"
    )
    user_flags = source_uids.groupBy("uid").agg(
        *[bool_or(col("source") == name).alias(f"in_{name}") for name in sources]
    )
    return user_flags.groupBy(*[f"in_{name}" for name in sources]).agg(
        count("*").alias("n_users")
    )


def _union_sources(sources: Mapping[str, DataFrame], col_name: str) -> DataFrame:
    tagged_dfs = (
        df.toDF(col_name).withColumn("source", lit(source))
        for source, df in sources.items()
    )
    return reduce(DataFrame.union, tagged_dfs).filter(col(col_name).isNotNull())
