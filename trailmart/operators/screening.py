"""Univariate feature screening for audience membership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    get,
    inline,
    lit,
    try_divide,
    zeroifnull,
)

from trailmart.functions.vectors import literal_array
from trailmart.plans.lineage import materialize_with_aggregates

_VECTOR_COLUMN = "domain_features"


def screen_features(features: DataFrame, members: DataFrame) -> DataFrame:
    """Score how well each scalar feature and vector element separates members from non-members.

    ``auc`` is the fraction of (member, non-member) pairs in which the member's value is greater,
    with ties counted as half. It is computed exactly from each feature's histogram, without
    enumerating pairs. Zeros make up nearly all values and are never shuffled: their counts are
    derived by subtracting the nonzero counts from each group's size.
    """
    scalar_cols = [
        name for name in features.columns if name not in ("uid", _VECTOR_COLUMN)
    ]
    values = expr(
        f"cast(array(* except (uid, {_VECTOR_COLUMN})) as array<double>) || {_VECTOR_COLUMN}"
    )
    nonzero_sql = (
        "transform(row, (value, position) -> if(value <> 0, (position, value), null))"
    )
    users = (
        features.select("uid", values.alias("row"))
        .selectExpr(
            "uid", "size(row) as width", f"array_compact({nonzero_sql}) as entries"
        )
        .join(
            members.select("uid", lit(True).alias("is_member")).distinct(),
            "uid",
            "left",
        )
    )
    users, stats = materialize_with_aggregates(
        users.drop("uid"),
        users=count("*"),
        members=count("is_member"),
        width=F.max("width"),
    )
    sizes = {"members": stats["members"], "others": stats["users"] - stats["members"]}

    bins = (
        users.select("is_member", inline("entries").alias("position", "value"))
        .groupBy("position", "value")
        .agg(
            expr("count(is_member) as members"),
            expr("count_if(is_member is null) as others"),
        )
    )
    zero_bins = features.sparkSession.range(stats["width"] or len(scalar_cols))
    bins = bins.unionByName(
        zero_bins.selectExpr("int(id) as position", "0D as value"), True
    )

    position = col("position")
    feature_window = Window.partitionBy("position")
    filled_counts = {
        group: coalesce(group, size - zeroifnull(F.sum(group).over(feature_window)))
        for group, size in sizes.items()
    }
    others_below = (
        F.sum("others").over(feature_window.orderBy("value")) - col("others") / 2
    )
    element_name = format_string("domain_%d", position - len(scalar_cols))
    n_pairs = lit(float(sizes["members"] * sizes["others"]))
    scores = (
        bins.withColumns(filled_counts)
        .withColumn("beaten", others_below)
        .groupBy(position)
        .agg(
            expr("sum(if(value = 0, 0, members + others)) as n_nonzero"),
            *(
                expr(f"try_divide(sum(value * {g}), {n}) as mean_{g}")
                for g, n in sizes.items()
            ),
            try_divide(expr("sum(members * beaten)"), n_pairs).alias("auc"),
        )
    )
    feature_name = coalesce(
        get(literal_array(scalar_cols, "string"), position), element_name
    )
    return scores.select(feature_name.alias("feature"), *scores.columns[1:])
