"""Purchase propensity model: the probability that a known shopper buys in the next week.

The model is trained on features as of one week before the cutoff, labeled with purchases from that
final week, and then applied to features as of the cutoff. Later rows are used only for evaluation.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log1p

from trailmart.functions.shop import is_buy, is_view
from trailmart.functions.times import day_key, to_day_key
from trailmart.models.evaluation import area_under_roc, report_quality
from trailmart.plans.lineage import materialize, materialize_with_aggregates

HORIZON_DAYS = 7

# Maps each feature name to a SQL expression that is summed over a user's daily activity.
FEATURES = {
    "n_views": "views",
    "n_buys": "buys",
    "shop_days": "int(events > 0)",
    "buy_days": "int(buys > 0)",
    "recent_shop_days": "int(events > 0 and recent)",
    "n_visits": "visits",
    "web_days": "int(visits > 0)",
}


def daily_activity(events: DataFrame, visits: DataFrame) -> DataFrame:
    """Count shop events, views, buys and web visits per user and day, dropping null keys."""
    shop_events = events.select(
        "uid", "p_date", "event_type", lit(False).alias("is_web")
    )
    web_visits = visits.select("uid", day_key(col("visit_ms")), lit(None), lit(True))
    return (
        shop_events.union(web_visits)
        .filter("uid is not null and p_date is not null")
        .groupBy("uid", "p_date")
        .agg(
            count_if(~col("is_web")).alias("events"),
            count_if(is_view()).alias("views"),
            count_if(is_buy()).alias("buys"),
            count_if("is_web").alias("visits"),
        )
    )


def build_feature_snapshot(activity: DataFrame, as_of: date) -> DataFrame:
    """Build features for shoppers known by ``as_of``, with a ``bought`` label for the next week.

    Features are divided by their mean and log-scaled, so snapshots are comparable across dates.
    """
    day = col("p_date")
    daily = activity.filter(day <= to_day_key(as_of, HORIZON_DAYS)).withColumns(
        {
            "past": day <= to_day_key(as_of),
            "recent": day > to_day_key(as_of, -HORIZON_DAYS),
        }
    )
    users = daily.groupBy("uid").agg(
        F.expr("bool_or(past and events > 0) as known"),
        F.expr("bool_or(not past and buys > 0) as bought"),
        *[
            F.expr(f"sum(if(past, {expr}, 0)) as {name}")
            for name, expr in FEATURES.items()
        ],
    )
    mean_exprs = {name: avg(name) for name in FEATURES}
    users, means = materialize_with_aggregates(users.filter("known"), **mean_exprs)
    scaled_features = [
        log1p(col(name) / (means[name] or 1.0)).alias(name) for name in FEATURES
    ]
    return users.select("uid", "bought", *scaled_features)


def predict_purchases(
    events: DataFrame, visits: DataFrame, cutoff_date: date, model_dir: str
) -> DataFrame:
    """Return each known shopper's ``p_buy`` and actual label for the week after ``cutoff_date``."""
    spark = events.sparkSession
    activity = materialize(daily_activity(events, visits))
    snapshot = build_feature_snapshot(
        activity, cutoff_date - timedelta(days=HORIZON_DAYS)
    )
    # Add one synthetic average shopper per class so the fit is defined even if a class is missing.
    prior = spark.range(2, numPartitions=1).selectExpr("id", *["ln(2)"] * len(FEATURES))
    train_df = snapshot.select(
        col("bought").cast("double").alias("label"), *FEATURES
    ).union(prior)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.1, maxIter=25, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.write().overwrite().save(f"{model_dir}/propensity")

    p_buy = F.round(vector_to_array(col("probability"))[1], 6)
    predictions = model.transform(build_feature_snapshot(activity, cutoff_date)).select(
        "uid", "bought", p_buy.alias("p_buy")
    )
    report_quality(
        spark, model_dir, auc=area_under_roc(predictions, "p_buy", col("bought"))
    )
    return predictions
