"""Predict user attributes from the set of vocabulary domains each user visits.

The classifiers use naive Bayes, which trains in one aggregation, produces the same model regardless
of partitioning, and performs as well as logistic regression on these sparse features. A saved model
includes its vocabulary, so it can score raw lists of domains.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, struct, when

from trailmart.functions.demographics import AGE_BANDS, age_band_name, age_band_number
from trailmart.models.evaluation import (
    area_under_roc,
    is_held_out,
    report_quality,
    fraction_true,
)
from trailmart.operators.vocabulary import VOCABULARY_SIZE, most_visited
from trailmart.plans.joins import Lookup
from trailmart.plans.lineage import materialize


class BrowsingFeatures(NamedTuple):
    """The domain vocabulary, plus in-vocabulary ``domains`` and visit ``counts`` per ``uid``."""

    vocabulary: list[str]
    users: DataFrame

    def vectorizer(self, binary: bool) -> CountVectorizerModel:
        """Build a vectorizer from ``domains`` to sparse ``features``, ignoring unknown domains."""
        return CountVectorizerModel.from_vocabulary(
            self.vocabulary or [""],
            inputCol="domains",
            outputCol="features",
            binary=binary,
        )


def build_browsing_features(
    visits: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> BrowsingFeatures:
    """Build a vocabulary of the most visited domains and count each user's visits to them."""
    visit_counts = materialize(
        visits.groupBy("uid", "domain").agg(count("*").alias("n"))
    )
    domain_totals = visit_counts.groupBy("domain").agg(F.sum("n").alias("n_visits"))
    vocabulary = Lookup(most_visited(domain_totals, vocabulary_size), "domain")
    entry = when(col("n_visits").isNotNull(), struct("domain", "n"))
    joined = vocabulary.join(visit_counts, "left", stored=True)
    users = joined.groupBy("uid").agg(collect_list(entry).alias("known"))
    return BrowsingFeatures(
        sorted(row.domain for row in vocabulary.table.collect()),
        users.selectExpr("uid", "known.domain as domains", "known.n as counts"),
    )


def fit_classifier(
    features: BrowsingFeatures, label: Column, n_classes: int
) -> PipelineModel:
    """Fit a naive Bayes classifier on labelled users, excluding the holdout set."""
    examples = features.users.filter(~is_held_out()).select(
        "domains", label.cast("double").alias("label")
    )
    # Add one empty example per class to smooth the priors and give unseen classes an index.
    pseudo_examples = examples.sparkSession.range(
        n_classes, numPartitions=1
    ).selectExpr("array()", "id")
    vectorizer = features.vectorizer(binary=True)
    training = vectorizer.transform(
        examples.filter("label is not null").union(pseudo_examples)
    )
    return PipelineModel([vectorizer, NaiveBayes().fit(training)])


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Score ``domains`` with a binary classifier and add the positive-class probability."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def train_gender_model(visits: DataFrame, clients: DataFrame, model_path: str) -> None:
    """Train and save a gender classifier on clients' browsing, with male as the positive class."""
    features = _with_demographic_labels(build_browsing_features(visits), clients)
    fit_classifier(features, col("is_male"), 2).write().overwrite().save(model_path)


def predict_gender_and_age(
    visits: DataFrame, clients: DataFrame, model_dir: str
) -> DataFrame:
    """Predict ``p_male`` and ``age_cat_predicted`` for every visitor, including non-clients."""
    features = _with_demographic_labels(build_browsing_features(visits), clients)
    gender_model = fit_classifier(features, col("is_male"), 2)
    age_model = fit_classifier(features, col("band"), len(AGE_BANDS))
    gender_model.write().overwrite().save(f"{model_dir}/gender")
    age_model.write().overwrite().save(f"{model_dir}/age")

    scored = materialize(
        age_model.transform(
            with_probability(features.users, gender_model, "p_male")
        ).select(
            "uid",
            is_held_out().alias("held_out"),
            "p_male",
            age_band_name(col("prediction").cast("int")).alias("age_cat_predicted"),
            "is_male",
            expr("prediction = band").alias("band_is_right"),
        )
    )
    held_out = scored.filter("held_out")
    report_quality(
        visits.sparkSession,
        model_dir,
        gender_auc=area_under_roc(held_out, "p_male", col("is_male")),
        age_accuracy=fraction_true(held_out, col("band_is_right")),
    )
    return scored.drop("is_male", "band_is_right")


def predict_membership(
    visits: DataFrame, members: DataFrame, model_dir: str
) -> DataFrame:
    """Predict ``p_member`` for every visitor. Users not in ``members`` are negative examples."""
    vocabulary, users = build_browsing_features(visits)
    labels = members.select("uid", lit(True).alias("is_member")).distinct()
    users = materialize(users.join(labels, "uid", "left").na.fill({"is_member": False}))
    model = fit_classifier(BrowsingFeatures(vocabulary, users), col("is_member"), 2)
    model.write().overwrite().save(f"{model_dir}/membership")

    scored = with_probability(users, model, "p_member").select(
        "uid", is_held_out().alias("held_out"), "is_member", "p_member"
    )
    auc = area_under_roc(scored.filter("held_out"), "p_member", col("is_member"))
    report_quality(visits.sparkSession, model_dir, auc=auc)
    return scored


def _with_demographic_labels(
    features: BrowsingFeatures, clients: DataFrame
) -> BrowsingFeatures:
    gender = col("gender")
    labels = clients.select(
        "uid",
        when(gender.isin("M", "F"), gender == "M").alias("is_male"),
        age_band_number(col("age")).alias("band"),
    )
    return features._replace(
        users=materialize(features.users.join(labels, "uid", "left"))
    )
