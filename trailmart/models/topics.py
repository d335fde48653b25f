"""Topic modeling of user interests with latent Dirichlet allocation over domain count vectors."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nullifzero, posexplode

from trailmart.models.browsing import build_browsing_features
from trailmart.models.topic_fit import fit_topics
from trailmart.plans.joins import shuffle_partitions
from trailmart.plans.lineage import materialize

_RESULT_SCHEMA = "uid string, topic int, weight double, leading_domains array<string>"

# Log-scale the visit counts so that a crawler doesn't get a topic of its own.
_LOG_SCALED_DOMAINS = "flatten(zip_with(domains, counts, (domain, n) -> array_repeat(domain, 1 + int(log2(n)))))"


def browsing_topics(
    visits: DataFrame,
    model_dir: str,
    topics: int = 12,
    leading: int = 10,
    updates: int = 30,
) -> DataFrame:
    """Return one row per user and topic, with the user's ``weight`` and the topic's top domains.

    Each user's weights sum to 1 and are uniform if the user visited no domain in the vocabulary.
    Every training iteration scans all users.
    """
    features = build_browsing_features(visits)
    if not features.vocabulary:
        return visits.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    vectorizer = features.vectorizer(binary=False)
    log_scaled = features.users.withColumn("domains", expr(_LOG_SCALED_DOMAINS))
    # Inference is expensive relative to the data size, so repartition for full parallelism.
    repartitioned = log_scaled.repartition(
        shuffle_partitions(visits.sparkSession), "uid"
    )
    documents = materialize(
        vectorizer.transform(repartitioned).select("uid", "features")
    )

    model = fit_topics(documents, len(features.vocabulary), topics, updates)
    PipelineModel([vectorizer, model]).write().overwrite().save(f"{model_dir}/topics")

    top_indices = (-model.topicsMatrix().toArray()).argsort(axis=0)[:leading].T
    vocabulary = vectorizer.vocabulary
    top_domains = lit([[vocabulary[i] for i in indices] for indices in top_indices])
    weights = posexplode(vector_to_array(col("topicDistribution"))).alias(
        "topic", "weight"
    )
    return (
        model.transform(documents)
        .select("uid", weights)
        .withColumn("weight", coalesce(nullifzero("weight"), lit(1 / topics)))
        .withColumn("leading_domains", top_domains[col("topic")])
    )
