"""Latent Dirichlet allocation (LDA) by expectation maximization, without shuffling user state.

Initialization and updates match MLlib's ``em`` optimizer, but MLlib shuffles every user's state on
each iteration. Here each task computes topic assignments for its own partition, and Spark
aggregates only the topic-domain counts, whose size is independent of the number of users.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from trailmart.plans.lineage import materialize_as_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dirichlet concentration, just above EM's lower bound of 1, as a user may have a single interest.
_SMOOTHING = 1.1
_SEED = 1
_INFERENCE_GAMMA_SHAPE = 100.0

_USERS_PER_BATCH = 512

# Replaying a few updates within a task is cheaper than checkpointing user state after each one.
_CHECKPOINT_INTERVAL = 5

_Batches = Iterator[pa.RecordBatch]


def fit_topics(
    documents: DataFrame, n_domains: int, topics: int, updates: int
) -> LocalLDAModel:
    """Fit LDA on materialized sparse count vectors in ``features``. Each update is a full scan."""
    vectors = documents.select(unwrap_udt("features").alias("vector"))
    users = vectors.selectExpr("vector.indices as domains", "vector.values as counts")
    users = users.filter("size(domains) > 0")
    pending_updates = ()
    topic_counts = _aggregate_topic_counts(users, n_domains, topics, pending_updates)
    for _ in range(updates):
        if len(pending_updates) == _CHECKPOINT_INTERVAL:
            users = _checkpoint_user_topics(users, topics, pending_updates)
            pending_updates = ()
        smoothed = topic_counts + (_SMOOTHING - 1)
        pending_updates += (smoothed / smoothed.sum(axis=1, keepdims=True),)
        topic_counts = _aggregate_topic_counts(
            users, n_domains, topics, pending_updates
        )
    return _to_lda_model(documents.sparkSession, topic_counts)


def _aggregate_topic_counts(
    users: DataFrame,
    n_domains: int,
    n_topics: int,
    pending_updates: Sequence[np.ndarray],
) -> np.ndarray:
    """Apply the pending updates and sum the topic-domain counts over all users."""

    def aggregate_partition(batches: _Batches) -> _Batches:
        sums = np.zeros((n_topics, n_domains))
        for chunk, assignments in _iter_topic_assignments(
            batches, n_topics, pending_updates
        ):
            domains = chunk["domains"].flatten().to_numpy()
            sums += [
                np.bincount(domains, weights, n_domains) for weights in assignments
            ]
        topic, domain = sums.nonzero()
        yield pa.record_batch(
            {"topic": topic, "domain": domain, "n": sums[topic, domain]}
        )

    partial_counts = users.mapInArrow(
        aggregate_partition, "topic bigint, domain bigint, n double"
    )
    topic, domain, n = (
        partial_counts.groupBy("topic", "domain").sum("n").toArrow().columns
    )
    topic_counts = np.zeros((n_topics, n_domains))
    topic_counts[topic.to_numpy(), domain.to_numpy()] = n.to_numpy()
    return topic_counts


def _checkpoint_user_topics(
    users: DataFrame, n_topics: int, pending_updates: Sequence[np.ndarray]
) -> DataFrame:
    """Apply the pending updates and materialize each user's topic counts as ``interests``."""

    def update_partition(batches: _Batches) -> _Batches:
        for chunk, assignments in _iter_topic_assignments(
            batches, n_topics, pending_updates
        ):
            values = _user_topic_counts(chunk, assignments).T.ravel()
            user_topics = pa.ListArray.from_arrays(
                range(0, len(values) + 1, n_topics), values
            )
            yield chunk.select(["domains", "counts"]).append_column(
                "interests", user_topics
            )

    schema = "domains array<int>, counts array<double>, interests array<double>"
    return materialize_as_table(users.mapInArrow(update_partition, schema))


def _iter_topic_assignments(
    batches: _Batches, n_topics: int, pending_updates: Sequence[np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of users with the soft topic assignments of their domain counts.

    Each pending update is a matrix of domain probabilities per topic. Users without checkpointed
    ``interests`` are initialized with random assignments.
    """
    sample = _java_uniform_sampler(_SEED + TaskContext.get().partitionId())
    for batch in batches:
        for start in range(0, len(batch), _USERS_PER_BATCH):
            chunk = batch.slice(start, _USERS_PER_BATCH)
            domains, counts = (
                chunk[name].flatten().to_numpy() for name in ("domains", "counts")
            )
            lengths = chunk["domains"].value_lengths().to_numpy()
            if "interests" in chunk.column_names:
                user_topics = (
                    chunk["interests"].flatten().to_numpy().reshape(-1, n_topics).T
                )
            else:
                assignments = sample(len(counts) * n_topics).reshape(-1, n_topics).T
                assignments *= counts / assignments.sum(axis=0)
                user_topics = _user_topic_counts(chunk, assignments)
            for probabilities in pending_updates:
                assignments = np.repeat(user_topics + (_SMOOTHING - 1), lengths, axis=1)
                assignments *= probabilities.take(domains, axis=1)
                assignments *= counts / assignments.sum(axis=0)
                user_topics = _user_topic_counts(chunk, assignments)
            yield chunk, assignments


def _user_topic_counts(users: pa.RecordBatch, assignments: np.ndarray) -> np.ndarray:
    offsets = users["domains"].offsets.to_numpy()
    return np.add.reduceat(assignments, offsets[:-1] - offsets[0], axis=1)


def _java_uniform_sampler(seed: int) -> Callable[[int], np.ndarray]:
    """Return a sampler matching ``java.util.Random`` doubles, so seeds reproduce MLlib's topics."""
    multiplier, increment, mask = 0x5DEECE66D, 11, (1 << 48) - 1
    state = (seed ^ multiplier) & mask

    def sample(n: int) -> np.ndarray:
        nonlocal state
        powers = np.full(2 * n, multiplier, np.uint64).cumprod()
        states = (state * powers + increment * (powers.cumsum() - powers + 1)) & mask
        state = int(states[-1])
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2.0**53

    return sample


def _to_lda_model(spark: SparkSession, topic_counts: np.ndarray) -> LocalLDAModel:
    """Build an MLlib model from topic-domain counts via the JVM; PySpark has no API for this."""
    (n_topics, n_domains), jvm_spark = topic_counts.shape, spark._jvm.org.apache.spark
    mllib_model = callJavaFunc(
        spark.sparkContext,
        jvm_spark.mllib.clustering.LocalLDAModel,
        Matrices.dense(n_domains, n_topics, topic_counts.ravel()),
        Vectors.dense([_SMOOTHING] * n_topics),
        _SMOOTHING,
        _INFERENCE_GAMMA_SHAPE,
    )
    model = jvm_spark.ml.clustering.LocalLDAModel(
        LDA().uid, n_domains, mllib_model, spark._jsparkSession
    )
    return LocalLDAModel(model)
