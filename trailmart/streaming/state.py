"""State store configuration for streaming queries.

Spark reads these settings from the session when a query first starts and records them in its
checkpoint, so they are overridden only during startup and then restored.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from trailmart.plans.joins import shuffle_partitions

DEFAULT_STATE_PARTITIONS = 8

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Cap shuffle partitions for queries with only a few state rows per hour.

    Every batch commits a file per partition, even if it is empty. With the hundreds of partitions
    typical of batch jobs, that overhead alone exceeds the trigger interval.
    """
    with _query_start_lock:
        num_partitions = min(shuffle_partitions(spark), DEFAULT_STATE_PARTITIONS)
        with _override_config(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            yield


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries whose per-user or per-event state would outgrow the heap.

    State store settings already set on the session take precedence.
    """
    with _query_start_lock:
        config = {
            key: spark.conf.get(key, None) or value
            for key, value in _ROCKSDB_CONFIG.items()
        }
        with _override_config(spark, config):
            yield


@contextmanager
def _override_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
