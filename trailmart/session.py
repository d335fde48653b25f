"""SparkSession setup for the CLI jobs. These settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_LAUNCH_CONFIG = {
    # Long-running streams checkpoint every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and loops reuse plans whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_SQL_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def start_session(
    app_name: str, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, preserving cluster SQL settings."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_LAUNCH_CONFIG, **(config or {})}).getOrCreate()
    for key, value in _DEFAULT_SQL_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
