"""A restartable pipeline from the topic to the feature table."""

from pyspark.sql import SparkSession

from trailmart.jobs.features import store_user_features
from trailmart.jobs.matrix import store_matrix
from trailmart.jobs.routing import route_events
from trailmart.sources.connectors import Location
from trailmart.sources.filesystem import Folder


def topic_to_features(
    spark: SparkSession, topic: Location, histories_path: str, work_dir: str
) -> list[str]:
    """Route the topic, then build the matrix and the features, resuming any interrupted run.

    The stages write to ``events``, ``matrix`` and ``features`` in ``work_dir``. Each gets a
    completion marker only after its output is fully written, and a stage without one is rerun
    before anything reads its output. Returns the names of the stages that ran.
    """
    folder = Folder(spark, work_dir)
    events_path = f"{folder.path}/events"
    matrix_path = f"{folder.path}/matrix"
    features_path = f"{folder.path}/features"
    stages = {
        "events": lambda: route_events(spark, topic, events_path, mode="overwrite"),
        "matrix": lambda: store_matrix(spark, events_path, matrix_path, update=0),
        "features": lambda: store_user_features(
            spark, histories_path, matrix_path, features_path
        ),
    }
    executed_stages = []
    for name, run_stage in stages.items():
        if executed_stages or not folder.contains(f"_done/{name}"):
            run_stage()
            folder.write_text(f"_done/{name}", "")
            executed_stages.append(name)
    return executed_stages
