import pytest

from tests.llm.corpus import (
    make_edge_case_benchmark,
    make_edge_case_documents,
    write_corpus,
)
from tests.support import require_sample_dir


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_edge_case_documents(),
        make_edge_case_benchmark(),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus_dir(request, awkward_corpus, tmp_path, set_conf):
    """Return each corpus path; the edge-case run disables broadcasts and uses small Arrow batches."""
    if request.param == "sample":
        return require_sample_dir("sf0.001")
    if request.param == "empty":
        return write_corpus(tmp_path)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    return awkward_corpus
