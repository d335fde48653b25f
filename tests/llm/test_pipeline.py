import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_texts,
    text_of,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows
from trailmart.llm.bpe import BytePairCodec
from trailmart.llm.documents import materialize
from trailmart.llm.queries import ENCODING_RANKS, read_corpus_table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = text_of(generate_words("footer", 40))
    item = generate_words("item", 15)
    texts = {
        0: footer,
        1: text_of(generate_words(1, 100)),
        2: "12345 !!!",
        3: f"{text_of(generate_words(3, 60))}\n{footer}",
        4: f"{text_of(generate_words(1, 100))}\n{footer}",
        5: f"{text_of(generate_words(5, 60))}\n{footer}",
        6: text_of(generate_words(6, 50), item),
        7: text_of(generate_words(7, 500), item),
    }
    rows = [(i, text, "xx", "site", len(text)) for i, text in texts.items()]
    data_dir = write_corpus(tmp_path, rows, [(1, text_of(item))])
    docs = original = read_corpus_table(spark, data_dir)

    # Document 4 only becomes a duplicate of document 1 after line deduplication removes its footer.
    expected_ids_by_stage = [
        {0, 1, 3, 4, 5, 6, 7},
        {1, 3, 4, 5, 6, 7},
        {1, 3, 5, 6, 7},
        {1, 3, 5, 7},
    ]
    for (_, stage), ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        assert_rows(
            docs.selectExpr("doc_id", "n_chars = length(text)"),
            [(i, True) for i in ids],
        )

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    decoded = (
        BytePairCodec.from_file(spark, ENCODING_RANKS)
        .decode("token_ids")
        .cast("string")
    )
    expected = {
        1: texts[1],
        3: text_of(generate_words(3, 60)),
        5: texts[5],
        7: f"{text_of(generate_words(7, 500))} ",
    }
    assert_rows(encoded.select("doc_id", decoded), expected.items())


def test_pipeline_end_to_end(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir)
    rows = collect_sorted_rows(result.selectExpr("doc_id", "token_ids", "lossless"))
    assert len(rows) >= 0.5 * len(read_texts(corpus_dir))
    assert len({tuple(ids) for _, ids, _ in rows if ids}) == len(rows)
    assert all(lossless for _, _, lossless in rows)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_case_rows(spark, awkward_corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_corpus_table(spark, awkward_corpus).selectExpr(
        "*", "1 as trip", "2 as original"
    )
    output_ids = {
        row.doc_id for row in materialize(stage(spark, docs, awkward_corpus)).collect()
    }
    blank_doc_ids = set(range(5))
    long_doc_id = len(EDGE_CASE_TEXTS)
    assert output_ids & blank_doc_ids == (
        set() if name == "line_dedup" else blank_doc_ids
    )
    assert long_doc_id in output_ids
