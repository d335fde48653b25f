from pyspark.sql import functions as F

from tests.llm.corpus import TEXTS_SCHEMA
from tests.support import assert_rows, make_df, get_physical_plan
from trailmart.llm import lines
from trailmart.llm.lines import drop_repeated_lines, build_keep_bitmaps

BOILERPLATE_LINE = "twenty characters é!"


def test_duplicate_line_is_kept_only_in_last_document(spark):
    short_line = BOILERPLATE_LINE[1:]
    rare_line = "a long line that just two documents have"
    texts = [
        f"{BOILERPLATE_LINE}\n{short_line}\n{rare_line}\n{rare_line}",
        f"\t{BOILERPLATE_LINE.replace('t', 'T')} \r\n{short_line}\n",
        f"{BOILERPLATE_LINE.upper()}\n{short_line}\n{rare_line}",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}",
        None,
    ]
    assert_rows(
        drop_repeated_lines(make_df(spark, TEXTS_SCHEMA, list(enumerate(texts)))),
        [
            (0, f"{short_line}\n{rare_line}\n{rare_line}", 4, 1),
            (1, f"{short_line}\n", 3, 1),
            (2, texts[2], 3, 0),
            (3, "", 1, 1),
            (4, texts[4], 3, 0),
            (5, None, 1, 0),
        ],
    )


def test_bitmaps_contain_only_blocks_with_dropped_lines(spark):
    text = "\n".join(BOILERPLATE_LINE if i in (0, 63, 130) else "" for i in range(300))
    bitmaps = build_keep_bitmaps(
        make_df(spark, TEXTS_SCHEMA, [(1, text), (2, BOILERPLATE_LINE)]),
        min_documents=2,
    )
    assert bitmaps.drop("text_hash").collect() == [(1, 3, {0: 2**63 - 2, 2: ~4})]
    plan = get_physical_plan(bitmaps)
    assert (
        "rangepartitioning(hash" in plan
        and "Python" not in plan
        and "text#" not in plan
    )


def test_line_shared_by_all_documents_is_deduplicated_without_skew(spark, monkeypatch):
    max_group_sizes = []
    original_ranked = lines._ranked

    def ranked_spy(df, *group_cols):
        max_group_sizes.append(
            df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        )
        return original_ranked(df, *group_cols)

    monkeypatch.setattr(lines, "_ranked", ranked_spy)
    unique_lines = [f"the very own line of document {i}" for i in range(6000)]
    docs = make_df(
        spark,
        TEXTS_SCHEMA,
        [(i, f"{line}\n{BOILERPLATE_LINE}") for i, line in enumerate(unique_lines)],
    )
    result = drop_repeated_lines(docs, with_counts=False)
    assert_rows(
        result,
        enumerate([*unique_lines[:-1], f"{unique_lines[-1]}\n{BOILERPLATE_LINE}"]),
    )
    assert max(max_group_sizes) < 600
