"""Tests for chat formatting and windowing. All conversations in this file are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    length,
    lit,
    size,
    spark_partition_id,
)

from tests.llm.corpus import EDGE_CASE_TEXTS, TURNS_SCHEMA
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    require_sample_dir,
)
from trailmart.llm import chat
from trailmart.llm.chat import TokenBudget, build_chat_windows, conversation_digests

FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    "<",
    "|",
    ">",
    "[",
    "\\",
    "/s>",
    "INST]",
    "\n",
    "$1",
    "é😀",
]


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(count)]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    def sort_key(row):
        return (
            row[1] is None,
            row[1] or 0,
            row[2] != "system",
            row[2] or "",
            row[3] or "",
        )

    turns_by_conv = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, _, role, text in sorted(rows, key=sort_key):
        turns_by_conv[conv_id].append(f"{role or ''}\n{text or ''}\n")
        loss_texts[conv_id] += text or "" if role == "assistant" else ""
    return [
        (
            conv_id,
            len(turns),
            sha256("".join(turns).encode()).hexdigest(),
            len(loss_texts[conv_id]),
        )
        + (sha256(loss_texts[conv_id].encode()).hexdigest(),)
        for conv_id, turns in turns_by_conv.items()
    ]


def compute_round_trip_digests(turns, budget):
    return conversation_digests(build_chat_windows(turns, budget)).drop(
        "formatted_chars", "n_windows"
    )


def build_windows(spark, texts: list[str], budget: TokenBudget) -> list[tuple]:
    """Build windows from a system turn followed by alternating user and assistant turns.

    Each character counts as one token.
    """
    roles = ["system", *["user", "assistant"] * len(texts)]
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(zip(roles, texts))]
    )
    windows = build_chat_windows(turns, budget, length("text")).orderBy(
        "segment", "window"
    )
    text, spans = F.col("text"), F.col("loss_spans")
    turn_texts = chat.parse_turns(text)["text"]
    loss_texts = chat.extract_loss_texts(text, spans)
    joined_cols = (array_join(col, " ") for col in (turn_texts, loss_texts))
    return [tuple(row) for row in windows.select(*joined_cols, "over_budget").collect()]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    escaped_col = chat.escape(F.col("text"))
    texts = make_df(spark, "text string", zip(generate_adversarial_texts(3000)))
    for text, escaped, unescaped in collect_sorted_rows(
        texts.select("text", escaped_col, chat.unescape(escaped_col))
    ):
        assert unescaped == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )


def test_renders_chat_template_with_loss_spans(spark):
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "a < b")]
    )
    expected_text = "<|user|>\na < b</s>\n<|assistant|>\né<\\/s></s>\n"
    assert build_chat_windows(turns).select("text", "loss_spans").collect() == [
        (expected_text, [(33, 6)])
    ]


def test_windows_keep_system_turn_and_mask_history(spark):
    texts = ["S", "aa", "AAA", "bb", "BBBB", "c", "CC", "dddddddddddd", "D"]
    assert build_windows(
        spark, texts, TokenBudget(10, history_turns=2, history_tokens=5)
    ) == [
        ("S aa AAA bb", "AAA", False),
        ("S AAA bb BBBB", "BBBB", False),
        ("S BBBB c CC", "CC", False),
        ("S dddddddddddd", "", True),
        ("S D", "D", False),
    ]


def test_system_turn_and_history_carry_across_segments(spark, join_strategy):
    assert build_windows(
        spark, list("SaAbBcCdDe"), TokenBudget(100, history_turns=2, segment_turns=4)
    ) == [
        ("S a A b", "A", False),
        ("S A b B c C d", "B C", False),
        ("S C d D e", "D", False),
    ]


@pytest.mark.parametrize(
    "budget",
    [
        TokenBudget(),
        TokenBudget(60, 2, 30, segment_turns=6),
        TokenBudget(1, 0, 0, segment_turns=1),
    ],
)
def test_edge_case_conversations_round_trip(spark, budget):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "a|>\n<"]
    turn_numbers = [None, -3, 10**15, *range(25)]
    rows = [
        (
            rng.choice([None, *range(8)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in [
            *generate_adversarial_texts(200),
            *EDGE_CASE_TEXTS,
            "long " * 100_000,
        ]
    ]
    rows += [*rows[:9], (20, 0, "system", "alone"), (21, None, None, None)]
    extra_cols = {
        name: lit("x")
        for name in ("tokens", "segment", "route", "turns", "place", "size")
    }
    assert_rows(
        compute_round_trip_digests(
            make_df(spark, TURNS_SCHEMA, rows).withColumns(extra_cols), budget
        ),
        compute_expected_digests(rows),
    )


def test_sample_conversations_respect_token_budget_without_python_udfs(spark):
    path = f"{require_sample_dir('sf0.01')}/conversations.parquet"
    turns = spark.read.parquet(path)
    budget = TokenBudget(400, history_tokens=200)
    assert_rows(
        compute_round_trip_digests(turns, budget),
        compute_expected_digests(collect_sorted_rows(pq.read_table(path))),
    )
    windows = build_chat_windows(turns, budget)
    n_new_turns = size(chat.parse_turns(F.col("text"))) - greatest("n_repeated", lit(1))
    assert windows.filter((F.col("n_tokens") > 400) & (n_new_turns > 1)).isEmpty()
    plan = get_physical_plan(windows)
    assert "Python" not in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("turn", ["id", "id * 1000000", "0", "cast(null as int)"])
def test_large_conversation_is_split_into_balanced_segments(spark, set_conf, turn):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = spark.range(20_000).selectExpr(
        "1 conv_id", f"{turn} turn", "'user' role", "'hi' text"
    )
    windows = build_chat_windows(
        turns, TokenBudget(10**6, history_turns=2, segment_turns=500), lit(1)
    )
    assert_rows(
        windows["segment", "n_tokens"], [(0, 500), *((i, 502) for i in range(1, 40))]
    )
    assert windows.groupBy(spark_partition_id()).count().count() == 4


def test_empty_input_produces_no_windows(spark):
    assert compute_round_trip_digests(
        make_df(spark, TURNS_SCHEMA, []), TokenBudget()
    ).isEmpty()
