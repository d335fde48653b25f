"""Format conversations as training examples: token-limited windows of whole turns with a loss mask.

The chat template renders each turn as ``<|role|>``, a newline, the text, ``</s>`` and a newline.
This module uses only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from trailmart.llm.documents import materialize, text_or_empty
from trailmart.plans.joins import Lookup

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"

# This template's delimiters, plus strings that common chat tokenizers treat as special tokens.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

# Approximates one token: up to four letters or digits, or any other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{N}]{1,4}|\S"


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the history repeated from earlier windows.

    Conversations are split into segments of ``segment_turns`` turns, each starting a new window,
    so that no task has to hold a conversation of unbounded length.
    """

    window_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512


def build_chat_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    turn_tokens: Column | None = None,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into windows; each turn is new in exactly one.

    Every window after the first starts with the conversation's initial system turn, if any, and as
    much history as the budget allows. These turns are counted in ``n_repeated`` and excluded from
    the loss. ``loss_spans`` holds the zero-based ``start`` and the ``length``, in characters, of
    each new assistant text. ``segment`` and ``window`` define the order. Turns are never truncated:
    an oversized turn gets its own window, flagged ``over_budget``.

    ``turn_tokens`` is each row's token count, including template delimiters. If it is omitted or
    null, the count is estimated.

    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Rows with a null ``turn`` sort last; ties put system turns first, then sort by role and text.
    Duplicate rows are kept as separate turns. Other columns are ignored.
    """
    role = coalesce("role", lit(""))
    text = text_or_empty()
    estimate = regexp_count(_format_turn(role, text), lit(_TOKEN_PATTERN))
    token_count = estimate if turn_tokens is None else coalesce(turn_tokens, estimate)
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        token_count.alias("tokens"),
    )
    segments = _collect_segment_turns(_assign_segments(normalized_turns, budget))
    windows = segments.withColumn("spans", _compute_window_spans(budget)).select(
        "conv_id",
        "segment",
        posexplode_outer(_render_windows()).alias("window", "content"),
    )
    window_turns = col("content.turns")
    n_repeated = col("content.n_repeated")
    n_tokens = aggregate(
        window_turns, lit(0).cast("long"), lambda acc, turn: acc + turn["tokens"]
    )
    return windows.select(
        "conv_id",
        "segment",
        "window",
        concat_ws("", window_turns["written"]).alias("text"),
        _compute_loss_spans(window_turns, n_repeated).alias("loss_spans"),
        n_repeated.alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.window_tokens).alias("over_budget"),
    )


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after their first character.

    Strings that already look escaped get another backslash, so ``unescape`` can restore any text.
    """
    return regexp_replace(text, _control_start_pattern(r"\\*"), r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return regexp_replace(text, _control_start_pattern(r"\\+") + r"\\", "$1")


def parse_turns(window_text: Column) -> Column:
    """Parse a window's text into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(formatted: Column) -> Column:
        parts = split(
            substr(formatted, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(window_text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(window_text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substr(window_text, span["start"] + 1, span["length"])),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text.

    The values are parsed from the rendered windows, so they reveal whether formatting dropped,
    duplicated or changed anything. A digest covers a whole conversation, which must therefore fit
    in one row.
    """
    text, spans = col("text"), col("loss_spans")
    new_turns = F.filter(parse_turns(text), lambda _, i: i >= col("n_repeated"))
    lines = transform(
        new_turns, lambda t: concat_ws("\n", t["role"], t["text"], lit(""))
    )
    parsed_windows = windows.select(
        "conv_id",
        "segment",
        "window",
        lines.alias("turns"),
        concat_ws("", extract_loss_texts(text, spans)).alias("loss"),
        F.length(text).alias("chars"),
    )
    sorted_windows = sort_array(
        collect_list(struct("segment", "window", "turns", "loss"))
    )
    return parsed_windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_ws("", flatten(sorted_windows["turns"])), 256).alias(
            "turns_sha256"
        ),
        F.sum(F.length("loss")).alias("loss_chars"),
        sha2(concat_ws("", sorted_windows["loss"]), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_windows"),
    )


def _control_start_pattern(backslashes: str) -> str:
    """Build a regex capturing the first character of control strings escaped by ``backslashes``."""
    branches = (
        f"{re.escape(s[0])}(?={backslashes}{re.escape(s[1:])})" for s in CONTROL_STRINGS
    )
    first_chars = re.escape("".join(sorted({s[0] for s in CONTROL_STRINGS})))
    return f"(?=[{first_chars}])({'|'.join(branches)})"


def _format_turn(role: Column, text: Column) -> Column:
    return concat(lit(ROLE_START), role, lit(ROLE_END), text, lit(TURN_END))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role") != "system", col("role"), col("text")]


def _assign_segments(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Assign each turn a ``home`` segment and copy it to each later ``segment`` that may repeat it.

    Most conversations fit in one segment, so turn positions are only computed for longer ones.
    """
    keyed_turns = turns.withColumn("key", xxhash64("conv_id"))
    long_conversations = Lookup(
        keyed_turns.groupBy("key").count().filter(col("count") > budget.segment_turns),
        "key",
    )
    single_segment_turns = long_conversations.join(
        keyed_turns, "left_anti", stored=True
    ).selectExpr(*turns.columns, "0L as home", "true as may_open", "0L as segment")
    if not long_conversations.n_rows:
        return single_segment_turns

    def get_segment(position: Column) -> Column:
        return floor(least(position, col("n_turns") - 1) / budget.segment_turns)

    position = col("position")
    is_pinned = (position == 0) & (col("role") == "system")
    last_position = when(is_pinned, col("n_turns")).otherwise(
        position + budget.history_turns
    )
    home_segment = get_segment(position)
    segments = explode(sequence(home_segment, get_segment(last_position)))
    numbered_turns = _with_turn_positions(
        long_conversations.join(keyed_turns, "left_semi", stored=True)
    )
    return single_segment_turns.union(
        numbered_turns.select(*turns.columns, home_segment, position == 0, segments)
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and its conversation's ``n_turns`` using a distributed sort."""
    row_id = monotonically_increasing_id()
    # A materialized row id breaks ties, so even duplicates can be split across range partitions.
    sorted_turns = materialize(turns.withColumn("serial", row_id)).orderBy(
        "conv_id", *_turn_order(), "serial"
    )
    group_key = struct("conv_id", spark_partition_id().alias("range"))
    sorted_turns = materialize(
        sorted_turns.withColumns({"serial": row_id, "piece": group_key})
    )

    group_stats = sorted_turns.groupBy("piece").agg(
        F.min("serial").alias("first"), count("*").alias("n")
    )
    conversation_window = Window.partitionBy("piece.conv_id")
    n_preceding = F.sum("n").over(conversation_window.orderBy("first")) - col("n")
    offsets = group_stats.select(
        "piece",
        (n_preceding - col("first")).alias("shift"),
        F.sum("n").over(conversation_window).alias("n_turns"),
    )
    turns_with_offsets = Lookup(offsets, "piece").join(sorted_turns, stored=True)
    return turns_with_offsets.withColumn("position", col("serial") + col("shift"))


def _collect_segment_turns(turns: DataFrame) -> DataFrame:
    """Collect each segment's ordered ``turns`` into one row, with the token count ``before`` each.

    ``n_pinned`` is 1 if the first turn is the initial system turn, and 0 otherwise. The first
    ``n_borrowed`` turns are copied from earlier segments.
    """
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(*_turn_order())
    running_total = F.sum("tokens").over(
        segment_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered_turns = turns.withColumns(
        {
            "place": row_number().over(segment_window),
            "before": running_total - col("tokens"),
        }
    )
    turn = struct(
        "place",
        "before",
        "tokens",
        (col("role") == "assistant").alias("is_target"),
        _format_turn(escape(col("role")), escape(col("text"))).alias("written"),
    )
    is_pinned = (col("place") == 1) & (col("role") == "system") & col("may_open")
    return numbered_turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns"),
        count_if(is_pinned).cast("int").alias("n_pinned"),
        count_if(col("home") < col("segment")).cast("int").alias("n_borrowed"),
    )


def _compute_window_spans(budget: TokenBudget) -> Column:
    """Compute the start indices of the ``history`` and ``new`` turns for a segment's windows."""
    turns = col("turns")
    n_pinned = col("n_pinned")
    n_borrowed = col("n_borrowed")
    available_tokens = budget.window_tokens - n_pinned * turns[0]["tokens"]

    def count_tokens(start: Column, end: Column) -> Column:
        return turns[end]["before"] - turns[start]["before"]

    def fits_budget(first: Column, last: Column) -> Column:
        return count_tokens(first, last) + turns[last]["tokens"] <= available_tokens

    def make_span(history_start: Column, new_start: Column) -> Column:
        return struct(history_start.alias("history"), new_start.alias("new"))

    def start_window(new_start: Column) -> Column:
        candidates = sequence(
            greatest(new_start - budget.history_turns, n_pinned), new_start
        )
        valid_starts = F.filter(
            candidates,
            lambda i: (count_tokens(i, new_start) <= budget.history_tokens)
            & fits_budget(i, new_start),
        )
        return make_span(coalesce(get(valid_starts, 0), new_start), new_start)

    def assign_turn(spans: Column, i: Column) -> Column:
        current = element_at(spans, -1)
        in_window = (i <= greatest(current["new"], n_pinned)) | fits_budget(
            current["history"], i
        )
        return when(in_window, spans).otherwise(array_append(spans, start_window(i)))

    first_span = when(n_borrowed == 0, make_span(n_pinned, lit(0))).otherwise(
        start_window(n_borrowed)
    )
    initial_spans = array(first_span).cast("array<struct<history: int, new: int>>")
    return aggregate(sequence(n_borrowed, size(turns) - 1), initial_spans, assign_turn)


def _render_windows() -> Column:
    turns, spans = col("turns"), col("spans")

    def render_window(span: Column, i: Column) -> Column:
        end = coalesce(get(spans, i + 1)["new"], size(turns))
        pinned = F.slice(turns, 1, col("n_pinned"))
        window_turns = concat(
            pinned, F.slice(turns, span["history"] + 1, end - span["history"])
        )
        n_repeated = col("n_pinned") + span["new"] - span["history"]
        return struct(window_turns.alias("turns"), n_repeated.alias("n_repeated"))

    return transform(spans, render_window)


def _compute_loss_spans(window_turns: Column, n_repeated: Column) -> Column:
    header_length = len(f"{ROLE_START}assistant{ROLE_END}")

    def make_state(n_seen: Column, n_chars: Column, spans: Column) -> Column:
        schema = "struct<seen: int, chars: int, spans: array<struct<start: int, length: int>>>"
        return struct(n_seen, n_chars, spans).cast(schema)

    def update_state(acc: Column, turn: Column) -> Column:
        length = F.length(turn["written"])
        spans = acc["spans"]
        span = struct(
            (acc["chars"] + header_length).alias("start"),
            (length - header_length - len(TURN_END)).alias("length"),
        )
        include_in_loss = turn["is_target"] & (acc["seen"] >= n_repeated)
        spans = when(include_in_loss, array_append(spans, span)).otherwise(spans)
        return make_state(acc["seen"] + 1, acc["chars"] + length, spans)

    return aggregate(window_turns, make_state(lit(0), lit(0), array()), update_state)[
        "spans"
    ]
