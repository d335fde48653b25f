"""Pseudonymization: replace PII and secrets with realistic, consistent surrogates.

Unlike placeholders, surrogates keep the text natural and preserve referential integrity: every
mention of an entity gets the same surrogate across the corpus, and no two entities share one.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
)

from trailmart.llm.batches import map_texts, make_struct_array
from trailmart.llm.disguises import ATTEMPTS_PER_WIDTH, draw_surrogate, format_surrogate
from trailmart.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    materialize,
    with_struct_fields,
    with_findings,
    make_temp_column_name,
)
from trailmart.llm.entities import find_mentions
from trailmart.plans.joins import Lookup

_ENTITY_KEY = ("kind", "value")
_MAX_ATTEMPTS = 16 * ATTEMPTS_PER_WIDTH

_ENTITIES_TYPE = pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
_REPLACED_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_RESULT_SCHEMA = (
    "struct<text: string, n_replaced: long, "
    "replaced: array<struct<kind: string, start: int, end: int>>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace each entity in ``text`` with its surrogate, and add ``n_replaced`` and ``replaced``.

    Entities are people, email and IP addresses, phone, card, account and social security numbers,
    passwords, access keys and private keys. ``replaced`` holds each surrogate's kind and character
    offsets in the new text. The result is deterministic for a given key and corpus. Keep the key
    secret, as it can be used to verify guesses of the original values. The scratch directory
    contains the original values and is as sensitive as the input.

    No rows are dropped. Null texts, empty texts and texts without entities are unchanged. Duplicate
    rows get identical replacements.

    Each task can generate an entity's first candidate locally, so data is joined only to documents
    containing an entity that needed a retry.
    """
    if not key:
        raise ValueError("surrogates need a key")
    entities = map_texts(
        lambda: _extract_entities, "array<struct<kind: string, value: string>>", "text"
    )
    mentions = materialize(
        docs.select(*doc_key_exprs(), entities.alias("found")).select(
            *DOC_KEY_COLUMNS, inline("found")
        )
    )

    assigned = assign_surrogates(
        mentions.select(*_ENTITY_KEY), partial(draw_surrogate, key)
    )
    retry_lookup = Lookup(
        assigned.filter("attempt > 0").drop("surrogate"), *_ENTITY_KEY
    )
    attempts = collect_set(F.struct(*_ENTITY_KEY, "attempt")).alias("attempts")
    findings = materialize(
        retry_lookup.join(mentions, stored=True).groupBy(*DOC_KEY_COLUMNS).agg(attempts)
    )

    temp_col = make_temp_column_name()
    rewritten = map_texts(
        lambda: partial(_replace_entities, key),
        _RESULT_SCHEMA,
        "text",
        col(temp_col)["attempts"],
    )
    docs = with_findings(docs, findings, temp_col).withColumn(temp_col, rewritten)
    text = coalesce(col(temp_col)["text"], col("text"))
    return with_struct_fields(docs, col(temp_col).withField("text", text)).drop(
        temp_col
    )


def assign_surrogates(
    entities: DataFrame, generate: Callable[[str, str, int], str]
) -> DataFrame:
    """Return a ``surrogate`` and its ``attempt`` number for each distinct ``(kind, value)``.

    Surrogates are unique and never equal an original value. Collisions are resolved by lowest
    attempt number, then lowest entity key. Entities left unassigned are retried.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(map(generate, *columns), pa.string())

    pending = materialize(entities.distinct())
    reserved, assigned, attempts = (
        pending.select(col("value").alias("surrogate")),
        None,
        range(1),
    )
    while attempts.start < _MAX_ATTEMPTS:
        candidates = pending.withColumn("attempt", explode(lit(list(attempts))))
        accepted = materialize(
            _resolve_collisions(
                candidates.withColumn(
                    "surrogate", generate_candidates(*_ENTITY_KEY, "attempt")
                ),
                reserved,
            )
        )
        assigned = accepted if assigned is None else assigned.union(accepted)
        pending = materialize(pending.join(accepted, list(_ENTITY_KEY), "left_anti"))
        if pending.isEmpty():
            return assigned
        reserved = reserved.union(accepted.select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_WIDTH)
    raise ValueError(
        f"the distinct surrogates of kind {pending.first()['kind']} have run out"
    )


def _resolve_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """Select one candidate per unreserved surrogate, then keep each entity's earliest attempt."""
    sentinels = reserved.withColumn("attempt", lit(-1))
    selected = _min_per_group(
        candidates.unionByName(sentinels, True),
        ["surrogate"],
        F.struct("attempt", *_ENTITY_KEY),
    )
    return _min_per_group(
        selected.filter("attempt >= 0"),
        list(_ENTITY_KEY),
        F.struct("attempt", "surrogate"),
    )


def _min_per_group(df: DataFrame, group_cols: list[str], struct: Column) -> DataFrame:
    return (
        df.groupBy(group_cols)
        .agg(F.min(struct).alias("least"))
        .select(*group_cols, "least.*")
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    entities = [()] * len(texts)
    for row, _, mentions in find_mentions(texts):
        entities[row] = sorted({(mention.kind, mention.value) for mention in mentions})
    return pa.array(entities, _ENTITIES_TYPE)


def _replace_entities(key: bytes, texts: pa.Array, redrawn: pa.Array) -> pa.Array:
    """Replace entity mentions with surrogates. The returned ``text`` is null for unchanged rows."""
    new_texts = [None] * len(texts)
    replaced = [[] for _ in range(len(texts))]
    for row, text, mentions in find_mentions(texts):
        attempts = {
            (e["kind"], e["value"]): e["attempt"] for e in redrawn[row].as_py() or ()
        }
        parts, cursor, shift = [], 0, 0
        for start, end, kind, value in mentions:
            surrogate = draw_surrogate(key, kind, value, attempts.get((kind, value), 0))
            replacement = format_surrogate(kind, text[start:end], value, surrogate)
            parts += [text[cursor:start], replacement]
            replaced[row].append(
                (kind, start + shift, start + shift + len(replacement))
            )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        new_texts[row] = "".join([*parts, text[cursor:]])
    return make_struct_array(
        text=pa.array(new_texts, pa.string()),
        n_replaced=np.array([len(spans) for spans in replaced], np.int64),
        replaced=pa.array(replaced, _REPLACED_SPANS_TYPE),
    )
