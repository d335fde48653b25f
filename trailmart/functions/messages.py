"""JSON messages of the shop topic: parsing incoming events and encoding keyed results.

``from_json`` alone is too permissive: it ignores text after the first value, returns partial
results for truncated objects and reformats numbers. The two parsers here close those gaps. The fast
path handles nearly all messages, and the fallback handles the rest.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    instr,
    length,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from trailmart.functions.times import is_valid_epoch_ms
from trailmart.schemas import EVENT_FIELDS, SHOP_EVENT

_TEXT_FIELDS = [name for name in EVENT_FIELDS if name != "timestamp"]
_JSON_NUMBER = r"-?(?>0|[1-9][0-9]*)(?:\.[0-9]+)?+(?:[eE][-+]?[0-9]+)?+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def parse_fast_path(value: Column) -> Column:
    """Parse a message with the declared schema; check the result with ``is_fast_path_valid``."""
    return from_json(
        _quote_numbers(value), f"{SHOP_EVENT}, rejected string", _STRICT_JSON_OPTIONS
    )


def is_fast_path_valid(value: Column, parsed: Column) -> Column:
    """Check that the message matches the schema and ends at its only closing brace."""
    matches_schema = parsed.isNotNull() & parsed["rejected"].isNull()
    return matches_schema & (instr(value, "}") == length(value))


def parse_fallback(value: Column) -> Column:
    """Parse a message inside an envelope, so truncation and trailing text become syntax errors.

    The timestamp may have any JSON type, so only invalid syntax causes a message to be rejected.
    """
    envelope = concat(
        lit('{"events":['), _quote_numbers(value), lit('],"closed":true}')
    )
    fields = SHOP_EVENT.replace("timestamp bigint", "timestamp variant")
    schema = f"events array<struct<{fields}>>, closed boolean, rejected string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def resolve_event(fast_path: Column, fallback: Column) -> Column:
    """Return the six event fields as a struct, using the fallback result if there is one.

    The struct is null unless the message is a single complete JSON object. A timestamp that is not
    an integer within the years 1 to 9999 becomes null without affecting the other fields.
    """
    events = fallback["events"]
    event = get(events, 0)
    is_complete = (
        fallback["rejected"].isNull() & fallback["closed"] & (array_size(events) == 1)
    )
    is_integer = schema_of_variant(event["timestamp"]) == "BIGINT"
    ms = when(is_integer, event["timestamp"].try_cast("bigint"))
    fast_path_event = when(
        fallback.isNull() & fast_path.isNotNull(),
        _build_event_struct(fast_path, fast_path["timestamp"]),
    )
    return fast_path_event.when(
        is_complete & event.isNotNull(), _build_event_struct(event, ms)
    )


def may_be_of_type(value: Column, *event_types: str) -> Column:
    """Check whether a message contains one of the types or an escape; far cheaper than parsing."""
    return reduce(
        or_, (value.contains(f'"{name}"') for name in event_types)
    ) | value.contains("\\")


def build_keyed_message(key: Column, *fields: str) -> list[Column]:
    """Build ``key`` and ``value`` columns, serializing the fields as JSON with nulls omitted."""
    value = to_json(struct(*fields), {"ignoreNullFields": "true"})
    return [key.cast("string").alias("key"), value.alias("value")]


def _quote_numbers(value: Column) -> Column:
    """Quote numbers in text fields to preserve their formatting.

    Otherwise Spark would turn 12.50 into 12.5 and 12345678.5 into 1.23456785E7.
    """
    field_pattern = "|".join(_TEXT_FIELDS)
    return regexp_replace(
        value, rf'("(?:{field_pattern})"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
    )


def _build_event_struct(parsed: Column, ms: Column) -> Column:
    text_columns = [parsed[name].alias(name) for name in _TEXT_FIELDS]
    return struct(*text_columns, when(is_valid_epoch_ms(ms), ms).alias("timestamp"))
