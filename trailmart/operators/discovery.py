"""Schema discovery: compare the fields and JSON types in topic messages with declared fields."""

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    inline_outer,
    lit,
    make_valid_utf8,
    regexp_replace,
    try_divide,
    unix_millis,
)

from trailmart.functions.times import utc_date
from trailmart.plans.lineage import materialize_with_aggregates
from trailmart.schemas import EVENT_FIELDS

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches keys, plain strings, other strings and numbers. The capture groups preserve a message's
# validity, paths and types while dropping plain string contents and trailing digits.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_SHAPE_PATTERN = rf'({_JSON_STRING_PATTERN}\s*+:)|(")[^"\\\x00-\x1F]*+(")|({_JSON_STRING_PATTERN})|([1-9])[0-9]++'

_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "decimal",
}
_FIELDS_TYPE = pa.list_(pa.struct({"path": pa.string(), "json_type": pa.string()}))


def discover_schema(records: DataFrame) -> DataFrame:
    """Profile each ``path`` and ``json_type``, at any depth, in messages that are JSON objects.

    Paths use dot notation, with ``[]`` for array elements. Messages are first reduced to their
    structural shapes and counted, so only distinct shapes are parsed.
    """
    day = utc_date(unix_millis("append_time"))
    shapes = records.groupBy(
        regexp_replace("value", _JSON_SHAPE_PATTERN, "$1$2$3$4$5").alias("shape")
    ).agg(
        count("*").alias("n"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )

    @arrow_udf("array<struct<path: string, json_type: string>>")
    def extract_fields(messages: pa.Array) -> pa.Array:
        return pa.array(map(fields_of, messages.to_pylist()), _FIELDS_TYPE)

    field_stats, totals = materialize_with_aggregates(
        shapes.select("*", inline_outer(extract_fields(make_valid_utf8("shape"))))
        .groupBy("path", "json_type")
        .agg(
            F.sum("n").alias("n_records"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        ),
        objects=expr("sum(if(path is null and json_type is not null, n_records, 0))"),
    )
    return field_stats.filter("path is not null").select(
        "path",
        "json_type",
        col("path").isin(*EVENT_FIELDS).alias("declared"),
        "n_records",
        try_divide("n_records", lit(totals["objects"] or 0)).alias("share"),
        "first_day",
        "last_day",
    )


def fields_of(message: str | None) -> list[tuple[str | None, str]]:
    """Return the distinct (path, type) pairs in a JSON object, or an empty list for other input.

    The root object is included with a path of ``None``.
    """
    try:
        # json.loads accepts NaN and Infinity by default; parse_constant=int rejects them.
        root = json.loads(message or "", parse_int=len, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    fields = set()
    stack = [(None, root)] if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        fields.add(
            (
                path and path.encode(errors="replace").decode(),
                _JSON_TYPE_NAMES[type(value)],
            )
        )
        if isinstance(value, dict):
            prefix = "" if path is None else f"{path}."
            stack += [(prefix + name, child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return list(fields)
