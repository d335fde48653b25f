"""Array helpers. Count vectors are shuffled in sparse form and densified in the last step."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    flatten,
    from_json,
    lit,
    zip_with,
)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array with one JVM call instead of one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def densify(indices: Column, values: Column, size: Column | int) -> Column:
    """Convert a sparse vector with ascending indices to a zero-filled array of length ``size``.

    The array is built from runs of zeros to avoid a function call per zero. The lambdas depend only
    on their arguments, because any outer expression would be re-evaluated for every element.
    """
    zero = lit(0).cast("bigint")
    prev_indices = concat(array(lit(-1)), indices)
    next_indices = concat(indices, array(lit(size)))
    gaps = zip_with(
        prev_indices,
        next_indices,
        lambda left, right: array_repeat(zero, right - left - 1),
    )
    runs = zip_with(gaps, values, lambda zeros, value: array(zeros, array(value)))
    return F.slice(flatten(flatten(runs)), 1, size)
