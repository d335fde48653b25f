"""Event types, prices and sales metrics for shop events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, try_divide, when

VIEW = "view"
BUY = "buy"
ROUTED_TYPES = (VIEW, BUY)

_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *\z"

# Twenty integer digits leave headroom to sum a million maximum-value prices without overflow.
_MONEY_SCALE = 12
_MONEY_TYPE = f"decimal({20 + _MONEY_SCALE},{_MONEY_SCALE})"


def is_view() -> Column:
    """Check whether ``event_type`` is exactly ``view``."""
    return col("event_type") == VIEW


def is_buy() -> Column:
    """Check whether ``event_type`` is exactly ``buy``."""
    return col("event_type") == BUY


def is_view_or_buy() -> Column:
    """Check whether the event is of a type that gets routed and counted."""
    return col("event_type").isin(*ROUTED_TYPES)


def price() -> Column:
    """Parse ``item_price`` as an exact decimal; null for text such as ``n/a`` or ``12,5``.

    Decimal sums don't depend on row order, so reruns and streams agree to the cent.
    """
    raw_price = col("item_price")
    return when(raw_price.rlike(_DECIMAL_PATTERN), raw_price.try_cast(_MONEY_TYPE))


def price_status() -> Column:
    """Return the parse status of ``item_price``: ``exact``, or why ``price`` is null or inexact."""
    raw_price = col("item_price")
    return (
        when(raw_price.isNull() | (trim(raw_price) == ""), "missing")
        .when(~raw_price.rlike(_DECIMAL_PATTERN), "not_a_number")
        .when(price().isNull(), "too_large")
        .when(raw_price.rlike(rf"\.[0-9]{{{_MONEY_SCALE}}}0*[1-9]"), "rounded")
        .otherwise("exact")
    )


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def revenue() -> Column:
    """Sum the prices of buy events exactly, returning 0 if none has a valid price."""
    return total(when(is_buy(), price()))


def average_order_value() -> Column:
    """Divide ``revenue`` by ``purchases``; null if there are no purchases."""
    return try_divide(col("revenue").cast("double"), "purchases")
