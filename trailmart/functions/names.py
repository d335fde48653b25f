"""Naming helpers for categories, items and the count columns derived from them."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and replace each dash and space with an underscore, without trimming."""
    underscore = lit("_")
    return lower(replace(replace(name, lit("-"), underscore), lit(" "), underscore))


def column_name(prefix: Column, name: Column | str) -> Column:
    """Build a count column name, such as ``buy_game_consoles_7``; null if ``name`` is null."""
    return concat(prefix, lit("_"), normalize_name(name))


def quoted(name: str) -> str:
    """Quote a column name as an identifier, so its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
