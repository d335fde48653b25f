"""A Bloom filter stored as a small DataFrame, encoding a large table's keys in a few bits each.

All bits for a key are in one 64-bit word, so a membership test is a single broadcast lookup.
Spark's built-in runtime filters don't apply to outer joins, which must retain unmatched rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    zeroifnull,
)

# This range of keys per word gives a false positive rate of 1% to 30%.
KEYS_PER_WORD = range(4, 24)

_BITS_PER_KEY = 3


def with_bloom_match(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    n_words: int,
    output_col: str,
) -> DataFrame:
    """Flag ``probe_df`` rows whose key is in ``build_df``. False positives are possible."""
    word_index = pmod(key_hash, n_words).alias("_word")
    one = lit(1).cast("bigint")
    bit_positions = (pmod(F.hash(key_hash, lit(i)), 64) for i in range(_BITS_PER_KEY))
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = build_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = probe_df.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
    return probed.withColumn(output_col, might_contain).drop("_word", "_bits")
