"""Joins between a large, possibly skewed fact table and a lookup table with few rows per key.

The lookup's size is measured from its data rather than taken from planner estimates. Up to
``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and the facts are not shuffled. Above that
the join shuffles, and hot keys (a crawler's uid, the biggest portal) are salted across partitions.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from trailmart.functions.names import quoted
from trailmart.plans.bloom import KEYS_PER_WORD, with_bloom_match
from trailmart.plans.lineage import materialize, materialize_with_aggregates

_SALT_COLUMN = "_salt"
_ROW_BYTES, _FIELD_BYTES = 16, 8
_KEY_SAMPLE_FRACTION = 0.02
_SALTS_PER_PARTITION = 16
_SALTS_PER_STREAM_KEY = 16


class Lookup:
    """A materialized lookup table with size statistics and the join keys ``on``."""

    def __init__(self, table: DataFrame, *on: str):
        self.on = list(on)
        self.table, stats = materialize_with_aggregates(
            table, size=F.sum(_estimate_row_bytes(table)), rows=F.count("*")
        )
        self.n_rows = stats["rows"]
        self.fits_broadcast = (stats["size"] or 0) <= broadcast_limit(
            table.sparkSession
        )

    @classmethod
    def with_ids(cls, table: DataFrame, join_key: str, id_col: str) -> "Lookup":
        """Build a lookup with numeric surrogate keys, which are cheaper to join on than strings."""
        # The IDs depend on row order, but are materialized before anything uses them.
        return cls(table.withColumn(id_col, monotonically_increasing_id()), join_key)

    def keyed_by(self, *on: str) -> "Lookup":
        """Return a lookup over the same materialized table with different join keys."""
        rekeyed = copy(self)
        rekeyed.on = list(on)
        return rekeyed

    def join(
        self, facts: DataFrame, how: str = "inner", stored: bool = False
    ) -> DataFrame:
        """Join the facts to the lookup table with an inner, left, semi or anti join.

        A salted join reads the facts twice, so it materializes them unless ``stored`` says they
        already are. Duplicate rows get the same salt; use ``join_counted`` if there are many.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.table), self.on, how)
        salted, n_salts = self._salt(facts if stored else materialize(facts))
        return self._join_salted(salted, n_salts, self.table, how)

    def join_stream(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join streaming facts. Hot keys aren't known upfront, so a shuffle join salts all keys."""
        if self.fits_broadcast:
            return self.join(facts, how)
        n_salts = lit(
            min(shuffle_partitions(facts.sparkSession), _SALTS_PER_STREAM_KEY)
        )
        salted = facts.withColumn(
            _SALT_COLUMN, pmod(F.hash(*map(quoted, facts.columns)), n_salts)
        )
        return self._join_salted(salted, n_salts, self.table, how)

    def join_counted(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join raw rows, pre-aggregating duplicates before any shuffle.

        The added column ``n`` is the number of input rows that each output row represents.
        """
        if self.fits_broadcast:
            return self.join(rows.withColumn("n", lit(1).cast("bigint")), how)
        return self.join(rows.groupBy(*rows.columns).agg(F.count("*").alias("n")), how)

    def replace_key(self, rows: DataFrame) -> DataFrame:
        """Add the lookup columns with a left ``join_counted`` and drop the join keys.

        If the table is too large to broadcast but its Bloom filter is not, the keys of rows that
        definitely have no match are set to null first. Those rows then aggregate together, so
        little more than the matching rows is shuffled.
        """
        max_words = broadcast_limit(rows.sparkSession) // (
            _ROW_BYTES + 2 * _FIELD_BYTES
        )
        n_words = min(max_words, ceil(self.n_rows / KEYS_PER_WORD.start))
        if not self.fits_broadcast and self.n_rows < n_words * KEYS_PER_WORD.stop:
            rows = with_bloom_match(
                rows, self.table, self._key_hash(), n_words, "_possible"
            )
            masked_keys = {name: when(col("_possible"), col(name)) for name in self.on}
            rows = rows.withColumns(masked_keys).drop("_possible")
        return self.join_counted(rows, "left").drop(*self.on)

    @contextmanager
    def repeated_join(
        self, facts: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins materialized facts to any table no larger than this one.

        Intended for loops. The facts stay cached within the context (salted, shuffled and sorted
        if needed), so each iteration broadcasts or shuffles only its own table. Lost cache blocks
        are recomputed from the materialized facts.
        """
        if self.fits_broadcast:
            with _cached(facts):
                yield lambda table: facts.join(broadcast(table), self.on)
            return
        salted, n_salts = self._salt(facts)
        partitioned = salted.repartition(
            shuffle_partitions(facts.sparkSession), *self.on, _SALT_COLUMN
        )
        with _cached(
            partitioned.sortWithinPartitions(*self.on, _SALT_COLUMN)
        ) as cached_facts:
            yield lambda table: self._join_salted(cached_facts, n_salts, table, "inner")

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the lookup's types so both sides get the same hash."""
        fields = (self.table.schema[name] for name in self.on)
        return xxhash64(*[col(field.name).try_cast(field.dataType) for field in fields])

    def _salt(self, facts: DataFrame) -> tuple[DataFrame, Column]:
        n_salts = salts_per_key(facts, self._key_hash())
        # Derive the salt from the row's content so it is deterministic across task retries.
        return (
            facts.withColumn(
                _SALT_COLUMN, pmod(F.hash(*map(quoted, facts.columns)), n_salts)
            ),
            n_salts,
        )

    def _join_salted(
        self, salted: DataFrame, n_salts: Column, table: DataFrame, how: str
    ) -> DataFrame:
        replicated = table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(
            replicated.hint("merge"), [*self.on, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salts_per_key(facts: DataFrame, key: Column) -> Column:
    """Return the salt count for each row's key: 1, unless it would fill over half a partition.

    Hot keys are detected from a sample, and there can be at most two per partition. Sampling
    affects only the partitioning, never the result.
    """
    n_partitions = shuffle_partitions(facts.sparkSession)
    sample = facts.sample(_KEY_SAMPLE_FRACTION, seed=0).select(key.alias("key"))
    counts = (
        sample.rollup("key").count().orderBy(desc("count")).take(2 * n_partitions + 1)
    )
    top_key_counts = dict(counts)
    rows_per_partition = top_key_counts.pop(None, 0) / n_partitions

    keys_by_salt_count = defaultdict(list)
    for key_hash, count in top_key_counts.items():
        if count > rows_per_partition / 2:
            target_salts = _SALTS_PER_PARTITION * count / rows_per_partition
            keys_by_salt_count[2 ** ceil(log2(target_salts))].append(key_hash)
    cases = [
        when(key.isin(keys), n_salts) for n_salts, keys in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a slot per field, plus variable-length values."""
    size = lit(_ROW_BYTES + _FIELD_BYTES * len(table.columns)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(quoted(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += 2 * zeroifnull(octet_length(to_json(quoted(field.name))))
    return size
