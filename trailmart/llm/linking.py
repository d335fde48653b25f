"""Find connected components within groups from a pairwise predicate, without listing all pairs.

Each task searches one bounded-size tile at a time and emits one edge per member, pointing to the
root of its tree. A group that is too large for one tile is split into blocks:

1. Each block is searched together with a few anchors that are replicated to every block. In a
   cluster of near-duplicates, almost all members connect to the same anchor. These form the core
   and are not compared with each other again.
2. Each non-core block is paired with every other block, two per tile, so no pair is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    desc,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from trailmart.llm.batches import find_run_starts
from trailmart.llm.documents import sized_for, materialize
from trailmart.plans.joins import Lookup

# Builds a tile's predicate, which maps a row index and candidate indices to a mask of linked rows.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]
]

_ANCHORS = 8
_MAX_REST_BLOCKS = 16
_TILES_PER_BATCH = 256
_TREES_SCHEMA = "group long, blocks long, node long, root long"


@dataclass(frozen=True)
class Linker:
    """Links nodes using a pairwise predicate and a table of its input columns per ``node``."""

    details: DataFrame
    test: PairPredicateFactory

    def links(
        self,
        members: DataFrame,
        regroup: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return edges ``(a, b)`` that form the same components as all linked pairs within groups.

        ``members`` has the columns ``group``, ``node``, ``size`` (the group size) and ``blocks``
        (its block count). Step 2 is quadratic in the number of non-core blocks. Nodes of groups with
        too many are passed to ``regroup``, which must form smaller groups that preserve all links.
        """
        member_hash = xxhash64("group", "node")
        n_blocks = col("blocks")
        is_anchor = (n_blocks > 1) & (pmod(xxhash64(member_hash), "size") < _ANCHORS)
        tiles = when(is_anchor, _index_sequence(n_blocks)).otherwise(
            array(pmod(member_hash, n_blocks))
        )
        trees = self._search(members, tiles, first=is_anchor, in_core=lit(False))
        edges = _trees_to_edges(trees)

        multi_block_trees = trees.filter("blocks > 1")
        if (
            multi_block_trees.isEmpty()
            or (unresolved := materialize(_with_cores(multi_block_trees))).isEmpty()
        ):
            return edges
        in_core = col("in_core")
        n_rest_blocks = col("rest")
        if (
            regroup
            and not (
                oversized := unresolved.filter(n_rest_blocks > _MAX_REST_BLOCKS)
            ).isEmpty()
        ):
            edges = edges.union(
                self.links(regroup(oversized.select("node").distinct()))
            )
            unresolved = unresolved.filter(n_rest_blocks <= _MAX_REST_BLOCKS)

        block = when(
            in_core, n_rest_blocks + pmod(member_hash, n_blocks - n_rest_blocks)
        ).otherwise(pmod(member_hash, n_rest_blocks))
        paired_blocks = array_remove(
            _index_sequence(when(in_core, n_rest_blocks).otherwise(n_blocks)), block
        )
        tiles = transform(
            paired_blocks, lambda p: least(p, block) * n_blocks + greatest(p, block)
        )
        return edges.union(
            _trees_to_edges(
                self._search(unresolved, tiles, first=in_core, in_core=in_core)
            )
        )

    def _search(
        self, members: DataFrame, tiles: Column, first: Column, in_core: Column
    ) -> DataFrame:
        search_cols = [
            first.alias("first"),
            in_core.alias("in_core"),
            tiles.alias("tiles"),
        ]
        enriched = members.select("group", "blocks", "node", *search_cols).join(
            self.details, "node"
        )
        exploded = enriched.withColumn("tile", explode_outer("tiles")).drop("tiles")
        partitioned = exploded.repartition("group", "tile").sortWithinPartitions(
            "group", "tile", desc("first"), "node"
        )
        return materialize(
            partitioned.mapInArrow(partial(_search_tiles, self.test), _TREES_SCHEMA)
        )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _trees_to_edges(trees: DataFrame) -> DataFrame:
    return trees.filter("node <> root").selectExpr("node as a", "root as b")


def _with_cores(trees: DataFrame) -> DataFrame:
    """Return members of groups not entirely ``in_core``; ``rest`` is the non-core block count."""
    n_rows = trees.count()
    members = trees.groupBy("group", "blocks", "node").agg(F.min("root").alias("root"))
    members = materialize(sized_for(members, n_rows))
    component_sizes = members.groupBy("group", "blocks", "root").count()
    core_fraction = F.max("count") / F.sum("count")
    groups = component_sizes.groupBy("group", "blocks").agg(
        F.max(struct("count", "root"))["root"].alias("core"),
        ceil(col("blocks") * core_fraction).alias("core_blocks"),
        ceil(col("blocks") * (1 - core_fraction)).alias("rest"),
    )
    unresolved_groups = Lookup(
        sized_for(groups.filter("rest > 0").drop("blocks"), n_rows), "group"
    )
    return unresolved_groups.join(members, stored=True).selectExpr(
        "group",
        "node",
        "root = core as in_core",
        "rest",
        "rest + core_blocks as blocks",
    )


def _search_tiles(
    test: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_results = []
    for _, chunks in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        chunks = [chunk for _, chunk in chunks]
        tile = chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
        roots = _find_component_roots(test(tile), len(tile), tile["in_core"].true_count)
        group, blocks, node = (
            tile[name].to_numpy() for name in ("group", "blocks", "node")
        )
        tile_results.append(np.array([group, blocks, node, node[roots]]))
        if len(tile_results) == _TILES_PER_BATCH:
            yield _to_trees_batch(tile_results)
            tile_results = []
    if tile_results:
        yield _to_trees_batch(tile_results)


def _to_trees_batch(tile_results: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.hstack(tile_results)), ["group", "blocks", "node", "root"]
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        tile_ids = batch["tile"].to_numpy()
        starts = np.union1d(
            find_run_starts(group_ids), find_run_starts(tile_ids)
        ).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield (group_ids[start], tile_ids[start]), batch.slice(start, end - start)


def _find_component_roots(
    is_linked: Callable[[int, np.ndarray], np.ndarray], n_rows: int, n_core: int
) -> np.ndarray:
    """Return the first row index of each row's component, comparing only against unvisited rows."""
    roots = np.zeros(n_rows, np.int64)
    unvisited = np.arange(n_core, n_rows)
    root, frontier = 0, list(range(n_core))
    while len(unvisited):
        if frontier:
            linked_mask = is_linked(frontier.pop(), unvisited)
            discovered = unvisited[linked_mask]
            unvisited = unvisited[~linked_mask]
        else:
            root = unvisited[0]
            discovered = unvisited[:1]
            unvisited = unvisited[1:]
        roots[discovered] = root
        frontier += discovered.tolist()
    return roots
