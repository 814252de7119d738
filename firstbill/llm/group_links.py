"""Link similar members within groups of any size, without emitting every similar pair.

Each task compares one or two size-bounded blocks of a group in memory and emits a spanning forest of the links, so the
output is never larger than the input. A multi-block group is first bucketed into rings by distance from a pivot, its
most central member. Two pruning rules then skip most comparisons without affecting connectivity:

- Members linked to the pivot needn't be compared with each other, so large duplicate clusters take linear time.
  If many members remain after such a cluster is resolved, they get a new pivot.
- By the triangle inequality, members whose rings are further apart than the link radius can't be linked.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from firstbill.llm.tables import broadcast_if_small
from firstbill.llm.texts import iter_rows
from firstbill.operators.frames import union_all
from firstbill.sources.workspace import Materializer

BLOCK_ROWS = 1024
BLOCK_BYTES = 2**22

# Number of rings spanned by the link radius (Similarity.reach).
_RINGS_PER_RADIUS = 16
# Pick a new pivot for the rest of a group if the last one resolved at least this fraction and more blocks than this remain.
_FLOOD_SHARE, _FEW_BLOCKS = 1 / 16, 4
_TILE_COLUMNS = ["group", "left", "right", "block", "id", "features"]


class Similarity(Protocol):
    """A similarity measure that links features whose distance is at most ``reach``."""

    reach: int

    def matrix(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Return the boolean adjacency matrix between the left and right features."""

    def distance(self, left: bytes, right: bytes) -> int | Fraction:
        """Return the exact distance, which must be a metric."""


def _spanning_links(
    ids: np.ndarray, adjacency: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Link each member to the smallest id in its connected component. ``adjacency`` has rows for a prefix of ``ids``."""
    unvisited = np.ones(len(ids), bool)
    for root in range(len(adjacency)):
        if unvisited[root]:
            unvisited[root] = False
            component, frontier = [root], np.array([root])
            while len(frontier) and len(component) < len(ids):
                neighbours = adjacency[frontier[frontier < len(adjacency)]].any(axis=0)
                neighbours[: len(adjacency)] |= adjacency[:, frontier].any(axis=1)
                frontier = np.flatnonzero(neighbours & unvisited)
                unvisited[frontier] = False
                component += frontier.tolist()
            min_id, *other_ids = sorted(ids[component].tolist())
            yield from ((other_id, min_id) for other_id in other_ids)


def _find_links_in_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the spanning links in each tile: a ``left`` and a ``right`` block of a group, which may be the same block."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = set()
        for (_, left, right), rows in groupby(iter_rows(batches), lambda row: row[:3]):
            *_, blocks, ids, features = zip(*rows)
            left_count = blocks.count(left)
            if left == right:
                adjacency = similarity.matrix(features, features)
            elif 0 < left_count < len(ids):
                adjacency = np.pad(
                    similarity.matrix(features[:left_count], features[left_count:]),
                    [(0, 0), (left_count, 0)],
                )
            else:
                continue
            links.update(_spanning_links(np.array(ids), adjacency))
        yield pa.record_batch(
            list(np.array(list(links), np.int64).reshape(-1, 2).T),
            names=["id", "other"],
        )

    sorted_tiles = tiles.repartition(*_TILE_COLUMNS[:3]).sortWithinPartitions(
        *_TILE_COLUMNS[:4]
    )
    return sorted_tiles.mapInArrow(compare_tiles, "id long, other long")


def _block_load(block_rows: int) -> Column:
    """Sum the row sizes in bytes, clamping each so that a block of ``BLOCK_BYTES`` fits 1 to ``block_rows`` rows."""
    row_bytes = greatest(length("features"), lit(max(BLOCK_BYTES // block_rows, 1)))
    return F.sum(least(row_bytes, lit(BLOCK_BYTES))).alias("load")


def _assign_single_tile(members: DataFrame) -> DataFrame:
    return members.withColumns(
        dict.fromkeys(["left", "right", "block"], lit(0).cast("long"))
    ).select(*_TILE_COLUMNS)


def _assign_rings(
    members: DataFrame,
    pivots: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    """Return the members of groups that have a ``pivot``, with their distance ``ring``.

    Members in rings up to ``_RINGS_PER_RADIUS`` are linked to the pivot.
    """

    def compute_ring(features: pa.Scalar, pivot_features: pa.Scalar) -> int:
        distance = similarity.distance(features.as_py(), pivot_features.as_py())
        return (
            ceil(_RINGS_PER_RADIUS * distance / similarity.reach)
            if similarity.reach
            else (_RINGS_PER_RADIUS + 1) * (distance > 0)
        )

    @arrow_udf("long")
    def compute_rings(features: pa.Array, pivot_features: pa.Array) -> pa.Array:
        return pa.array(map(compute_ring, features, pivot_features), pa.int64())

    candidates = members.select(
        "group", col("id").alias("pivot"), col("features").alias("pivot_features")
    )
    pivot_lookup = broadcast_if_small(
        materialize(
            candidates.join(pivots, ["group", "pivot"]).dropDuplicates(["group"])
        )
    )
    return (
        members.join(pivot_lookup, "group")
        .withColumn("ring", compute_rings("features", "pivot_features"))
        .drop("pivot_features")
    )


def _plan_ring_layout(members_with_rings: DataFrame, block_rows: int) -> DataFrame:
    """Assign consecutive byte ranges to each group's rings.

    A ring occupies ``load`` bytes from ``start`` and must be compared with the range from ``low`` to ``high``.
    ``deferred`` rings are compared with each other in a later round, using a new pivot.
    """
    load = col("load")
    is_linked_to_pivot = col("ring") <= _RINGS_PER_RADIUS
    group_window = Window.partitionBy("group")

    def cumulative_load(ring_offset: int) -> Column:
        ring_window = group_window.orderBy("ring").rangeBetween(
            Window.unboundedPreceding, ring_offset
        )
        return zeroifnull(F.sum(load).over(ring_window))

    total_load = F.sum(load).over(group_window)
    linked_load = F.sum(when(is_linked_to_pivot, load)).over(group_window)
    is_deferred = (
        ~is_linked_to_pivot
        & (linked_load >= total_load * _FLOOD_SHARE)
        & (total_load - linked_load > _FEW_BLOCKS * BLOCK_BYTES)
    )
    layout_columns = {
        "start": cumulative_load(-1),
        "low": when(is_linked_to_pivot, linked_load).otherwise(
            cumulative_load(-_RINGS_PER_RADIUS - 1)
        ),
        "high": when(is_deferred, linked_load).otherwise(
            cumulative_load(_RINGS_PER_RADIUS)
        ),
        "deferred": is_deferred,
    }
    return (
        members_with_rings.groupBy("group", "ring")
        .agg(_block_load(block_rows))
        .withColumns(layout_columns)
    )


def _assign_tiles(members_with_layout: DataFrame) -> DataFrame:
    """Hash each member to a block of its ring, and replicate it for each block that the ring must be compared with."""

    def get_block_index(offset: Column) -> Column:
        return floor(offset / BLOCK_BYTES)

    block = get_block_index(
        col("start") + pmod(xxhash64("id", "features"), col("load"))
    )
    partner_blocks = sequence(
        get_block_index(col("low")), get_block_index(col("high") - 1)
    )
    replicated = (
        members_with_layout.filter("low < high")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
    )
    tile_keys = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_keys).select(*_TILE_COLUMNS)


def plan_comparisons(
    members: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
    block_rows: int = BLOCK_ROWS,
) -> tuple[list[DataFrame], DataFrame]:
    """Return the member-to-pivot links from each round, and the rows of the tiles that still need comparing."""
    most_central_id = max_by(
        "id", col("centrality") + xxhash64("id") / 2.0**65
    ).alias("pivot")
    pivot_links, tiles = [], []
    while True:
        group_stats = members.groupBy("group").agg(
            _block_load(block_rows), most_central_id
        )
        pivots = broadcast_if_small(
            materialize(group_stats.filter(col("load") > BLOCK_BYTES).drop("load"))
        )
        if pivots.isEmpty():
            return pivot_links, union_all([*tiles, _assign_single_tile(members)])
        members_with_rings = materialize(
            _assign_rings(members, pivots, similarity, materialize)
        )
        layout = broadcast_if_small(
            materialize(_plan_ring_layout(members_with_rings, block_rows))
        )
        members_with_layout = members_with_rings.join(layout, ["group", "ring"])
        pivot_links.append(
            members_with_rings.filter(col("ring") <= _RINGS_PER_RADIUS).select(
                "id", "pivot"
            )
        )
        tiles += [
            _assign_single_tile(members.join(pivots, "group", "anti")),
            _assign_tiles(members_with_layout),
        ]
        if layout.filter("deferred").isEmpty():
            return pivot_links, union_all(tiles)
        members = members_with_layout.filter("deferred").select(
            "group", "id", "centrality", "features"
        )


def find_spanning_links(
    members: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (``id``, ``other``) links that give the same connected components as all similar pairs within the groups.

    ``members`` must be a materialized DataFrame of ``group``, ``id``, ``centrality`` and binary ``features``.
    """
    pivot_links, tiles = plan_comparisons(members, similarity, materialize, block_rows)
    return union_all(
        [
            _find_links_in_tiles(tiles, similarity),
            *(links.toDF("id", "other") for links in pivot_links),
        ]
    )
