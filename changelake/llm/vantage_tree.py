"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, and an exact similarity join built on them.

A small tree built from a sample partitions the space into shards. Each fingerprint is indexed in one shard
and probes the higher-numbered shards within its search radius. Each shard builds its own tree for these queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from changelake.llm.arrays import (
    sizes_to_offsets,
    portions,
    ranges,
    find_run_offsets,
    splitmix64,
)
from changelake.operators.components import find_min_reachable_nodes

POINTS_PER_SHARD = 2**18
# Maximum number of fingerprints collected to build the shard tree. This also bounds its node count.
MAX_SAMPLE_SIZE = 2**21

_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE_FRACTION = 1 / 8
_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 512
_COMPARISONS_AT_ONCE = 2**19
_NUM_DISTANCES = 65


@dataclass(frozen=True)
class VantageTree:
    """Array-backed vantage-point tree. Node 0 is the root, and leaves have ``inner == 0``.

    Points within a node's ``threshold`` of its ``vantage`` go to child ``inner``, the rest to ``inner + 1``.
    """

    vantage: np.ndarray
    threshold: np.ndarray
    inner: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_points: int) -> "VantageTree":
        """Build the tree level by level, splitting each node at the median distance from a random member."""
        points = points[np.argsort(splitmix64(points))]
        nodes = np.zeros(len(points), np.int64)
        width = 1
        num_nodes = 0
        levels = []
        while width:
            vantage = np.zeros(width, np.uint64)
            vantage[nodes] = points
            distances = np.bitwise_count(points ^ vantage[nodes])
            histogram = np.bincount(
                nodes * _NUM_DISTANCES + distances, minlength=width * _NUM_DISTANCES
            )
            cumulative_counts = histogram.reshape(width, _NUM_DISTANCES).cumsum(axis=1)
            sizes = cumulative_counts[:, -1]
            threshold = np.abs(2 * cumulative_counts - sizes[:, None]).argmin(axis=1)
            is_split = sizes > np.maximum(leaf_points, cumulative_counts[:, 0])
            children = 2 * (is_split.cumsum() - 1)
            num_nodes += width
            levels.append(
                (vantage, threshold, np.where(is_split, num_nodes + children, 0))
            )

            is_active = is_split[nodes]
            points = points[is_active]
            nodes = (children[nodes] + (distances > threshold[nodes]))[is_active]
            width = 2 * int(is_split.sum())
        return cls(*map(np.concatenate, zip(*levels)))

    def reach(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, leaves), pairing each query with the leaves that may hold a point within ``radius``.

        By the triangle inequality, the two points' distances from a vantage point differ by at most ``radius``.
        """
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        leaf_hits = []
        while len(rows):
            is_leaf = self.inner[nodes] == 0
            leaf_hits.append((rows[is_leaf], nodes[is_leaf]))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]
            margin = (
                np.bitwise_count(queries[rows] ^ self.vantage[nodes])
                - self.threshold[nodes]
            )
            visit_inner = margin <= radius
            visit_outer = margin > -radius
            inner = self.inner[nodes]
            rows = np.append(rows[visit_inner], rows[visit_outer])
            nodes = np.append(inner[visit_inner], inner[visit_outer] + 1)
        rows, leaves = map(np.concatenate, zip(*leaf_hits))
        return rows, leaves

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point belongs to."""
        rows, leaves = self.reach(points, 0)
        return leaves[np.argsort(rows)]


class _Shard:
    """In-memory index of one shard's fingerprints, grouped by tree leaf."""

    def __init__(self, points: np.ndarray):
        self.tree = VantageTree.grow(points, _LEAF_SIZE)
        leaves = self.tree.home(points)
        self.points = points[np.argsort(leaves)]
        self.sizes = np.bincount(leaves, minlength=len(self.tree.inner))
        self.starts = sizes_to_offsets(self.sizes)

    def neighbours(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield (query, indexed point) pairs within ``radius``, in bounded batches of shape (2, n)."""
        for query_batch in np.array_split(
            queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)
        ):
            rows, leaves = self.tree.reach(query_batch, radius)
            for chunk in portions(self.sizes[leaves], _COMPARISONS_AT_ONCE):
                sizes = self.sizes[leaves[chunk]]
                query_points = np.repeat(query_batch[rows[chunk]], sizes)
                candidates = self.points[ranges(self.starts[leaves[chunk]], sizes)]
                is_match = np.bitwise_count(query_points ^ candidates) <= radius
                yield np.stack([query_points[is_match], candidates[is_match]]).view(
                    np.int64
                )


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int,
    shard_points: int = POINTS_PER_SHARD,
    spanning_only: bool = False,
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of the distinct bigint ``fingerprint`` values within Hamming distance ``radius``.

    With ``spanning_only``, each shard reduces its pairs to a spanning forest with the same connectivity,
    so a dense cluster produces one row per member. ``fingerprints`` is scanned three times.
    """
    tree_broadcast = fingerprints.sparkSession.sparkContext.broadcast(
        vars(_build_shard_tree(fingerprints, shard_points))
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _route_to_shards(
                VantageTree(**tree_broadcast.value),
                batch["fingerprint"].to_numpy(),
                radius,
            )
            for batch in batches
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_iter_shard_runs(batches), key=itemgetter(0)):
            pair_batches = _search_shard(runs, radius)
            for a, b in (
                [_reduce_to_spanning_pairs(pair_batches)]
                if spanning_only
                else pair_batches
            ):
                if len(a):
                    yield pa.record_batch(
                        {"a": np.minimum(a, b), "b": np.maximum(a, b)}
                    )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(route_partition, "shard bigint, visits boolean, fingerprint bigint")
        .repartition("shard")
        .sortWithinPartitions("shard", "visits")
        .mapInArrow(search_partition, "a bigint, b bigint")
    )


def _build_shard_tree(fingerprints: DataFrame, shard_points: int) -> VantageTree:
    count = max(fingerprints.count(), 1)
    num_shards = max(
        count / shard_points,
        2 * fingerprints.sparkSession.sparkContext.defaultParallelism,
    )
    fraction = min(
        num_shards * _SAMPLE_PER_SHARD / count,
        MAX_SAMPLE_SIZE / count,
        _MAX_SAMPLE_FRACTION,
    )
    sample = fingerprints.filter(
        xxhash64("fingerprint") % math.ceil(1 / fraction) == 0
    ).select("fingerprint")
    points = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    return VantageTree.grow(
        points, leaf_points=max(math.ceil(len(points) / num_shards), 4)
    )


def _route_to_shards(
    shards: VantageTree, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Route fingerprints to their own and higher candidate shards; cross-shard pairs are found in the higher one."""
    points = fingerprints.view(np.uint64)
    rows, leaves = shards.reach(points, radius)
    owner_shards = shards.home(points)[rows]
    routes = pa.record_batch(
        {
            "shard": leaves,
            "visits": leaves > owner_shards,
            "fingerprint": fingerprints[rows],
        }
    )
    return routes.filter(leaves >= owner_shards)


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Split sorted batches into runs of fingerprints with the same shard and probe flag (``visits``)."""
    for batch in batches:
        shards, is_probe, fingerprints = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for start, end in pairwise(find_run_offsets(2 * shards + is_probe)):
            yield shards[start], is_probe[start], fingerprints[start:end].view(
                np.uint64
            )


def _search_shard(
    runs: Iterator[tuple[int, bool, np.ndarray]], radius: int
) -> Iterator[np.ndarray]:
    """Index and self-join the shard's own fingerprints, which sort first, then stream probes against the index."""
    shard = None
    for is_probe, group in groupby(runs, key=itemgetter(1)):
        point_batches = map(itemgetter(2), group)
        if not is_probe:
            shard = _Shard(np.concatenate(list(point_batches)))
            yield from (
                pairs[:, pairs[0] < pairs[1]]
                for pairs in shard.neighbours(shard.points, radius)
            )
        elif shard:
            yield from chain.from_iterable(
                shard.neighbours(probes, radius) for probes in point_batches
            )


def _reduce_to_spanning_pairs(pair_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Pair each fingerprint with the minimum of its component, contracting the buffer whenever it doubles."""
    buffer = [np.empty((2, 0), np.int64)]
    count = 0
    limit = _COMPARISONS_AT_ONCE
    for batch in pair_batches:
        buffer.append(batch)
        count += batch.shape[1]
        if count > limit:
            buffer = [np.stack(find_min_reachable_nodes(np.hstack(buffer)))]
            count, limit = 0, max(limit, buffer[0].shape[1])
    star_edges = np.stack(find_min_reachable_nodes(np.hstack(buffer)))
    return star_edges[:, star_edges[0] != star_edges[1]]
