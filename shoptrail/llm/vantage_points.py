"""Exact Hamming-radius linking of 64-bit fingerprints using vantage-point trees.

Each node splits points by their distance to its vantage point. By the triangle inequality, that
distance differs by at most the radius for any two points within the radius of each other. The inner
branch takes points up to the threshold plus the radius and the outer branch takes all points beyond
the threshold, so no cross-branch comparisons are needed.

Over all 64 bits, the overlap contains more than a quarter of the points at every level. However,
two points within the radius must be within half the radius on one of their 32-bit halves, so one
tree is built per half, with half the overlap. The top levels of each tree partition the table into
shards, and tasks build the remaining levels locally.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.functions.sampling import lot
from shoptrail.llm.batches import Batches, Columns, map_batches
from shoptrail.settings import SHUFFLE_PARTITIONS

_HALF_MASKS = (0x00000000_FFFFFFFF, 0xFFFFFFFF_00000000)
_FULL_MASK = 0xFFFFFFFF_FFFFFFFF

_SHARD_POINTS = (1024, 262_144)
_LEAF_POINTS = 256

# Sampling only determines shard boundaries. Every point is still routed and searched.
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 2_000_000

_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 2048

# A split must reduce pairwise comparisons to less than this fraction of the unsplit cost.
_MAX_SPLIT_COST_RATIO = 0.95


@dataclass(frozen=True)
class Split:
    """An internal tree node. Distances are computed only over the ``bits`` mask."""

    vantage: int
    bits: int
    border: int
    overlap: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((points ^ self.vantage) & self.bits)
        return (
            points[distances <= self.border + self.overlap],
            points[distances > self.border],
        )


def find_spanning_edges(fingerprints: DataFrame, count: int, radius: int) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of the Hamming ``radius`` graph.

    ``fingerprints`` has ``count`` distinct ``fingerprint`` values. Each shard emits at most one
    edge per point, regardless of point density.
    """
    spark = fingerprints.sparkSession
    shard_size = int(np.clip(count // SHUFFLE_PARTITIONS.of(spark), *_SHARD_POINTS))
    sample_fraction = min(
        _SAMPLE_PER_SHARD / shard_size, _MAX_SAMPLE_SIZE / max(count, 1)
    )
    points = fingerprints.select("fingerprint")
    sample = np.sort(
        _fingerprints_to_numpy(
            points.filter(lot("fingerprint") < sample_fraction).toArrow()
        )
    )
    samples_per_shard = max(sample_fraction * shard_size, 2 * _VANTAGE_CANDIDATES)
    trees = [
        _fit_partition_tree(sample, mask, radius, samples_per_shard)
        for mask in _HALF_MASKS
    ]

    def assign_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for tree_id, tree in enumerate(trees):
                leaves = dict(
                    _route_to_leaves(
                        _fingerprints_to_numpy(batch),
                        lambda node, _, tree=tree: tree.get(node),
                    )
                )
                shard_ids = np.repeat(
                    list(map(hash, leaves)), list(map(len, leaves.values()))
                )
                members = np.concatenate(list(leaves.values())).view(np.int64)
                yield np.full(len(shard_ids), tree_id), shard_ids, members

    def search_shard(shard: pa.Table) -> pa.Table:
        a, b = find_local_edges(
            _fingerprints_to_numpy(shard), _HALF_MASKS[shard["tree"][0].as_py()], radius
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    sharded_df = map_batches(
        points, assign_shards, "tree int, shard bigint, fingerprint bigint"
    )
    # Shards are small but CPU-heavy, so repartition explicitly to stop AQE from coalescing them.
    partitioned_df = sharded_df.repartition(
        SHUFFLE_PARTITIONS.of(spark), "tree", "shard"
    )
    return partitioned_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def find_local_edges(
    points: np.ndarray, half_mask: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search one tree and pair each non-root point with the smallest point in its component."""
    points = np.unique(points)
    parents = np.arange(len(points))

    def choose_split(_: int, members: np.ndarray) -> Split | None:
        return (
            _find_best_split(members, half_mask, radius)
            if len(members) > _LEAF_POINTS
            else None
        )

    for _, leaf in _route_to_leaves(points, choose_split):
        for start in range(0, len(leaf), _LEAF_POINTS):
            remaining = leaf[start:]
            in_radius = (
                np.bitwise_count(remaining[:_LEAF_POINTS, None] ^ remaining) <= radius
            )
            if np.count_nonzero(in_radius) > len(in_radius):
                indices = points.searchsorted(remaining)
                _union_sets(
                    parents, *(indices[endpoints] for endpoints in in_radius.nonzero())
                )
    roots = points[_find_roots(parents, np.arange(len(points)))]
    return points[roots != points], roots[roots != points]


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _route_to_leaves(
    points: np.ndarray, get_split: Callable[[int, np.ndarray], Split | None]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id and points of each leaf reached. Node n has children 2n and 2n + 1."""
    stack = [(1, points)]
    while stack:
        node, members = stack.pop()
        if split := get_split(node, members):
            branches = enumerate(split.branches(members), 2 * node)
            stack += [(child, branch) for child, branch in branches if len(branch)]
        else:
            yield node, members


def _fit_partition_tree(
    sample: np.ndarray, half_mask: int, radius: int, samples_per_shard: float
) -> dict[int, Split]:
    tree: dict[int, Split] = {}
    stack = [(1, sample)]
    while stack:
        node, members = stack.pop()
        if len(members) > samples_per_shard and (
            split := _find_best_split(members, half_mask, radius)
        ):
            tree[node] = split
            stack += enumerate(split.branches(members), 2 * node)
    return tree


def _find_best_split(points: np.ndarray, half_mask: int, radius: int) -> Split | None:
    """Choose the candidate vantage point and threshold that minimize pairwise comparisons.

    Falls back to all 64 bits if ``half_mask`` does not separate the points well enough.
    """
    sample = points[:: len(points) // _SPLIT_SAMPLE_SIZE + 1]
    candidates = sample[:: len(sample) // _VANTAGE_CANDIDATES + 1]
    for mask, overlap in ((half_mask, radius // 2), (_FULL_MASK, radius)):
        distances = np.bitwise_count((candidates[:, None] ^ sample) & mask)
        cum_counts = np.cumsum(
            [np.bincount(row, minlength=65 + overlap) for row in distances], axis=1
        )
        costs = cum_counts[:, overlap:] ** 2 + (len(sample) - cum_counts[:, :65]) ** 2
        best, threshold = np.unravel_index(costs.argmin(), costs.shape)
        if costs[best, threshold] < _MAX_SPLIT_COST_RATIO * len(sample) ** 2:
            return Split(int(candidates[best]), mask, int(threshold), overlap)
    return None


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find each node's root in a union-find forest, applying path halving in place."""
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes


def _union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parents, a, b)
