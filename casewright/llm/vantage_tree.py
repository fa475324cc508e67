"""Vantage-point trees that find all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions its points by their distance to a vantage point. By the triangle inequality, a
query can only have matches across that boundary if it is within the search distance of it.

Two fingerprints that differ in ``d`` bits differ in at most ``d // 2`` bits in one of their
halves. One tree is therefore built per half, and a node can compare that half alone, where the
halved search distance prunes far more. Points with identical halves are split on all 64 bits.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_FULL_MASK = 0xFFFFFFFFFFFFFFFF
_VANTAGE_TRIALS = 4
_POINTS_PER_TRIAL = 512
# A split is only accepted if each branch has at most this fraction of the comparisons.
_MAX_SPLIT_COST_RATIO = 0.95
_COMPARISONS_PER_LEAF = 1 << 18


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with ``reach`` as the maximum match distance."""

    mask: int
    reach: int

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b) & np.uint64(self.mask))


class Split(NamedTuple):
    """Assigns points within ``radius`` of ``vantage`` to the inner branch, others to the outer."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def is_inner(self, points: np.ndarray) -> np.ndarray:
        return self.metric.distances(points, self.vantage) <= self.radius

    def reaches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the queries that may have matches in the inner and outer branches."""
        margin = (
            self.metric.distances(queries, self.vantage).astype(np.int8) - self.radius
        )
        return margin <= self.metric.reach, margin > -self.metric.reach


class Branch(NamedTuple):
    """An internal node of the routing tree. Each child is another node or a shard ID."""

    split: Split
    inner: "Branch | int"
    outer: "Branch | int"


def get_tree_metrics(
    tree_index: int, max_distance: int
) -> tuple[HammingMetric, HammingMetric]:
    """Return the half-width and full-width metrics that bound every pair this tree must find."""
    return HammingMetric(HALF_MASKS[tree_index], max_distance // 2), HammingMetric(
        _FULL_MASK, max_distance
    )


def _choose_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> Split | None:
    """Return the split that minimizes comparisons in its costlier branch, or None if none helps."""
    sample = points[:: -(-len(points) // _POINTS_PER_TRIAL)]
    best_split = None
    best_cost = _MAX_SPLIT_COST_RATIO
    radii = np.arange(65)
    for metric in metrics:
        for vantage in sample[:: -(-len(sample) // _VANTAGE_TRIALS)]:
            counts = np.bincount(
                metric.distances(sample, vantage), minlength=len(radii)
            )
            cdf = np.cumsum(counts) / len(sample)
            inner_cost = cdf * cdf.take(radii + metric.reach, mode="clip")
            outer_cost = (1 - cdf) * (1 - cdf.take(radii - metric.reach, mode="clip"))
            costs = np.maximum(inner_cost, outer_cost)
            if costs.min() < best_cost:
                best_split = Split(metric, vantage, int(costs.argmin()))
                best_cost = costs.min()
    return best_split


def plan_shards(
    sample: np.ndarray, metrics: tuple[HammingMetric, ...], n_shards: int
) -> Branch | int:
    """Build a routing tree, aiming for at most ``1 / n_shards`` of the sample in each shard."""
    shard_ids = count()

    def build_subtree(points: np.ndarray) -> Branch | int:
        is_oversized = len(points) > max(1, len(sample) / n_shards)
        if not is_oversized or (split := _choose_split(points, metrics)) is None:
            return next(shard_ids)
        is_inner = split.is_inner(points)
        return Branch(
            split, build_subtree(points[is_inner]), build_subtree(points[~is_inner])
        )

    return build_subtree(sample)


def route_to_shards(
    root: Branch | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard ID with its own points and replicas of nearby points from other shards.

    Two points diverge at exactly one node, so only the inner one is replicated to the other branch.
    """
    stack = [(root, points, points[:0])]
    while stack:
        node, owned_points, replicas = stack.pop()
        if not len(owned_points) + len(replicas):
            continue
        if isinstance(node, int):
            yield node, owned_points, replicas
            continue
        is_inner = node.split.is_inner(owned_points)
        boundary_points = owned_points[is_inner & node.split.reaches(owned_points)[1]]
        to_inner, to_outer = node.split.reaches(replicas)
        stack.append((node.inner, owned_points[is_inner], replicas[to_inner]))
        stack.append(
            (
                node.outer,
                owned_points[~is_inner],
                np.append(replicas[to_outer], boundary_points),
            )
        )


def _search_close_pairs(
    points: np.ndarray,
    queries: np.ndarray,
    metrics: tuple[HammingMetric, HammingMetric],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of close pairs, building and querying a tree over ``points`` in one pass."""
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        n_comparisons = len(points) * len(queries)
        if n_comparisons > _COMPARISONS_PER_LEAF and (
            split := _choose_split(points, metrics)
        ):
            is_inner, (to_inner, to_outer) = split.is_inner(points), split.reaches(
                queries
            )
            stack += [
                (points[is_inner], queries[to_inner]),
                (points[~is_inner], queries[to_outer]),
            ]
        elif n_comparisons:
            for batch in np.array_split(
                queries, -(-n_comparisons // _COMPARISONS_PER_LEAF)
            ):
                is_close = (
                    np.bitwise_count(batch[:, None] ^ points) <= metrics[-1].reach
                )
                rows, columns = np.divmod(np.flatnonzero(is_close), len(points))
                yield batch[rows], points[columns]


def find_shard_pairs(
    owned_points: np.ndarray, replicas: np.ndarray, tree_index: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a shard's close pairs in bounded batches. Each pair appears once across all shards."""
    metrics = get_tree_metrics(tree_index, max_distance)
    for queries, is_self_join in ((owned_points, True), (replicas, False)):
        for a, b in _search_close_pairs(owned_points, queries, metrics):
            in_first_tree = (
                get_tree_metrics(0, max_distance)[0].distances(a, b)
                <= max_distance // 2
            )
            should_emit = (in_first_tree == (tree_index == 0)) & (
                (a < b) | (not is_self_join)
            )
            if should_emit.any():
                yield a[should_emit], b[should_emit]
