"""Distributed gradient-boosted trees, trained in about one Spark job per tree.

Training rows stay cached in their partitions. Each pass builds gradient histograms by node, feature and bin, which
determine the splits. Trees are pipelined: one pass computes the last level of one tree, the second-to-last level of the
next, and so on. A tree's final splits and leaf values therefore account for all preceding trees, while a split k levels
higher accounts for all but the latest k.

For a bounded sample or a single partition, a pass takes less time than launching a job. In those cases all passes run
in one job, which sums the same values in the same order and so produces identical trees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from operator import iadd

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.models.learners import GradientBoostingLearner
from tallyweir.models.splits import SEED
from tallyweir.models.trees import (
    BinnedBlock,
    Trees,
    compute_bin_edges,
    build_binned_blocks,
)

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0
_MIN_HESSIAN = 1e-3
_CACHE_INTERVAL = 8
_CHECKPOINT_INTERVAL = 96
_MAX_HISTOGRAMS_PER_PASS = 64
_MAX_SAMPLE_BLOCKS = 8
_SPARSE_DENSITY_THRESHOLD = 1 / 8
_MIN_SPARSE_FEATURES = 32
_ROWS_PER_BATCH = 1024
_LEAVES_PER_BATCH = 128


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


@dataclass
class _Tree:
    """A binary tree where node n has children 2n and 2n + 1. ``right`` marks the bins that go right at each node."""

    number: int
    offered: np.ndarray
    inputs: np.ndarray
    gains: np.ndarray
    right: np.ndarray
    level: int = 0
    values: np.ndarray | None = None

    def places(
        self, codes: np.ndarray, level: int = 0, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's zero-based node index on the deepest level so far.

        If given, ``start_nodes`` holds the rows' node indices at ``level``, and traversal resumes from there.
        """
        num_rows = codes.shape[1]
        num_bins = self.right.shape[1]
        nodes = (
            np.ones(num_rows, np.intp)
            if start_nodes is None
            else start_nodes + (1 << level)
        )
        rows = np.arange(num_rows)
        offsets = self.inputs * num_rows
        for _ in range(level, self.level):
            nodes = 2 * nodes + self.right.take(
                nodes * num_bins + codes.take(offsets.take(nodes) + rows)
            )
        return nodes - (1 << self.level)

    def split(
        self, histogram: np.ndarray, bins: np.ndarray, has_groups: bool, rate: float
    ) -> None:
        """Add a level using a histogram from ``_compute_histograms``.

        Groups are unordered categories, so each node sorts them by their regularized gradient-to-Hessian ratio.
        """
        bin_counts = bins[self.offered]
        num_nodes = 1 << self.level
        offsets = bin_counts.cumsum() - bin_counts
        order = np.tile(np.arange(bin_counts.sum()), (num_nodes, 1))
        if has_groups:
            gradients, hessians = histogram[:, :, offsets[-1] :]
            order[:, offsets[-1] :] = offsets[-1] + np.argsort(
                gradients / (hessians + _LEAF_L2_PENALTY), kind="stable"
            )
            histogram = np.take_along_axis(histogram, order[None], axis=2)
        bin_features = np.repeat(np.arange(len(bin_counts)), bin_counts)
        cumulative = histogram.cumsum(axis=2)
        parent = cumulative[:, :, bin_counts[0] - 1, None]
        left = cumulative - (cumulative - histogram)[:, :, offsets[bin_features]]
        right = parent - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)
            for sums in (left, right, parent)
        )
        gains = np.where(
            np.minimum(left[1], right[1]) >= _MIN_HESSIAN,
            left_score + right_score - parent_score,
            0,
        )
        child_sums = np.concatenate([parent, np.zeros_like(parent)], axis=2)
        for node, best_bin in enumerate(gains.argmax(axis=1)):
            if gains[node, best_bin] > 0:
                offset = offsets[bin_features[best_bin]]
                feature = self.offered[bin_features[best_bin]]
                self.inputs[num_nodes + node] = feature
                self.gains[num_nodes + node] = gains[node, best_bin]
                self.right[
                    num_nodes + node,
                    order[node, best_bin + 1 : offset + bins[feature]] - offset,
                ] = True
                child_sums[:, node, 0], child_sums[:, node, 1] = (
                    left[:, node, best_bin],
                    right[:, node, best_bin],
                )
        self.level, self.values = (
            self.level + 1,
            (rate * child_sums[0] / (child_sums[1] + _LEAF_L2_PENALTY)).ravel(),
        )

    def as_arrays(
        self, edges: Sequence[np.ndarray], num_groups: int, base_score: float
    ) -> dict[str, np.ndarray]:
        """Export the tree as arrays for scoring.

        Group splits have a NaN threshold, and a leaf's value is 0 for groups that cannot reach it.
        """
        num_leaves = len(self.inputs)
        thresholds = np.full(num_leaves, np.inf)
        reachable = np.ones((2 * num_leaves, max(1, num_groups)), bool)
        for node in range(1, num_leaves):
            reachable[2 * node : 2 * node + 2] = reachable[node]
            if self.inputs[node] == len(edges):
                thresholds[node], goes_right = np.nan, self.right[node, :num_groups]
                reachable[2 * node : 2 * node + 2] &= [~goes_right, goes_right]
            elif self.right[node].any():
                thresholds[node] = edges[self.inputs[node]][
                    self.right[node].argmax() - 1
                ]
        values = reachable[num_leaves:] * (base_score + self.values[:, None])
        return {
            "inputs": np.where(np.isnan(thresholds), 0, self.inputs),
            "cuts": thresholds,
            "values": values.ravel(),
        }


def _update_margins(
    trees: Sequence[_Tree], state: tuple[BinnedBlock, np.ndarray]
) -> tuple[BinnedBlock, np.ndarray]:
    block, margins = state
    return block, sum(
        (tree.values.take(tree.places(block.codes)) for tree in trees), margins
    )


def _gradients_and_hessians(
    binary: bool, block: BinnedBlock, margins: np.ndarray
) -> np.ndarray:
    """Pack each row's negative gradient and Hessian into a complex number, so that a single pass sums both."""
    predictions = logistic(margins) if binary else margins
    grad_hess = np.empty(len(margins), complex)
    grad_hess.real = (block.labels - predictions) * block.weights
    grad_hess.imag = (
        predictions * (1 - predictions) if binary else 1.0
    ) * block.weights
    return grad_hess


class _Subsample:
    """The row and feature subsample of a block used to train all levels of one tree.

    Features such as terms are sparse: nearly all rows fall in their lowest bin. When there are enough sparse
    features, they are aggregated together.
    """

    def __init__(
        self, tree: _Tree, bins: np.ndarray, row_share: float, block: BinnedBlock
    ) -> None:
        row_mask = (
            np.random.default_rng([SEED, tree.number, 1 + block.number]).random(
                len(block.labels)
            )
            < row_share
        )
        self._tree = tree
        self._block = block
        self._rows = np.flatnonzero(row_mask)
        self._reached = (0, None)
        bin_counts = bins[tree.offered]
        codes = block.codes[tree.offered].take(self._rows, axis=1)
        offsets = bin_counts.cumsum() - bin_counts
        is_sparse = np.array(
            [*map(np.count_nonzero, codes)]
        ) < _SPARSE_DENSITY_THRESHOLD * len(self._rows)
        is_sparse &= is_sparse.sum() >= _MIN_SPARSE_FEATURES
        self._width = bin_counts.sum()
        self._common = [*zip(offsets[~is_sparse], codes[~is_sparse])]
        self._rare_starts = offsets[is_sparse]
        sparse_codes = codes[is_sparse].T.copy()
        self._in_lowest = sparse_codes == 0
        self._entry_rows, features = np.unravel_index(
            np.flatnonzero(~self._in_lowest), sparse_codes.shape
        )
        self._entry_bins = (
            self._rare_starts[features] + sparse_codes[self._entry_rows, features]
        )

    def places(self) -> np.ndarray:
        """Return the node index of every row in the block, resuming traversal from the last computed level."""
        self._reached = self._tree.level, self._tree.places(
            self._block.codes, *self._reached
        )
        return self._reached[1]

    def sums(self, grad_hess: np.ndarray) -> np.ndarray:
        """Sum the sampled rows' gradients and Hessians into a histogram by node and bin."""
        nodes = self.places().take(self._rows)
        grad_hess = grad_hess.take(self._rows)
        num_nodes = 1 << self._tree.level
        totals = np.zeros(num_nodes * self._width, complex)
        node_offsets = nodes * self._width
        indices = np.empty_like(nodes)
        histogram = totals.view(float).reshape(num_nodes, -1, 2).transpose(2, 0, 1)
        for offset, codes in self._common:
            np.add.at(
                totals[offset:], np.add(node_offsets, codes, out=indices), grad_hess
            )
        if len(self._rare_starts):
            np.add.at(
                totals,
                node_offsets.take(self._entry_rows) + self._entry_bins,
                grad_hess.take(self._entry_rows),
            )
            for node in np.flatnonzero(np.bincount(nodes)):
                rows = np.flatnonzero(nodes == node)
                pairs = grad_hess.take(rows).view(float).reshape(-1, 2)
                in_lowest_bin = self._in_lowest.take(rows, axis=0)
                histogram[:, node, self._rare_starts] = np.einsum(
                    "rp,ri->pi", pairs, in_lowest_bin.astype(float)
                )
        return histogram


def _compute_histograms(
    trees: Sequence[_Tree],
    bins: np.ndarray,
    row_share: float,
    binary: bool,
    state: tuple[BinnedBlock, np.ndarray],
) -> list[np.ndarray]:
    """Compute each tree's gradient and Hessian histogram over its subsample of a block."""
    grad_hess = _gradients_and_hessians(binary, *state)
    return [
        _Subsample(tree, bins, row_share, state[0]).sums(grad_hess) for tree in trees
    ]


def _merge_histograms(
    left: list[np.ndarray], right: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, left, right))


@dataclass(frozen=True)
class _TreeBuilder:
    """Build the trees for one fit: initialize them, aggregate their histograms and split their nodes."""

    boosting: GradientBoostingLearner
    seedling: Callable[[int], _Tree]
    bins: np.ndarray
    binary: bool
    grouped: bool

    def in_one_task(
        self, states: Iterable[tuple[BinnedBlock, np.ndarray]]
    ) -> list[_Tree]:
        blocks, margins = zip(*states)
        completed = []
        active = [self.seedling(0)]
        subsamples = []
        while active:
            for tree in active[len(subsamples) :]:
                subsamples.append(
                    [
                        _Subsample(tree, self.bins, self.boosting.row_share, block)
                        for block in blocks
                    ]
                )
            num_applied, grad_hess = len(completed), [
                *map(partial(_gradients_and_hessians, self.binary), blocks, margins)
            ]
            self._deepen(
                completed,
                active,
                [
                    reduce(iadd, map(_Subsample.sums, samples, grad_hess))
                    for samples in subsamples
                ],
            )
            for tree in completed[num_applied:]:
                margins = [
                    margin + tree.values.take(sample.places())
                    for margin, sample in zip(margins, subsamples.pop(0))
                ]
        return completed

    def across_blocks(self, state: RDD[tuple[BinnedBlock, np.ndarray]]) -> list[_Tree]:
        state.persist(StorageLevel.MEMORY_AND_DISK)
        reduce_on_driver = state.getNumPartitions() <= _MAX_HISTOGRAMS_PER_PASS
        completed = []
        active = [self.seedling(0)]
        num_applied = 0
        while active:
            updated_state = state.map(partial(_update_margins, completed[num_applied:]))
            num_completed = len(completed)
            if num_completed - num_applied == _CACHE_INTERVAL:
                updated_state.persist(StorageLevel.MEMORY_AND_DISK)
                if num_completed % _CHECKPOINT_INTERVAL == 0:
                    updated_state.checkpoint()
            histograms = updated_state.map(self._summing(active))
            self._deepen(
                completed,
                active,
                (
                    histograms.reduce(_merge_histograms)
                    if reduce_on_driver
                    else histograms.treeReduce(_merge_histograms)
                ),
            )
            if updated_state.is_cached:
                state.unpersist()
                state, num_applied = updated_state, num_completed
        state.unpersist()
        return completed

    def _summing(
        self, active: Sequence[_Tree]
    ) -> Callable[[tuple[BinnedBlock, np.ndarray]], list[np.ndarray]]:
        return partial(
            _compute_histograms, active, self.bins, self.boosting.row_share, self.binary
        )

    def _deepen(
        self,
        completed: list[_Tree],
        active: list[_Tree],
        histograms: Sequence[np.ndarray],
    ) -> None:
        """Add a level to each active tree, move any finished tree to ``completed``, and start the next tree."""
        for tree, histogram in zip(active, histograms):
            tree.split(histogram, self.bins, self.grouped, self.boosting.rate)
        if active[0].level == self.boosting.depth:
            completed.append(active.pop(0))
        if len(completed) + len(active) < self.boosting.trees:
            active.append(self.seedling(len(completed) + len(active)))


class BoostedTrees(Trees):
    """A boosted ensemble that sums its trees, with one output per group if fitted with groups, or a single output."""

    @classmethod
    def fit(
        cls,
        learner: GradientBoostingLearner,
        table: DataFrame,
        key: Sequence[str],
        binary: bool,
        num_groups: int = 0,
        is_sample: bool = False,
    ) -> BoostedTrees:
        """Fit on all rows of a ``build_training_table`` result.

        The model predicts the log odds of ``label`` if ``binary`` is set, otherwise its value. With ``num_groups``,
        the last feature is a zero-based group index available to every tree. ``is_sample`` indicates that the rows
        are a sample of bounded size.
        """
        edges = compute_bin_edges(table, key, _NUM_BINS)[: -1 if num_groups else None]
        all_edges = [*edges, np.arange(num_groups - 1) + 0.5] if num_groups else edges
        bins = np.array([len(thresholds) + 1 for thresholds in all_edges])
        num_leaves = 1 << learner.depth
        base_score = (
            0.0 if binary else float(f"{table.agg(F.avg('label')).first()[0]:.10g}")
        )

        def init_tree(index: int) -> _Tree:
            shuffled = np.random.default_rng([SEED, index]).permutation(len(edges))
            features = np.sort(
                [
                    *shuffled[: math.ceil(learner.input_share * len(edges))],
                    *range(len(edges), len(bins)),
                ]
            )
            return _Tree(
                index,
                features,
                np.zeros(num_leaves, int),
                np.zeros(num_leaves),
                np.zeros((num_leaves, bins.max()), bool),
            )

        blocks = build_binned_blocks(
            table, all_edges, _MAX_SAMPLE_BLOCKS if is_sample else 1
        )
        state = blocks.map(
            lambda block: (block, np.full(len(block.labels), base_score))
        )
        builder = _TreeBuilder(learner, init_tree, bins, binary, num_groups > 0)
        if state.getNumPartitions() == 1:
            fitted_trees = state.mapPartitions(builder.in_one_task).collect()
        else:
            fitted_trees = builder.across_blocks(state)
        gains = sum(
            np.bincount(tree.inputs, tree.gains, len(bins)) for tree in fitted_trees
        )
        trees = [
            tree.as_arrays(edges, num_groups, 0.0 if tree.number else base_score)
            for tree in fitted_trees
        ]
        return cls(trees, asdict(learner), gains.tolist())

    def evaluate(self, matrix: np.ndarray) -> np.ndarray:
        starts = range(0, len(matrix), _ROWS_PER_BATCH)
        return np.vstack(
            [
                self._sums(matrix[start : start + _ROWS_PER_BATCH].T.copy())
                for start in starts
            ]
        )

    def _sums(self, columns: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values. Rows follow both branches of a group split, so one traversal covers all groups."""
        total = 0
        num_rows = columns.shape[1]
        trees_per_batch = max(1, _LEAVES_PER_BATCH >> self.getMaxDepth())
        for start in range(0, len(self.trees), trees_per_batch):
            trees = self.trees[start : start + trees_per_batch]
            features, thresholds, values = (
                np.array([tree[name] for tree in trees])
                for name in ("inputs", "cuts", "values")
            )
            goes_right = columns[features] > thresholds[:, :, None]
            branches = np.stack([~goes_right, goes_right], axis=2)
            branches[np.isnan(thresholds)] = True
            reached = branches[:, 1]
            for level in range(1, self.getMaxDepth()):
                reached = (
                    reached[:, :, None] & branches[:, 1 << level : 2 << level]
                ).reshape(len(trees), -1, num_rows)
            leaves = reached.reshape(-1, num_rows).astype(np.float64)
            total += leaves.T @ values.reshape(len(leaves), -1)
        return total

    def getStepSize(self) -> float:
        return self.settings["rate"]
