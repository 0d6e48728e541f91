"""NumPy versions of the three base learners, for fitting a small per-key dataset in one task.

On datasets this small, NumPy call overhead outweighs the arithmetic. Independent trees, such as
those of a forest or of different folds, are therefore batched into the same vectorized calls.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from galeworks.operators.learners import Learner
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_BINS = 48
LEAF = -1
MIN_GAIN = 1e-14
# Total rows across all trees in a batch, sized to roughly fit in a CPU core's cache.
BATCH_ROWS = 16_000


class Tree(NamedTuple):
    """A decision tree stored as parallel node arrays. A learner sums its trees' predictions.

    ``number`` is the value of a leaf or the threshold of a split. Rows above the threshold go to
    the right child, ``left + 1``. ``cover`` is the number of training rows that reached the node.
    """

    feature: np.ndarray
    number: np.ndarray
    left: np.ndarray
    cover: np.ndarray

    def predict(self, features: np.ndarray, node: np.ndarray | int = 0) -> np.ndarray:
        """Return the leaf value for each row of a feature matrix, traversing from ``node``."""
        is_leaf = self.feature == LEAF
        left = np.where(is_leaf, np.arange(len(is_leaf)), self.left)
        split_feature = self.feature.astype(np.intp)
        threshold = np.where(is_leaf, np.inf, self.number)
        flat_features = features.ravel()
        row_offsets = np.arange(0, features.size, features.shape[1])
        while True:
            node = left[node] + (
                flat_features[row_offsets + split_feature[node]] > threshold[node]
            )
            if is_leaf[node].all():
                return self.number[node]


class BinnedDataset:
    """One key's training data with quantile-binned features, shared by all learners.

    Rows are sorted first so that the fitted trees don't depend on shuffle order.
    """

    def __init__(self, features: np.ndarray, target: np.ndarray) -> None:
        order = np.lexsort([target, *features.T])
        self.values = features[order]
        self.target = target[order]
        self.edges = [_bin_edges(column) for column in self.values.T]
        self.bins = np.array(
            [*map(np.searchsorted, self.edges, self.values.T)], np.int16
        )

    def fit(self, learner: Learner) -> Sequence[Tree]:
        """Fit the learner and return its trees. For boosting, the first tree is a constant."""
        return next(fit_per_dataset([self], learner))


def fit_per_dataset(
    datasets: Sequence[BinnedDataset], learner: Learner
) -> Iterator[Sequence[Tree]]:
    """Fit the learner on each dataset, yielding the same trees as separate fits would."""
    if learner.kind == "forest":
        return (_Batch([dataset], learner).forest() for dataset in datasets)
    batch_size = _datasets_per_batch(
        sum(len(dataset.target) for dataset in datasets) // len(datasets)
    )
    return (
        trees
        for batch in batched(datasets, batch_size)
        for trees in _Batch(batch, learner).boost()
    )


def predict_sum(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Sum the trees' predictions for each row of a feature matrix."""
    total = np.zeros(len(features))
    for batch in batched(trees, _datasets_per_batch(len(features))):
        sizes = [len(tree.left) for tree in batch]
        roots = np.cumsum(sizes) - sizes
        nodes = Tree(*map(np.concatenate, zip(*batch)))
        nodes = nodes._replace(left=nodes.left + roots.repeat(sizes))
        total = sum(nodes.predict(features, roots[:, None]), total)
    return total


def _datasets_per_batch(rows: int) -> int:
    return max(1, BATCH_ROWS // max(rows, MAX_BINS))


class _Batch:
    """Concatenated datasets, with bins indexed consecutively across all features."""

    def __init__(self, datasets: Sequence[BinnedDataset], learner: Learner) -> None:
        self.sets, self.learner = datasets, learner
        bin_counts = np.max([[*map(len, dataset.edges)] for dataset in datasets], 0)
        self.first_bin = (bin_counts.cumsum() - bin_counts).astype(np.int16)
        self.bin_feature = np.arange(len(bin_counts)).repeat(bin_counts)
        self.bins = (
            np.hstack([dataset.bins for dataset in datasets]) + self.first_bin[:, None]
        )
        self.bin_edge = np.array(
            [
                np.hstack([*map(np.resize, dataset.edges, bin_counts)])
                for dataset in datasets
            ]
        )

    def forest(self) -> list[Tree]:
        """Fit a random forest on the batch's only dataset."""
        rng = np.random.default_rng(self.learner.seed)
        target = self.sets[0].target
        samples = (self._draw(rng, len(target)) for _ in range(self.learner.trees))
        trees = []
        for batch in batched(samples, _datasets_per_batch(len(target))):
            trees += _extract_trees(
                *self._grow(target, *zip(*batch), np.zeros(len(batch), np.intp))
            )
        return trees

    def boost(self) -> Iterator[Sequence[Tree]]:
        """Fit gradient-boosted trees on each dataset."""
        baseline_fn = np.median if self.learner.kind == "absolute" else np.mean
        baselines = np.array([baseline_fn(dataset.target) for dataset in self.sets])
        row_counts = np.array([len(dataset.target) for dataset in self.sets])
        rngs = [np.random.default_rng(self.learner.seed) for _ in self.sets]
        features = np.vstack([dataset.values for dataset in self.sets])
        residual = np.hstack(
            [dataset.target for dataset in self.sets]
        ) - baselines.repeat(row_counts)
        roots = np.arange(len(row_counts))
        row_offsets = row_counts.cumsum() - row_counts
        stages = [
            _extract_trees(
                Tree(np.full(len(roots), LEAF), baselines, roots, row_counts), roots
            )
        ]
        for _ in range(self.learner.trees):
            feature_masks, row_samples = zip(
                *map(self._draw, rngs, row_counts.tolist())
            )
            nodes, root = self._grow(
                residual, feature_masks, [*map(np.add, row_samples, row_offsets)], roots
            )
            stages.append(_extract_trees(nodes, root))
            residual -= nodes.predict(features, roots.repeat(row_counts))
        return zip(*stages)

    def _draw(
        self, rng: np.random.Generator, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a feature mask and row indices for one tree."""
        learner, n_features = self.learner, len(self.bins)
        feature_mask = rng.permutation(n_features) < max(
            1, round(n_features * learner.feature_share)
        )
        sample_size = max(1, round(n_rows * learner.row_share))
        if learner.kind == "forest":
            return feature_mask, rng.integers(n_rows, size=sample_size)
        return (
            feature_mask,
            rng.random(n_rows).argpartition(sample_size - 1)[:sample_size],
        )

    def _grow(
        self,
        residual: np.ndarray,
        feature_masks: Sequence[np.ndarray],
        row_samples: Sequence[np.ndarray],
        dataset_idx: np.ndarray,
    ) -> tuple[Tree, np.ndarray]:
        """Grow one tree per sample, level by level. Return all nodes and each node's root index.

        A leaf's ``left`` points to the leaf itself, so its rows stay in place at later levels.
        """
        learner = self.learner
        rows = np.concatenate(row_samples)
        feature_masks = np.array(feature_masks)
        bins = self.bins.take(rows, 1)
        residual = residual[rows]
        positions = np.arange(len(rows))
        pseudo_residual = np.sign(residual) if learner.kind == "absolute" else residual
        min_split_rows = max(learner.min_split_rows, 2 * learner.min_leaf_rows)
        cover = np.array([*map(len, row_samples)])
        root = np.arange(len(row_samples))
        node = root.repeat(cover)
        left = root.copy()
        split_bin = np.full(len(root), LEAF)
        level_start = 0
        for _ in range(learner.max_depth):
            active_nodes = level_start + np.flatnonzero(
                cover[level_start:] >= min_split_rows
            )
            if not len(active_nodes):
                break
            centred = (
                pseudo_residual - (np.bincount(node, pseudo_residual) / cover)[node]
            )
            totals = self._running_totals(bins, centred, node, active_nodes, cover)
            best_bin = self._best_bins(
                totals, cover[active_nodes], feature_masks[root[active_nodes]]
            )
            split_idx = np.flatnonzero(best_bin != LEAF)
            level_start = len(cover)
            parents = active_nodes[split_idx]
            left_cover = totals.imag[split_idx, best_bin[split_idx]].astype(np.intp)
            children = np.arange(level_start, level_start + 2 * len(parents))
            split_bin[active_nodes], left[parents] = best_bin, children[::2]
            max_left_bin = np.where(
                split_bin == LEAF, len(self.bin_feature), split_bin
            ).astype(np.int16)
            row_bin = bins.ravel()[
                (self.bin_feature[split_bin] * len(rows))[node] + positions
            ]
            node = left[node] + (row_bin > max_left_bin[node])
            cover = np.concatenate(
                [cover, np.array([left_cover, cover[parents] - left_cover]).ravel("F")]
            )
            split_bin = np.concatenate([split_bin, np.full(len(children), LEAF)])
            root = np.concatenate([root, root[parents].repeat(2)])
            left = np.concatenate([left, children])
        leaf_values = _leaf_values(learner, node, residual, len(cover))
        is_leaf = split_bin == LEAF
        node_values = np.where(
            is_leaf, leaf_values, self.bin_edge[dataset_idx[root], split_bin]
        )
        return (
            Tree(
                np.where(is_leaf, LEAF, self.bin_feature[split_bin]),
                node_values,
                left,
                cover,
            ),
            root,
        )

    def _running_totals(
        self,
        bins: np.ndarray,
        centred: np.ndarray,
        node: np.ndarray,
        active_nodes: np.ndarray,
        cover: np.ndarray,
    ) -> np.ndarray:
        """Build a cumulative histogram over the bins for each active node.

        The real part sums the centred pseudo-residuals and the imaginary part counts the rows.
        """
        totals = np.zeros((len(active_nodes) + 1, len(self.bin_feature)), complex)
        node_offsets = np.zeros(len(cover), np.intp)
        node_offsets[active_nodes] = np.arange(
            totals.shape[1], totals.size, totals.shape[1]
        )
        flat_totals = totals.ravel()
        row_offsets = node_offsets[node]
        increments = centred + 1j
        for feature_bins in bins:
            np.add.at(flat_totals, row_offsets + feature_bins, increments)
        totals.imag[1:, self.first_bin[1:]] -= cover[active_nodes, None]
        return totals[1:].cumsum(1, out=totals[1:])

    def _best_bins(
        self, totals: np.ndarray, cover: np.ndarray, feature_masks: np.ndarray
    ) -> np.ndarray:
        """Return the split bin with the largest variance reduction for each node, or ``LEAF``.

        The split bin is the last bin that goes to the left child.
        """
        n_rows = cover[:, None].astype(float)
        min_leaf_rows = self.learner.min_leaf_rows
        child_size_product = n_rows - totals.imag
        child_size_product *= totals.imag
        is_invalid = child_size_product < min_leaf_rows * (n_rows - min_leaf_rows)
        if not feature_masks.all():
            is_invalid |= ~feature_masks.take(self.bin_feature, 1)
        np.putmask(child_size_product, is_invalid, np.inf)
        gain = np.divide(totals.real**2, child_size_product, out=child_size_product)
        best_bin = gain.argmax(1)
        return np.where(
            gain[np.arange(len(best_bin)), best_bin] * cover > MIN_GAIN, best_bin, LEAF
        )


def _extract_trees(nodes: Tree, root: np.ndarray) -> list[Tree]:
    """Split batched node arrays into one tree per root."""
    order = root.argsort(kind="stable")
    starts = np.bincount(root + 1).cumsum()
    local_idx = order.argsort() - starts[root]
    arrays = [array[order] for array in nodes._replace(left=local_idx[nodes.left])]
    return [
        Tree(*[array[start:end] for array in arrays])
        for start, end in pairwise(starts.tolist())
    ]


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, midway between observed values. The last is infinite."""
    sorted_values = np.sort(column)
    quantiles = np.unique(
        sorted_values[np.linspace(0, len(column) - 1, MAX_BINS).astype(int)]
    )
    return (
        quantiles
        + np.append(sorted_values, np.inf)[
            np.searchsorted(sorted_values, quantiles, "right")
        ]
    ) / 2


def _leaf_values(
    learner: Learner, leaf_idx: np.ndarray, residual: np.ndarray, nodes: int
) -> np.ndarray:
    """Return each leaf's mean residual (median for absolute error), scaled by the tree's weight."""
    row_counts = np.bincount(leaf_idx, minlength=nodes)
    if learner.kind == "absolute":
        residual_order = residual.argsort()
        leaf_order = (
            leaf_idx[residual_order]
            .astype(np.min_scalar_type(nodes))
            .argsort(kind="stable")
        )
        sorted_residual = residual[residual_order[leaf_order]]
        end = np.cumsum(row_counts) - 1
        values = (
            sorted_residual[end - row_counts // 2]
            + sorted_residual[end - np.maximum(row_counts - 1, 0) // 2]
        ) / 2
    else:
        values = np.bincount(leaf_idx, residual, nodes) / np.maximum(row_counts, 1)
    return (
        values / learner.trees
        if learner.kind == "forest"
        else values * learner.learning_rate
    )
