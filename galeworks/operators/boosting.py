"""Histogram-based gradient boosting of shallow trees with squared loss, on array-packed rows.

MLlib caches several objects per row and recreates most of them for every tree. Here a row is one
byte per feature plus its label and current prediction. Each tree level is one Spark job that
aggregates the targets by node, feature and bin. The candidate splits and the order of
floating-point operations match MLlib's, because rounding breaks ties between equally good splits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from galeworks.operators.mllib_trees import (
    ROOT_ID,
    Node,
    Tree,
    build_gbt_model,
    candidate_splits,
)
from galeworks.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Node IDs must fit in one byte.
MAX_DEPTH = 7
BATCHES_PER_BLOCK = 4
ROWS_PER_TASK = 4_000_000
# Cached predictions are refreshed every this many trees; each pass applies newer trees on the fly.
TREES_PER_CACHE = 10
HISTOGRAMS_PER_MERGE = 256


class Block(NamedTuple):
    """A block of rows: bin indices (a features-by-rows matrix), labels and predictions."""

    bins: np.ndarray
    labels: np.ndarray
    predicted: np.ndarray


def _pack_blocks(
    estimator: GBTRegressor, train_df: DataFrame, thresholds: Sequence[np.ndarray]
) -> RDD:
    """Pack bins and labels into blocks, coalesced into full waves of bounded-size tasks."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_BLOCK):
            features, labels = (
                col.combine_chunks() for col in pa.Table.from_batches(chunk).columns
            )
            columns = features.flatten().to_numpy().reshape(-1, len(thresholds)).T
            bins = np.array([*map(np.searchsorted, thresholds, columns)], np.uint8)
            block = [[len(labels)], [bins.tobytes()], [labels.to_numpy().tobytes()]]
            yield pa.record_batch(block, ["rows", "bins", "labels"])

    label = F.col(estimator.getLabelCol()).cast("double")
    input_df = train_df.select(vector_to_array(estimator.getFeaturesCol()), label)
    blocks_df = materialize(
        input_df.mapInArrow(encode_blocks, "rows bigint, bins binary, labels binary")
    )
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        blocks_df.agg(F.sum("rows")).first()[0] / ROWS_PER_TASK / num_cores
    )
    return blocks_df.coalesce(num_waves * num_cores).rdd


def _leaf_indices(tree: Tree, bins: np.ndarray, at: int = ROOT_ID) -> np.ndarray:
    """Return each row's leaf ID, or a scalar if the subtree is a single leaf.

    The child is selected arithmetically to avoid the per-row branching of ``np.where``.
    """
    node = tree.nodes[at]
    if node.feature is None:
        return np.uint8(at)
    left = _leaf_indices(tree, bins, 2 * at)
    right = _leaf_indices(tree, bins, 2 * at + 1)
    goes_right = (bins[node.feature] > node.last_left_bin).view(np.uint8)
    return left ^ (goes_right * (left ^ right))


def _predict(
    trees: Sequence[Tree], bins: np.ndarray, base_predictions: np.ndarray
) -> np.ndarray:
    predictions = base_predictions.copy()
    for tree in trees:
        node_values = np.zeros(max(tree.nodes) + 1)
        node_values[[*tree.nodes]] = [
            node.total / node.rows for node in tree.nodes.values()
        ]
        predictions += (node_values * tree.weight)[
            _leaf_indices(tree, bins).astype(np.intp)
        ]
    return predictions


def _unpack_block(trees: Sequence[Tree], stored: Row) -> Block:
    bins = np.frombuffer(stored.bins, np.uint8).reshape(-1, stored.rows)
    return Block(
        bins, np.frombuffer(stored.labels), _predict(trees, bins, np.zeros(stored.rows))
    )


def _build_histograms(
    recent: Sequence[Tree],
    scale: int,
    width: int,
    tree: Tree,
    leaves: list[int],
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Compute a partition's count, sum and sum of squares of scaled residuals by leaf, feature and bin.

    The two sums are packed into one complex number so that a single operation updates both.
    """
    counts = sums = None
    num_cells = (max(tree.nodes) + 1) * width
    for bins, labels, predictions in blocks:
        if counts is None:
            counts = np.zeros((len(bins), num_cells))
            sums = np.zeros((len(bins), num_cells), complex)
        targets = scale * (labels - _predict(recent, bins, predictions))
        moments = np.empty(len(targets), complex)
        moments.real, moments.imag = targets, targets * targets
        leaf_offsets = _leaf_indices(tree, bins).astype(np.uint16) * width
        for feature, feature_bins in enumerate(bins):
            cell_indices = (leaf_offsets + feature_bins).astype(np.intp)
            counts[feature] += np.bincount(cell_indices, minlength=num_cells)
            np.add.at(sums[feature], cell_indices, moments)
    if counts is None:
        return []
    histograms = np.reshape([counts, sums.real, sums.imag], (3, len(counts), -1, width))
    return [np.moveaxis(histograms, 2, 0)[leaves]]


def _variance(
    rows: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    return (sum_squares - total * total / np.maximum(rows, 1)) / np.maximum(rows, 1)


def _split_leaf(
    tree: Tree, at: int, histogram: np.ndarray, min_rows: int, first: int
) -> list[int]:
    """Apply a leaf's best split if its gain is positive, and return the IDs of impure children.

    The root's statistics are taken from ``first``, the first feature that has a threshold.
    """
    left = histogram.cumsum(-1)
    right = left[..., -1:] - left
    stats = (
        (left + right)[:, first, 0].tolist() if at == ROOT_ID else tree.nodes[at][:3]
    )
    gains = _variance(*stats)
    for side in (left, right):
        gains = np.where(
            side[0] < min_rows, -np.inf, gains - side[0] / stats[0] * _variance(*side)
        )
    best_split = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best_split] <= 0:
        tree.nodes[at] = Node(*stats)
        return []
    children = {
        2 * at: left[:, *best_split].tolist(),
        2 * at + 1: right[:, *best_split].tolist(),
    }
    tree.nodes[at] = Node(*stats, *best_split, float(gains[best_split]))
    tree.nodes.update(
        {child: Node(*child_stats) for child, child_stats in children.items()}
    )
    return [
        child
        for child, child_stats in children.items()
        if abs(_variance(*child_stats)) >= math.ulp(1.0)
    ]


def fit_squared(estimator: GBTRegressor, train_df: DataFrame) -> GBTRegressionModel:
    """Fit the estimator's GBT model on continuous features.

    The estimator must use squared loss, no row or feature subsampling, and a depth of at most
    ``MAX_DEPTH``.
    """
    thresholds = candidate_splits(estimator, train_df)
    first_splittable = next(
        (feature for feature, splits in enumerate(thresholds) if len(splits)), 0
    )
    num_bins = max(map(len, thresholds)) + 1
    split_leaf = partial(
        _split_leaf, min_rows=estimator.getMinInstancesPerNode(), first=first_splittable
    )
    packed_rdd = _pack_blocks(estimator, train_df, thresholds)
    reduce_depth = 1 + int(
        math.log(packed_rdd.getNumPartitions(), HISTOGRAMS_PER_MERGE)
    )

    def grow_tree(
        blocks: RDD, recent: Sequence[Tree], weight: float, scale: int
    ) -> Tree:
        tree = Tree(weight, {ROOT_ID: Node(0, 0, 0)})
        leaves = [ROOT_ID]
        while leaves and leaves[0] < 2 ** estimator.getMaxDepth():
            histograms_rdd = blocks.mapPartitions(
                partial(_build_histograms, recent, scale, num_bins, tree, leaves)
            )
            leaf_histograms = zip(
                leaves, histograms_rdd.treeReduce(np.add, reduce_depth)
            )
            leaves = [
                child
                for leaf, hist in leaf_histograms
                for child in split_leaf(tree, leaf, hist)
            ]
        return tree

    # The first tree fits the labels; later trees fit the negative gradient (twice the residuals).
    schedule = [(1.0, 1)] + [(estimator.getStepSize(), 2)] * (
        estimator.getMaxIter() - 1
    )
    trees = []
    for chunk in batched(schedule, TREES_PER_CACHE):
        cached_trees = tuple(trees)
        blocks = packed_rdd.map(partial(_unpack_block, cached_trees)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            for weight, scale in chunk:
                trees.append(
                    grow_tree(blocks, trees[len(cached_trees) :], weight, scale)
                )
        finally:
            blocks.unpersist()
    return build_gbt_model(train_df.sparkSession, estimator, trees, thresholds)
