"""Get MLlib's candidate splits, and build an MLlib model from trees grown on those splits.

PySpark exposes neither operation, so both functions call MLlib's JVM classes through Py4J.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT_ID = 1


class Node(NamedTuple):
    """A node's target statistics (count, sum, sum of squares) and, for internal nodes, its split."""

    rows: float
    total: float
    squares: float
    feature: int | None = None
    last_left_bin: int = 0
    gain: float = 0.0


class Tree(NamedTuple):
    """A tree's weight and nodes. The children of node ``n`` are ``2 * n`` and ``2 * n + 1``."""

    weight: float
    nodes: dict[int, Node]


def candidate_splits(estimator: GBTRegressor, train_df: DataFrame) -> list[np.ndarray]:
    """Return the estimator's candidate split thresholds for each continuous feature.

    The thresholds can produce slightly more than ``maxBins`` bins. As in MLlib's own fit, an
    empty DataFrame and null, NaN or infinite values are rejected.
    """
    jvm = train_df.sparkSession._jvm
    spark_pkg = jvm.org.apache.spark

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    instances = get_scala_object("util.DatasetUtils").extractInstances(
        estimator._to_java(), train_df._jdf, jvm.scala.Option.empty()
    )
    strategy = spark_pkg.mllib.tree.configuration.Strategy.defaultStrategy("Regression")
    strategy.setMaxBins(estimator.getMaxBins())
    metadata = spark_pkg.ml.tree.impl.DecisionTreeMetadata.buildMetadata(
        instances, strategy
    )
    splits = get_scala_object("tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    return [
        np.array([split.threshold() for split in feature_splits])
        for feature_splits in splits
    ]


def build_gbt_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Convert the trees into a standard MLlib model with the estimator's params and save/load support."""
    jvm = spark._jvm
    new_java_array = estimator._new_java_array
    ml = jvm.org.apache.spark.ml
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    calculator_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    tree_cls = ml.regression.DecisionTreeRegressionModel
    java_double = jvm.double

    def to_java_node(tree: Tree, node_id: int = ROOT_ID) -> JavaObject:
        node = tree.nodes[node_id]
        stats = calculator_cls(new_java_array(node[:3], java_double), int(node.rows))
        if node.feature is None:
            return leaf_cls(stats.predict(), stats.calculate(), stats)
        children = to_java_node(tree, 2 * node_id), to_java_node(tree, 2 * node_id + 1)
        split = split_cls(
            node.feature, float(thresholds[node.feature][node.last_left_bin])
        )
        return internal_cls(
            stats.predict(), stats.calculate(), node.gain, *children, split, stats
        )

    java_trees = new_java_array(
        [tree_cls(to_java_node(tree), len(thresholds)) for tree in trees], tree_cls
    )
    weights = new_java_array([tree.weight for tree in trees], java_double)
    java_model = ml.regression.GBTRegressionModel(
        estimator.uid, java_trees, weights, len(thresholds)
    )
    return estimator._copyValues(GBTRegressionModel(java_model))
