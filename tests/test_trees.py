"""Tests for tree learners (pooled MLlib models and per-key in-task models) and their Shapley values."""

import cProfile
import math
import pstats
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, expr

from galeworks.operators import small_trees
from galeworks.operators.learners import (
    LEARNER_KINDS,
    FEATURES_COLUMN,
    Learner,
    with_feature_vector,
)
from galeworks.operators.small_trees import LEAF, BinnedDataset
from galeworks.runtime import materialize

FEATURE_NAMES = ["a", "b", "c", "unused"]
ROWS = 30_000
BOOSTED_LEARNER = Learner("squared", trees=6, max_depth=3, learning_rate=0.5)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data where ``a`` is zero in half the rows and ``unused`` is constant."""
    feature_exprs = [
        "id % 2 * rand(1) AS a",
        "rand(2) AS b",
        "rand(3) AS c",
        "1D AS unused",
    ]
    features_df = spark.range(ROWS, numPartitions=2).selectExpr("id", *feature_exprs)
    return materialize(
        features_df.withColumn("y", expr("sin(3 * a) + b * c + randn(4) / 50"))
    )


@pytest.fixture(scope="module")
def saved(rows, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('boosted')}/model"
    BOOSTED_LEARNER.fit(with_feature_vector(rows, FEATURE_NAMES), "y").save(path)
    return path


def fit_and_predict(learner, features, target):
    return sum(
        tree.predict(features) for tree in BinnedDataset(features, target).fit(learner)
    )


def count_function_calls(func):
    profiler = cProfile.Profile()
    profiler.runcall(func)
    return pstats.Stats(profiler).total_calls


def test_stump_selects_optimal_split():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 9, (200, 3)).astype(float)
    target = rng.normal(size=200)
    min_squared_error = min(
        target[left_mask].var() * left_mask.sum()
        + target[~left_mask].var() * (~left_mask).sum()
        for left_mask in (
            column <= threshold for column in features.T for threshold in range(8)
        )
    )
    predictions = fit_and_predict(Learner("squared", 1, 1), features, target)
    assert ((predictions - target) ** 2).sum() == pytest.approx(min_squared_error)


def test_absolute_loss_is_robust_to_outlier_unlike_squared_loss():
    features = np.repeat([[0.0], [1.0]], 5, axis=0)
    target = np.array([1, 1, 1, 1, 101, 3, 3, 3, 3, 3], float)
    assert fit_and_predict(Learner("absolute", 3, 1), features, target)[
        0
    ] == pytest.approx(1)
    assert fit_and_predict(Learner("squared", 3, 1), features, target)[
        0
    ] == pytest.approx(21)


@pytest.mark.parametrize("kind", LEARNER_KINDS)
def test_fit_handles_single_row_and_respects_size_limits(kind):
    assert fit_and_predict(Learner(kind, 4, 3), np.ones((1, 2)), np.array([0.5])) == [
        0.5
    ]
    features = np.random.default_rng(0).normal(size=(300, 2))
    learner = Learner(kind, 2, 4, min_split_rows=40, min_leaf_rows=15)
    for tree in BinnedDataset(features, features.sum(1)).fit(learner):
        assert len(tree.cover) < 2**5 and tree.cover.min() >= 15
        assert all(tree.cover[tree.feature != LEAF] >= 40)


@pytest.mark.parametrize("kind", LEARNER_KINDS)
def test_batched_fit_matches_sequential_fit(kind, monkeypatch):
    features = np.random.default_rng(0).normal(size=(400, 3)).round(1)
    target = np.sin(features).sum(1)
    sizes = (1, 7, 60, 400)
    learner = Learner(kind, 8, 4, 0.3, 6, 2, 0.8, 0.7)
    ensembles = small_trees.fit_per_dataset(
        [BinnedDataset(features[:n], target[:n]) for n in sizes], learner
    )
    batched_predictions = [
        small_trees.predict_sum(trees, features) for trees in ensembles
    ]
    monkeypatch.setattr(small_trees, "BATCH_ROWS", 1)
    for size, predictions in zip(sizes, batched_predictions, strict=True):
        sequential_trees = BinnedDataset(features[:size], target[:size]).fit(learner)
        np.testing.assert_array_equal(
            predictions, sum(tree.predict(features) for tree in sequential_trees)
        )


def test_small_forest_fit_amortizes_function_calls_across_trees():
    features = np.random.default_rng(0).normal(size=(200, 9))
    dataset = BinnedDataset(features, features.sum(1))
    single_tree_calls = count_function_calls(
        lambda: list(dataset.fit(Learner("forest", 1, 6)))
    )
    assert (
        count_function_calls(lambda: list(dataset.fit(Learner("forest", 100, 6))))
        < 20 * single_tree_calls
    )


@pytest.mark.parametrize("kind", LEARNER_KINDS)
def test_model_fit_on_large_dataset_has_configured_tree_count_and_depth(rows, kind):
    model = replace(BOOSTED_LEARNER, kind=kind, trees=4).fit(
        with_feature_vector(rows, FEATURE_NAMES), "y"
    )
    assert [tree.depth for tree in model.trees] == [3] * 4


@pytest.mark.parametrize(("feature_share", "megabytes"), [(1.0, 1), (0.75, 16)])
def test_forest_lowers_histogram_memory_only_when_trees_are_unaffected(
    rows, feature_share, megabytes
):
    train_df = with_feature_vector(rows.where("id % 9 = 0"), FEATURE_NAMES)
    model = Learner("forest", 20, 6, feature_share=feature_share).fit(train_df, "y")
    reference_forest = RandomForestRegressor(
        featuresCol=FEATURES_COLUMN, labelCol="y", numTrees=20, maxDepth=6
    )
    reference_forest.setParams(
        maxBins=64, maxMemoryInMB=16, featureSubsetStrategy=str(feature_share), seed=42
    )
    scored_df = reference_forest.fit(train_df).transform(
        model.transform(with_feature_vector(rows, FEATURE_NAMES))
    )
    assert scored_df.where("abs(fc_forest - prediction) < 1e-12").count() == ROWS
    assert model.getMaxMemoryInMB() == megabytes


def test_histogram_memory_grows_with_depth_up_to_a_cap():
    memory_mb = [
        Learner("forest", 100, depth).histogram_mb(9) for depth in (1, 6, 8, 20)
    ]
    assert memory_mb == [1, 1, 4, 16]


@pytest.mark.parametrize("size", [100, ROWS])
def test_single_stump_yields_two_distinct_predictions_at_any_dataset_size(rows, size):
    train_df = with_feature_vector(rows.where(col("id") < size), FEATURE_NAMES)
    scored_df = Learner("squared", 1, 1).fit(train_df, "y").transform(train_df)
    assert scored_df.select("fc_squared").distinct().count() == 2


def test_in_task_tree_accuracy_is_comparable_to_mllib(rows, saved):
    scored_df = BOOSTED_LEARNER.load(saved).transform(
        with_feature_vector(rows, FEATURE_NAMES)
    )
    pdf = scored_df.select(*FEATURE_NAMES, "y", "fc_squared").toArrow().to_pandas()
    in_task_predictions = fit_and_predict(
        BOOSTED_LEARNER, pdf[FEATURE_NAMES].to_numpy(), pdf.y.to_numpy()
    )
    assert (in_task_predictions - pdf.y).abs().mean() <= 1.1 * (
        pdf.fc_squared - pdf.y
    ).abs().mean()


@pytest.mark.parametrize(
    "change", [{"kind": "linear"}, {"trees": 0}, {"row_share": 1.5}]
)
def test_learner_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError):
        replace(BOOSTED_LEARNER, **change)
