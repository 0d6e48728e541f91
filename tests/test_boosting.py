"""Tests comparing squared-error gradient boosting on packed rows with MLlib's GBTRegressor."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.ml.regression import GBTRegressor

from galeworks.operators import boosting
from galeworks.operators.learners import (
    MAX_BINS,
    FEATURES_COLUMN,
    Learner,
    with_feature_vector,
)
from galeworks.operators.mllib_trees import candidate_splits
from galeworks.runtime import materialize
from tests.measuring import measure_action

FEATURE_NAMES = ["constant", "a", "b", "hour_sin", "hour_cos", "mirrored"]
ROWS = 45_000
SQUARED_LOSS_LEARNER = Learner(
    "squared", trees=5, max_depth=3, learning_rate=0.3, min_leaf_rows=20
)


def make_random_dataset(
    spark, size=ROWS, tasks=1, label="sin(3 * a) + b * hour_sin + randn(3) / 50"
):
    """Build a dataset where ``mirrored`` and ``hour_sin`` split equally, so rounding breaks ties."""
    feature_exprs = ["1D AS constant", "id % 2 * rand(1) AS a", "rand(2) AS b"]
    hour_exprs = [
        f"{func}(id % 24 * pi() / 12) AS hour_{func}" for func in ("sin", "cos")
    ]
    features_df = spark.range(size, numPartitions=tasks).selectExpr(
        "id", *feature_exprs, *hour_exprs
    )
    labeled_df = features_df.selectExpr("*", "-hour_sin AS mirrored", f"{label} AS y")
    return with_feature_vector(materialize(labeled_df), FEATURE_NAMES)


def fit_both_ways(learner, train_df, monkeypatch):
    packed_model = learner.fit(train_df, "y")
    monkeypatch.setattr(boosting, "fit_squared", GBTRegressor.fit)
    return packed_model, learner.fit(train_df, "y")


def read_saved_nodes(spark, model, path):
    model.save(str(path))
    return {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{path}/data").collect()
    }


def predictions(model, df):
    return model.transform(df).select("fc_squared").toArrow()[0].to_numpy()


def test_training_pass_reads_under_50_bytes_per_row(spark):
    train_df = make_random_dataset(spark)
    metrics = measure_action(
        spark, lambda: replace(SQUARED_LOSS_LEARNER, trees=10).fit(train_df, "y")
    )
    assert metrics.read_bytes < 50 * ROWS * 10 * SQUARED_LOSS_LEARNER.max_depth


def test_saved_model_matches_mllib(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 3)
    packed_model, mllib_model = fit_both_ways(
        SQUARED_LOSS_LEARNER, make_random_dataset(spark), monkeypatch
    )
    assert read_saved_nodes(spark, packed_model, tmp_path / "a") == read_saved_nodes(
        spark, mllib_model, tmp_path / "b"
    )
    packed_model, mllib_model = (
        SQUARED_LOSS_LEARNER.load(f"{tmp_path}/{name}") for name in "ab"
    )
    assert (
        packed_model.treeWeights == mllib_model.treeWeights
        and packed_model.numFeatures == len(FEATURE_NAMES)
    )
    assert packed_model.explainParams() == mllib_model.explainParams()


@pytest.mark.parametrize(
    ("rows", "change"),
    [
        ({"size": 1}, {}),
        ({"size": 45}, {}),
        ({"size": 300, "label": "0.25D"}, {}),
        ({"size": 300, "label": "if(a > 0, 1, 0)"}, {}),
        ({"size": 3, "tasks": 9}, {"min_leaf_rows": 1}),
        ({"tasks": 9}, {"max_depth": 7}),
        ({"size": 3000}, {"max_depth": 8, "min_leaf_rows": 1}),
        ({"size": 3000}, {"row_share": 0.5}),
        ({"size": 3000}, {"feature_share": 0.5}),
    ],
)
def test_predictions_match_mllib_for_edge_case_data_and_params(
    spark, monkeypatch, rows, change
):
    train_df = make_random_dataset(spark, **rows)
    models = fit_both_ways(
        replace(SQUARED_LOSS_LEARNER, trees=2, **change), train_df, monkeypatch
    )
    np.testing.assert_allclose(
        *(predictions(model, train_df) for model in models), rtol=0, atol=1e-12
    )


def test_categorical_feature_is_split_by_category(spark):
    df = spark.range(300).selectExpr(
        "double(id % 3) AS kind", "double(id % 3 = 1) AS y"
    )
    categorical_df = df.withMetadata(
        "kind", {"ml_attr": {"type": "nominal", "num_vals": 3}}
    )
    train_df = with_feature_vector(categorical_df, ["kind"])
    model = Learner("squared", trees=1, max_depth=1).fit(train_df, "y")
    assert model.transform(train_df).filter("fc_squared = y").count() == 300


def test_predictions_match_mllib_when_feature_exceeds_max_bins(spark, monkeypatch):
    train_df = make_random_dataset(spark)

    def exceeds_max_bins(seed):
        estimator = GBTRegressor(
            featuresCol=FEATURES_COLUMN, labelCol="y", maxBins=MAX_BINS, seed=seed
        )
        return max(map(len, candidate_splits(estimator, train_df))) >= MAX_BINS

    learner = replace(
        SQUARED_LOSS_LEARNER, trees=2, seed=next(filter(exceeds_max_bins, range(100)))
    )
    models = fit_both_ways(learner, train_df, monkeypatch)
    np.testing.assert_array_equal(*(predictions(model, train_df) for model in models))


@pytest.mark.parametrize(
    ("rows", "reason"),
    [({"size": 0}, "empty"), ({"size": 9, "label": "nullif(id, 4)"}, "Null or NaN")],
)
def test_fit_rejects_empty_input_and_null_labels(spark, rows, reason):
    with pytest.raises((PySparkException, Py4JJavaError), match=reason):
        SQUARED_LOSS_LEARNER.fit(make_random_dataset(spark, **rows), "y")


def test_learner_unpickles_on_workers_without_the_package():
    script = "import pickle, sys; sys.modules['galeworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(SQUARED_LOSS_LEARNER),
        check=True,
    )
