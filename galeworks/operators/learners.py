"""Hyperparameters and MLlib training for the three base learners."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from galeworks.operators.rules import require_columns
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TreeModel = GBTRegressionModel | RandomForestRegressionModel

LEARNER_KINDS = ("squared", "absolute", "forest")
FEATURES_COLUMN = "_features"
MAX_BINS = 64
# Many fits run concurrently, so each task gets far less histogram memory than MLlib's default.
HISTOGRAM_MB = 16
TREES_PER_PASS = 2
# A bin holds a count, a sum and a sum of squares.
BYTES_PER_BIN = 24


@dataclass(frozen=True)
class TrainingColumns:
    """Names of the feature, label and time columns used for training."""

    features: Sequence[str]
    label: str
    time: str = "date"


@dataclass(frozen=True)
class Learner:
    """Gradient-boosted trees with ``squared`` or ``absolute`` loss, or a random ``forest``."""

    kind: str
    trees: int
    max_depth: int
    learning_rate: float = 1.0
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.kind not in LEARNER_KINDS:
            raise ValueError(
                f"Unknown learner {self.kind!r}; choose from {', '.join(LEARNER_KINDS)}."
            )
        counts = (self.trees, self.max_depth, self.min_split_rows, self.min_leaf_rows)
        rates = (self.learning_rate, self.row_share, self.feature_share)
        if min(counts) < 1 or not all(0 < rate <= 1 for rate in rates):
            raise ValueError(
                f"Counts must be positive, and rates and shares in (0, 1]: {self}"
            )

    def fit(self, train_df: DataFrame, label_col: str) -> TreeModel:
        """Fit one model on the output of ``with_feature_vector``. Its prediction column is ``fc_<kind>``.

        MLlib only supports a minimum leaf size, so the minimum split size is halved and applied to
        leaves. Its squared-loss gradient is twice the residual, so that learner's step size is
        halved. The much cheaper ``fit_squared`` is used when it produces the same trees as MLlib.
        """
        # Import locally: learners are pickled by value into tasks, which would capture a module-level import.
        from galeworks.operators.boosting import MAX_DEPTH, fit_squared

        feature_metadata = train_df.schema[FEATURES_COLUMN].metadata["ml_attr"]
        num_features = feature_metadata["num_attrs"]
        params = {
            "featuresCol": FEATURES_COLUMN,
            "labelCol": label_col,
            "predictionCol": f"fc_{self.kind}",
            "maxDepth": self.max_depth,
            "maxBins": MAX_BINS,
            "maxMemoryInMB": self.histogram_mb(num_features),
            "minInstancesPerNode": max(
                self.min_leaf_rows, math.ceil(self.min_split_rows / 2)
            ),
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
            "seed": self.seed,
        }
        if self.kind == "forest":
            return RandomForestRegressor(numTrees=self.trees, **params).fit(train_df)
        step_size = (
            self.learning_rate / 2 if self.kind == "squared" else self.learning_rate
        )
        gbt = GBTRegressor(
            lossType=self.kind, maxIter=self.trees, stepSize=step_size, **params
        )
        all_continuous = set(feature_metadata.get("attrs", ())) <= {"numeric"}
        uses_subsampling = min(self.row_share, self.feature_share) < 1
        if (
            self.kind == "squared"
            and self.max_depth <= MAX_DEPTH
            and all_continuous
            and not uses_subsampling
        ):
            return fit_squared(gbt, train_df)
        return gbt.fit(train_df)

    def histogram_mb(self, num_features: int) -> int:
        """Return a task's histogram memory budget, in MB, for one pass over its rows.

        Every row updates one node of each tree in the pass, so a forest is grown a few trees at a
        time to keep the histograms in the CPU cache. This does not change the trees unless
        features are subsampled, because MLlib samples them in node processing order.
        """
        if self.kind != "forest" or self.feature_share < 1:
            return HISTOGRAM_MB
        widest_level_bytes = (
            2 ** (self.max_depth - 1) * num_features * MAX_BINS * BYTES_PER_BIN
        )
        return min(HISTOGRAM_MB, math.ceil(TREES_PER_PASS * widest_level_bytes / 2**20))

    def cached_row_bytes(self, num_features: int) -> int:
        """Estimate the bytes MLlib caches per row during training.

        This covers one bin index per feature, plus a sample count per tree for a forest or the
        latest errors for boosting. ``fit_squared`` caches less.
        """
        return 4 * num_features + (
            104 + 4 * self.trees if self.kind == "forest" else 224
        )

    def load(self, path: str) -> TreeModel:
        """Load this learner's saved model from ``path``."""
        model_class = (
            RandomForestRegressionModel if self.kind == "forest" else GBTRegressionModel
        )
        return model_class.load(path)


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the named feature columns, in the given order, into an MLlib vector column."""
    require_columns(df, features)
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURES_COLUMN
    ).transform(df)
