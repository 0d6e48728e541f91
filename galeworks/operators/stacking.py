"""Stacked ensembles for time series, without data leakage.

Ensemble weights are fitted only on out-of-fold predictions for hours after each base learner's
training period. The learners are then refitted on all rows. Each fit trains one MLlib model on
its whole training set, and fits run concurrently as far as cluster memory allows. The size of a
fitted ensemble is set by its hyperparameters rather than the row count, and scoring needs no
shuffle.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import cached_property, partial, reduce
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from galeworks.errors import DataQualityError
from galeworks.functions.clock import utc_literal
from galeworks.operators.folds import expanding_folds
from galeworks.operators.learners import (
    LEARNER_KINDS,
    FEATURES_COLUMN,
    TrainingColumns,
    Learner,
    TreeModel,
    with_feature_vector,
)
from galeworks.operators.least_squares import (
    to_gram_matrix,
    gram_sums,
    solve_non_negative,
)
from galeworks.operators.rules import require_columns
from galeworks.runtime import (
    estimate_cache_bytes,
    run_concurrently,
    materialize,
    new_execution_id,
)
from galeworks.sources.files import FileSystem

STACKING_FOLDS = 5
ROWS_PER_TASK = 250_000
MAX_CONCURRENT_FITS = 18
# Leave headroom for shuffles and for uneven row distribution across executors.
CACHE_MEMORY_FRACTION = 0.75
MANIFEST_FILE = "ensemble.json"
PREDICTION_COLUMNS = [f"fc_{kind}" for kind in LEARNER_KINDS]
WEIGHT_COLUMNS = [f"weight_{kind}" for kind in LEARNER_KINDS]
BLEND_SQL = " + ".join(
    f"coalesce({w} * {fc}, 0)" for w, fc in zip(WEIGHT_COLUMNS, PREDICTION_COLUMNS)
)


def architecture_name(kinds: Sequence[str]) -> str:
    """Build an ensemble name from its learner kinds, raising if the combination is invalid."""
    if unknown := [kind for kind in kinds if kind not in LEARNER_KINDS]:
        raise ValueError(
            f"Unknown learners {unknown}; choose from {', '.join(LEARNER_KINDS)}."
        )
    if len(set(kinds)) < len(kinds):
        raise ValueError(f"An ensemble cannot repeat a learner: {list(kinds)}.")
    if len(kinds) < 2 or "squared" not in kinds:
        raise ValueError(
            "An ensemble needs the squared-error learner and at least one other."
        )
    return "_".join(kinds)


@dataclass(frozen=True)
class TrainingSet:
    """Training data, materialized and split into ``fold_count`` folds once for reuse by fits."""

    rows: DataFrame
    inputs: TrainingColumns
    row_count: int
    fold_count: int = STACKING_FOLDS

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        inputs: TrainingColumns,
        extra_columns: Sequence[str] = (),
    ) -> Self:
        """Materialize the rows in a deterministic order so that fits are reproducible.

        MLlib runs one job per level of every tree, so partitions are made large enough to
        amortize the scheduling overhead.
        """
        columns = [inputs.time, *inputs.features, inputs.label]
        require_columns(train_df, columns)
        row_count = train_df.count()
        num_partitions = max(1, math.ceil(row_count / ROWS_PER_TASK))
        partitioned_df = train_df.select(*columns, *extra_columns).repartition(
            num_partitions, *columns
        )
        materialized_df = materialize(partitioned_df.sortWithinPartitions(*columns))
        return cls(
            with_feature_vector(materialized_df, inputs.features), inputs, row_count
        )

    @cached_property
    def folds(self) -> list[Row]:
        """The expanding-window folds over distinct hours. Raises if the history is too short."""
        folds = expanding_folds(
            self.rows, [], self.fold_count, self.inputs.time
        ).collect()
        if not folds:
            raise DataQualityError(
                f"{self.fold_count} folds need at least {self.fold_count + 1} training hours."
            )
        return sorted(folds, key=lambda fold: fold.fold_no)

    def through(self, cutoff: datetime) -> "TrainingSet":
        """Return the subset up to and including ``cutoff``, repartitioned to suit its size."""
        return self.of(
            self.rows.filter(col(self.inputs.time) <= utc_literal(cutoff)), self.inputs
        )

    def validation(self, fold: Row) -> DataFrame:
        """Return the fold's validation rows."""
        bounds = utc_literal(fold.validation_start), utc_literal(fold.validation_end)
        return self.rows.filter(col(self.inputs.time).between(*bounds)).drop(
            FEATURES_COLUMN
        )


def _predict_learners(
    df: DataFrame, features: Sequence[str], models: Iterable[TreeModel]
) -> DataFrame:
    features_df = with_feature_vector(df, features)
    return reduce(
        lambda scored_df, model: model.transform(scored_df), models, features_df
    ).drop(FEATURES_COLUMN)


@dataclass(frozen=True)
class Ensemble:
    """Refitted base models, their weights by kind, and the row count used to fit the weights."""

    features: Sequence[str]
    models: dict[Learner, TreeModel]
    weights: dict[str, float]
    meta_rows: int

    def predict(self, df: DataFrame) -> DataFrame:
        """Add base predictions, weights, ``meta_rows`` and the unclipped ``predicted_fc``.

        Learners that are not in the ensemble get a null weight and prediction.
        """
        weights = {f"weight_{kind}": self.weights.get(kind) for kind in LEARNER_KINDS}
        null_predictions = {
            f"fc_{kind}": None for kind in LEARNER_KINDS if kind not in self.weights
        }
        return (
            _predict_learners(df, self.features, self.models.values())
            .withColumns(
                {
                    name: lit(x).cast("double")
                    for name, x in (null_predictions | weights).items()
                }
            )
            .withColumn("meta_rows", lit(self.meta_rows).cast("bigint"))
            .withColumn("predicted_fc", expr(BLEND_SQL))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models, then the manifest, which acts as the commit marker."""
        folder = new_execution_id()
        models_by_path = {
            f"{path}/{folder}/{learner.kind}": model
            for learner, model in self.models.items()
        }
        run_concurrently(
            spark,
            *[
                partial(model.save, model_path)
                for model_path, model in models_by_path.items()
            ],
        )
        manifest = {
            "features": list(self.features),
            "learners": [*map(asdict, self.models)],
            "weights": self.weights,
            "meta_rows": self.meta_rows,
            "folder": folder,
        }
        FileSystem(spark, path).write_json(f"{path}/{MANIFEST_FILE}", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved ensemble exists at the path."""
        return FileSystem(spark, path).exists(f"{path}/{MANIFEST_FILE}")

    @staticmethod
    def learner_path(spark: SparkSession, path: str, kind: str) -> str:
        """Return the path of one learner's MLlib model within a saved ensemble."""
        return f"{path}/{FileSystem(spark, path).read_json(f'{path}/{MANIFEST_FILE}')['folder']}/{kind}"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved ensemble. Its feature columns are resolved by name when scoring."""
        manifest = FileSystem(spark, path).read_json(f"{path}/{MANIFEST_FILE}")
        learners = [Learner(**params) for params in manifest["learners"]]
        loaders = [
            partial(learner.load, cls.learner_path(spark, path, learner.kind))
            for learner in learners
        ]
        models = dict(zip(learners, run_concurrently(spark, *loaders)))
        return cls(
            manifest["features"], models, manifest["weights"], manifest["meta_rows"]
        )


def batch_fits_by_memory[Fit](sizes: Mapping[Fit, int], room: float) -> list[list[Fit]]:
    """Batch fits so that each batch's total size is within the memory budget ``room``.

    A fit that exceeds the budget gets its own batch. MLlib caches several copies of the training
    data for the duration of a fit. Whatever exceeds memory spills to disk and must be read and
    deserialized again for every level of every tree.
    """
    batches, free_bytes = [], 0
    for fit in sorted(sizes, key=sizes.get, reverse=True):
        if sizes[fit] > free_bytes:
            batches.append([])
            free_bytes = room
        batches[-1].append(fit)
        free_bytes -= sizes[fit]
    return batches


def fit_ensembles(
    training_set: TrainingSet,
    *learner_sets: Sequence[Learner],
    memory_share: float = 1.0,
) -> list[Ensemble]:
    """Fit an ensemble for each set of learners.

    Ensembles that share a learner reuse its fitted models and out-of-fold predictions. Concurrent
    calls should each set ``memory_share`` to their fraction of cluster memory.
    """
    for learner_set in learner_sets:
        architecture_name([learner.kind for learner in learner_set])
    spark = training_set.rows.sparkSession
    inputs = training_set.inputs
    split_builders = [
        partial(training_set.through, fold.train_end) for fold in training_set.folds
    ]
    train_splits = [*run_concurrently(spark, *split_builders), training_set]
    learners = list(
        dict.fromkeys(
            learner for learner_set in learner_sets for learner in learner_set
        )
    )
    cache_sizes = {
        (idx, learner): split.row_count * learner.cached_row_bytes(len(inputs.features))
        for (idx, split), learner in product(enumerate(train_splits), learners)
    }
    models = {}
    for batch in batch_fits_by_memory(
        cache_sizes, memory_share * CACHE_MEMORY_FRACTION * estimate_cache_bytes(spark)
    ):
        actions = [
            partial(learner.fit, train_splits[idx].rows, inputs.label)
            for idx, learner in batch
        ]
        models.update(
            zip(batch, run_concurrently(spark, *actions, at_once=MAX_CONCURRENT_FITS))
        )

    output_cols = [f"_output_{idx}" for idx in range(len(learners))]

    def predict_fold(fold_idx: int) -> DataFrame:
        df = with_feature_vector(
            training_set.validation(training_set.folds[fold_idx]), inputs.features
        )
        for learner, name in zip(learners, output_cols):
            df = (
                models[fold_idx, learner]
                .transform(df)
                .withColumnRenamed(f"fc_{learner.kind}", name)
            )
        return df.select(*output_cols, inputs.label)

    out_of_fold_df = reduce(
        DataFrame.union, map(predict_fold, range(len(training_set.folds)))
    )
    gram_matrix = to_gram_matrix(
        out_of_fold_df.agg(gram_sums([*output_cols, inputs.label])).first()[0]
    )

    def build_ensemble(learner_set: Sequence[Learner]) -> Ensemble:
        indices = [0, *(learners.index(learner) + 1 for learner in learner_set), -1]
        _, *weights = solve_non_negative(gram_matrix[np.ix_(indices, indices)]).tolist()
        return Ensemble(
            inputs.features,
            {
                learner: models[len(training_set.folds), learner]
                for learner in learner_set
            },
            {learner.kind: weight for learner, weight in zip(learner_set, weights)},
            int(gram_matrix[0, 0]),
        )

    return [build_ensemble(learner_set) for learner_set in learner_sets]
