"""Per-key stacking ensembles, all fitted in one Spark job.

MLlib has no grouped training, so all folds of a key are fitted in a single task. This is safe
only because a key has one row per hour, so its time range bounds its size. A key that still
exceeds the row limit is rejected, never truncated. The fitted trees stay in a distributed table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.functions import alias_all
from galeworks.operators.folds import expanding_folds
from galeworks.operators.learners import LEARNER_KINDS, TrainingColumns, Learner
from galeworks.operators.least_squares import non_negative_blend
from galeworks.operators.rules import require_no_violations, require_columns
from galeworks.operators.small_trees import (
    BinnedDataset,
    Tree,
    fit_per_dataset,
    predict_sum,
)
from galeworks.operators.stacking import (
    BLEND_SQL,
    PREDICTION_COLUMNS,
    STACKING_FOLDS,
    WEIGHT_COLUMNS,
    architecture_name,
)
from galeworks.runtime import (
    broadcast_if_small,
    materialize,
    register_pickle_by_value,
    repartition_for_compute,
)
from galeworks.sources.files import FileSystem
from galeworks.sources.stored import StoredTable, publish

register_pickle_by_value(__name__)

# More than a century of hourly data.
MAX_ROWS_PER_TASK = 1_000_000
TASKS_PER_CORE = 4
MANIFEST_FILE = "keyed_ensemble.json"
FITTED_SCHEMA = """sums array<double>, trees array<struct<
    kind: string, feature: array<int>, number: array<double>, left: array<int>, cover: array<int>
>>"""


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _trees_by_kind(tree_structs: pa.StructArray) -> dict[str, list[Tree]]:
    """Group the serialised trees by learner kind, as views of the Arrow arrays."""
    list_arrays = [tree_structs.field(name) for name in Tree._fields]
    end_offsets = list_arrays[0].value_lengths().to_numpy().cumsum()
    tree_fields = [
        np.split(array.flatten().to_numpy(), end_offsets[:-1]) for array in list_arrays
    ]
    trees = {}
    for kind, tree in zip(
        tree_structs.field("kind").to_pylist(), map(Tree, *tree_fields)
    ):
        trees.setdefault(kind, []).append(tree)
    return trees


def _predict_learners(
    trees: Mapping[str, Sequence[Tree]], feature_matrix: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each base learner's predictions, keyed by learner kind."""
    return {
        kind: predict_sum(learner_trees, feature_matrix)
        for kind, learner_trees in trees.items()
    }


@dataclass(frozen=True)
class KeyedEnsemble:
    """Per-key ensembles. ``models`` has one row per ``key``: refitted ``trees``, weights and ``meta_rows``."""

    key: str
    features: Sequence[str]
    models: DataFrame

    def predict(
        self, df: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
    ) -> DataFrame:
        """Add base predictions, weights and ``predicted_fc``. The job fails if a key has no model.

        Keys with more than ``max_rows_per_task`` rows are salted to spread them across tasks.
        """
        key, features = self.key, self.features
        require_columns(df, features)
        salt_count_agg = alias_all(_shares=f"ceil(count(*) / {max_rows_per_task})")
        salt_counts_df = broadcast_if_small(df.groupBy(key).agg(*salt_count_agg))
        salt = pmod(xxhash64(*df.columns), "_shares")
        salted_df = df.join(salt_counts_df, key).select(
            *df.columns, salt.alias("_share")
        )
        explode_salts = "explode(sequence(0L, _shares - 1)) AS _share"
        replicated_models_df = self.models.join(salt_counts_df, key).selectExpr(
            "*", explode_salts
        )
        added_ddl = ", ".join(
            f"{name} double" for name in (*PREDICTION_COLUMNS, *WEIGHT_COLUMNS)
        )
        output_schema = StructType(
            [*df.schema, *StructType.fromDDL(f"{added_ddl}, meta_rows bigint")]
        )

        def predict_group(group: pa.Table, model: pa.Table) -> pa.Table:
            if not len(model):
                raise ValueError(f"The ensemble has no model for {group[key][0]}.")
            predictions = _predict_learners(
                _trees_by_kind(model["trees"][0].values), _to_matrix(group, features)
            )
            nulls = pa.nulls(len(group), pa.float64())
            columns = [
                *group.drop_columns("_share").columns,
                *(predictions.get(kind, nulls) for kind in LEARNER_KINDS),
                *(
                    pa.repeat(model[name][0], len(group))
                    for name in (*WEIGHT_COLUMNS, "meta_rows")
                ),
            ]
            return pa.table(columns, names=output_schema.names)

        cogrouped = salted_df.groupBy(key, "_share").cogroup(
            replicated_models_df.groupBy(key, "_share")
        )
        return cogrouped.applyInArrow(predict_group, output_schema).withColumn(
            "predicted_fc", expr(BLEND_SQL)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models table, then the manifest, which serves as the commit marker."""
        publish(self.models, f"{path}/models")
        manifest = {"key": self.key, "features": list(self.features)}
        FileSystem(spark, path).write_json(f"{path}/{MANIFEST_FILE}", manifest)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written keyed ensemble exists at ``path``."""
        return FileSystem(spark, path).exists(f"{path}/{MANIFEST_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved ensemble. Its feature columns are resolved by name."""
        manifest = FileSystem(spark, path).read_json(f"{path}/{MANIFEST_FILE}")
        return cls(**manifest, models=StoredTable(spark, f"{path}/models").read())


def fit_keyed_ensemble(
    train_df: DataFrame,
    key: str,
    training_cols: TrainingColumns,
    learners: Sequence[Learner],
) -> KeyedEnsemble:
    """Fit one ensemble per key on that key's rows. Raise if any key has too few or too many rows."""
    architecture_name([learner.kind for learner in learners])
    time_col = training_cols.time
    features = training_cols.features
    label_col = training_cols.label
    require_columns(train_df, [time_col, *features, label_col])
    input_df = train_df.select(key, time_col, *features, label_col)
    folds_df = broadcast_if_small(
        expanding_folds(input_df, [key], STACKING_FOLDS, time_col)
    )
    row_counts_df = (
        input_df.groupBy(key).count().join(folds_df.where("fold_no = 1"), key, "left")
    )
    require_no_violations(
        row_counts_df.where(f"fold_no IS NULL OR count > {MAX_ROWS_PER_TASK}").select(
            key, "count"
        ),
        f"A model needs over {STACKING_FOLDS} hours and at most {MAX_ROWS_PER_TASK} rows.",
    )
    output_schema = StructType(
        [input_df.schema[key], *StructType.fromDDL(FITTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def fit_group(group: pa.Table) -> pa.Table:
        """Return one key's refitted trees and the Gram sums of its out-of-fold predictions."""
        group = group.sort_by(time_col)
        feature_matrix = _to_matrix(group, features)
        labels = group[label_col].to_numpy()
        fold_ends = np.bincount(group["fold_no"].to_numpy()).cumsum()
        train_sets = [
            BinnedDataset(feature_matrix[:end], labels[:end]) for end in fold_ends
        ]
        fits_by_kind = {
            learner.kind: fit_per_dataset(train_sets, learner) for learner in learners
        }
        *fold_models, refit = (
            dict(zip(fits_by_kind, trees)) for trees in zip(*fits_by_kind.values())
        )
        gram = 0
        for fold_model, start, end in zip(fold_models, fold_ends, fold_ends[1:]):
            predictions, ones = _predict_learners(
                fold_model, feature_matrix[start:end]
            ), np.ones(end - start)
            columns = [
                ones,
                *(predictions.get(kind, 0 * ones) for kind in LEARNER_KINDS),
                labels[start:end],
            ]
            augmented_matrix = np.column_stack(columns)
            gram += augmented_matrix.T @ augmented_matrix
        result = {
            "sums": gram[np.triu_indices(len(gram))],
            "trees": [
                {"kind": kind} | tree._asdict()
                for kind in refit
                for tree in refit[kind]
            ],
        }
        return pa.Table.from_pylist(
            [{key: group[key][0].as_py()} | result], arrow_schema
        )

    fold_starts_df = folds_df.groupBy(key).agg(
        *alias_all(_starts="collect_list(validation_start)")
    )
    # The row's validation fold, or 0 if it is never held out. Fold k trains on rows with fold_no < k.
    fold_no_expr = f"size(filter(_starts, _start -> _start <= {time_col})) AS fold_no"
    with_fold_df = input_df.join(broadcast_if_small(fold_starts_df), key).selectExpr(
        *input_df.columns, fold_no_expr
    )
    fitted_df = (
        repartition_for_compute(with_fold_df, [key], TASKS_PER_CORE)
        .groupBy(key)
        .applyInArrow(fit_group, output_schema)
    )
    solved_df = fitted_df.select(
        key,
        "trees",
        *alias_all(meta_rows="bigint(sums[0])", solution=non_negative_blend("sums")),
    )
    used_kinds = {learner.kind for learner in learners}
    weight_exprs = {
        f"weight_{kind}": f"solution[{i}]" if kind in used_kinds else "double(NULL)"
        for i, kind in enumerate(LEARNER_KINDS, 1)
    }
    models_df = solved_df.select(key, "trees", "meta_rows", *alias_all(**weight_exprs))
    return KeyedEnsemble(key, features, materialize(models_df))
