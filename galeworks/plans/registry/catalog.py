"""Model registry: lookup, scoring, registration and alias management."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import batched
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    expr,
    greatest,
    lit,
    row_number,
    size,
    substr,
)

from galeworks.errors import SnapshotError
from galeworks.functions import alias_all
from galeworks.functions.clock import utc_literal
from galeworks.operators.dedupe import keep_greatest
from galeworks.operators.keyed_stacking import KeyedEnsemble
from galeworks.operators.least_squares import linear_prediction
from galeworks.operators.ordered import with_global_row_number
from galeworks.operators.rules import require_columns
from galeworks.operators.stacking import Ensemble
from galeworks.plans.columns import FEATURE_COLUMNS
from galeworks.plans.registry.runs import VERSION_ORDER, resolve_metrics
from galeworks.runtime import run_concurrently, materialize, create_small_df
from galeworks.sources.files import FileSystem
from galeworks.sources.landed import SCHEMAS, read_table, table_path
from galeworks.sources.stored import PartitionSpec, StoredTable

CHAMPION_ALIAS = "champion"
MAX_CONCURRENT_ARTIFACTS = 8
MODEL_COLUMNS = [
    "state",
    "version",
    "run_id",
    "training_end",
    "num_features",
    "scorable",
    "model",
]


class Catalog:
    """A read-only view of the landed model tables."""

    def __init__(self, spark: SparkSession, data_dir: str | None) -> None:
        self.spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read ``model_versions``, ``alias_events`` or ``run_records``."""
        return read_table(self.spark, self._data_dir, name)

    def models(self) -> DataFrame:
        """Return all versions with ``missing_features``, ``scorable`` and a ``model`` for ``score``.

        Linear model weights are aligned to ``FEATURE_COLUMNS``, with 0 for unused features, so
        predictions do not depend on the order in which a model lists its features.
        """
        versions_df = self.table("model_versions")
        weight_exprs = (
            f"coalesce(get(weights, int(array_position(feature_names, '{name}')) - 1), 0)"
            for name in FEATURE_COLUMNS
        )
        artifact_field = ", artifact" if "artifact" in versions_df.columns else ""
        missing_features = array_except("feature_names", lit(FEATURE_COLUMNS))
        return versions_df.select(
            "*",
            *alias_all(
                missing_features=missing_features,
                scorable=size(missing_features) == 0,
                model=f"struct(array(intercept, {', '.join(weight_exprs)}) AS coefficients{artifact_field})",
            ),
        )

    def aliases(self) -> DataFrame:
        """Return the latest event per state and alias. A null version marks a removed alias."""
        return keep_greatest(
            self.table("alias_events"), ["state", "alias"], ["set_at", "event_id"]
        )

    def champions(self) -> DataFrame:
        """Return each state's current champion model, with no fallback to earlier alias events."""
        aliases_df = self.aliases().filter(col("alias") == CHAMPION_ALIAS)
        return aliases_df.join(self.models(), ["state", "version"]).select(
            *MODEL_COLUMNS, "set_at"
        )

    def scorable_champions(self) -> DataFrame:
        """Return the scorable champions, identified by ``model_version`` and ``model_run_id``."""
        scorable_df = self.champions().filter("scorable")
        return scorable_df.selectExpr(
            "state",
            "version AS model_version",
            "run_id AS model_run_id",
            "training_end",
            "model",
        )

    def with_baseline(self, models_df: DataFrame, run_id_col: str) -> DataFrame:
        """Add ``baseline_nmae_pct``, the out-of-time error logged by each model's run."""
        baselines_df = resolve_metrics(
            self.table("run_records"), ["oot_nmae_pct"]
        ).selectExpr(f"run_id AS {run_id_col}", "metric_value AS baseline_nmae_pct")
        return models_df.join(baselines_df, run_id_col, "left").select(
            *models_df.columns, "baseline_nmae_pct"
        )


class Registry(Catalog):
    """A writable catalog. New rows are stored under ``root``; landed tables are never modified.

    Artifact paths are stored relative to the root, so a copy of the directory is a working registry.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, root: str) -> None:
        super().__init__(spark, data_dir)
        self.root = root

    @classmethod
    def started_from(cls, spark: SparkSession, data_dir: str, root: str) -> Self:
        """Create a standalone registry with its own copy of the landed tables."""
        registry = cls(spark, None, root)
        if FileSystem(spark, root).names(root):
            raise SnapshotError(f"There is a registry at {root} already.")
        copy_tasks = [
            partial(registry.stored(name).publish, read_table(spark, data_dir, name))
            for name in ("model_versions", "alias_events", "run_records")
        ]
        run_concurrently(spark, *copy_tasks)
        return registry

    def stored(
        self, name: str, partition_spec: PartitionSpec | None = None
    ) -> StoredTable:
        """Return the named table under the registry root."""
        return StoredTable(self.spark, f"{self.root}/{name}", partition_spec)

    def table(self, name: str) -> DataFrame:
        """Return the union of a table's stored rows and its landed rows, if any."""
        path = self._data_dir and table_path(self._data_dir, name)
        is_landed = path and FileSystem(self.spark, path).exists(path)
        df = (
            super().table(name)
            if is_landed
            else create_small_df(self.spark, [], SCHEMAS[name])
        )
        stored_table = self.stored(name)
        if stored_table.exists():
            df = df.unionByName(stored_table.read(), allowMissingColumns=True)
        if "artifact" in df.columns:
            df = df.withColumn("artifact", concat(lit(f"{self.root}/"), "artifact"))
        return df

    def _append(self, name: str, df: DataFrame, id_col: str) -> None:
        """Append rows to a table, assigning sequential IDs after its current maximum."""
        max_id, numbered_df = run_concurrently(
            self.spark,
            lambda: self.table(name).agg(F.max(id_col)).first()[0] or 0,
            lambda: with_global_row_number(df),
        )
        with_ids_df = numbered_df.withColumn(id_col, col("position") + max_id)
        self.stored(name).append(with_ids_df.drop("position"))

    def artifacts(self, run_id: str) -> str:
        """Return the artifact directory for a run."""
        return f"{self.root}/runs/{run_id}"

    def record(self, *record_dfs: DataFrame) -> None:
        """Log records built by ``to_run_records``. If a name is logged twice, the last write wins."""
        now = utc_literal(datetime.now(UTC))
        batch_df = reduce(DataFrame.unionByName, record_dfs).withColumn(
            "logged_at", now
        )
        self._append("run_records", batch_df, "record_id")

    def register(self, trained_df: DataFrame) -> DataFrame:
        """Register each state's new model under the next version and return the registered models.

        ``trained_df`` has one row per state: ``run_id``, ``training_end``, ``feature_names``, and
        either ``weights`` and ``intercept`` or the ``artifact`` path of a model saved under the
        root. A run that is already registered keeps its version.
        """
        versions_df = self.table("model_versions")
        join_keys = ["state", "run_id"]
        max_version_df = versions_df.groupBy("state").agg(
            *alias_all(highest="max(CAST(version AS decimal(37)))")
        )
        versioned_df = (
            trained_df.join(versions_df, join_keys, "left_anti")
            .join(max_version_df, "state", "left")
            .select(
                *trained_df.columns,
                *alias_all(
                    version="string(coalesce(highest, 0) + 1)",
                    num_features="size(feature_names)",
                    registered_at=utc_literal(datetime.now(UTC)),
                ),
            )
        )
        empty_df = create_small_df(
            self.spark, [], f"{SCHEMAS['model_versions']}, artifact string"
        )
        new_versions_df = empty_df.unionByName(
            versioned_df, allowMissingColumns=True
        ).withColumn("artifact", substr("artifact", lit(len(self.root) + 2)))
        self._append("model_versions", new_versions_df, "model_id")
        return (
            self.models()
            .join(trained_df, join_keys, "left_semi")
            .select(*MODEL_COLUMNS)
        )

    def promote(self, decisions_df: DataFrame, decided_at: datetime) -> None:
        """Point the champion alias at the challengers whose ``decision`` is PROMOTE.

        An alias is updated only if it still points to the champion that the challenger beat, so
        reapplying decisions, or applying them after a newer promotion, is a no-op.
        """
        aliases_df = self.aliases()
        champions_df = self.scorable_champions().select("state", "model_version")
        alias_events_df = (
            decisions_df.filter("decision = 'PROMOTE'")
            .join(champions_df, "state", "left")
            .filter("champion_version <=> model_version")
            .join(aliases_df.filter(col("alias") == CHAMPION_ALIAS), "state", "left")
            .select(
                "state",
                *alias_all(
                    alias=lit(CHAMPION_ALIAS),
                    version="challenger_version",
                    set_at=greatest("set_at", utc_literal(decided_at)),
                ),
            )
        )
        self._append("alias_events", alias_events_df, "event_id")


def get_latest_versions(models_df: DataFrame, num_versions: int) -> DataFrame:
    """Return each state's highest ``num_versions`` versions, with ``recency`` 1 for the highest.

    Spark applies the limit within each partition before the shuffle.
    """
    version_window = Window.partitionBy("state").orderBy(expr(VERSION_ORDER).desc())
    ranked_df = models_df.withColumn("recency", row_number().over(version_window))
    return ranked_df.filter(col("recency") <= num_versions)


def list_artifact_paths(models_df: DataFrame) -> list[str]:
    """Return the models' distinct artifact paths. There is one per training run, not per state."""
    if "artifact" not in models_df.schema["model"].dataType.names:
        return []
    return sorted(
        path
        for (path,) in models_df.select("model.artifact").dropna().distinct().collect()
    )


def load_model(spark: SparkSession, path: str) -> Callable[[DataFrame], DataFrame]:
    """Load a saved ensemble or MLlib pipeline as a transform that adds ``predicted_fc``."""
    for model_cls in (Ensemble, KeyedEnsemble):
        if model_cls.is_saved(spark, path):
            return model_cls.load(spark, path).predict
    return PipelineModel.load(path).transform


def score(
    df: DataFrame,
    models_df: DataFrame,
    output_col: str = "predicted_fc",
    how: str = "inner",
) -> DataFrame:
    """Join rows to their state's scorable models and add the unclipped prediction as ``output_col``.

    Linear models are evaluated as a column expression. A training run saves one artifact for all
    its states. Artifacts are loaded and applied in batches of up to ``MAX_CONCURRENT_ARTIFACTS``.
    """
    require_columns(df, FEATURE_COLUMNS)
    joined_df = df.join(models_df, "state", how)
    linear_expr = linear_prediction("model.coefficients", FEATURE_COLUMNS)
    spark = df.sparkSession
    paths = list_artifact_paths(models_df)
    if not paths:
        return joined_df.withColumn(output_col, linear_expr).drop("model")
    needs_batching = len(paths) > MAX_CONCURRENT_ARTIFACTS
    joined_df = materialize(joined_df) if needs_batching else joined_df

    def score_with_artifact(path: str) -> DataFrame:
        input_df = joined_df.filter(col("model.artifact") == path).drop("model")
        predictions_df = load_model(spark, path)(input_df)
        return predictions_df.select(
            *input_df.columns, col("predicted_fc").alias(output_col)
        )

    result_dfs = [
        joined_df.filter("model.artifact IS NULL")
        .withColumn(output_col, linear_expr)
        .drop("model")
    ]
    for path_batch in batched(paths, MAX_CONCURRENT_ARTIFACTS):
        scored_dfs = run_concurrently(
            spark, *[partial(score_with_artifact, path) for path in path_batch]
        )
        batch_df = reduce(DataFrame.unionByName, scored_dfs)
        result_dfs.append(materialize(batch_df) if needs_batching else batch_df)
    return reduce(DataFrame.unionByName, result_dfs)


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's champion with its version, run, training end and logged baseline error."""
    catalog = Catalog(spark, data_dir)
    champions_df = catalog.champions().select(
        "state",
        "version",
        "run_id",
        "set_at",
        "training_end",
        "num_features",
        "scorable",
    )
    return catalog.with_baseline(champions_df, "run_id")
