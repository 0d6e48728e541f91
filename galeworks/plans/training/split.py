"""Per-state split of labelled hourly data into a training window and an out-of-time (OOT) month."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    inline,
    least,
    lit,
    struct,
    when,
    year,
)

from galeworks.functions import first_matching_label, alias_all
from galeworks.functions.clock import Month, utc_literal
from galeworks.operators.folds import nested_folds
from galeworks.plans.columns import GOLD_COLUMNS, HOUR_KEY
from galeworks.plans.defaults import OOT_MONTH
from galeworks.plans.gold.features import read_labelled
from galeworks.runtime import (
    run_concurrently,
    broadcast_if_small,
    materialize,
    new_run_folder,
)
from galeworks.sources.landed import table_path
from galeworks.sources.stored import PartitionSpec, StoredTable, publish

# Training window lengths in months; None is an expanding window from a state's first hour.
COMPARED_WINDOWS = (None, 24, 12)
OUTER_FOLDS, INNER_FOLDS = 3, 5


@dataclass(frozen=True)
class Split:
    """Gold rows of the successfully split states, with ``dataset_role`` and ``dataset_label``.

    ``layout`` has one summary row per state, including rejected states. ``source`` is the path
    from which the rows can be reloaded.
    """

    rows: DataFrame
    layout: DataFrame
    month: Month
    treatment: str
    source: str

    @property
    def train(self) -> DataFrame:
        """The training rows, which precede the out-of-time month."""
        return self.rows.filter("dataset_role = 'train'")

    @property
    def oot(self) -> DataFrame:
        """The test rows of the out-of-time month."""
        return self.rows.filter("dataset_role = 'oot'")

    @property
    def states(self) -> DataFrame:
        """Row counts, last training hour and train/test dataset URIs for each split state."""
        return self.layout.filter("status = 'OK'").select(
            "state",
            "train_rows",
            "oot_rows",
            *alias_all(
                training_end="train_end",
                training_source=concat(lit(f"{self.source}#"), "train_label"),
                testing_source=lit(f"{self.source}#{oot_label(self.month)}"),
            ),
        )

    @property
    def sources(self) -> dict[str, str]:
        """The URIs of the training and OOT datasets across all states."""
        train_label_pattern = (
            f"train_wind_energy_*_{self.treatment}_up_to_{self.month.slug}"
        )
        return {
            "training": f"{self.source}#{train_label_pattern}",
            "testing": f"{self.source}#{oot_label(self.month)}",
        }

    def fingerprint(self) -> str:
        """Return an order-independent hash of the split states and their row counts."""
        row_hash = "CAST(xxhash64(state, train_rows, oot_rows) AS decimal(20))"
        return str(self.states.agg(expr(f"sum({row_hash})")).first()[0])

    def restricted_to(self, states_df: DataFrame) -> "Split":
        """Return this split filtered to the given states."""
        state_keys_df = states_df.select("state")
        return replace(
            self,
            rows=self.rows.join(state_keys_df, "state", "left_semi"),
            layout=self.layout.join(state_keys_df, "state", "left_semi"),
        )


def oot_label(month: Month) -> str:
    """Return the label of a month's out-of-time dataset."""
    return f"oot_test_wind_energy_{month.slug}"


def treatment_name(window_months: int | None) -> str:
    """The name of a training window, whose length must be a positive whole number of months."""
    if window_months is None:
        return "expanding"
    if type(window_months) is not int or window_months < 1:
        raise ValueError(
            f"A window is a positive whole number of months, not {window_months!r}."
        )
    return f"rolling_{window_months}m"


def in_training_window(month: Month, window_months: int | None) -> Column:
    """Return a predicate for the training window that ends at the start of the OOT month."""
    if window_months is None:
        return col("date") < utc_literal(month.start)
    return month.shifted(-window_months).through(month.shifted(-1)).contains("date")


def summarize_training_windows(
    labelled_df: DataFrame, month: Month, windows: Sequence[int | None]
) -> DataFrame:
    """Compute row counts, date bounds and status per state and window in a single pass."""

    def summarize_window(window_months: int | None) -> Column:
        treatment = treatment_name(window_months)
        train_date = when(in_training_window(month, window_months), col("date"))
        train_count = count(train_date)
        oot_count = count_if(month.period.contains("date"))
        history_too_short = lit(False)
        if window_months:
            history_too_short = F.min("date") > utc_literal(
                month.shifted(-window_months).start
            )
        status = first_matching_label(
            OOT_INCOMPLETE=F.max("date") < utc_literal(month.last_hour),
            NOT_COVERED=history_too_short,
            EMPTY=least(train_count, oot_count) == 0,
            otherwise="OK",
        )
        return struct(
            *alias_all(
                treatment=lit(treatment),
                train_rows=train_count,
                train_start=F.min(train_date),
                train_end=F.max(train_date),
                oot_rows=oot_count,
                status=status,
            )
        )

    summary_df = labelled_df.groupBy("state").agg(
        array(*map(summarize_window, windows)).alias("windows")
    )
    return summary_df.select("state", inline("windows"))


def split_by_time(
    labelled_df: DataFrame,
    month: Month,
    source: str,
    window_months: int | None = None,
    require_train_rows: bool = True,
) -> Split:
    """Split labelled Gold rows by time. The input is read twice, so store or materialize it first.

    A state's train label includes the UTC year and month of its first training hour. A pooled
    model can also score states with no training rows; ``require_train_rows=False`` keeps them.
    """
    treatment = treatment_name(window_months)
    train_label = format_string(
        f"train_wind_energy_%04d_%02d_{treatment}_up_to_{month.slug}",
        year("train_start"),
        F.month("train_start"),
    )
    summary_df = summarize_training_windows(labelled_df, month, [window_months])
    if not require_train_rows:
        status_expr = "if(status = 'EMPTY' AND oot_rows > 0, 'OK', status)"
        summary_df = summary_df.withColumn("status", expr(status_expr))
    has_train_rows = col("train_rows") > 0
    summary_df = broadcast_if_small(
        summary_df.withColumn("train_label", when(has_train_rows, train_label))
    )
    is_oot = month.period.contains("date")
    split_df = (
        labelled_df.filter(is_oot | in_training_window(month, window_months))
        .join(
            summary_df.filter("status = 'OK'").select("state", "train_label"), "state"
        )
        .select(
            *GOLD_COLUMNS,
            *alias_all(
                dataset_role=when(is_oot, "oot").otherwise("train"),
                dataset_label=when(is_oot, oot_label(month)).otherwise(
                    col("train_label")
                ),
            ),
        )
    )
    return Split(split_df, summary_df, month, treatment, source)


def write_split(split: Split, output_dir: str) -> Split:
    """Write the train and OOT datasets partitioned by label, plus a report of rejected states."""
    spark = split.rows.sparkSession
    split_name = f"{split.treatment}_up_to_{split.month.slug}"
    table = StoredTable(
        spark,
        f"{output_dir}/datasets/{split_name}",
        PartitionSpec("label", col("dataset_label")),
    )
    rejected_df = split.layout.filter("status != 'OK'").selectExpr(
        "state", "status AS reason"
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: table.publish(split.rows),
        lambda: publish(
            rejected_df, f"{output_dir}/reports/unsplit_states/{split_name}"
        ),
    )
    return replace(split, rows=written_df, source=table.path)


def split_history(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> Split:
    """Split the hourly history in ``data_dir`` using an expanding training window."""
    labelled_df = materialize(read_labelled(spark, data_dir))
    return split_by_time(labelled_df, month, table_path(data_dir, "hourly_history"))


def train_oot_split(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> DataFrame:
    """Write each state's expanding training set and OOT month, and return the written rows."""
    split = write_split(
        split_history(spark, data_dir, month), new_run_folder(spark, "split")
    )
    return split.rows.select(*HOUR_KEY, "dataset_role", "dataset_label", "target_fc")


def window_treatments(
    spark: SparkSession,
    data_dir: str,
    month: Month = OOT_MONTH,
    windows: Sequence[int | None] = COMPARED_WINDOWS,
) -> DataFrame:
    """Summarize each state's expanding and rolling windows, and whether its history covers them."""
    return summarize_training_windows(read_labelled(spark, data_dir), month, windows)


def temporal_folds(
    spark: SparkSession, data_dir: str, month: Month = OOT_MONTH
) -> DataFrame:
    """Split each state's training rows into nested expanding-window cross-validation folds."""
    hourly_df = materialize(read_labelled(spark, data_dir).select(*HOUR_KEY))
    eligible_states_df = summarize_training_windows(hourly_df, month, [None]).filter(
        "status = 'OK'"
    )
    train_df = hourly_df.filter(in_training_window(month, None))
    folds_df = nested_folds(train_df, ["state"], OUTER_FOLDS, INNER_FOLDS)
    return folds_df.join(eligible_states_df, "state", "left_semi")
