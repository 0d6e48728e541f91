"""Error metrics for capacity factor predictions, as aggregates usable with any grouping.

Predictions are evaluated unclipped. Rows without ground truth are excluded, and a group with no
ground truth yields null, not zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from galeworks.functions import first_matching_label, alias_all

HAS_GROUND_TRUTH = "wind_generation_mw IS NOT NULL"


def error_metric_expressions(
    prediction: str = "predicted_fc", condition: str = HAS_GROUND_TRUTH
) -> dict[str, str]:
    """Return SQL aggregate expressions by metric name, over the rows matching ``condition``.

    ``nmae_pct`` is the mean absolute error as a percentage of those rows' maximum capacity.
    For a constant target, ``r2`` is 1 if the fit is exact up to rounding error, and 0 otherwise.
    """
    filter_clause = f"FILTER (WHERE {condition})"
    error_mw = f"{prediction} * capacidade_mw - wind_generation_mw"
    mae_mw = f"avg(abs({error_mw})) {filter_clause}"
    max_capacity = f"max(capacidade_mw) {filter_clause}"
    mse = (
        f"avg(({prediction} - target_fc) * ({prediction} - target_fc)) {filter_clause}"
    )
    return {
        "mae_mw": mae_mw,
        "nmae_pct": f"100 * {mae_mw} / {max_capacity}",
        "mae_fc_pct": f"100 * avg(abs({prediction} - target_fc)) {filter_clause}",
        "r2": f"""if(min(target_fc) {filter_clause} < max(target_fc) {filter_clause},
                     1 - try_divide({mse}, var_pop(target_fc) {filter_clause}),
                     double({mse} < 1e-26))""",
        "bias_mw": f"avg({error_mw}) {filter_clause}",
        "max_capacity_mw": max_capacity,
    }


def metric_columns(*names: str, prediction: str = "predicted_fc") -> list[Column]:
    """Return the named metrics as aliased aggregate columns."""
    expressions = error_metric_expressions(prediction)
    return alias_all(**{name: expressions[name] for name in names})


def compute_fleet_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Macro-average per-state metrics by key, weighting states equally regardless of size."""
    metric_names = ("mae_mw", "nmae_pct", "mae_fc_pct", "r2")
    by_state = scored.groupBy(*keys, "state").agg(
        *alias_all(row_count="count(*)"), *metric_columns(*metric_names)
    )
    return by_state.groupBy(*keys).agg(
        *alias_all(state_count="count(*)", row_count="sum(row_count)"),
        *alias_all(**{name: f"avg({name})" for name in metric_names}),
    )


def fold_summary_columns() -> list[Column]:
    """Return aggregates that summarize metrics across cross-validation folds."""
    return alias_all(
        nmae_pct_mean="avg(nmae_pct)",
        nmae_pct_std="stddev_pop(nmae_pct)",
        mae_fc_pct_mean="avg(mae_fc_pct)",
        r2_mean="avg(r2)",
    )


def truth_status() -> Column:
    """Return an aggregate indicating whether all, some or no rows in a group have ground truth."""
    return first_matching_label(
        AVAILABLE="count(wind_generation_mw) = count(*)",
        UNAVAILABLE_GROUND_TRUTH="count(wind_generation_mw) = 0",
        otherwise="PARTIAL_GROUND_TRUTH",
    )
