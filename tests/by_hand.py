"""NumPy reference implementations of the model fits and metrics that SQL cannot express."""

import numpy as np
import pandas as pd

from galeworks.plans.columns import FEATURE_COLUMNS
from tests.comparing import run_sql


def read_labelled_rows(data_dir: str) -> pd.DataFrame:
    """Return labelled Gold rows sorted by state and time, with their local month and dataset role."""
    rows = run_sql("local_features", data_dir).to_pandas().dropna(subset="target_fc")
    roles = run_sql("train_oot_split", data_dir).to_pandas()[
        ["state", "date", "dataset_role"]
    ]
    return rows.merge(roles, how="left").sort_values(
        ["state", "date"], ignore_index=True
    )


def fit_ridge(rows, alpha=1.0, features=FEATURE_COLUMNS):
    """Return ridge weights and intercept, by least squares on centred data augmented with the penalty."""
    values = rows[features].to_numpy()
    target = rows["target_fc"].to_numpy()
    augmented = np.vstack(
        [values - values.mean(0), np.sqrt(alpha) * np.eye(len(features))]
    )
    weights = np.linalg.lstsq(
        augmented, np.pad(target - target.mean(), (0, len(features)))
    )[0]
    return weights, target.mean() - values.mean(0) @ weights


def predict(train, rows, alpha=1.0, features=FEATURE_COLUMNS):
    weights, intercept = fit_ridge(train, alpha, features)
    return rows[features].to_numpy() @ weights + intercept


def compute_metrics(rows, predicted):
    target = rows["target_fc"].to_numpy()
    mae_mw = np.abs(
        predicted * rows["capacidade_mw"] - rows["wind_generation_mw"]
    ).mean()
    mse = ((predicted - target) ** 2).mean()
    return {
        "mae_mw": mae_mw,
        "nmae_pct": 100 * mae_mw / rows["capacidade_mw"].max(),
        "mae_fc_pct": 100 * np.abs(predicted - target).mean(),
        "r2": 1 - mse / target.var() if np.ptp(target) else float(mse == 0),
    }


def folds(rows, num_folds):
    """Return the training and validation rows of each expanding-window fold."""
    fold_size = len(rows) // (num_folds + 1)
    starts = (
        [len(rows) - (num_folds - fold) * fold_size for fold in range(num_folds)]
        if fold_size
        else []
    )
    return [(rows[:start], rows[start : start + fold_size]) for start in starts]


def assert_close(result, expected, keys):
    """Assert that a result matches the expected records within tolerance, ignoring extra columns."""
    expected_df = pd.DataFrame(expected).sort_values(keys, ignore_index=True)
    actual_df = (
        result.toArrow()
        .to_pandas()
        .sort_values(keys, ignore_index=True)[expected_df.columns]
    )
    pd.testing.assert_frame_equal(
        actual_df, expected_df, check_dtype=False, rtol=1e-8, atol=1e-9
    )
