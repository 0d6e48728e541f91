"""Distributed augmented Dickey-Fuller (ADF) test for many series of any length.

Each series is split into blocks by row number. One task reduces a block's regression rows to a
small triangular R factor, and a second step combines the factors of each series (tall-and-skinny
QR). The lag models are nested, so a single factor gives the residuals for every lag order.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from galeworks.operators.ordered import with_time_row_number
from galeworks.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_OBSERVATIONS = 100
CRITICAL_VALUE = -2.8615
ROWS_PER_BLOCK = 8192
RANK_TOLERANCE = 1e-9

# Polynomial coefficients, lowest power first, that map the statistic to a normal quantile below
# and above -1.61, and the range in which they are valid. From MacKinnon, "Approximate asymptotic
# distribution functions for unit-root and cointegration tests", 1994, constant-only case.
LOWER_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
UPPER_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
TAIL_BORDER = -1.61
TABULATED_RANGE = (-18.83, 2.74)


def unit_root_p_value(statistic: float) -> float:
    """Return the asymptotic p-value of an ADF statistic under the unit root null hypothesis."""
    polynomial = np.polynomial.Polynomial(
        LOWER_TAIL_COEFFICIENTS if statistic <= TAIL_BORDER else UPPER_TAIL_COEFFICIENTS
    )
    return NormalDist().cdf(polynomial(np.clip(statistic, *TABULATED_RANGE)))


def _factorize_block(block_pdf: pd.DataFrame, block_size: int) -> dict[str, np.ndarray]:
    """Return the R factor of a block's fully lagged rows, and any initial rows with fewer lags.

    Each regression row holds the intercept, the lagged level, the lagged differences and the
    current difference (the response).
    """
    block_pdf = block_pdf.sort_values("position")
    max_lag = block_pdf["max_lag"].iat[0]
    block_start = block_pdf["_block"].iat[0] * block_size
    values = block_pdf["value"].to_numpy()
    positions = block_pdf["position"].to_numpy()[1:]
    padded_diffs = np.concatenate([np.zeros(max_lag), np.diff(values)])
    lagged_diffs = np.lib.stride_tricks.sliding_window_view(padded_diffs, max_lag + 1)[
        :, ::-1
    ]
    rows = np.column_stack(
        [
            np.ones(len(lagged_diffs)),
            values[:-1],
            lagged_diffs[:, 1:],
            lagged_diffs[:, 0],
        ]
    )
    in_block = positions >= block_start
    has_all_lags = positions > max_lag + 1
    return {
        "factor": np.linalg.qr(rows[in_block & has_all_lags], mode="r").ravel(),
        "opening": rows[in_block & ~has_all_lags].ravel(),
    }


def _run_adf_test(blocks_pdf: pd.DataFrame) -> dict[str, float | None]:
    """Select the lag order by AIC on a common sample, then refit on all rows usable at that lag."""
    blocks_pdf = blocks_pdf.sort_values("_block")
    max_lag = int(blocks_pdf["max_lag"].iat[0])
    n_obs = int(blocks_pdf["row_count"].iat[0])
    stacked_factors, initial_rows = (
        np.concatenate(list(blocks_pdf[name])).reshape(-1, max_lag + 3)
        for name in ("factor", "opening")
    )
    r_factor = np.linalg.qr(stacked_factors, mode="r")
    if not np.all(
        np.abs(np.diag(r_factor)) > RANK_TOLERANCE * np.linalg.norm(r_factor, axis=0)
    ):
        return dict.fromkeys(("used_lag", "adf_statistic", "p_value"))
    n_common = n_obs - 1 - max_lag
    rss_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lag = int(
        np.argmin(n_common * np.log(rss_by_lag / n_common) + 2 * np.arange(max_lag + 1))
    )
    column_order = [0, *range(2, 2 + lag), 1, -1]
    refit_factor = np.linalg.qr(
        np.vstack([r_factor, initial_rows[lag:]])[:, column_order], mode="r"
    )
    residual_std = abs(refit_factor[-1, -1]) / np.sqrt(n_obs - 1 - lag - (lag + 2))
    statistic = np.sign(refit_factor[-2, -2]) * refit_factor[-2, -1] / residual_std
    return {
        "used_lag": lag,
        "adf_statistic": statistic,
        "p_value": unit_root_p_value(statistic),
    }


def augmented_dickey_fuller(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Test each key's series for a unit root, taking values in time order and ignoring gaps.

    The lag order is selected by AIC, up to ``12 * (n / 100) ** 0.25``. Series with fewer than
    100 observations are omitted, and a singular or perfectly fitting regression yields nulls.
    The input is read twice.
    """
    numbered_df = with_time_row_number(
        df.select(*keys, time_col, value_col), keys, time_col
    )
    replicated_df = (
        numbered_df.where(f"position_all >= {MIN_OBSERVATIONS}")
        .selectExpr(
            *keys,
            "position_all AS row_count",
            "int(ceil(12 * sqrt(sqrt(position_all / 100)))) AS max_lag",
            "position",
            f"{value_col} AS value",
        )
        .selectExpr(
            "*",
            f"""explode(sequence(
                position DIV {block_size},
                least(position + max_lag + 1, row_count) DIV {block_size})) AS _block""",
        )
    )
    metadata_cols = [*keys, "row_count", "max_lag"]
    metadata_schema = replicated_df.select(*metadata_cols).schema.toDDL()

    def reduce_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        metadata = {name: block_pdf[name].iat[0] for name in (*metadata_cols, "_block")}
        return pd.DataFrame([metadata | _factorize_block(block_pdf, block_size)])

    def test_series(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                {name: blocks_pdf[name].iat[0] for name in metadata_cols}
                | _run_adf_test(blocks_pdf)
            ]
        )

    factors_df = replicated_df.groupBy(*keys, "_block").applyInPandas(
        reduce_block,
        f"{metadata_schema}, _block bigint, factor array<double>, opening array<double>",
    )
    results_df = factors_df.groupBy(*keys).applyInPandas(
        test_series,
        f"{metadata_schema}, used_lag int, adf_statistic double, p_value double",
    )
    return results_df.withColumn("stationary", col("adf_statistic") < CRITICAL_VALUE)
