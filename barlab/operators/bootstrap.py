"""Bootstrap the statistical significance of a strategy's outperformance over buy-and-hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.operators.bars import DAY
from barlab.operators.per_symbol import random_for, rows_per_symbol
from barlab.settings import DEFAULT_STUDY

# Draw resamples in small batches so the count matrix fits in the CPU cache.
_RESAMPLE_BATCH_SIZE = 50


def _compute_sharpe_differences(
    counts: np.ndarray, returns: np.ndarray, periods: int
) -> np.ndarray:
    """Return the first column's geometric Sharpe minus the second's, per row of day ``counts``."""
    n = len(returns)
    with np.errstate(all="ignore"):
        terms = np.nan_to_num(np.hstack([np.log1p(returns), returns, returns**2]))
        log_growth, sum_returns, sum_squares = np.hsplit(counts @ terms, 3)
        sum_sq_deviations = sum_squares - sum_returns**2 / n
        sharpe = np.expm1(log_growth * periods / n) / np.sqrt(
            sum_sq_deviations / (n - 1) * periods
        )
        # Score constant returns as 0, since their variance is only floating-point noise.
        sharpe = np.where(sum_sq_deviations > 1e-12 * sum_squares, sharpe, 0.0)
        return sharpe[:, 0] - sharpe[:, 1]


def bootstrap_sharpe_difference(
    panel: DataFrame,
    strategy: str = "optimized",
    resamples: int = 1000,
    seed: int = 42,
    periods: int = DEFAULT_STUDY.periods_per_year,
) -> DataFrame:
    """Return each symbol's Sharpe difference (``edge``) and the share of resamples where it is > 0.

    This is a paired bootstrap: each resample draws the original number of days with replacement,
    keeping each day's strategy and benchmark returns together. Resamples are held as counts
    within the task and never materialized as Spark rows.
    """

    def bootstrap_symbol(days: pa.Table) -> list[dict]:
        returns = np.column_stack([days["ret"], days["benchmark_ret"]])
        n, wins = len(returns), 0
        rng = random_for(days["symbol"][0].as_py(), seed)
        for batch_start in range(0, resamples, _RESAMPLE_BATCH_SIZE):
            batch_size = min(_RESAMPLE_BATCH_SIZE, resamples - batch_start)
            draws = (
                rng.integers(n, size=(batch_size, n))
                + n * np.arange(batch_size)[:, None]
            )
            counts = np.bincount(draws.ravel(), minlength=batch_size * n).reshape(
                batch_size, n
            )
            wins += np.count_nonzero(
                _compute_sharpe_differences(counts.astype(float), returns, periods) > 0
            )
        sharpe_diff = _compute_sharpe_differences(np.ones((1, n)), returns, periods)[0]
        return [{"n_days": n, "edge": sharpe_diff, "win_share": wins / resamples}]

    daily_returns = panel.selectExpr(*DAY, f"{strategy}_ret AS ret", "benchmark_ret")
    return rows_per_symbol(
        daily_returns, bootstrap_symbol, "n_days bigint, edge double, win_share double"
    )
