"""In-sample parameter searches over all pairs of integer window lengths.

With thousands of pairs, exploding rows is far more expensive than multiplying a signal matrix
by the returns. Spark still cleans and sorts each history and evaluates the RSI filter; tasks
only compute the matrix product, one symbol at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barlab.functions.signals import is_rsi_below
from barlab.operators.frames import with_expr_columns
from barlab.operators.per_symbol import rows_per_symbol
from barlab.settings import (
    DENSE_GRID,
    REPORT_DECIMALS,
    DEFAULT_STUDY,
    TREND_TOLERANCE,
    ParameterGrid,
    StudyConfig,
)


class _PairScorer:
    """Score window pairs on one history by in-sample Sharpe ratio, rounded to report precision."""

    def __init__(self, days: pa.Table, max_window: int, periods: int) -> None:
        closes, ret, passes_rsi = (
            days[name].to_numpy() for name in ("close_price", "ret", "gate_open")
        )
        masked_ret = np.where(np.r_[False, passes_rsi[:-1]], ret, 0.0)
        self.n_days, self.periods = len(closes), periods
        # Row k holds the mean of the k + 1 closes before each day, or NaN if there are fewer.
        lagged_closes = sliding_window_view(
            np.r_[np.full(max_window, np.nan), closes[:-1]], self.n_days
        )
        self.means = (
            np.cumsum(lagged_closes[::-1], axis=0)
            / np.arange(1, max_window + 1)[:, None]
        )
        with np.errstate(divide="ignore", over="ignore"):
            self.terms = np.nan_to_num(
                np.column_stack([np.log1p(masked_ret), masked_ret, masked_ret**2])
            )

    def best(self, shorts: Sequence[int], longs: Sequence[int]) -> dict | None:
        """Return the top-scoring pair, if any. Break ties by smallest long, then short window."""
        shorts = np.array(shorts)
        longs = np.array(longs)
        n = self.n_days
        short_means = self.means[shorts - 1]
        thresholds = self.means[longs - 1] * (1 + TREND_TOLERANCE)
        sums = np.array(
            [
                (short_means > threshold).astype(float) @ self.terms
                for threshold in thresholds
            ]
        )
        log_growth, sum_returns, sum_squares = np.moveaxis(sums, -1, 0)
        with np.errstate(all="ignore"):
            volatility = np.sqrt(
                (sum_squares - sum_returns**2 / n) / (n - 1) * self.periods
            )
            scores = np.round(
                np.expm1(log_growth * self.periods / n) / volatility, REPORT_DECIMALS
            )
        scores[shorts >= longs[:, None]] = np.nan
        if np.isnan(scores).all():
            return None
        row, column = np.unravel_index(np.nanargmax(scores), scores.shape)
        return {
            "n_scored": np.count_nonzero(~np.isnan(scores)),
            "short_w": shorts[column],
            "long_w": longs[row],
            "sharpe": scores[row, column],
        }


def _search(
    days: DataFrame,
    fine_grid: ParameterGrid,
    study: StudyConfig,
    search_fn: Callable[[_PairScorer], list[dict]],
    schema: str,
) -> DataFrame:
    max_window = max(*fine_grid.lengths, *study.grid.lengths)
    with_rsi_flag = with_expr_columns(
        days, gate_open=is_rsi_below(study.rsi_limit)
    ).drop("rsi")
    return rows_per_symbol(
        with_rsi_flag,
        lambda history: search_fn(
            _PairScorer(history, max_window, study.periods_per_year)
        ),
        schema,
    )


def exhaustive_search(
    days: DataFrame,
    fine_grid: ParameterGrid = DENSE_GRID,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Return each symbol's best pair in ``fine_grid`` and its best score in the study's grid."""

    def search_symbol(scorer: _PairScorer) -> list[dict]:
        best = scorer.best(fine_grid.shorts, fine_grid.longs)
        coarse_best = scorer.best(study.grid.shorts, study.grid.longs)
        return (
            [{**best, "coarse_sharpe": coarse_best and coarse_best["sharpe"]}]
            if best
            else []
        )

    schema = (
        "n_scored bigint, short_w int, long_w int, sharpe double, coarse_sharpe double"
    )
    return _search(days, fine_grid, study, search_symbol, schema)


def hill_climb(
    days: DataFrame,
    fine_grid: ParameterGrid = DENSE_GRID,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """From the study's best pair, move to the best ``fine_grid`` neighbour while scores improve.

    Only pairs around the search path are scored. Each move strictly increases the score, which
    guarantees termination.
    """

    def get_neighbourhood(length: int, allowed: Sequence[int]) -> list[int]:
        return [
            n for n in (length - 1, length, length + 1) if n == length or n in allowed
        ]

    def search_symbol(scorer: _PairScorer) -> list[dict]:
        start = scorer.best(study.grid.shorts, study.grid.longs)
        if start is None:
            return []
        current, n_moves = start, 0
        while True:
            best = scorer.best(
                get_neighbourhood(current["short_w"], fine_grid.shorts),
                get_neighbourhood(current["long_w"], fine_grid.longs),
            )
            if best["sharpe"] <= current["sharpe"]:
                return [
                    {**current, "start_sharpe": start["sharpe"], "n_moves": n_moves}
                ]
            current, n_moves = best, n_moves + 1

    schema = "start_sharpe double, short_w int, long_w int, sharpe double, n_moves int"
    return _search(days, fine_grid, study, search_symbol, schema)
