"""Backtests of fixed window pairs, without a grid search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import backtest, bars, holdout, in_sample
from barlab.operators.requests import run_backtest_requests
from barlab.operators.series import pack
from barlab.operators.skew import prefilter_symbols
from barlab.plans import inputs
from barlab.settings import DEFAULT_STUDY, get_study_start_date
from barlab.sources.tables import read_table


def backtest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 20/60 rule daily over five years, with and without the Wilder RSI gate."""
    series = inputs.load_trading_series(spark, data_dir)
    return backtest.backtest_pair(
        series, DEFAULT_STUDY.default_pair, DEFAULT_STUDY.rsi_limit
    ).selectExpr("symbol", "gated", "trade_date", "signal", "held", "strategy_ret")


def backtest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 20/60 rule per train/test split, with and without the simple RSI gate."""
    return holdout.backtest_splits(inputs.split_rows(spark, data_dir))


def backtest_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a five-year backtest per user request, using its symbol, windows and gate setting."""
    requests = read_table(spark, data_dir, "backtest_requests")
    closes = bars.get_valid_closes(
        prefilter_symbols(inputs.loads(spark, data_dir), requests)
    )
    return run_backtest_requests(
        requests,
        pack(
            in_sample.prepare_trading_days(
                bars.filter_since(closes, get_study_start_date())
            )
        ),
    )


def buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's five-year buy-and-hold return, volatility and Sharpe ratio."""
    return in_sample.buy_and_hold(inputs.load_trading_days(spark, data_dir))


def trade_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20/60 rule's trades over five years, each from a buy signal to the next sell."""
    return backtest.extract_trades(
        bars.filter_since(inputs.closes(spark, data_dir), get_study_start_date())
    )
