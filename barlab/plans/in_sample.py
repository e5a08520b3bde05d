"""Queries for the in-sample study and reports on its four strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs import in_sample as jobs
from barlab.operators import (
    bars,
    bootstrap,
    in_sample,
    performance,
    search,
    stops,
    universe,
)
from barlab.operators.backtest import RULE_STRATEGIES
from barlab.operators.bars import DAY
from barlab.operators.series import pack
from barlab.plans import inputs
from barlab.settings import get_study_start_date
from barlab.sources.tables import read_table
from barlab.sources.workspace import new_scratch_path


def in_sample_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main study end to end: load prices, search the grid and compare four strategies."""
    files = read_table(spark, data_dir, "price_files")
    output_dir = new_scratch_path(spark, "study")
    return jobs.run_study(files, *inputs.vendor(spark, data_dir), output_dir)


def watchlist_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main study on the watchlist using only local files, with a status per symbol."""
    files, symbols = (
        read_table(spark, data_dir, name) for name in ("price_files", "instruments")
    )
    return jobs.study_watchlist(files, symbols, new_scratch_path(spark, "watchlist"))


def download_and_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vendor responses to price files, run the study and return one row per ticker."""
    output_dir = new_scratch_path(spark, "download-study")
    return jobs.download_and_study(*inputs.vendor(spark, data_dir), output_dir)


def strategy_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return columns for the default, optimized, gated and buy-and-hold strategies."""
    return_cols = [f"{strategy}_ret" for strategy in RULE_STRATEGIES]
    return inputs.load_strategy_panel(spark, data_dir).selectExpr(*DAY, *return_cols)


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized return, volatility and Sharpe ratio per stored symbol and strategy."""
    return performance.compute_annualized_metrics(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES
    )


def stop_loss_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stop-losses of 5, 10 and 20 percent on each symbol's best gated strategy."""
    return stops.compare_stops(inputs.load_strategy_panel(spark, data_dir))


def sentiment_gate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of a market breadth gate on each symbol's best RSI-gated strategy."""
    closes = inputs.closes(spark, data_dir)
    instruments = read_table(spark, data_dir, "instruments")
    return jobs.study_sentiment(
        closes, instruments, new_scratch_path(spark, "sentiment")
    )


def optimization_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's grid search gain over the default pair, and the RSI gate's impact."""
    return in_sample.compute_performance_deltas(performance_table(spark, data_dir))


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the in-sample strategy comparison for funds that publish only closing prices."""
    fund_bars = bars.bars_from_marks(read_table(spark, data_dir, "close_series"))
    series = pack(
        in_sample.prepare_trading_days(
            bars.filter_since(fund_bars, get_study_start_date())
        )
    )
    return in_sample.compare_strategies(in_sample.build_strategy_panel(series))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strategy metrics by calendar year, to show whether outperformance persists."""
    return performance.compute_metrics_by_year(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES
    )


def equity_drawdown_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's daily equity and drawdown for the performance chart."""
    return performance.compute_equity_curves(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each strategy's drawdown episodes with their depth, duration and recovery."""
    return performance.find_drawdown_episodes(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES
    )


def rsi_gate_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the RSI gate's effect on the best pair: days blocked, gains missed, losses avoided."""
    return in_sample.compute_rsi_gate_effect(
        inputs.load_strategy_panel(spark, data_dir)
    )


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal of each symbol's best gated strategy as of its latest close."""
    return in_sample.get_latest_signals(inputs.load_strategy_panel(spark, data_dir))


def bootstrap_sharpe_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the optimized strategy's Sharpe ratio gain over buy-and-hold by resampling days."""
    return bootstrap.bootstrap_sharpe_difference(
        inputs.load_strategy_panel(spark, data_dir)
    )


def equal_weight_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight portfolio of all symbols per strategy, with equity and drawdown."""
    return performance.build_equal_weight_portfolio(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily return quantiles per strategy and year, across all symbols."""
    year_expr = "year(trade_date) AS trade_year"
    daily_df = performance.unpivot_strategies(
        inputs.load_strategy_panel(spark, data_dir), RULE_STRATEGIES, [year_expr]
    )
    keys = ["strategy", "trade_year"]
    return performance.approximate_quantiles(daily_df, keys, "ret", (1, 5, 50, 95, 99))


def strategy_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each strategy's risk and its wins over the benchmark and default, by market."""
    instruments = read_table(spark, data_dir, "instruments")
    return universe.summarize_strategies_by_market(
        performance_table(spark, data_dir), instruments
    )


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten symbols by the Sharpe ratio of their best gated strategy."""
    best_pairs = search.select_top_pair(inputs.load_grid_scores(spark, data_dir))
    return universe.get_top_symbols_by_market(
        best_pairs, read_table(spark, data_dir, "instruments")
    )
