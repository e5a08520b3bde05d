"""Queries that compute technical indicators for every stored bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import indicators
from barlab.operators.bars import DAY, partition_closes_by_symbol
from barlab.operators.series import with_moving_averages
from barlab.plans import inputs
from barlab.settings import DEFAULT_STUDY


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple return and split its price change into gain and loss."""
    return inputs.load_returns(spark, data_dir).selectExpr(*DAY, "ret", "gain", "loss")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages of the close for every window length in the grid."""
    closes = partition_closes_by_symbol(inputs.closes(spark, data_dir))
    return with_moving_averages(closes, DEFAULT_STUDY.grid.lengths).drop("close_price")


def rsi_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI with simple moving averages, as used in the hold-out study."""
    return indicators.with_simple_rsi(inputs.load_returns(spark, data_dir)).selectExpr(
        *DAY, "rsi"
    )


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI with Wilder's smoothing, as used in the in-sample study."""
    return indicators.with_wilder_rsi(inputs.load_returns(spark, data_dir)).selectExpr(
        *DAY, "rsi"
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs of the close and their difference (MACD)."""
    ema_cols = [f"ema_{span}" for span in DEFAULT_STUDY.macd_spans]
    return indicators.with_macd(inputs.load_returns(spark, data_dir)).selectExpr(
        *DAY, *ema_cols, "macd"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 20 daily returns."""
    volatility_df = indicators.with_volatility(inputs.load_returns(spark, data_dir))
    return volatility_df.selectExpr(*DAY, "volatility")


def indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold-out study's complete feature rows: return, RSI, MACD and volatility."""
    return inputs.load_features(spark, data_dir)
