"""Input loaders shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.forward import FixedStrategies, fix_strategies
from barlab.model.stored import StoredNetwork, load_network
from barlab.operators import bars, dataset, in_sample, indicators, series
from barlab.settings import HISTORY_START, get_study_start_date
from barlab.sources.tables import read_table
from barlab.sources.workspace import new_scratch_path


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars")


def vendor(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the download requests and the vendor's response frames."""
    return read_table(spark, data_dir, "downloads"), read_table(
        spark, data_dir, "vendor_frames"
    )


def network(spark: SparkSession, data_dir: str) -> StoredNetwork:
    return load_network(read_table(spark, data_dir, "network_weights"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.get_valid_closes(loads(spark, data_dir))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each symbol's full price history with returns, as input for the indicators."""
    return indicators.with_returns(
        bars.partition_closes_by_symbol(closes(spark, data_dir))
    )


def load_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trading days in the five-year in-sample period."""
    return in_sample.prepare_trading_days(
        bars.filter_since(closes(spark, data_dir), get_study_start_date())
    )


def load_trading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pack(load_trading_days(spark, data_dir))


def load_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_sample.grid_scores(load_trading_series(spark, data_dir))


def load_strategy_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_sample.build_strategy_panel(load_trading_series(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature rows for the hold-out study."""
    return indicators.build_features(
        bars.filter_since(closes(spark, data_dir), HISTORY_START)
    )


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.with_split(load_features(spark, data_dir))


def load_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.fit_and_standardize(split_rows(spark, data_dir))


def fixed_strategies(spark: SparkSession, data_dir: str) -> FixedStrategies:
    """Freeze pairs and networks at the default cutoff date, then load them as a later run would."""
    output_dir = new_scratch_path(spark, "fixed")
    fix_strategies(closes(spark, data_dir), output_dir)
    return FixedStrategies(spark, output_dir)
