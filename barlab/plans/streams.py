"""Plans that run each streaming job by replaying a stored table in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.operators.dataset import fit_scalers
from barlab.plans import inputs
from barlab.sources.tables import read_table
from barlab.sources.workspace import new_scratch_path
from barlab.streaming.monitor import LoadMonitor
from barlab.streaming.paper_trading import PaperTrading
from barlab.streaming.replay import replay, replay_in_load_order
from barlab.streaming.signals import CrossoverAlerts, LatestIndicators, ModelSignals
from barlab.streaming.stores import BarStore, PriceFileStore


def stream_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current valid bars, handling late, duplicate and corrected loads."""
    return replay(BarStore(spark, new_scratch_path(spark, "bar-store")), data_dir)


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest price files as they arrive, replacing a symbol's bars with each newer file."""
    return replay(
        PriceFileStore(spark, new_scratch_path(spark, "file-store")), data_dir
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest EMAs, MACD and Wilder RSI for each symbol."""
    return replay(
        LatestIndicators(spark, new_scratch_path(spark, "indicators")), data_dir
    )


def stream_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20/60 crossover buy and sell alerts, excluding those retracted by corrections."""
    return replay(CrossoverAlerts(spark, new_scratch_path(spark, "alerts")), data_dir)


def stream_paper_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20/60 paper-trading accounts, using prices as first seen to avoid look-ahead bias."""
    return replay_in_load_order(
        PaperTrading(spark, new_scratch_path(spark, "accounts")), data_dir
    )


def stream_model_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's next-day forecast using the stored network and fixed scalers."""
    scalers = fit_scalers(inputs.split_rows(spark, data_dir))
    output_path = new_scratch_path(spark, "signals")
    return replay(
        ModelSignals(spark, output_path, scalers, inputs.network(spark, data_dir)),
        data_dir,
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, late rows and incomplete rows per load date and market."""
    instruments = read_table(spark, data_dir, "instruments")
    return replay(
        LoadMonitor(spark, new_scratch_path(spark, "monitor"), instruments), data_dir
    )
