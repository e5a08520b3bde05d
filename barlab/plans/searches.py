"""Grid searches over moving-average window pairs, and robustness checks on their results."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs.best_pairs import BestPairTable
from barlab.jobs.holdout import write_heatmaps
from barlab.operators import fine_search, heatmaps, holdout, in_sample, universe
from barlab.plans import inputs
from barlab.settings import RUN_DATE
from barlab.sources.workspace import new_scratch_path


def grid_search_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's RSI-filtered geometric Sharpe ratio over each symbol's last five years."""
    return inputs.load_grid_scores(spark, data_dir)


def best_pair_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best in-sample pair for each symbol, or a note if no pair has a score."""
    return in_sample.best_pairs(inputs.load_grid_scores(spark, data_dir))


def refresh_best_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the best pairs as of the run date, then refresh the symbols loaded since."""
    loads = inputs.loads(spark, data_dir)
    table = BestPairTable(spark, new_scratch_path(spark, "best-pairs"))
    table.refresh(loads, until=datetime.combine(RUN_DATE, time.min))
    table.refresh(loads)
    return table.read()


def grid_search_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's unfiltered arithmetic Sharpe ratio on each symbol's training set."""
    return holdout.compute_grid_scores(inputs.split_rows(spark, data_dir))


def best_pair_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best pair on the training set, for out-of-sample trading."""
    return holdout.best_pairs(grid_search_train(spark, data_dir))


def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the in-sample and training scores into short-by-long heatmap matrices."""
    return write_heatmaps(
        inputs.closes(spark, data_dir), new_scratch_path(spark, "heatmaps")
    )


def universe_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pair's in-sample scores across symbols to find parameters that generalize."""
    return universe.summarize_pairs(inputs.load_grid_scores(spark, data_dir))


def parameter_plateau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most robust pair: the one with the best-scoring grid neighbourhood."""
    return heatmaps.find_best_plateaus(inputs.load_grid_scores(spark, data_dir))


def profitable_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each heatmap's connected profitable regions to separate stable areas from outliers."""
    return heatmaps.find_profitable_regions(inputs.load_grid_scores(spark, data_dir))


def dense_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best of all integer window pairs to measure how much the coarse grid misses."""
    return fine_search.exhaustive_search(inputs.load_trading_days(spark, data_dir))


def refine_best_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hill-climb from each symbol's best pair in one-bar steps until no neighbour scores higher."""
    return fine_search.hill_climb(inputs.load_trading_days(spark, data_dir))


def rsi_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the in-sample search at several RSI thresholds to measure its sensitivity to them."""
    return in_sample.sweep_rsi_limits(inputs.load_trading_series(spark, data_dir))


def walk_forward_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each calendar year, select the best pair on all earlier data and trade it that year."""
    return holdout.walk_forward(inputs.load_features(spark, data_dir))


def train_test_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overfitting by ranking the pair selected in training on the test set."""
    return holdout.compute_score_decay(inputs.split_rows(spark, data_dir))
