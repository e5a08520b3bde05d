"""Aggregations across all symbols. Groups grow with the data, so none is held fully in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlab.functions.values import array
from barlab.functions.windows import TimeSeriesWindow
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.search import PAIR_COLUMNS
from barlab.settings import DEFAULT_STUDY, ParameterGrid


def with_market(df: DataFrame, instruments: DataFrame, *extra_cols: str) -> DataFrame:
    """Add each symbol's ``market`` (``unknown`` if missing) and ``extra_cols`` from ``instruments``."""
    joined_df = df.join(
        instruments.selectExpr("symbol", "market", *extra_cols), "symbol", "left"
    )
    return joined_df.fillna({"market": "unknown"})


def summarize_pairs(
    scores: DataFrame, grid: ParameterGrid = DEFAULT_STUDY.grid
) -> DataFrame:
    """Summarize each pair's scores across all symbols and count how often it ranks first.

    The median is exact. It is computed from a histogram of the published scores, whose size depends
    on their range rather than the number of symbols.
    """
    ranked_df = with_expr_columns(
        scores.where("sharpe IS NOT NULL"),
        place="row_number() OVER (PARTITION BY symbol ORDER BY sharpe DESC, long_w, short_w)",
    )
    histogram_df = aggregate(
        ranked_df, [*PAIR_COLUMNS, "sharpe"], n="count(*)", wins="count_if(place = 1)"
    )
    score_window = TimeSeriesWindow(tuple(PAIR_COLUMNS), "sharpe")
    summary_df = aggregate(
        with_expr_columns(
            histogram_df,
            through=score_window.running("sum(n)"),
            n_all=score_window.overall("sum(n)"),
        ),
        PAIR_COLUMNS,
        n_scored="sum(n)",
        n_positive="sum(if(sharpe > 0, n, 0))",
        n_best="sum(wins)",
        mean_sharpe="sum(sharpe * n) / sum(n)",
        median_sharpe="""(min(if(2 * through >= n_all, sharpe, NULL))
                          + min(if(2 * through > n_all, sharpe, NULL))) / 2""",
    )
    pairs_expr = array(f"({pair.short}, {pair.long})" for pair in grid.pairs)
    pairs_df = scores.sparkSession.sql(
        f"SELECT inline({pairs_expr}) AS (short_w, long_w)"
    )
    return pairs_df.join(summary_df, PAIR_COLUMNS, "left").fillna(
        0, ["n_scored", "n_positive", "n_best"]
    )


def summarize_strategies_by_market(
    metrics: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Average the metrics per market and strategy, and count wins over the benchmark and default."""

    def strategy_metric_expr(strategy: str, metric: str) -> str:
        return f"max(if(strategy = '{strategy}', {metric}, NULL)) OVER (PARTITION BY symbol)"

    comparison_df = with_expr_columns(
        metrics,
        beats_benchmark=f"sharpe > {strategy_metric_expr('benchmark', 'sharpe')}",
        beats_default=f"sharpe > {strategy_metric_expr('default', 'sharpe')}",
        calmer=f"ann_volatility < {strategy_metric_expr('benchmark', 'ann_volatility')}",
    )
    return aggregate(
        with_market(comparison_df, instruments),
        ["market", "strategy"],
        n_symbols="count(*)",
        mean_return="avg(ann_return)",
        mean_volatility="avg(ann_volatility)",
        mean_sharpe="avg(sharpe)",
        n_beat_benchmark="count_if(beats_benchmark)",
        n_beat_default="count_if(beats_default)",
        n_calmer="count_if(calmer)",
    )


def get_top_symbols_by_market(
    best_pairs: DataFrame, instruments: DataFrame, places: int = 10
) -> DataFrame:
    """Return each market's top symbols by Sharpe ratio. Tasks shuffle only their local top rows."""
    ranked_df = with_expr_columns(
        with_market(best_pairs.where("sharpe IS NOT NULL"), instruments, "title"),
        place="row_number() OVER (PARTITION BY market ORDER BY sharpe DESC, symbol)",
    )
    return ranked_df.where(f"place <= {places}").selectExpr(
        "market", "place", "symbol", "title", *PAIR_COLUMNS, "sharpe"
    )
