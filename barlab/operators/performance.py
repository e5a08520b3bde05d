"""Performance metrics from daily returns: summaries, equity curves and drawdowns.

A *panel* has one row per symbol and day, and a column ``<strategy>_ret`` for each strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import product

from barlab.functions import metrics
from barlab.functions.values import array, double
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.bars import DAY
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.settings import DEFAULT_STUDY, TOLERANCE

_PERIODS_PER_YEAR = DEFAULT_STUDY.periods_per_year


def summarize_returns(
    rows: DataFrame, keys: Sequence[str], ret: str = "ret", **extra_aggs: str
) -> DataFrame:
    """Aggregate returns by key into the four columns ``functions.metrics`` needs, plus ``extra_aggs``."""
    return aggregate(
        rows,
        keys,
        n_days="count(*)",
        growth=product(F.expr(f"1 + {ret}")),
        mean=f"avg({ret})",
        deviation=f"stddev_samp({ret})",
        **extra_aggs,
    )


def unpivot_strategies(
    panel: DataFrame,
    strategies: Sequence[str],
    id_cols: Sequence[str],
    measures: Sequence[str] = ("ret",),
) -> DataFrame:
    """Unpivot the ``<strategy>_<measure>`` columns into one row per ``strategy``."""
    stack_args = ", ".join(
        f"'{strategy}', " + ", ".join(f"{strategy}_{measure}" for measure in measures)
        for strategy in strategies
    )
    return panel.selectExpr(
        *id_cols,
        f"stack({len(strategies)}, {stack_args}) AS (strategy, {', '.join(measures)})",
    )


def compute_annualized_metrics(
    panel: DataFrame,
    strategies: Sequence[str],
    keys: Sequence[str] = ("symbol",),
    periods: int = _PERIODS_PER_YEAR,
) -> DataFrame:
    """Compute each strategy's annualized return, volatility and Sharpe ratio, rounded for reporting."""
    totals = summarize_returns(
        unpivot_strategies(panel, strategies, keys), [*keys, "strategy"]
    )
    metric_exprs = metrics.annual_metrics(periods).items()
    return totals.selectExpr(
        *keys,
        "strategy",
        "n_days",
        *(f"{metrics.round_metric(expr)} AS {name}" for name, expr in metric_exprs),
    )


def compute_metrics_by_year(
    panel: DataFrame, strategies: Sequence[str], periods: int = _PERIODS_PER_YEAR
) -> DataFrame:
    """Compute each strategy's return, volatility and excess return over ``benchmark`` by calendar year."""
    daily = unpivot_strategies(
        panel, strategies, ["symbol", "year(trade_date) AS trade_year"]
    )
    keys = ["symbol", "strategy", "trade_year"]
    benchmark_growth = "max(if(strategy = 'benchmark', growth, NULL))"
    return summarize_returns(daily, keys).selectExpr(
        *keys,
        "n_days",
        f"{metrics.TOTAL_RETURN} AS year_return",
        f"{metrics.annual_volatility(periods)} AS ann_volatility",
        f"growth - {benchmark_growth} OVER (PARTITION BY symbol, trade_year) AS excess_return",
    )


def with_equity_and_drawdown(
    rows: DataFrame, prefixes: Sequence[str], timeline: TimeSeriesWindow
) -> DataFrame:
    """Add ``<prefix>equity`` and ``<prefix>drawdown`` for each ``<prefix>ret`` column.

    The starting capital of 1 is the first peak, so a loss on the first day is a drawdown.
    """
    equity = rows.withColumns(
        {f"{p}equity": timeline.compounded(f"{p}ret") for p in prefixes}
    )
    peaks = {
        p: f"greatest(1D, {timeline.running(f'max({p}equity)')})" for p in prefixes
    }
    return with_expr_columns(
        equity, **{f"{p}drawdown": f"{p}equity / {peaks[p]} - 1" for p in prefixes}
    )


def compute_variant_metrics(
    runs: DataFrame,
    timeline: TimeSeriesWindow,
    extra_cols: Sequence[str],
    periods: int,
    **count_aggs: str,
) -> DataFrame:
    """Compute ``count_aggs``, unrounded metrics and max drawdown of ``ret`` per ``timeline`` partition."""
    keys = [*timeline.keys, *extra_cols]
    metric_exprs = metrics.annual_metrics(periods)
    daily = with_equity_and_drawdown(runs, [""], timeline)
    totals = summarize_returns(daily, keys, **count_aggs, max_drawdown="min(drawdown)")
    return with_expr_columns(totals, **metric_exprs).select(
        *keys, *count_aggs, *metric_exprs, "max_drawdown"
    )


def compute_equity_curves(panel: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Compute daily return, equity and drawdown per symbol and strategy."""
    measures = ["ret", "equity", "drawdown"]
    wide = with_equity_and_drawdown(
        panel, [f"{name}_" for name in strategies], SYMBOL_WINDOW
    )
    return unpivot_strategies(wide, strategies, DAY, measures).selectExpr(
        "symbol", "strategy", "trade_date", *measures
    )


def find_drawdown_episodes(panel: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Return one row per drawdown episode, a run of consecutive days below the strategy's peak."""
    tolerance = double(TOLERANCE)
    # Gaps and islands: the running count of peak days is constant within an episode, so it serves as its ID.
    episode_ids = {
        s: SYMBOL_WINDOW.running(f"count_if({s}_drawdown >= -{tolerance})")
        for s in strategies
    }
    wide = with_expr_columns(
        with_equity_and_drawdown(
            panel, [f"{name}_" for name in strategies], SYMBOL_WINDOW
        ),
        next_date=SYMBOL_WINDOW.following("trade_date"),
        **{f"{name}_spell": expr for name, expr in episode_ids.items()},
    )
    daily = unpivot_strategies(
        wide, strategies, [*DAY, "next_date"], ["drawdown", "spell"]
    )
    drawdown_days = with_expr_columns(
        daily.where(f"drawdown < -{tolerance}"),
        depth="min(drawdown) OVER (PARTITION BY symbol, strategy, spell)",
    )
    return aggregate(
        drawdown_days,
        ["symbol", "strategy", "spell"],
        start_date="min(trade_date)",
        trough_date=f"min(if(drawdown <= depth + {tolerance}, trade_date, NULL))",
        recovery_date="max_by(next_date, trade_date)",
        n_days="count(*)",
        depth="min(drawdown)",
    ).drop("spell")


def build_equal_weight_portfolio(
    panel: DataFrame, strategies: Sequence[str]
) -> DataFrame:
    """Compute each strategy's equity and drawdown curves, weighting each day's symbols equally."""
    mean_aggs = {f"{name}_ret": f"avg({name}_ret)" for name in strategies}
    daily = aggregate(panel, ["trade_date"], n_symbols="count(*)", **mean_aggs)
    returns = unpivot_strategies(daily, strategies, ["trade_date", "n_symbols"])
    return with_equity_and_drawdown(
        returns, [""], TimeSeriesWindow(("strategy",))
    ).selectExpr("strategy", "trade_date", "n_symbols", "ret", "equity", "drawdown")


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 5000,
) -> DataFrame:
    """Compute, per key, the value count and a ``pNN`` column for each approximate percentile.

    Tasks shuffle mergeable quantile sketches with a relative rank error of ``1 / accuracy``.
    """
    probabilities = array(double(percentile / 100) for percentile in percentiles)
    summaries = aggregate(
        rows,
        keys,
        n_values=f"count({value_col})",
        quantiles=f"percentile_approx({value_col}, {probabilities}, {accuracy})",
    )
    columns = [
        f"quantiles[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(percentiles)
    ]
    return summaries.selectExpr(*keys, "n_values", *columns)
