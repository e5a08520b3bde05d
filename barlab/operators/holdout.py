"""The hold-out study: pairs are chosen on training rows and judged on later, unseen ones.

It uses the plain RSI, searches with the gate off, and ranks pairs by their arithmetic Sharpe
ratio. A pair that never trades scores 0. Averages start afresh in each split; features do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, product

from barlab.functions import metrics
from barlab.functions.text import format_percent
from barlab.functions.values import array, double
from barlab.functions.windows import (
    SYMBOL_WINDOW,
    SYMBOL_SPLIT_WINDOW,
    TimeSeriesWindow,
)
from barlab.operators import search
from barlab.operators.backtest import (
    RULE_STRATEGIES,
    backtest_pair,
    backtest_strategies,
)
from barlab.operators.dataset import with_split
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.in_sample import with_strategy_windows
from barlab.operators.indicators import build_features
from barlab.operators.performance import unpivot_strategies, summarize_returns
from barlab.operators.search import IS_SELECTED_PAIR, PAIR_COLUMNS
from barlab.operators.series import pack, unpack
from barlab.settings import DEFAULT_STUDY, TOLERANCE, StudyConfig

STRATEGIES = (*RULE_STRATEGIES, "model")
RULE_RETURN_COLUMNS = [
    "benchmark_ret",
    "default_ret",
    "optimized_ret",
    "optimized_rsi_ret",
]

_CAPTIONS = {
    "default": "Default moving averages",
    "optimized": "Optimized moving averages",
    "optimized_rsi": "Optimized moving averages with RSI gate",
    "benchmark": "Buy and hold",
    "model": "GRU forecast",
}
_DATE_RANGE_AGGS = {"first_date": "min(trade_date)", "last_date": "max(trade_date)"}


def split_rows(bars: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """The input of most other steps here: feature rows with their split and label."""
    return with_split(build_features(bars, study), study)


def _pack_series(
    rows: DataFrame, *carried: str, timeline: TimeSeriesWindow = SYMBOL_WINDOW
) -> DataFrame:
    columns = [*timeline.keys, "trade_date", "close_price", "ret", *carried]
    return pack(rows.selectExpr(*columns), timeline)


def _with_sharpe(totals: DataFrame, study: StudyConfig) -> DataFrame:
    return search.with_scores(totals, metrics.arithmetic_sharpe(study.periods_per_year))


def compute_grid_scores(
    rows: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Every symbol's training score in every cell of the grid."""
    # A first row earns nothing. It is kept so that a symbol without training rows gets its cells.
    return _search(_pack_series(rows.where("split = 'train' OR pos = 0")), study)


def _search(training: DataFrame, study: StudyConfig) -> DataFrame:
    totals = search.aggregate_pair_totals(
        unpack(training, *study.grid.lengths), study.grid, ["symbol"]
    )
    return _with_sharpe(totals, study).selectExpr(
        "symbol", *PAIR_COLUMNS, "valid", "sharpe"
    )


def best_pairs(scores: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Each symbol's best pair, or the default pair if nothing could be scored."""
    chosen = search.with_selected_pair(scores, study.default_pair)
    return chosen.selectExpr("symbol", "choice.*").distinct()


def backtest_splits(rows: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """The default pair on each split alone, day by day, with the Sharpe ratio of the whole run."""
    run = "OVER (PARTITION BY symbol, split, gated)"
    days = with_expr_columns(
        backtest_pair(
            _pack_series(rows, "rsi", timeline=SYMBOL_SPLIT_WINDOW),
            study.default_pair,
            study.rsi_limit,
        ),
        mean=f"avg(strategy_ret) {run}",
        deviation=f"stddev_samp(strategy_ret) {run}",
    )
    sharpe = metrics.arithmetic_sharpe(study.periods_per_year)
    return days.selectExpr(
        "symbol",
        "gated",
        "trade_date",
        "split",
        "held",
        "strategy_ret",
        f"{sharpe} AS sharpe",
    )


def compute_score_decay(
    rows: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """How the pair chosen in training scores and ranks among all pairs on the test rows."""
    splits = _pack_series(
        rows.where("least(n_train, n_rows - n_train) >= 2"),
        timeline=SYMBOL_SPLIT_WINDOW,
    )
    days = unpack(splits, *study.grid.lengths)
    scores = aggregate(
        _with_sharpe(
            search.aggregate_pair_totals(days, study.grid, SYMBOL_SPLIT_WINDOW.keys),
            study,
        ),
        ["symbol", *PAIR_COLUMNS],
        sharpe="max(if(split = 'train', sharpe, NULL))",
        unseen="max(if(split = 'test', sharpe, NULL))",
    )
    compared = with_expr_columns(
        search.with_selected_pair(scores, study.default_pair),
        test_sharpe=f"max(if({IS_SELECTED_PAIR}, unseen, NULL)) OVER (PARTITION BY symbol)",
    )
    return aggregate(
        compared.selectExpr("symbol", "choice.*", "test_sharpe", "unseen"),
        ["symbol", *PAIR_COLUMNS, "sharpe", "test_sharpe"],
        best_test_sharpe="max(unseen)",
        test_rank=f"int(1 + count_if(unseen > test_sharpe + {double(TOLERANCE)}))",
    ).withColumnRenamed("sharpe", "train_sharpe")


def walk_forward(features: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """For each calendar year, choose the pair on all earlier rows and trade it through the year.

    Every pair runs once over the whole history. Its training totals for a year are the running
    totals of the years before.
    """
    yearly = search.aggregate_pair_totals(
        with_expr_columns(
            unpack(_pack_series(features), *study.grid.lengths),
            trade_year="year(trade_date)",
        ),
        study.grid,
        ["symbol", "trade_year"],
        benchmark_return="expm1(sum(log_growth))",
    )
    years = TimeSeriesWindow(("symbol", *PAIR_COLUMNS), "trade_year")
    training = with_expr_columns(
        yearly,
        year_days="n_days",
        strategy_return="expm1(log_growth)",
        **{
            name: years.earlier(f"sum({name})")
            for name in ("n_days", *search.RETURN_TERMS)
        },
    )
    chosen = search.with_selected_pair(
        _with_sharpe(training.where("n_days >= 2"), study),
        study.default_pair,
        ["symbol", "trade_year"],
    )
    return chosen.where(IS_SELECTED_PAIR).selectExpr(
        "symbol",
        "trade_year",
        "n_days AS n_train",
        "year_days AS n_days",
        *PAIR_COLUMNS,
        "sharpe AS train_sharpe",
        "strategy_return",
        "benchmark_return",
    )


def backtest_test_split(
    rows: DataFrame, pairs: DataFrame, *carried: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The rule strategies on all test rows, so that positions carry into the ``evaluated`` ones."""
    test = _pack_series(rows.where("split = 'test'"), "rsi", "evaluated", *carried)
    return _backtest_packed_series(test, pairs, carried, study)


def search_and_backtest(
    rows: DataFrame, *carried: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """``run_test_rows`` with the pairs that the training rows select, in one pass over ``rows``."""
    # Both splits are slices of one series. Behind a shuffle, it is built once.
    series = _pack_series(rows, "rsi", "evaluated", "n_train", *carried).hint(
        "rebalance", "symbol"
    )
    training = with_expr_columns(
        series, days="slice(days, 1, greatest(days[0].n_train, 1))"
    )
    test = with_expr_columns(
        series, days="slice(days, days[0].n_train + 1, size(days))"
    )
    return _backtest_packed_series(
        test, best_pairs(_search(training, study), study), carried, study
    )


def _backtest_packed_series(
    test: DataFrame, pairs: DataFrame, carried: Sequence[str], study: StudyConfig
) -> DataFrame:
    return backtest_strategies(test, pairs, study).selectExpr(
        "symbol",
        "trade_date",
        *PAIR_COLUMNS,
        "evaluated",
        "ret",
        *RULE_RETURN_COLUMNS,
        *carried,
    )


def with_model_returns(forecasts: DataFrame) -> DataFrame:
    """Trade the forecast ``signal``. The model holds nothing on its first evaluated row."""
    # Fresh forecasts bring the signal before them along, which saves a shuffle.
    fresh = "previous_signal" in forecasts.columns
    before = (
        "previous_signal" if fresh else SYMBOL_WINDOW.previous("signal", default="0")
    )
    return with_expr_columns(
        with_expr_columns(forecasts, model_held=before),
        model_ret="if(model_held = 1, ret, 0D)",
    )


def compute_hit_rates(forecasts: DataFrame) -> DataFrame:
    """Per symbol, the confusion counts and accuracy, beside that of always forecasting a rise."""
    return aggregate(
        forecasts,
        ["symbol"],
        true_up="count_if(signal = 1 AND label = 1)",
        false_up="count_if(signal = 1 AND label = 0)",
        true_down="count_if(signal = 0 AND label = 0)",
        false_down="count_if(signal = 0 AND label = 1)",
        accuracy="avg(int(signal = label))",
        up_share="avg(label)",
    )


def compounded(returns: Sequence[str]) -> dict[str, Column]:
    """For each column ``<strategy>_ret``, the aggregate of its total, ``<strategy>_return``."""
    return {
        f"{column.removesuffix('_ret')}_return": product(expr(f"1 + {column}")) - 1
        for column in returns
    }


def compute_total_returns(panel: DataFrame) -> DataFrame:
    """One row per symbol: its pair, evaluation period and the total return of each strategy."""
    totals = compounded([*RULE_RETURN_COLUMNS, "model_ret"])
    return aggregate(
        panel,
        ["symbol", *PAIR_COLUMNS],
        n_eval="count(*)",
        **_DATE_RANGE_AGGS,
        **totals,
    )


def with_captions(totals: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Add ``captions`` and ``total_texts`` to ``total_returns``, in the order of its columns."""
    strategies = [
        column.removesuffix("_ret") for column in (*RULE_RETURN_COLUMNS, "model_ret")
    ]
    return with_expr_columns(
        totals,
        captions=array(_caption_expr(strategy, study) for strategy in strategies),
        total_texts=array(
            format_percent(f"{strategy}_return") for strategy in strategies
        ),
    )


def _caption_expr(strategy: str, study: StudyConfig) -> str:
    if strategy in ("benchmark", "model"):
        return f"'{_CAPTIONS[strategy]}'"
    short, long = study.default_pair.lengths if strategy == "default" else PAIR_COLUMNS
    return f"concat('{_CAPTIONS[strategy]} (', {short}, '/', {long}, ')')"


def build_labelled_report(
    panel: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """The totals for reading: one captioned row per strategy, with the return as a percentage."""
    days = unpivot_strategies(
        panel, STRATEGIES, ["symbol", "trade_date", *PAIR_COLUMNS]
    )
    totals = summarize_returns(
        days, ["symbol", "strategy", *PAIR_COLUMNS], **_DATE_RANGE_AGGS
    )
    captions = " ".join(
        f"WHEN '{name}' THEN {_caption_expr(name, study)}" for name in STRATEGIES
    )
    return with_strategy_windows(totals, study.default_pair).selectExpr(
        "symbol",
        "strategy",
        f"CASE strategy {captions} END AS caption",
        *PAIR_COLUMNS,
        *_DATE_RANGE_AGGS,
        f"{metrics.TOTAL_RETURN} AS total_return",
        f"{format_percent(metrics.TOTAL_RETURN)} AS total_text",
    )
