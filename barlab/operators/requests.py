"""Backtests whose symbol, windows and RSI filter setting come from a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlab.functions import metrics
from barlab.functions.signals import is_rsi_below
from barlab.operators.backtest import Rule
from barlab.operators.frames import with_expr_columns, repartition_by_keys
from barlab.operators.performance import summarize_returns
from barlab.operators.series import previous_day_expr, unpack, with_span_sums
from barlab.operators.skew import salt_join_inputs
from barlab.settings import DEFAULT_STUDY, StudyConfig

_RULE_KEY = ["symbol", "short_w", "long_w", "gated"]
_IS_VALID_PAIR = "coalesce(1 <= short_w AND short_w < long_w, false)"


def run_backtest_requests(
    requests: DataFrame, series: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return one row per request, with status ``ok``, ``invalid`` or ``no_data`` and unrounded metrics.

    Duplicate requests are computed once, and salting spreads a skewed symbol's rules across tasks.
    """
    normalized = with_expr_columns(requests, gated="coalesce(use_rsi_filter, false)")
    rules = normalized.where(_IS_VALID_PAIR).selectExpr(*_RULE_KEY).distinct()
    rules, series = salt_join_inputs(
        rules, series, ["symbol"], "short_w, long_w", rows_per_lane=64
    )
    join_keys = ["symbol", "lane"]
    joined = repartition_by_keys(rules, *join_keys).join(
        with_span_sums(repartition_by_keys(series, *join_keys)).hint("merge"), join_keys
    )
    daily = unpack(joined, "short_w", "long_w")
    rsi_filter = is_rsi_below(study.rsi_limit, previous_day_expr("rsi"))
    in_position = f"(NOT gated OR {rsi_filter}) AND {Rule('short_w', 'long_w').held}"
    metric_exprs = {
        "total_return": metrics.TOTAL_RETURN,
        **metrics.annual_metrics(study.periods_per_year),
    }
    totals = summarize_returns(
        with_expr_columns(daily, earned=f"if({in_position}, ret, 0D)"),
        [*_RULE_KEY, "lane"],
        "earned",
    )
    results = totals.selectExpr(
        *_RULE_KEY, *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )

    normalized, results = salt_join_inputs(
        normalized, results, _RULE_KEY, "request_id", rows_per_lane=1_000_000
    )
    status = (
        f"if({_IS_VALID_PAIR}, if(total_return IS NULL, 'no_data', 'ok'), 'invalid')"
    )
    request_results = normalized.join(results, [*_RULE_KEY, "lane"], "left")
    return request_results.selectExpr(
        "request_id", f"{status} AS status", *metric_exprs
    )
