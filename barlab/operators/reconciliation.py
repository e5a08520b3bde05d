"""Reconciliation of bars across multiple sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from barlab.functions.values import array, double
from barlab.operators.bars import DAY
from barlab.operators.frames import aggregate, with_expr_columns, repartition_by_keys

# Tolerance for treating closes as equal, relative to the lowest close.
MATCH_TOLERANCE = 1e-6


def find_discrepancies(**sources: DataFrame) -> DataFrame:
    """Return the dates on which the named sources disagree, with a ``<name>_close`` column per source.

    A source covers a symbol from its first bar to its last. ``has_gap`` flags a date present in one
    source but missing from another that covers it, and ``has_conflict`` flags mismatched closes. All
    sources share one shuffle by symbol, where rows per key are bounded by the number of dates.
    """
    unioned = reduce(
        DataFrame.union,
        (
            bars.selectExpr(*DAY, "close_price", f"'{name}' AS source")
            for name, bars in sources.items()
        ),
    )
    close_aggs = {
        f"{name}_close": f"max(if(source = '{name}', close_price, NULL))"
        for name in sources
    }
    daily = aggregate(repartition_by_keys(unioned, "symbol"), DAY, **close_aggs)

    def coverage_expr(close_col: str) -> str:
        source_dates = (
            f"(if({close_col} IS NULL, NULL, trade_date)) OVER (PARTITION BY symbol)"
        )
        return f"if(trade_date >= min{source_dates} AND trade_date <= max{source_dates}, 1, 0)"

    min_close, max_close = (
        f"array_{agg}({array(close_aggs)})" for agg in ("min", "max")
    )
    return with_expr_columns(
        with_expr_columns(daily, n_covering=" + ".join(map(coverage_expr, close_aggs))),
        has_gap=f"n_covering > {' + '.join(f'int({close_col} IS NOT NULL)' for close_col in close_aggs)}",
        has_conflict=f"{max_close} - {min_close} > {double(MATCH_TOLERANCE)} * {min_close}",
    ).where("has_gap OR has_conflict")
