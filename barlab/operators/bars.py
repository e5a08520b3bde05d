"""Deduplicate and validate raw loads to produce daily bars.

A *load* is one delivered version of a bar; a day may have any number of them. A *bar* is the
latest version, if valid, so a symbol has at most one per day. All per-symbol work starts from bars.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.values import double, finite_or_null, is_finite
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.frames import (
    aggregate,
    with_expr_columns,
    get_latest_by_key,
    require_columns,
    repartition_by_keys,
)
from barlab.session import get_parallelism
from barlab.settings import BASE_LEVEL, NOMINAL_VOLUME

DAY = ["symbol", "trade_date"]
VERSION_COLUMNS = ["loaded_at", "bar_id"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
OHLCV = [*PRICE_COLUMNS, "volume"]
LOAD_COLUMNS = [*DAY, *VERSION_COLUMNS, *OHLCV]

HAS_BAR_KEY = "(symbol IS NOT NULL AND trade_date IS NOT NULL)"
IS_COMPLETE = f"(volume IS NOT NULL AND {' AND '.join(map(is_finite, PRICE_COLUMNS))})"
IS_VALID_BAR = f"({IS_COMPLETE} AND close_price > 0)"

LOADS_PER_TASK = 500_000


def filter_since(df: DataFrame, start: date) -> DataFrame:
    """Keep rows dated ``start`` or later. For bars, Spark pushes this down to the loads scan."""
    return df.where(f"trade_date >= DATE '{start.isoformat()}'")


def get_latest_versions(loads: DataFrame) -> DataFrame:
    """Return the latest load for each symbol and day, whether or not it is valid."""
    return get_latest_by_key(loads.where(HAS_BAR_KEY), DAY, VERSION_COLUMNS)


def get_valid_bars(loads: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and day if valid, with no fallback to older versions."""
    require_columns(loads, LOAD_COLUMNS, "the table of loads")
    return (
        get_latest_versions(loads.selectExpr(*LOAD_COLUMNS))
        .where(IS_VALID_BAR)
        .selectExpr(*DAY, *OHLCV)
    )


def select_close_versions(loads: DataFrame) -> DataFrame:
    """Select key, version and close from loads with a bar key. Invalid loads get a null close."""
    require_columns(loads, LOAD_COLUMNS, "the table of loads")
    close_expr = f"if({IS_VALID_BAR}, close_price, NULL) AS close_price"
    return loads.where(HAS_BAR_KEY).selectExpr(*DAY, *VERSION_COLUMNS, close_expr)


def get_valid_closes(loads: DataFrame) -> DataFrame:
    """Return the same closes as ``get_valid_bars`` without shuffling unused columns."""
    versions = with_expr_columns(
        select_close_versions(loads), version=_version_sort_key(loads)
    )
    latest_closes = aggregate(versions, DAY, close_price="max_by(close_price, version)")
    return latest_closes.where("close_price IS NOT NULL")


def _version_sort_key(loads: DataFrame) -> str:
    """Build a numeric sort key that orders loads by ``VERSION_COLUMNS``, with nulls first.

    Unlike a struct, the key is fixed-width, so Spark can use hash aggregation and avoid a sort.
    """
    if dict(loads.dtypes)["loaded_at"] == "timestamp":
        micros = "unix_micros(loaded_at)"
    else:
        micros = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at)"
    timestamp_key = f"CAST(coalesce({micros}, {1 - 10**18}) AS DECIMAL(18, 0))"
    return f"{timestamp_key} * {2**64}BD + coalesce(bar_id, {-(2**63)})"


def partition_closes_by_symbol(bars: DataFrame) -> DataFrame:
    """Repartition closes by symbol so indicators, search and reports share a single shuffle."""
    return repartition_by_keys(bars.selectExpr(*DAY, "close_price"), "symbol")


def with_bar_index(bars: DataFrame) -> DataFrame:
    """Add ``pos``, the zero-based index of each bar in its symbol's history."""
    return bars.selectExpr(*DAY, f"{SYMBOL_WINDOW.position} AS pos", *OHLCV)


def summarize_load_quality(
    loads: DataFrame, loads_per_task: int = LOADS_PER_TASK
) -> DataFrame:
    """Count duplicates, missing values, invalid closes and conflicting versions per symbol.

    The grouping key is nearly unique, so the loads are counted first to size the shuffle.
    The key is salted with ``lane`` to avoid skew when a single day has millions of versions.
    """
    require_columns(loads, ["bar_id", *DAY, *OHLCV], "the table of loads")
    n_tasks = max(
        get_parallelism(loads.sparkSession), math.ceil(loads.count() / loads_per_task)
    )
    salted_loads = loads.selectExpr(
        *DAY,
        "bar_id",
        f"int(pmod(xxhash64(bar_id), {n_tasks})) AS lane",
        f"{IS_COMPLETE} AS complete",
        f"{finite_or_null('close_price')} AS close",
    )
    versions = aggregate(
        salted_loads.repartition(n_tasks, *DAY, "lane"),
        [*DAY, "lane", "bar_id"],
        copies="count(*)",
        complete="bool_and(complete)",
        close="max(close)",
    )
    partial_stats = aggregate(
        versions,
        [*DAY, "lane"],
        n_rows="sum(copies)",
        n_versions="count(*)",
        n_incomplete="count_if(NOT complete)",
        n_bad_close="count_if(close <= 0)",
        lowest="min(close)",
        highest="max(close)",
    )
    daily_stats = aggregate(
        partial_stats.repartition(n_tasks, *DAY),
        DAY,
        n_rows="sum(n_rows)",
        n_versions="sum(n_versions)",
        n_incomplete="sum(n_incomplete)",
        n_bad_close="sum(n_bad_close)",
        conflicting="min(lowest) != max(highest)",
    )
    return aggregate(
        daily_stats,
        ["symbol"],
        n_rows="sum(n_rows)",
        n_repeats="sum(n_rows - n_versions)",
        n_no_date="sum(if(trade_date IS NULL, n_versions, 0))",
        n_incomplete="sum(n_incomplete)",
        n_bad_close="sum(n_bad_close)",
        n_dates="count(trade_date)",
        n_repeated_dates="count_if(trade_date IS NOT NULL AND n_versions > 1)",
        n_conflicting_dates="count_if(trade_date IS NOT NULL AND conflicting)",
    )


def estimate_monthly_coverage(loads: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows per month and estimate distinct symbols and symbol-days with HyperLogLog.

    Each task shuffles two sketches of ``2 ** precision`` registers per month. The standard error
    at the default precision is 0.8%.
    """
    sketches = aggregate(
        with_expr_columns(
            loads.where(HAS_BAR_KEY), month_start="trunc(trade_date, 'month')"
        ),
        ["month_start"],
        n_rows="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {precision})",
        symbol_days=f"hll_sketch_agg(xxhash64(symbol, trade_date), {precision})",
    )
    # The self-union forces a register-only estimate, which is independent of row order.
    estimates = [
        f"hll_sketch_estimate(hll_union({name}, {name})) AS approx_{name}"
        for name in ("symbols", "symbol_days")
    ]
    return sketches.selectExpr("month_start", "n_rows", *estimates)


def build_calendar_spine(bars: DataFrame) -> DataFrame:
    """Return every calendar day from a symbol's first bar to its last, forward-filling closes."""
    date_ranges = with_expr_columns(
        partition_closes_by_symbol(bars),
        through=f"coalesce({SYMBOL_WINDOW.following('trade_date')} - 1, trade_date)",
    )
    days = with_expr_columns(
        date_ranges, age="explode(sequence(0, datediff(through, trade_date)))"
    )
    return days.selectExpr(
        "symbol",
        "trade_date + age AS calendar_date",
        "age = 0 AS has_bar",
        "close_price AS last_close",
    )


def bars_from_marks(marks: DataFrame, volume: int = NOMINAL_VOLUME) -> DataFrame:
    """Build bars from a close-only series, using each day's latest mark for all OHLC prices."""
    latest_marks = aggregate(
        marks.where(HAS_BAR_KEY), DAY, close="max_by(close_price, mark_id)"
    )
    return latest_marks.where(f"{is_finite('close')} AND close > 0").selectExpr(
        *DAY, *(f"close AS {price}" for price in PRICE_COLUMNS), f"{volume}L AS volume"
    )


def levels_from_point_changes(
    point_changes: DataFrame, base: float = BASE_LEVEL
) -> DataFrame:
    """Accumulate deduplicated point changes into daily price levels. Invalid changes count as 0."""
    deduplicated = aggregate(
        point_changes.where("symbol IS NOT NULL AND step_date IS NOT NULL"),
        ["symbol", "step_date", "step_id"],
        points=f"coalesce(max({finite_or_null('points')}), 0D)",
    )
    daily_changes = aggregate(
        deduplicated, ["symbol", "step_date"], day_points="sum(points)"
    )
    running_total = TimeSeriesWindow(("symbol",), "step_date").running(
        "sum(day_points)"
    )
    return with_expr_columns(
        daily_changes, price_level=f"{double(base)} + {running_total}"
    )


def union_with_vendor_fallback(
    local_bars: DataFrame, files: DataFrame, vendor_bars: DataFrame
) -> DataFrame:
    """Union local bars with vendor bars for symbols not in ``files``, tagged by ``source``.

    The fallback depends on whether a symbol has a file, even one with no bars. A corrupt file must
    surface as missing data rather than be silently replaced, and a history must not mix sources.
    """
    fallback = vendor_bars.where(IS_VALID_BAR).join(
        files.select("symbol").distinct(), "symbol", "left_anti"
    )
    return local_bars.selectExpr(*DAY, "'local' AS source", *OHLCV).unionByName(
        fallback.selectExpr(*DAY, "'vendor' AS source", *OHLCV)
    )
