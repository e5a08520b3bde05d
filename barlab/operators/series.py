"""Packed series, which give moving averages of any length from a few additions.

A sliding window frame is summed anew for every row, and cannot take its length from a column. So
a history is packed into one array, ``days``. Beside it go the sums of the last 1, 2, 4, ... closes
at every day. Once the array is exploded again, any mean adds up one such span for each binary digit
of its length, and any earlier day is an index away, all inside one generated loop. Nothing is ever
subtracted, so a mean depends on the closes in its window alone. With one row per day, the calendar
bounds the arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.values import array
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.frames import aggregate, with_expr_columns

HELPER_COLUMNS = ("days", "i", "spans", "window_sums")
IS_LAST_DAY = "(i = size(days) - 1)"


def pack(rows: DataFrame, timeline: TimeSeriesWindow = SYMBOL_WINDOW) -> DataFrame:
    """One row per timeline, with all other columns as the date-ordered structs in ``days``."""
    placing = (*timeline.keys, timeline.order)
    fields = ", ".join(name for name in rows.columns if name not in placing)
    day = f"struct({timeline.order}, {fields})"
    return aggregate(rows, timeline.keys, days=f"sort_array(collect_list({day}))")


def _extend_window_sum(span: str, earlier: str) -> str:
    """At every day, a ``span`` of ``2 ** k`` closes plus the ``earlier`` sum just before it."""
    return f"transform({span}, (own, j) -> own + coalesce(get({earlier}, j - shiftleft(1, k)), 0D))"


def with_span_sums(series: DataFrame, *lengths: int | str) -> DataFrame:
    """Add ``spans``, whose entry ``k`` has the sum of the last ``2 ** k`` closes at every day.

    They go as far as the longest of the ``lengths`` needs, or without any to the series' end.
    ``unpack`` does this itself. Doing it earlier pays before a join that repeats a series.
    """
    if "spans" in series.columns:
        return series
    longest = (
        f"least(size(days), array_max({array(lengths)}))" if lengths else "size(days)"
    )
    doubled = f"(so_far, k) -> array_append(so_far, {_extend_window_sum('so_far[k]', 'so_far[k]')})"
    levels = f"sequence(0, greatest(length(bin({longest})) - 2, 0))"
    return with_expr_columns(
        series, spans=f"aggregate({levels}, array(days.close_price), {doubled})"
    )


def unpack(series: DataFrame, *lengths: int | str) -> DataFrame:
    """One row per day again, on which ``mean`` and ``day_before`` work.

    ``lengths`` are all that ``mean`` will be given: numbers, or columns of the series. Leave the
    ``HELPERS`` behind before the next window or shuffle, which would copy them for every row.
    """
    series = with_span_sums(series, *lengths)
    sums = [
        f"""aggregate(filter(sequence(0, size(spans) - 1), k -> getbit(bigint({name}), k) = 1),
            array_repeat(0D, 0), (so_far, k) -> {_extend_window_sum("spans[k]", "so_far")}) AS {name}"""
        for name in lengths
        if isinstance(name, str)
    ]
    if sums:
        series = with_expr_columns(series, window_sums=f"struct({', '.join(sums)})")
    # No series is empty. The outer form adds no filter for that, which would keep two readers of
    # the same series from sharing its shuffle.
    placed = series.selectExpr("*", "posexplode_outer(days) AS (i, day)")
    return placed.selectExpr(*series.columns, "i", "day.*")


def previous_day_expr(column: str) -> str:
    """The previous day's value, null on the first."""
    return f"get(days, i - 1).{column}"


def mean(length: int | str, ago: int = 0) -> str:
    """Mean of the ``length`` closes that end ``ago`` days back, null if there are fewer."""
    if isinstance(length, str):
        total = f"get(window_sums.{length}, i - {ago})"
    else:
        digits = [k for k in range(length.bit_length()) if length >> k & 1]
        total = " + ".join(
            f"get(get(spans, {k}), i - {ago + length % 2**k})" for k in digits
        )
    return f"if(i + {1 - ago} >= {length}, ({total}) / {length}, NULL)"


def with_moving_averages(
    rows: DataFrame, lengths: Sequence[int], timeline: TimeSeriesWindow = SYMBOL_WINDOW
) -> DataFrame:
    """Add ``sma_N``, the mean of the last N closes, for each length; null until there are N."""
    means = {f"sma_{length}": mean(length) for length in lengths}
    return with_expr_columns(unpack(pack(rows, timeline), *lengths), **means).drop(
        *HELPER_COLUMNS
    )
