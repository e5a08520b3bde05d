"""Window expressions over date-ordered time series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql.functions import expr, product


@dataclass(frozen=True)
class TimeSeriesWindow:
    """A window partitioned by ``keys`` and ordered by a date that is unique within each partition.

    With one row per day, partition size is bounded by the date range regardless of table size.
    """

    keys: tuple[str, ...]
    order: str = "trade_date"

    def _over(self, function: str, frame: str = "") -> str:
        frame_clause = f" ROWS BETWEEN {frame}" if frame else ""
        return f"{function} OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.order}{frame_clause})"

    @property
    def position(self) -> str:
        """The zero-based row number within the partition."""
        return f"({self._over('row_number()')} - 1)"

    def previous(self, value: str, offset: int = 1, default: str = "NULL") -> str:
        return self._over(f"lag({value}, {offset}, {default})")

    def following(self, value: str) -> str:
        return self._over(f"lead({value})")

    def trailing(self, agg_expr: str, n_rows: int) -> str:
        """Evaluate ``agg_expr`` over a rolling window of ``n_rows`` rows; null until it is full."""
        value = self._over(agg_expr, f"{n_rows - 1} PRECEDING AND CURRENT ROW")
        return f"if({self.position} >= {n_rows - 1}, {value}, NULL)"

    def running(self, agg_expr: str) -> str:
        """Evaluate ``agg_expr`` over all rows up to and including the current row."""
        return self._over(agg_expr, "UNBOUNDED PRECEDING AND CURRENT ROW")

    def earlier(self, agg_expr: str, n_rows: int | None = None) -> str:
        """Evaluate ``agg_expr`` over the ``n_rows`` rows before the current row (default: all)."""
        return self._over(
            agg_expr, f"{n_rows or 'UNBOUNDED'} PRECEDING AND 1 PRECEDING"
        )

    def overall(self, agg_expr: str) -> str:
        """Evaluate ``agg_expr`` over the whole partition."""
        return self._over(agg_expr, "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")

    def compounded(self, ret: str) -> Column:
        """Compute the cumulative product of ``1 + ret``.

        Returns a ``Column`` because ``product`` is not available in Spark SQL expression strings.
        """
        window = Window.partitionBy(*self.keys).orderBy(self.order)
        return product(expr(f"1 + {ret}")).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


SYMBOL_WINDOW = TimeSeriesWindow(("symbol",))
SYMBOL_SPLIT_WINDOW = TimeSeriesWindow(("symbol", "split"))
