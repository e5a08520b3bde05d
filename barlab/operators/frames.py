"""Generic DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.session import get_parallelism


class InvalidInputError(ValueError):
    """Raised when an input is missing a column, is empty or has the wrong shape."""


def require_columns(rows: DataFrame, columns: Iterable[str], input_name: str) -> None:
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise InvalidInputError(
            f"{input_name} lacks the required columns {', '.join(missing)}"
        )


def require_non_empty(rows: DataFrame, error_message: str) -> None:
    if rows.isEmpty():
        raise InvalidInputError(error_message)


def with_expr_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expression strings."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **exprs: str | Column
) -> DataFrame:
    """Group by ``keys`` and compute named aggregates, given as SQL expressions or Columns."""
    agg_columns = [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]
    return rows.groupBy(*keys).agg(*agg_columns)


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by`` values.

    Partial aggregation shuffles at most one row per key from each input partition, so a key with
    millions of versions does not cause skew. Select only the required columns first, since all
    non-key columns are shuffled as one struct.
    """
    value_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    latest = aggregate(
        rows,
        keys,
        winner=f"max_by(struct({value_columns}), struct({', '.join(order_by)}))",
    )
    return latest.selectExpr(*keys, "winner.*")


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism, for reuse by downstream windows and aggregates.

    The explicit partition count stops adaptive query execution from coalescing partitions that
    are small but compute-intensive.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
