"""Column expression helpers for multi-step per-row computations using Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the sum of ``term`` over an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine`` over an integer array.

    Appending to an array copies it, so long arrays are scanned in blocks. ``values`` is evaluated
    once per block and should be bound with ``let``.
    """

    def scan_block(scanned: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(values, start, _SCAN_BLOCK),
            F.slice(scanned, -1, 1),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )
        return concat(scanned, F.slice(block, 2, _SCAN_BLOCK))

    block_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK))
    return aggregate(block_starts, array(lit(0)), scan_block)
