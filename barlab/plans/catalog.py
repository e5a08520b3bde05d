"""Registry of named queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlab.plans import (
    backtests,
    classifier,
    holdout,
    in_sample,
    indicators,
    prices,
    searches,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        prices,
        indicators,
        backtests,
        searches,
        in_sample,
        classifier,
        holdout,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
