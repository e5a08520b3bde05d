"""SQL literals, and checks and conversions for scalar values."""

from __future__ import annotations

from collections.abc import Iterable


def double(value: float) -> str:
    """Build a double literal. Without the suffix, Spark SQL parses ``0.8`` as a decimal."""
    return f"{float(value)!r}D"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def is_finite(number: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"coalesce(abs({number}) < double('inf'), false)"


def finite_or_null(number: str) -> str:
    """Replace non-finite values with null."""
    return f"if({is_finite(number)}, {number}, NULL)"


def truncate_to_bigint(number: str) -> str:
    """Truncate a double to a bigint; null if it is out of range."""
    limit = double(2**63)
    return f"if({number} >= -{limit} AND {number} < {limit}, try_cast({number} AS BIGINT), NULL)"
