"""Performance metrics for a return series, assuming a risk-free rate of 0.

The expressions read four summary columns: ``n_days``, ``growth`` (the product of ``1 + r``),
``mean`` and ``deviation`` (the sample standard deviation).
"""

from __future__ import annotations

from barlab.settings import REPORT_DECIMALS

TOTAL_RETURN = "(growth - 1)"


def annual_return(periods: int) -> str:
    return f"(pow(growth, {periods} / n_days) - 1)"


def annual_volatility(periods: int) -> str:
    return f"(deviation * sqrt({periods}))"


def geometric_sharpe(periods: int) -> str:
    """Divide compound annual return by annualized volatility; null if volatility is zero."""
    return f"nanvl(try_divide({annual_return(periods)}, {annual_volatility(periods)}), NULL)"


def arithmetic_sharpe(periods: int) -> str:
    """Annualize mean over standard deviation; 0 if volatility is zero, null for a single day."""
    return f"if(deviation = 0, 0D, nanvl(try_divide(mean, deviation), NULL) * sqrt({periods}))"


def round_metric(metric: str) -> str:
    """Round a metric to the precision the in-sample study uses for reporting and ranking."""
    return f"round({metric}, {REPORT_DECIMALS})"


def annual_metrics(periods: int) -> dict[str, str]:
    """Return the three metric expressions of a performance table, keyed by column name."""
    return {
        "ann_return": annual_return(periods),
        "ann_volatility": annual_volatility(periods),
        "sharpe": geometric_sharpe(periods),
    }
