"""Grid search over window pairs in a single query plan, and selection of the best pair.

Each daily row is exploded over the short windows and aggregated for all long windows at once. This
runs in one codegen stage ending in a hash aggregate, so the exploded rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.signals import is_uptrend
from barlab.functions.values import array, double
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.series import mean
from barlab.settings import TOLERANCE, ParameterGrid, WindowPair

PAIR_COLUMNS = ["short_w", "long_w"]
IS_SELECTED_PAIR = "(short_w = choice.short_w AND long_w = choice.long_w)"

# Expressions summed over each pair's daily returns. The sums are additive across periods.
RETURN_TERMS = {
    "log_growth": "coalesce(log1p(ret), double('-inf'))",
    "total": "ret",
    "squares": "ret * ret",
}


def aggregate_pair_totals(
    daily_df: DataFrame, grid: ParameterGrid, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``n_days``, the ``RETURN_TERMS`` sums and any ``extra_aggs`` per key and window pair.

    ``daily_df`` holds unpacked series. A day's ``ret`` counts toward a pair only if the pair's
    signal was active on the previous day.
    """
    exploded_df = daily_df.selectExpr(
        *keys,
        *(f"{term} AS {name}" for name, term in RETURN_TERMS.items()),
        *(f"{mean(n, ago=1)} AS mean_{n}" for n in grid.longs),
        f"{array(mean(n, ago=1) for n in grid.shorts)} AS short_means",
    ).selectExpr("*", "posexplode_outer(short_means) AS (short_at, short_mean)")
    sum_exprs = {
        f"{name}_{n}": f"sum(if({is_uptrend('short_mean', f'mean_{n}')}, {name}, 0D))"
        for n in grid.longs
        for name in RETURN_TERMS
    }
    stack_args = ", ".join(
        f"{n}, {', '.join(f'{name}_{n}' for name in RETURN_TERMS)}" for n in grid.longs
    )
    return aggregate(
        exploded_df, [*keys, "short_at"], n_days="count(*)", **sum_exprs, **extra_aggs
    ).selectExpr(
        *keys,
        "n_days",
        *extra_aggs,
        f"{array(grid.shorts)}[short_at] AS short_w",
        f"stack({len(grid.longs)}, {stack_args}) AS (long_w, {', '.join(RETURN_TERMS)})",
    )


def with_scores(totals: DataFrame, score_expr: str) -> DataFrame:
    """Add ``valid``, and ``sharpe`` computed by ``score_expr`` from totals over ``n_days``.

    The warm-up period adds zero returns to every series, so the sum-of-squares variance is safe
    from catastrophic cancellation.
    """
    moments_df = with_expr_columns(
        totals,
        valid="short_w < long_w",
        growth="exp(log_growth)",
        mean="total / n_days",
        deviation="sqrt(try_divide(squares - total * total / n_days, n_days - 1))",
    )
    return with_expr_columns(moments_df, sharpe=f"if(valid, {score_expr}, NULL)")


def select_top_pair(
    scores: DataFrame, keys: Sequence[str] = ("symbol",), **extra_aggs: str
) -> DataFrame:
    """Return the pair with the highest ``sharpe`` per key, or nulls if no pair has a score.

    Ties are broken by the smallest long window, then the smallest short window. ``n_scored`` counts
    the non-null scores, and ``extra_aggs`` defines additional aggregates.
    """
    sort_key = "if(sharpe IS NULL, NULL, struct(-sharpe, long_w, short_w))"
    best_df = aggregate(
        scores,
        keys,
        n_scored="count(sharpe)",
        best=f"min_by(struct(short_w, long_w, sharpe), {sort_key})",
        **extra_aggs,
    )
    return best_df.selectExpr(*keys, "n_scored", "best.*", *extra_aggs)


def with_selected_pair(
    scores: DataFrame, fallback: WindowPair, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add ``choice``, each key's best pair and its score, ranked by unrounded ``sharpe``.

    Scores within ``TOLERANCE`` of the maximum are tied. Ties are broken by the smallest short
    window, then the smallest long window. Keys with no scores use ``fallback``.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    flagged_df = with_expr_columns(
        scores, tied=f"sharpe >= max(sharpe) {over_clause} - {double(TOLERANCE)}"
    )
    best_expr = f"min(if(tied, struct(short_w, long_w, sharpe), NULL)) {over_clause}"
    fallback_expr = f"struct({fallback.short} AS short_w, {fallback.long} AS long_w, double(NULL) AS sharpe)"
    return with_expr_columns(
        flagged_df, choice=f"coalesce({best_expr}, {fallback_expr})"
    ).drop("tied")
