"""Linear-time exponential smoothing with window functions, evaluated entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from barlab.functions.values import double
from barlab.functions.windows import SYMBOL_WINDOW, TimeSeriesWindow
from barlab.operators.frames import with_expr_columns

# Minimum weight within a block. Values up to 1e200 can be divided by it without overflow.
_MIN_WEIGHT = 1e-100


def with_decayed_sums(
    df: DataFrame, decay_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """For each ``name: (x, decay)``, add the column ``y[t] = decay * y[t - 1] + x[t]`` per symbol.

    Spark has no recursive window functions, but ``y[t]`` is ``decay ** t`` times the running sum of
    ``x[t] / decay ** t``. These powers would underflow a double on long series, so the exponent
    resets in blocks of many hundreds of rows, and the few block totals are carried forward.
    No history is truncated. ``df`` must have a ``pos`` column.
    """
    min_decay = min(decay for _, decay in decay_specs.values())
    block_size = max(1, int(math.log(_MIN_WEIGHT) / math.log(min_decay)))
    block_window = TimeSeriesWindow((*SYMBOL_WINDOW.keys, f"pos div {block_size}"))
    weights = {}
    within_block_sums = {}
    block_totals = {}
    decayed_sums = {}
    for name, (value_expr, decay) in decay_specs.items():
        weight_col = f"{name}_weight"
        prior_totals_col = f"{name}_blocks"
        weights[weight_col] = f"pow({double(decay)}, pos % {block_size} + 1)"
        within_block_sums[name] = (
            f"{weight_col} * {block_window.running(f'sum(({value_expr}) / {weight_col})')}"
        )
        block_totals[prior_totals_col] = SYMBOL_WINDOW.earlier(
            f"collect_list(if((pos + 1) % {block_size} = 0, {name}, NULL))"
        )
        carry_expr = f"aggregate({prior_totals_col}, 0D, (y, total) -> {double(decay**block_size)} * y + total)"
        decayed_sums[name] = f"{name} + {weight_col} * {carry_expr}"
    for column_exprs in (weights, within_block_sums, block_totals, decayed_sums):
        df = with_expr_columns(df, **column_exprs)
    return df.drop(*weights, *block_totals)
