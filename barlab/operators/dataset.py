"""Prepare the classifier's dataset: chronological train/test split, labels, scaling and samples.

Scalers are fitted on training rows only, to avoid data leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlab.functions.values import array, double
from barlab.functions.windows import SYMBOL_WINDOW, SYMBOL_SPLIT_WINDOW
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.settings import FEATURES, DEFAULT_STUDY, StudyConfig

INPUT_COLUMNS = [f"{feature}_z" for feature in FEATURES]
SCALER_COLUMNS = [
    f"{feature}_{stat}" for feature in FEATURES for stat in ("mean", "scale")
]

# Features with a standard deviation below this are treated as constant and get a scale of 1.
_MIN_SCALE = 1e-10


def with_split(features: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Split each symbol's rows chronologically: the first ``n_train`` are train, the rest test.

    ``split_pos`` is the row index within a split. ``label`` is 1 if the split's next close is
    higher. ``anchor`` flags rows that produce a sample: those with a full lookback and a next row
    in their split. Test anchors are flagged as ``evaluated`` and used to compare all strategies.
    """
    indexed = with_expr_columns(
        features,
        pos=SYMBOL_WINDOW.position,
        n_rows=f"int({SYMBOL_WINDOW.overall('count(*)')})",
        next_close=SYMBOL_WINDOW.following("close_price"),
    )
    with_train_size = with_expr_columns(
        indexed, n_train=f"int(n_rows * {double(study.train_share)})"
    )
    split_features = with_expr_columns(
        with_train_size,
        split="if(pos < n_train, 'train', 'test')",
        split_pos="if(pos < n_train, pos, pos - n_train)",
        has_next="pos + 1 NOT IN (n_train, n_rows)",
    )
    is_anchor = f"has_next AND split_pos >= {study.training.lookback}"
    return with_expr_columns(
        split_features,
        label="if(has_next AND next_close > close_price, 1, 0)",
        anchor=is_anchor,
        evaluated=f"{is_anchor} AND split = 'test'",
    ).drop("next_close", "has_next")


def count_rows_by_stage(bars: DataFrame, split_features: DataFrame) -> DataFrame:
    """Count each symbol's bars and its feature, train, test and evaluation rows."""
    bar_stats = aggregate(
        bars,
        ["symbol"],
        n_bars="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    count_exprs = {
        "n_features": "count(*)",
        "n_train": "count_if(split = 'train')",
        "n_test": "count_if(split = 'test')",
        "n_eval": "count_if(evaluated)",
    }
    stage_stats = aggregate(
        split_features,
        ["symbol"],
        **count_exprs,
        eval_first_date="min(if(evaluated, trade_date, NULL))",
        eval_last_date="max(if(evaluated, trade_date, NULL))",
    )
    return bar_stats.join(stage_stats.hint("shuffle_hash"), "symbol", "left").fillna(
        0, list(count_exprs)
    )


def _scaler_agg_exprs() -> dict[str, str]:
    return {
        f"{feature}_{stat}": f"{agg_func}(if(split = 'train', {feature}, NULL))"
        for feature in FEATURES
        for stat, agg_func in (("mean", "avg"), ("scale", "stddev_pop"))
    }


def _handle_zero_scales(df: DataFrame) -> DataFrame:
    scale_columns = [f"{feature}_scale" for feature in FEATURES]
    return with_expr_columns(
        df, **{s: f"if({s} < {double(_MIN_SCALE)}, 1D, {s})" for s in scale_columns}
    )


def fit_scalers(df: DataFrame) -> DataFrame:
    """Compute ``SCALER_COLUMNS`` per symbol: training means and population standard deviations."""
    return _handle_zero_scales(
        aggregate(df.where("split = 'train'"), ["symbol"], **_scaler_agg_exprs())
    )


def unpivot_scalers(scalers: DataFrame) -> DataFrame:
    """Unpivot scalers into one row per symbol and feature."""
    stack_args = ", ".join(f"'{name}', {name}_mean, {name}_scale" for name in FEATURES)
    return scalers.selectExpr(
        "symbol", f"stack({len(FEATURES)}, {stack_args}) AS (feature, mean, scale)"
    )


def standardize(df: DataFrame) -> DataFrame:
    """Add z-scored ``INPUT_COLUMNS`` to feature rows that already have ``SCALER_COLUMNS``."""
    return with_expr_columns(
        df, **{f"{n}_z": f"({n} - {n}_mean) / {n}_scale" for n in FEATURES}
    )


def fit_and_standardize(df: DataFrame) -> DataFrame:
    """Fit and apply the scalers in one pass. Symbols with no training rows are dropped."""
    with_scalers = with_expr_columns(
        df,
        **{
            name: SYMBOL_WINDOW.overall(expr)
            for name, expr in _scaler_agg_exprs().items()
        },
    )
    return standardize(_handle_zero_scales(with_scalers.where("n_train > 0")))


def unpivot_features(scaled: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the inputs into one row per ``feature`` with its ``value``."""
    stack_args = ", ".join(f"'{name}', {name}_z" for name in FEATURES)
    return scaled.selectExpr(
        *id_columns, f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)"
    )


def pack_splits(scaled: DataFrame) -> DataFrame:
    """Return one row per symbol and split, with date-ordered ``steps`` and ``inputs`` arrays."""
    step_struct = f"struct(trade_date, anchor, label, {array(INPUT_COLUMNS)} AS inputs)"
    packed = aggregate(
        scaled,
        SYMBOL_SPLIT_WINDOW.keys,
        steps=f"sort_array(collect_list({step_struct}))",
    )
    return with_expr_columns(packed, inputs="steps.inputs")


def build_sequences(scaled: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Return one row per sample, with the rows preceding its anchor as ``inputs``, oldest first.

    This duplicates every row ``lookback`` times, so use it for export only. Training and scoring
    shuffle the original rows and build the sequences within each task.
    """
    lookback = study.training.lookback
    exploded = pack_splits(scaled).selectExpr("*", "posexplode(steps) AS (i, step)")
    return exploded.where("step.anchor").selectExpr(
        "symbol",
        "step.trade_date",
        "split",
        f"slice(inputs, i - {lookback} + 1, {lookback}) AS inputs",
        "step.label",
    )
