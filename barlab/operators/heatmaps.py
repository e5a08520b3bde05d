"""Reading a symbol's grid of scores as a map: its matrix, plateaus and profitable regions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlab.functions.values import array, double
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.operators.search import PAIR_COLUMNS, select_top_pair
from barlab.settings import DEFAULT_STUDY, TOLERANCE, ParameterGrid


def pivot_scores(
    scores: DataFrame, grid: ParameterGrid = DEFAULT_STUDY.grid
) -> DataFrame:
    """One row per symbol and short window, with a column ``long_N`` for each long window."""
    columns = {f"long_{n}": f"max(if(long_w = {n}, sharpe, NULL))" for n in grid.longs}
    return aggregate(scores, ["symbol", "short_w"], **columns)


def unpivot_scores(
    matrix: DataFrame, grid: ParameterGrid = DEFAULT_STUDY.grid
) -> DataFrame:
    """The non-empty cells of a matrix, as rows."""
    columns = {f"long_{n}": n for n in grid.longs}
    rows = ", ".join(f"{length}, {name}" for name, length in columns.items())
    kept = [name for name in matrix.columns if name not in columns]
    cells = matrix.selectExpr(
        *kept, f"stack({len(columns)}, {rows}) AS (long_w, sharpe)"
    )
    return cells.where("sharpe IS NOT NULL")


def _with_grid_coordinates(scores: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Cells with their row ``y`` and column ``x`` in the matrix, from 0."""
    return with_expr_columns(
        scores,
        y=f"int(array_position({array(grid.shorts)}, short_w)) - 1",
        x=f"int(array_position({array(grid.longs)}, long_w)) - 1",
    )


def find_best_plateaus(
    scores: DataFrame, grid: ParameterGrid = DEFAULT_STUDY.grid
) -> DataFrame:
    """Each symbol's scored cell whose neighbourhood of up to nine scored cells is best on average.

    Every cell hands its score to the nine places around it, which needs no self-join.
    """
    handed = with_expr_columns(
        _with_grid_coordinates(scores.where("sharpe IS NOT NULL"), grid),
        near="explode(sequence(0, 8))",
    ).selectExpr(
        "symbol",
        "y + near div 3 - 1 AS y",
        "x + near % 3 - 1 AS x",
        "near = 4 AS own",
        *PAIR_COLUMNS,
        "sharpe AS score",
    )
    plateaus = aggregate(
        handed,
        ["symbol", "y", "x"],
        short_w="max(if(own, short_w, NULL))",
        long_w="max(if(own, long_w, NULL))",
        sharpe="max(if(own, score, NULL))",
        plateau_mean="avg(score)",
        plateau_min="min(score)",
        n_cells="count(*)",
    ).where("sharpe IS NOT NULL")
    compared = with_expr_columns(
        plateaus, top="max(plateau_mean) OVER (PARTITION BY symbol)"
    )
    cell = "struct(short_w, long_w, sharpe, plateau_mean, plateau_min, n_cells)"
    return aggregate(
        compared.where(f"plateau_mean >= top - {double(TOLERANCE)}"),
        ["symbol"],
        best=f"min_by({cell}, struct(long_w, short_w))",
    ).selectExpr("symbol", "best.*")


def find_profitable_regions(
    scores: DataFrame, grid: ParameterGrid = DEFAULT_STUDY.grid
) -> DataFrame:
    """One row per connected area of positive cells, which touch by a side, with its peak.

    Neighbours in a row of the matrix form a run. A symbol's runs are then labelled in one sweep
    from the top: each takes over the regions of the runs that it touches in the row above. That
    needs neither a join nor a loop of jobs, for a grid of any size.
    """
    cells = with_expr_columns(
        _with_grid_coordinates(scores.where("sharpe > 0"), grid),
        run="x - row_number() OVER (PARTITION BY symbol, y ORDER BY x)",
    )
    runs = aggregate(
        cells,
        ["symbol", "y", "run"],
        west="min(x)",
        east="max(x)",
        cells="collect_list(struct(short_w, long_w, sharpe))",
    )
    packed = aggregate(
        runs, ["symbol"], runs="sort_array(collect_list(struct(y, west, east, cells)))"
    )
    touches = "runs[j].y = run.y - 1 AND runs[j].west <= run.east AND runs[j].east >= run.west"
    taken_over = (
        "transform(so_far, old -> if(array_contains(touched, old), size(so_far), old))"
    )
    step = f"""transform(array(filter(so_far, (old, j) -> {touches})),
        touched -> array_append({taken_over}, size(so_far)))[0]"""
    swept = with_expr_columns(
        packed, region=f"aggregate(runs, array_repeat(0, 0), (so_far, run) -> {step})"
    )
    labelled = swept.selectExpr(
        "symbol", "inline_outer(arrays_zip(region, runs))"
    ).selectExpr("symbol", "region", "inline(runs.cells)")
    return select_top_pair(
        labelled, ["symbol", "region"], mean_sharpe="avg(sharpe)"
    ).selectExpr(
        "symbol",
        *PAIR_COLUMNS,
        "sharpe AS peak_sharpe",
        "n_scored AS n_cells",
        "mean_sharpe",
    )
