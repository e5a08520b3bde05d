"""Batch jobs that run the in-sample study on price sources and write its reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.values import array
from barlab.jobs.ingestion import ingest_quotes_once
from barlab.operators import (
    bars,
    in_sample,
    performance,
    price_files,
    quotes,
    search,
    sentiment,
)
from barlab.operators.backtest import RULE_STRATEGIES, backtest_strategies
from barlab.operators.frames import aggregate, cached, with_expr_columns
from barlab.operators.search import PAIR_COLUMNS
from barlab.operators.series import pack
from barlab.operators.skew import prefilter_symbols
from barlab.operators.universe import with_market
from barlab.settings import (
    BREADTH_PERCENTS,
    HISTORY_START,
    RUN_DATE,
    DEFAULT_STUDY,
    StudyConfig,
    get_study_start_date,
)
from barlab.sources.workspace import Workspace


def load_study_bars(
    files: DataFrame, downloads: DataFrame, frames: DataFrame, run_day: date = RUN_DATE
) -> DataFrame:
    """Load each symbol's study-period bars from its local file, or from the vendor if it has none."""
    start = get_study_start_date(run_day)
    return _add_vendor_fallback(
        price_files.parse_newest(files, start), files, downloads, frames, start
    )


def _add_vendor_fallback(
    parsed_files: DataFrame,
    files: DataFrame,
    downloads: DataFrame | None,
    frames: DataFrame | None,
    start: date,
) -> DataFrame:
    local_bars = price_files.accepted_bars(parsed_files)
    if downloads is None:
        return bars.union_with_vendor_fallback(local_bars, files, local_bars.limit(0))
    vendor_bars = quotes.get_latest_download_quotes(
        quotes.extract_quotes(downloads, frames)
    )
    return bars.union_with_vendor_fallback(
        local_bars, files, bars.filter_since(vendor_bars, start)
    )


def _build_symbol_statuses(
    expected_symbols: DataFrame, study_bars: DataFrame, results: DataFrame
) -> DataFrame:
    """Return every expected symbol with its ``status``, ``n_bars`` and result columns."""
    bar_counts = aggregate(study_bars, ["symbol"], n_bars="count(*)")
    joined = (
        expected_symbols.select("symbol").distinct().join(bar_counts, "symbol", "left")
    )
    return joined.join(results, "symbol", "left").selectExpr(
        "symbol",
        "if(n_bars IS NULL, 'no_data', if(short_w IS NULL, 'no_score', 'ok')) AS status",
        "coalesce(n_bars, 0) AS n_bars",
        *results.drop("symbol").columns,
    )


def _compare_strategies(
    study_bars: DataFrame, workspace: Workspace, study: StudyConfig
) -> DataFrame:
    """Write the scored ``grid_cells``, the daily equity ``curves`` and the ``performance`` table."""
    with cached(pack(in_sample.prepare_trading_days(study_bars, study))) as series:
        scores = (
            in_sample.grid_scores(series, study)
            .where("sharpe IS NOT NULL")
            .drop("valid")
        )
        best_pairs = search.select_top_pair(workspace.write("grid_cells", scores))
        return_columns = [f"{strategy}_ret" for strategy in RULE_STRATEGIES]
        panel = backtest_strategies(series, best_pairs, study).select(
            *bars.DAY, *PAIR_COLUMNS, *return_columns
        )
        with cached(panel):
            equity_curves = performance.compute_equity_curves(panel, RULE_STRATEGIES)
            workspace.write(
                "curves",
                with_expr_columns(equity_curves, cumulative_return="equity - 1"),
            )
            return workspace.write(
                "performance", in_sample.compare_strategies(panel, study)
            )


def run_study(
    files: DataFrame,
    downloads: DataFrame | None,
    frames: DataFrame | None,
    output: str,
    run_day: date = RUN_DATE,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run the grid search for every symbol and compare the four strategies.

    Pass None for the vendor's ``downloads`` and ``frames`` to use local files only. Writes the
    input ``bars``, the scored ``grid_cells``, the daily equity ``curves`` and the ``performance``
    table. Symbols with no data or no scored pair go to ``skipped_symbols``, where ``file_status``
    gives the reason a local file was rejected.
    """
    workspace = Workspace(files.sparkSession, output)
    start = get_study_start_date(run_day)
    expected_symbols = files.select("symbol")
    if downloads is not None:
        expected_symbols = expected_symbols.union(
            quotes.explode_requested_tickers(downloads).select("symbol")
        )
    with cached(price_files.parse_newest(files, start)) as parsed_files:
        study_bars = workspace.write(
            "bars", _add_vendor_fallback(parsed_files, files, downloads, frames, start)
        )
        metrics = _compare_strategies(study_bars, workspace, study)
        symbol_statuses = _build_symbol_statuses(
            expected_symbols, study_bars, metrics.where("strategy = 'optimized'")
        )
        skipped = symbol_statuses.where("status != 'ok'").select(
            "symbol", "status", "n_bars"
        )
        file_statuses = parsed_files.selectExpr("symbol", "status AS file_status")
        workspace.write(
            "skipped_symbols", skipped.join(file_statuses, "symbol", "left")
        )
    return metrics


def study_watchlist(
    files: DataFrame,
    symbols: DataFrame,
    output: str,
    run_day: date = RUN_DATE,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Run the study on ``symbols`` using local files only, and report a status for each symbol.

    The ``report`` lists all four strategies per symbol, with null metrics unless the status is
    ``ok``. Other statuses are ``missing_file``, the file's rejection reason, ``no_data`` in the
    study period, or ``no_score``. Symbols with those statuses are also written to
    ``skipped_symbols``; the rest appear in ``grid_cells``, ``curves`` and ``performance``.
    """
    workspace = Workspace(files.sparkSession, output)
    start = get_study_start_date(run_day)
    watchlist = symbols.select("symbol").distinct()
    parsed_files = price_files.parse_newest(
        prefilter_symbols(files, watchlist), min(start, HISTORY_START)
    )
    with cached(watchlist.join(parsed_files, "symbol", "left")) as watchlist_files:
        metrics = _compare_strategies(
            bars.filter_since(price_files.accepted_bars(watchlist_files), start),
            workspace,
            study,
        )
        study_bars_expr = f"filter(bars, bar -> bar.trade_date >= DATE '{start}')"
        symbol_strategies = watchlist_files.selectExpr(
            "symbol",
            f"explode({array(map(repr, RULE_STRATEGIES))}) AS strategy",
            "coalesce(status, 'missing_file') AS status",
            f"coalesce(array_size({study_bars_expr}), 0L) AS n_bars",
        )
        status_expr = """CASE WHEN status != 'ok' THEN status WHEN n_bars = 0 THEN 'no_data'
                         WHEN scored THEN 'ok' ELSE 'no_score' END"""
        joined = symbol_strategies.join(
            with_expr_columns(metrics, scored="true"), ["symbol", "strategy"], "left"
        )
        report = workspace.write(
            "report", with_expr_columns(joined, status=status_expr).drop("scored")
        )
    skipped = report.where("status != 'ok' AND strategy = 'benchmark'")
    workspace.write("skipped_symbols", skipped.select("symbol", "status", "n_bars"))
    return report


def study_sentiment(
    closes: DataFrame,
    instruments: DataFrame,
    output: str,
    breadth_percents: Sequence[int] = BREADTH_PERCENTS,
    run_day: date = RUN_DATE,
    study: StudyConfig = DEFAULT_STUDY,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Write each market's daily ``breadth`` and a ``report`` on the breadth-filtered best strategies.

    ``symbols`` restricts only the report. Breadth is always computed over the whole market.
    """
    workspace = Workspace(closes.sparkSession, output)
    with cached(
        bars.partition_closes_by_symbol(
            bars.filter_since(closes, get_study_start_date(run_day))
        )
    ) as histories:
        breadth = workspace.write(
            "breadth", sentiment.compute_market_breadth(histories, instruments)
        )
        selected_histories = (
            histories.where(histories["symbol"].isin(*symbols))
            if symbols
            else histories
        )
        series = with_market(
            pack(in_sample.prepare_trading_days(selected_histories, study)), instruments
        )
        panel = in_sample.build_strategy_panel(series, study)
        report = sentiment.compare_breadth_gates(
            panel, breadth, breadth_percents, study=study
        )
        return workspace.write("report", report)


def download_and_study(
    downloads: DataFrame,
    frames: DataFrame,
    output: str,
    run_day: date = RUN_DATE,
    study: StudyConfig = DEFAULT_STUDY,
) -> DataFrame:
    """Write price files from vendor responses, run the study on them, and return one row per ticker.

    Each output folder is bound to one run. Rerunning with the same folder skips completed stages
    and reruns the rest; new downloads or settings require a new folder.
    """
    workspace = Workspace(downloads.sparkSession, output)
    workspace.bind_to(run_day, study)
    if workspace.has("result"):
        return workspace.read("result")
    ingested_bars = ingest_quotes_once(downloads, frames, output)
    valid_bars = bars.filter_since(ingested_bars, get_study_start_date(run_day)).where(
        bars.IS_VALID_BAR
    )
    with cached(in_sample.prepare_trading_days(valid_bars, study)) as trading_days:
        results = aggregate(
            in_sample.compare_strategies(
                in_sample.build_strategy_panel(pack(trading_days), study), study
            ),
            ["symbol"],
            **{
                name: f"max(if(strategy = 'optimized', {name}, NULL))"
                for name in PAIR_COLUMNS
            },
            **{
                f"{s}_sharpe": f"max(if(strategy = '{s}', sharpe, NULL))"
                for s in RULE_STRATEGIES
            },
        )
        requested_tickers = quotes.explode_requested_tickers(downloads)
        return workspace.write(
            "result", _build_symbol_statuses(requested_tickers, trading_days, results)
        )
