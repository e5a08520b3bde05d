"""Transforms for download requests and vendor responses.

A response is a wide frame whose columns are labelled by field and ticker. A *quote* holds one
frame row's values for one requested ticker on a date within the requested range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, when

from barlab.functions.text import iso_date
from barlab.functions.values import finite_or_null, truncate_to_bigint
from barlab.operators.bars import (
    DAY,
    OHLCV,
    VERSION_COLUMNS,
    get_latest_versions,
    get_valid_bars,
)
from barlab.operators.frames import aggregate, with_expr_columns, get_latest_by_key
from barlab.operators.skew import prefilter_symbols, salt_join_inputs
from barlab.settings import DOWNLOAD_RANGE

# Maps vendor field names, which are also the price file headers, to column names.
FIELD_TO_COLUMN = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Adj Close": "adj_close",
    "Volume": "volume",
}
QUOTE_VALUE_COLUMNS = list(FIELD_TO_COLUMN.values())

_QUOTE_PRICE_COLUMNS = [name for name in QUOTE_VALUE_COLUMNS if name != "volume"]
_DOWNLOAD_VERSION_COLUMNS = ["requested_at", "download_id"]
_IN_DATE_RANGE = "trade_date >= start_date AND trade_date < end_date"


def _with_default_date_range(downloads: DataFrame) -> DataFrame:
    start, end = DOWNLOAD_RANGE
    return with_expr_columns(
        downloads,
        start_date=f"coalesce(start_date, DATE '{start}')",
        end_date=f"coalesce(end_date, DATE '{end}')",
    )


def mask_other_tickers(downloads: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Replace requested tickers that are not in ``symbols`` with null.

    Array positions are preserved because unlabelled cells are assigned to the first ticker.
    """
    masked_tickers = transform(
        "tickers", lambda ticker: when(ticker.isin(*symbols), ticker)
    )
    return downloads.withColumn("tickers", masked_tickers)


def explode_requested_tickers(downloads: DataFrame) -> DataFrame:
    """Return one row per download and distinct ticker, with the requested date range."""
    return _with_default_date_range(downloads).selectExpr(
        "download_id",
        "explode(array_distinct(array_compact(tickers))) AS symbol",
        "start_date",
        "end_date",
    )


def _explode_cells(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Return one row per cell, joined to its request. Unlabelled cells default to the first ticker."""
    # Including the input partition ID in the salt also spreads out duplicates of a frequently resent row.
    frames, requests = salt_join_inputs(
        frames,
        _with_default_date_range(downloads),
        ["download_id"],
        "row_no, spark_partition_id()",
        50_000,
    )
    cells = frames.join(requests, ["download_id", "lane"], "left").selectExpr(
        "*",
        "CAST(bar_time AS DATE) AS trade_date",
        "posexplode(cells) AS (place, cell)",
    )
    labelled = with_expr_columns(cells, symbol="coalesce(cell.ticker, get(tickers, 0))")
    return labelled.where("cell IS NOT NULL AND symbol IS NOT NULL")


def _pivot_cells_by_ticker(cells: DataFrame) -> DataFrame:
    """Pivot to one row per frame row and ticker. Taking each field's first cell deduplicates resent rows."""
    pivoted = aggregate(
        cells,
        ["download_id", "row_no", "requested_at", *DAY],
        **{
            name: f"min_by(cell.amount, if(cell.field = '{field}', place, NULL))"
            for field, name in FIELD_TO_COLUMN.items()
        },
    )
    return with_expr_columns(
        pivoted,
        volume=truncate_to_bigint("volume"),
        **{name: finite_or_null(name) for name in _QUOTE_PRICE_COLUMNS},
    )


def flatten_frames(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Flatten each frame row into one row per ticker, without filtering to requested tickers or dates."""
    return _pivot_cells_by_ticker(_explode_cells(downloads, frames)).selectExpr(
        "download_id",
        "row_no",
        "symbol",
        f"{iso_date('trade_date')} AS date_text",
        *QUOTE_VALUE_COLUMNS,
    )


def extract_quotes(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Extract all quotes with at least one non-null value. A frame may have several quotes for a date."""
    requested_cells = _explode_cells(downloads, frames).where(
        f"{_IN_DATE_RANGE} AND array_contains(tickers, symbol)"
    )
    return _pivot_cells_by_ticker(requested_cells).dropna(
        how="all", subset=QUOTE_VALUE_COLUMNS
    )


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping the last quote from the latest download that has one."""
    return get_latest_by_key(quotes, DAY, [*_DOWNLOAD_VERSION_COLUMNS, "row_no"])


def get_latest_download_quotes(quotes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each symbol's quotes from its latest non-empty download. These make up its price file.

    That download is also the latest for each of its dates, so it can be found in the output of
    ``get_latest_quotes``, where even a ticker in every request has only one row per date.
    """
    version = "struct(requested_at, download_id)"
    flagged = with_expr_columns(
        get_latest_quotes(quotes),
        is_last=f"{version} = max({version}) OVER (PARTITION BY symbol)",
    )
    return flagged.where("is_last").selectExpr(*DAY, *QUOTE_VALUE_COLUMNS, *extra_cols)


def get_quotes_to_write(quotes: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``get_latest_download_quotes`` with version columns, except where ``files`` has a newer version."""
    version = f"struct({', '.join(_DOWNLOAD_VERSION_COLUMNS)})"
    stored_versions = files.selectExpr("symbol", f"{version} AS stored")
    candidates = get_latest_download_quotes(quotes, *_DOWNLOAD_VERSION_COLUMNS).join(
        stored_versions, "symbol", "left"
    )
    return candidates.where(f"stored IS NULL OR {version} >= stored").drop("stored")


def summarize_file_changes(old_quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Summarize, per symbol, the changes from fully overwriting ``old_quotes`` with ``new_quotes``.

    ``n_lost`` counts dates found only in the old quotes, and ``n_revised`` counts dates in both whose
    close differs. The comparison is null-safe: two null closes are equal.
    """
    before = old_quotes.selectExpr(*DAY, "true AS had", "close_price AS old_close")
    after = new_quotes.selectExpr(*DAY, "true AS has", "close_price")
    return aggregate(
        before.join(after, DAY, "full"),
        ["symbol"],
        outcome="if(bool_or(had), 'replaced', 'added')",
        n_lost="count_if(has IS NULL)",
        n_revised="count_if(had AND has AND old_close IS DISTINCT FROM close_price)",
    )


def summarize_file_outcomes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize each file's ``lines`` and join ``summarize_file_changes`` output. Unmatched files are ``kept``."""
    date_range_aggs = {"first_date": "min(trade_date)", "last_date": "max(trade_date)"}
    file_stats = aggregate(
        lines, ["symbol", "download_id"], n_rows="count(*)", **date_range_aggs
    )
    return file_stats.join(changes, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(outcome, 'kept') AS outcome",
        "download_id",
        "n_rows",
        *date_range_aggs,
        "coalesce(n_lost, 0) AS n_lost",
        "coalesce(n_revised, 0) AS n_revised",
    )


def summarize_download_outcomes(downloads: DataFrame, quotes: DataFrame) -> DataFrame:
    """Report the status, quote count and date range for each download and requested ticker."""
    keys = ["download_id", "symbol"]
    quote_stats = aggregate(
        quotes,
        keys,
        n_quotes="count(DISTINCT trade_date)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    return (
        explode_requested_tickers(downloads)
        .join(quote_stats, keys, "left")
        .selectExpr(
            *keys,
            "if(n_quotes > 0, 'ok', 'empty') AS status",
            "coalesce(n_quotes, 0) AS n_quotes",
            "first_date",
            "last_date",
        )
    )


def get_requested_bars(downloads: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the stored bars that match each download request.

    Scans only the requested symbols and dates, and salts the join to handle skew from popular tickers.
    """
    requests = explode_requested_tickers(downloads).where("start_date < end_date")
    start, end = requests.selectExpr(
        "string(min(start_date))", "string(max(end_date))"
    ).first()
    date_filter = (
        f"trade_date >= DATE '{start}' AND trade_date < DATE '{end}'"
        if start
        else "false"
    )
    bars = get_valid_bars(prefilter_symbols(loads.where(date_filter), requests))
    requests, bars = salt_join_inputs(requests, bars, ["symbol"], "download_id", 256)
    matched_bars = requests.join(bars, ["symbol", "lane"]).where(_IN_DATE_RANGE)
    return matched_bars.selectExpr("download_id", *DAY, *OHLCV)


def build_merge_target(loads: DataFrame) -> DataFrame:
    """Build the merge target for quotes from the latest version of each bar, including incomplete bars."""
    latest = get_latest_versions(
        loads.selectExpr(*DAY, *VERSION_COLUMNS, *QUOTE_VALUE_COLUMNS)
    )
    price_exprs = [f"{finite_or_null(name)} AS {name}" for name in _QUOTE_PRICE_COLUMNS]
    return latest.selectExpr(
        *DAY, "'kept' AS outcome", *price_exprs, "volume", "loaded_at"
    )


def compute_upserts(target: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``target``, given the output of ``get_latest_quotes``.

    A quote that matches the stored values keeps the row's outcome but advances its
    ``loaded_at``, so a late-arriving older download cannot overwrite the row.
    """
    values_struct = f"struct({', '.join(QUOTE_VALUE_COLUMNS)})"
    stored = target.selectExpr(
        *DAY, "outcome", "loaded_at", f"{values_struct} AS stored"
    )
    upserts = quotes.join(stored, DAY, "left").where(
        "stored IS NULL OR requested_at > loaded_at"
    )
    is_unchanged = " AND ".join(
        f"{name} <=> stored.{name}" for name in QUOTE_VALUE_COLUMNS
    )
    return upserts.selectExpr(
        *DAY,
        f"if(stored IS NULL, 'inserted', if({is_unchanged}, outcome, 'updated')) AS outcome",
        *QUOTE_VALUE_COLUMNS,
        "requested_at AS loaded_at",
    )
