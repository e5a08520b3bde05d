"""Schemas and reader for the input tables, each stored as ``<data folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlab.operators.frames import require_columns

SCHEMAS = {
    # Every loaded version of every bar. Rows with the same bar_id are duplicates.
    "daily_bars": """bar_id bigint, symbol string, trade_date date, open_price double,
        high_price double, low_price double, close_price double, adj_close double, volume bigint,
        loaded_at timestamp_ntz""",
    # User-supplied CSV files, one instrument each.
    "price_files": "file_id bigint, symbol string, saved_at timestamp_ntz, content string",
    # Requests sent to the quote vendor. The end date is exclusive.
    "downloads": """download_id bigint, tickers array<string>, start_date date, end_date date,
        requested_at timestamp_ntz""",
    # Vendor responses. Rows with the same download_id and row_no are duplicates.
    "vendor_frames": """download_id bigint, row_no int, bar_time timestamp_ntz,
        cells array<struct<field: string, ticker: string, amount: double>>""",
    # The watchlist, one row per symbol.
    "instruments": "symbol string, title string, market string",
    # Individual backtests requested by users.
    "backtest_requests": """request_id bigint, symbol string, short_w int, long_w int,
        use_rsi_filter boolean""",
    # Funds that publish only a close. The highest mark_id for each day takes precedence.
    "close_series": "mark_id bigint, symbol string, trade_date date, close_price double",
    # Series that publish only changes. Rows with the same step_id are duplicates.
    "level_steps": "step_id bigint, symbol string, step_date date, points double",
    # Weights of one stored classifier, one matrix per row.
    "network_weights": "tensor string, n_rows int, n_cols int, weights array<double>",
}

# No study reads the adjusted close, so a feed may omit it.
_OPTIONAL_COLUMN_DEFAULTS = {"adj_close": "double(NULL)"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if a required column is missing.

    The schema is inferred from the files, as an explicit one would fill missing columns with nulls.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected_columns = StructType.fromDDL(SCHEMAS[name]).names
    for column, default in _OPTIONAL_COLUMN_DEFAULTS.items():
        if column in expected_columns and column not in df.columns:
            df = df.selectExpr("*", f"{default} AS {column}")
    require_columns(df, expected_columns, f"table {name}")
    return df
