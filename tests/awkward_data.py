"""Small test tables covering edge cases. All symbols, prices and malformed files are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, time, timedelta
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barlab.operators.bars import PRICE_COLUMNS
from barlab.operators.quotes import FIELD_TO_COLUMN
from barlab.sources.tables import SCHEMAS, table_path

START_DATE = date(2023, 10, 2)
CSV_HEADER = "Date,Open,High,Low,Close,Volume"
LATE_TIMESTAMP = datetime(2025, 11, 20)

# Symbols likely to be mangled by file systems, CSV parsing or type inference.
EDGE_CASE_SYMBOLS = [
    "",
    " ",
    "007",
    "7",
    "1e3",
    "a/b",
    "A/B ",
    "x=%41~+*",
    '中"文,',
    "..",
    "null",
    "_x",
]
EDGE_CASE_SYMBOLS += ["__HIVE_DEFAULT_PARTITION__", "2024-01-01", "long" * 90]

_ids = count(10**12)


def date_at(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_random_walk(length: int, seed: int) -> list[float]:
    """Generate close prices as a random walk with drift, rounded to two decimals."""
    steps = np.random.default_rng(seed).normal(0, 0.015, length)
    drift = 0.004 * np.sin(np.arange(length) / 25 + seed)
    return np.round(50 * np.exp(np.cumsum(steps + drift)), 2).tolist()


def make_load(
    symbol: str | None, bar_date: date | None, close: float | None, **overrides
) -> dict:
    """Build a ``daily_bars`` row, loaded on the evening of its trade date unless overridden."""
    row = {
        "bar_id": next(_ids),
        "symbol": symbol,
        "trade_date": bar_date,
        **dict.fromkeys(PRICE_COLUMNS, close),
    }
    loaded_at = datetime.combine(bar_date or START_DATE, time(20))
    return row | {"adj_close": close, "volume": 100, "loaded_at": loaded_at} | overrides


def make_history(symbol: str, closes: Iterable[float], first: int = 0) -> list[dict]:
    return [
        make_load(symbol, date_at(i), float(close))
        for i, close in enumerate(closes, first)
    ]


def make_csv_text(closes: Iterable[float]) -> str:
    return "\n".join(
        [
            CSV_HEADER,
            *(f"{date_at(i)},{c},{c},{c},{c},10" for i, c in enumerate(closes)),
        ]
    )


def make_price_file(
    symbol: str, content: str | None, saved_at: datetime = LATE_TIMESTAMP
) -> dict:
    return {
        "file_id": next(_ids),
        "symbol": symbol,
        "saved_at": saved_at,
        "content": content,
    }


def make_download(tickers: list | None, **overrides) -> dict:
    request = {
        "download_id": next(_ids),
        "tickers": tickers,
        "start_date": None,
        "end_date": None,
    }
    return request | {"requested_at": LATE_TIMESTAMP} | overrides


def make_cell(field: str | None, ticker: str | None, amount: float | None) -> dict:
    return {"field": field, "ticker": ticker, "amount": amount}


def make_quote_cells(ticker: str | None, close: float) -> list[dict]:
    return [
        make_cell(field, ticker, 100.0 if field == "Volume" else close)
        for field in FIELD_TO_COLUMN
    ]


def make_frame_row(
    request: dict, row_no: int, bar_date: date | None, cells: list | None
) -> dict:
    bar_time = bar_date and datetime.combine(bar_date, time(23, 30))
    return dict(
        download_id=request["download_id"],
        row_no=row_no,
        bar_time=bar_time,
        cells=cells,
    )


def make_vendor_response(
    request: dict, ticker: str | None, closes: Iterable[float]
) -> list[dict]:
    return [
        make_frame_row(request, i, date_at(i), make_quote_cells(ticker, c))
        for i, c in enumerate(closes)
    ]


def _loads() -> Iterator[dict]:
    yield from make_history("FLAT", [100.1] * 130)
    yield from make_history("RISING", range(1, 131))
    yield from make_history("FALLING", range(130, 0, -1))
    yield from make_history("SEESAW", [10.1, 10.3] * 70)
    yield from make_history(
        "HALTED", make_random_walk(150, 1) + [40.0] * 110 + make_random_walk(200, 2)
    )
    yield from make_history(
        "SPIKE",
        make_random_walk(70, 3) + [1e9] + [0.07] * 105 + make_random_walk(60, 4),
    )
    yield from make_history("OLD", make_random_walk(40, 5), first=-2000)
    for length in (1, 2, 14, 15, 21, 22, 23, 26, 31, 325, 326):
        yield from make_history(f"LENGTH{length}", make_random_walk(length, length))
    for symbol in EDGE_CASE_SYMBOLS:
        yield from make_history(symbol, [1e-7, 0.1 + 0.2])
    yield make_load("WIDE", date_at(0), 1e15, volume=2**63 - 1)

    polled_rows = make_history("POLLED", make_random_walk(120, 6))
    yield from polled_rows + polled_rows[:40] + [polled_rows[5]] * 300
    for i, close in enumerate(make_random_walk(600, 7)):
        yield make_load(
            "POLLED",
            date_at(i % 30),
            close,
            loaded_at=LATE_TIMESTAMP + timedelta(minutes=i // 60),
        )

    bad_values = [
        {"close_price": value} for value in (None, nan, inf, -inf, 0.0, -0.0, -1.0)
    ]
    bad_values += [
        {"volume": None},
        {"open_price": nan},
        {"adj_close": nan},
        {"low_price": -3.0},
    ]
    yield from make_history("CORRECTED", make_random_walk(140, 8)) + make_history(
        "ERASED", [5.0]
    )
    for i, overrides in enumerate(bad_values):
        yield make_load(
            "CORRECTED", date_at(10 * i), 50.0, loaded_at=LATE_TIMESTAMP, **overrides
        )
    yield make_load("ERASED", date_at(0), nan, loaded_at=datetime(2025, 11, 17))
    yield from (
        row | {"loaded_at": LATE_TIMESTAMP}
        for row in reversed(make_history("NEW", make_random_walk(110, 9)))
    )
    yield from (
        make_load(None, date_at(0), 1.0),
        make_load(None, None, 1.0),
        make_load("UNDATED", None, 1.0),
    )
    yield make_load("SEESAW", None, 1.0, loaded_at=LATE_TIMESTAMP)


def _make_price_files() -> Iterator[dict]:
    valid_line = "2024-01-02,1,2,0.5,1.5,10"
    numbers = [
        "1e2",
        " 7 ",
        "+.5",
        "5.",
        '"3"',
        '"1,204.5"',
        "1d",
        "0x1p3",
        "1e999",
        "NaN",
        "inf",
    ]
    numbers += ["-", "", "0", "-2", "1_0", "١", "1e30", "-9.9", "99999999999999999999"]
    contents = {
        "NULL": None,
        "BLANK": "\ufeff\r\n\n",
        "HEADER_ONLY": CSV_HEADER,
        "LOWER_CASE": f"{CSV_HEADER.lower()}\n{valid_line}",
        "NO_VOLUME": "Date,Open,High,Low,Close\n2024-01-02,1,1,1,1",
        "NO_SUCH_DAY": f"{CSV_HEADER}\n{valid_line}\n2023-02-29,1,1,1,1,1",
        "LOOSE_DATE": f"{CSV_HEADER}\n{valid_line}\n2024-1-3,1,1,1,1,1",
        "SPACE_AS_DATE": f"{CSV_HEADER}\n{valid_line}\n ",
        "TOO_OLD": f"{CSV_HEADER}\n2019-12-31,1,1,1,1,1",
        "LAST_LINE_WINS": f"\n{CSV_HEADER}\n{valid_line}\n2024-01-03,1,1,1,1,1\n,9,9,9,9,9\n2024-01-02,1,2",
        "SHUFFLED": '\ufeffNote,"Volume",Close,Close,Low,High,Open,"Date"\r\n'
        '"a, ""b"", é",10.9,4,99,3,2,1,"2024-01-02 16:00:00",extra\r\n\r\n'
        '5" disk,1,1,1,1,1,1,2024-01-03T00\r\n',
        "CLOSES": "\n".join(
            [CSV_HEADER, *(f"{date_at(i)},1,1,1,{n},1" for i, n in enumerate(numbers))]
        ),
        "VOLUMES": "\n".join(
            [CSV_HEADER, *(f"{date_at(i)},1,1,1,1,{n}" for i, n in enumerate(numbers))]
        ),
        "FLAT": make_csv_text([100.1] * 120),
        "LENGTH326": make_csv_text(make_random_walk(326, 326)),
    }
    yield from (
        make_price_file(symbol, content) for symbol, content in contents.items()
    )
    yield make_price_file("BROKEN_LATER", "<html>")
    yield make_price_file("BROKEN_LATER", make_csv_text([1, 2]), datetime(2025, 1, 1))
    yield from (
        make_price_file("SAME_MOMENT", make_csv_text(closes))
        for closes in ([1, 2, 3], [4])
    )


def _make_vendor_data() -> tuple[list[dict], list[dict]]:
    long_history = make_download(
        ["VENDOR", "VENDOR"], requested_at=datetime(2025, 1, 1)
    )
    failed = make_download(["VENDOR", None])
    first = make_download(["TWICE", "CORRECTED"])
    second = make_download(["TWICE"])
    date_bounded = make_download(
        ["RANGED", "BROKEN_LATER", "FLAT"], start_date=date_at(1), end_date=date_at(4)
    )
    null_first_ticker = make_download([None, "RISING"])
    edge_case = make_download(EDGE_CASE_SYMBOLS)
    inverted_range = make_download(
        ["REVERSED"], start_date=date_at(5), end_date=date_at(0)
    )
    fresh = make_download(
        ["FRESH", "VENDOR", "RANGED"], requested_at=datetime(2025, 11, 21)
    )
    stale = make_download(["REVISED"])
    revised = make_download(["REVISED"], requested_at=datetime(2026, 1, 1))
    conflicting_cells = [
        None,
        make_cell("Close", None, nan),
        make_cell("Close", "RANGED", 3.0),
        make_cell("Open", None, 1.0),
    ]
    conflicting_cells += [
        make_cell("Volume", "RANGED", 2.0**63),
        make_cell("close", "OTHER", 1.0),
        make_cell(None, None, 1.0),
    ]
    frames = [
        *make_vendor_response(long_history, None, make_random_walk(150, 10)) * 2,
        *make_vendor_response(failed, "VENDOR", [nan, inf]),
        *make_vendor_response(first, "TWICE", [1.0, 2.0, 3.0]),
        make_frame_row(first, 3, date_at(1), make_quote_cells("CORRECTED", 9.0)),
        make_frame_row(first, 4, date_at(0), make_quote_cells("CORRECTED", 9.0)),
        *make_vendor_response(second, None, [7.0]),
        make_frame_row(second, 1, date_at(0), make_quote_cells(None, 8.0)),
        make_frame_row(second, 2, date_at(0), [make_cell("Close", None, nan)]),
        *make_vendor_response(date_bounded, "BROKEN_LATER", range(1, 7)),
        make_frame_row(date_bounded, 6, date_at(2), conflicting_cells),
        make_frame_row(date_bounded, 7, None, make_quote_cells("RANGED", 1.0)),
        make_frame_row(date_bounded, 8, date_at(3), None),
        make_frame_row(date_bounded, 9, date_at(3), make_quote_cells("FLAT", 100.1)),
        make_frame_row(
            null_first_ticker,
            0,
            date_at(0),
            [*make_quote_cells(None, 1.0), make_cell("Volume", "RISING", -7.9)],
        ),
        make_frame_row(
            edge_case,
            0,
            date_at(0),
            [c for symbol in EDGE_CASE_SYMBOLS for c in make_quote_cells(symbol, 1e-7)],
        ),
        *make_vendor_response(inverted_range, None, [1.0, 2.0]),
        *make_vendor_response(fresh, None, [1.0, nan]),
        *make_vendor_response(stale, None, [nan, nan, 1.0, 2.0, 3.0]),
        *make_vendor_response(revised, None, [nan, 1.0, nan, 2.0]) * 2,
        *make_vendor_response(make_download(["NEVER_SENT"]), "NEVER_SENT", [1.0]),
    ]
    requests = [
        long_history,
        failed,
        first,
        second,
        date_bounded,
        null_first_ticker,
        edge_case,
        inverted_range,
        fresh,
        stale,
        revised,
    ]
    return [*requests, make_download(None), make_download([])], frames


def _make_backtest_requests() -> Iterator[dict]:
    windows = [
        (20, 60),
        (1, 2),
        (3, 2**31 - 1),
        (7, 33),
        (0, 5),
        (9, 9),
        (9, 3),
        (None, 5),
    ]
    hot_key_rules = [
        ("POLLED", short, long) for short in range(1, 12) for long in range(12, 24)
    ]
    symbols = ["HALTED", "SPIKE", "FLAT", "SEESAW", "LENGTH1", "OLD", "", None]
    for i, rule in enumerate(
        [(s, *pair) for s in symbols for pair in windows] * 2 + hot_key_rules
    ):
        values = (next(_ids), *rule, (True, False, None)[i % 3])
        yield dict(
            zip(("request_id", "symbol", "short_w", "long_w", "use_rsi_filter"), values)
        )


def _make_series_rows(*columns: str) -> list[dict]:
    rows = [
        ("FUND", date_at(i // 2), v)
        for i, v in enumerate([1.0, 2.0, 3.0, nan, inf, -500.0, None])
    ]
    rows += [(None, date_at(0), 1.0), ("FUND", None, 1.0), ("fund", date_at(0), 0.0)]
    rows += [
        ("LONG_FUND", date_at(i), close)
        for i, close in enumerate(make_random_walk(150, 11))
    ]
    return [dict(zip(columns, (next(_ids), *row))) for row in rows] * 2


def make_edge_case_tables() -> dict[str, list[dict]]:
    downloads, frames = _make_vendor_data()
    return {
        "daily_bars": list(_loads()),
        "price_files": list(_make_price_files()),
        "downloads": downloads,
        "vendor_frames": frames,
        "instruments": [
            {"symbol": "HALTED", "title": 'Halted, "the" 公司', "market": "unknown"},
            {"symbol": "POLLED", "title": None, "market": None},
            {"symbol": "NOWHERE", "title": "No data", "market": "M"},
        ],
        "backtest_requests": list(_make_backtest_requests()),
        "close_series": _make_series_rows(
            "mark_id", "symbol", "trade_date", "close_price"
        ),
        "level_steps": _make_series_rows("step_id", "symbol", "step_date", "points"),
    }


def as_arrow(sample_dir: str, name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pq.read_schema(table_path(sample_dir, name)))


def write_tables(
    output_dir: Path,
    sample_dir: str,
    rows_by_table: Mapping[str, list[dict]],
    sample_tables: Iterable[str],
) -> str:
    """Write ``rows_by_table`` to ``output_dir``, including the sample rows for ``sample_tables``."""
    for name in SCHEMAS:
        sample = pq.read_table(table_path(sample_dir, name))
        base_table = sample if name in sample_tables else sample.slice(0, 0)
        table = pa.concat_tables(
            [base_table, as_arrow(sample_dir, name, rows_by_table.get(name, []))]
        )
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)
