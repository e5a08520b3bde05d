"""Parse fields, dates and numbers from CSV text, and format dates and percentages."""

from __future__ import annotations

from barlab.functions.values import truncate_to_bigint

_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_LEADING_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
# Matches a comma and the next field. Quoting escapes commas only if the field starts with a quote.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+)'


def split_lines(content: str) -> str:
    """Split text on LF or CRLF, dropping empty lines and any leading byte-order mark."""
    without_bom = rf"regexp_replace({content}, r'^\uFEFF', '')"
    return rf"array_remove(split(replace(concat({without_bom}, '\n'), '\r\n', '\n'), '\n'), '')"


def cells(line: str) -> str:
    """Split a CSV line into fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat(',', {line}), r'{_CSV_FIELD_PATTERN}')"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def strip_quotes(field: str) -> str:
    """Strip a field's outer quotes. The closing quote may be missing, as on a truncated line."""
    return rf"""if(startswith({field}, '"'), regexp_replace({field}, r'\A"|"(?= *\z)', ''), {field})"""


def parse_date(text: str) -> str:
    """Parse a leading ``yyyy-MM-dd`` date; null if it is missing or invalid."""
    return f"if({text} RLIKE r'{_LEADING_DATE_PATTERN}', try_cast(left({text}, 10) AS DATE), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal number; null if invalid. A plain cast would accept ``1d`` or ``0x1p3``."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def parse_volume(text: str, number: str) -> str:
    """Parse a volume as a bigint by truncating ``number``, the numeric value of ``text``.

    Integer strings are cast directly, so they stay exact beyond 2^53.
    """
    return f"if({text} RLIKE '[.eE]', {truncate_to_bigint(number)}, try_cast({text} AS BIGINT))"


def iso_date(date_expr: str) -> str:
    """Format a date as ``yyyy-MM-dd``. Unlike ``date_format``, the cast involves no time zone."""
    return f"CAST({date_expr} AS STRING)"


def format_percent(fraction: str) -> str:
    """Format a fraction as a percentage such as ``12.30%``, rounding half away from zero.

    Rounding to eight decimal places first stops floating-point error from breaking ties.
    """
    exact = f"CAST(round(try_cast(100 * ({fraction}) AS DECIMAL(38, 8)), 2) AS STRING)"
    overflow_fallback = (
        f"if({fraction} IS NULL, NULL, format_string('%.2f', 100 * ({fraction})))"
    )
    return f"concat(coalesce({exact}, {overflow_fallback}), '%')"
