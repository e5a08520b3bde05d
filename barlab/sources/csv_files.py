"""Read and write CSV price files, one per symbol.

A symbol's file is always ``<folder>/bucket=<b>/symbol=<name>/prices.csv``. Tasks write the files in
place and emit a manifest, which other tasks use to read them back. The driver never lists, moves or
opens a price file, regardless of the number of symbols.

In ``<name>``, every byte of the symbol other than letters, digits, dots and hyphens is escaped as
``~XX``, so any symbol is path-safe. A name too long for a folder is replaced by ``~~`` plus a hash,
which a lookup table maps back to the symbol.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from barlab.functions import text
from barlab.functions.values import array
from barlab.operators.frames import aggregate, with_expr_columns, repartition_by_keys
from barlab.operators.quotes import FIELD_TO_COLUMN
from barlab.sources.folders import read_file_content, read_files, write_files
from barlab.sources.keyed_table import KeyedTable
from barlab.sources.workspace import Workspace, count_matches

# Bucketing limits the number of entries per folder and lets tasks list them in parallel.
_NUM_BUCKETS = 1024
_MAX_NAME_LENGTH = 200
_LONG_SYMBOLS_PATH = "_long_symbols/names"
_COLUMN_TO_HEADER = {column: header for header, column in FIELD_TO_COLUMN.items()}


def _encode_symbol(symbol_col: str) -> str:
    encoded = f"url_encode({symbol_col})"
    for char, escaped in (("%", "~"), ("+", "~20"), ("*", "~2A"), ("_", "~5F")):
        encoded = f"replace({encoded}, '{char}', '{escaped}')"
    return f"""CASE WHEN {symbol_col} = '' THEN '~'
                    WHEN length({encoded}) > {_MAX_NAME_LENGTH} THEN concat('~~', sha2({symbol_col}, 256))
                    ELSE {encoded} END"""


def _decode_symbol(name_col: str) -> str:
    """Build SQL that decodes a symbol, leaving hashes and other writers' names unchanged."""
    decoded = f"if({name_col} = '~', '', try_url_decode(replace({name_col}, '~', '%')))"
    return f"if(contains({name_col}, '~'), coalesce({decoded}, {name_col}), {name_col})"


def _resolve_hashed_symbols(df: DataFrame, folder: str) -> DataFrame:
    """Replace hashed names with their original symbols, if the folder has a lookup table."""
    spark = df.sparkSession
    lookup_path = f"{folder}/{_LONG_SYMBOLS_PATH}"
    if not count_matches(spark, lookup_path):
        return df
    joined = df.join(spark.read.parquet(lookup_path), "symbol", "left")
    return with_expr_columns(joined, symbol="coalesce(spelled, symbol)").drop("spelled")


class PriceFolder:
    """A workspace's ``price_files`` folder of CSVs, each with ``Date`` and the value columns.

    The ``file_list`` manifest is written last. It holds each file's ``symbol``, ``path`` and
    ``n_rows``, plus any metadata columns. ``metadata_types`` maps those columns to their types.
    Their values must be constant within a symbol.
    """

    NAME = "price_files"
    LIST = "file_list"

    def __init__(
        self,
        workspace: Workspace,
        value_columns: Sequence[str],
        metadata_types: Mapping[str, str] | None = None,
    ) -> None:
        workspace.bind_to(*value_columns, topic="columns")
        self.workspace = workspace
        self.values = value_columns
        self.details = metadata_types or {}
        self._root = workspace.qualified(self.NAME)
        self._header = ",".join(
            ["Date", *(_COLUMN_TO_HEADER[name] for name in value_columns)]
        )
        column_types = {"symbol": "string", "n_rows": "bigint", **self.details}
        self._entry = ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )
        self._log = KeyedTable(
            workspace, f"{self.NAME}/_updates", self._entry, ["symbol"]
        )

    def replace(self, bars: DataFrame) -> None:
        """Overwrite the whole folder with one file per symbol in ``bars``.

        Manifest entries are saved at the folder's path, so Spark overwrites it like any table.
        """
        entries = with_expr_columns(self._written(bars), _table="'entries'")
        writer = self.workspace.writer(self.NAME, entries).partitionBy("_table")
        writer.parquet(self.workspace.path(self.NAME))
        if "_table=entries" in self.workspace.names(self.NAME):
            saved_entries = self.workspace.read(
                f"{self.NAME}/_table=entries", schema=self._entry
            )
            self._log.commit(saved_entries, 0)
        self._publish()

    def update(self, bars: DataFrame) -> None:
        """Overwrite the file of each symbol in ``bars``, leaving other files untouched.

        Each file is replaced atomically and the update is idempotent, so it is safe to retry.
        """
        self._log.commit(self._written(bars), self._log.next_number())
        self._publish()

    def files(self) -> DataFrame:
        """Return the file manifest, which is empty for a new folder."""
        manifest = self._with_path(self._log.read())
        return manifest.select("symbol", "path", "n_rows", *self.details)

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Parse ``files`` (default: all) into bars with ``date_text``, ``line_no`` and the metadata
        columns. The job fails if a file is missing or has an unexpected header.
        """
        repartitioned = repartition_by_keys(
            self.files() if files is None else files, "symbol"
        )
        with_content = repartitioned.withColumn(
            "content", read_file_content(self._root, "path").cast("string")
        )
        data_lines_expr = f"""if(get(lines, 0) = '{self._header}', slice(lines, 2, size(lines)),
            raise_error(path || ' lacks the header {self._header}'))"""
        lines = with_expr_columns(
            with_content, lines=text.split_lines("content")
        ).selectExpr(
            "symbol",
            *self.details,
            f"posexplode_outer({data_lines_expr}) AS (place, line)",
        )
        value_exprs = (
            f"{'bigint' if name == 'volume' else 'double'}(nullif(cells[{index}], '')) AS {name}"
            for index, name in enumerate(self.values, 1)
        )
        return with_expr_columns(
            lines.where("place IS NOT NULL"), cells="split(line, ',')"
        ).selectExpr(
            "symbol",
            "date(cells[0]) AS trade_date",
            "cells[0] AS date_text",
            "place + 1 AS line_no",
            *value_exprs,
            *self.details,
        )

    def _with_path(self, df: DataFrame) -> DataFrame:
        relative_path_expr = f"""concat('/bucket=', pmod(xxhash64(symbol), {_NUM_BUCKETS}),
            '/symbol=', {_encode_symbol("symbol")}, '/prices.csv')"""
        return df.withColumn("path", concat(lit(self._root), expr(relative_path_expr)))

    def _written(self, bars: DataFrame) -> DataFrame:
        """Return manifest entries that write their files as a side effect when evaluated.

        Each file's size is bounded by the number of trading days.
        """
        cells_expr = array(
            [text.iso_date("trade_date"), *(f"string({name})" for name in self.values)]
        )
        lines = with_expr_columns(
            repartition_by_keys(bars, "symbol"),
            line=f"array_join({cells_expr}, ',', '')",
        )
        sorted_lines_expr = "sort_array(collect_list(struct(trade_date, line))).line"
        files = aggregate(
            lines,
            ["symbol", *self.details],
            n_rows="count(*)",
            content=rf"concat_ws('\n', '{self._header}', {sorted_lines_expr}, '')",
        )
        return write_files(self._with_path(files), self._root)

    def _publish(self) -> None:
        manifest = self.workspace.write(self.LIST, self.files())
        encoded_names = manifest.selectExpr(
            f"{_encode_symbol('symbol')} AS symbol", "symbol AS spelled"
        )
        hashed_names = encoded_names.where("startswith(symbol, '~~')")
        if not hashed_names.isEmpty():
            self.workspace.write(f"{self.NAME}/{_LONG_SYMBOLS_PATH}", hashed_names)


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a folder, in any layout, as a ``price_files`` table.

    The symbol comes from a ``symbol=<name>`` parent folder, or else the file name without ``.csv``.
    Every file is included, even if it is empty or its name starts with ``_`` or a dot.
    """
    files = read_files(spark, folder, ".csv")
    with_folder = with_expr_columns(
        files, folder="regexp_extract(path, '/symbol=([^/]+)/[^/]+$')"
    )
    stem_expr = "regexp_extract(path, '([^/]*)[.][^/.]+$')"
    price_files = with_folder.selectExpr(
        "xxhash64(path, modified_micros) AS file_id",
        f"if(folder = '', {stem_expr}, {_decode_symbol('folder')}) AS symbol",
        "CAST(timestamp_micros(modified_micros) AS TIMESTAMP_NTZ) AS saved_at",
        "make_valid_utf8(CAST(content AS STRING)) AS content",
    )
    return _resolve_hashed_symbols(price_files, folder)
