"""Queries for price ingestion, validation and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlab.jobs import ingestion
from barlab.jobs.in_sample import load_study_bars
from barlab.operators import bars, price_files, quotes, reconciliation
from barlab.operators.frames import require_non_empty
from barlab.plans import inputs
from barlab.settings import HISTORY_START, REFRESH_TIMESTAMP
from barlab.sources.tables import read_table
from barlab.sources.workspace import new_scratch_path


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vendor responses as one CSV price file per symbol, and read the files back."""
    return ingestion.ingest_quotes(
        *inputs.vendor(spark, data_dir), new_scratch_path(spark, "quotes")
    )


def refresh_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh price files from later downloads, and report the data lost in each overwrite."""
    (downloads, frames), output_dir = inputs.vendor(spark, data_dir), new_scratch_path(
        spark, "refresh"
    )
    is_refresh = f"requested_at >= TIMESTAMP_NTZ '{REFRESH_TIMESTAMP}'"
    ingestion.ingest_quotes(downloads.where(f"NOT {is_refresh}"), frames, output_dir)
    return ingestion.refresh_price_files(
        downloads.where(is_refresh), frames, output_dir
    )


def flatten_vendor_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the vendor's wide frames to one row per frame row and ticker."""
    return quotes.flatten_frames(*inputs.vendor(spark, data_dir))


def download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the download outcome, quote count and date range for each requested ticker."""
    downloads, frames = inputs.vendor(spark, data_dir)
    return quotes.summarize_download_outcomes(
        downloads, quotes.extract_quotes(downloads, frames)
    )


def quote_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve download requests from the stored bars, without calling the vendor."""
    downloads = read_table(spark, data_dir, "downloads")
    return quotes.get_requested_bars(downloads, inputs.loads(spark, data_dir))


def merge_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert downloaded quotes into a stored bar table, keeping the latest version of each bar."""
    raw_bars = inputs.loads(spark, data_dir)
    output_dir = new_scratch_path(spark, "merge")
    return ingestion.merge_vendor_bars(
        raw_bars, *inputs.vendor(spark, data_dir), output_dir
    )


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed bars from each symbol's latest CSV file, and quarantine invalid files."""
    files = read_table(spark, data_dir, "price_files")
    return ingestion.load_price_files(files, new_scratch_path(spark, "files"))


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol has a valid price file, with the reason for any failure."""
    parsed_files = price_files.parse_newest(read_table(spark, data_dir, "price_files"))
    return price_files.file_report(
        parsed_files, read_table(spark, data_dir, "instruments")
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load five years of bars from each symbol's local file, or from the vendor if it has none."""
    return load_study_bars(
        read_table(spark, data_dir, "price_files"), *inputs.vendor(spark, data_dir)
    )


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with gaps or conflicts between local files, vendor quotes and stored bars."""
    parsed_files = price_files.parse_newest(read_table(spark, data_dir, "price_files"))
    vendor_quotes = quotes.get_latest_download_quotes(
        quotes.extract_quotes(*inputs.vendor(spark, data_dir))
    )
    return reconciliation.find_discrepancies(
        local=price_files.accepted_bars(parsed_files),
        vendor=bars.filter_since(vendor_quotes, HISTORY_START).where(bars.IS_VALID_BAR),
        stored=bars.filter_since(inputs.closes(spark, data_dir), HISTORY_START),
    )


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected bars, and store one valid bar per symbol and day."""
    return ingestion.store_clean_bars(
        inputs.loads(spark, data_dir), new_scratch_path(spark, "bars")
    )


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's duplicates, missing values, invalid closes and conflicting versions."""
    raw_bars = inputs.loads(spark, data_dir)
    require_non_empty(raw_bars, "table daily_bars is empty")
    return bars.summarize_load_quality(raw_bars)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the monthly distinct counts of symbols and symbol-days in the raw bars."""
    return bars.estimate_monthly_coverage(inputs.loads(spark, data_dir))


def export_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid bars as one date-ordered CSV file per symbol, and read the lines back."""
    valid_bars = bars.get_valid_bars(inputs.loads(spark, data_dir))
    return ingestion.export_bar_files(valid_bars, new_scratch_path(spark, "export"))


def calendar_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine per symbol, to expose gaps and align different holiday calendars."""
    return bars.build_calendar_spine(inputs.closes(spark, data_dir))


def close_to_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert close-only fund prices to OHLCV bars for use in the studies."""
    return bars.bars_from_marks(read_table(spark, data_dir, "close_series"))


def running_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct price levels for series that publish only daily point changes."""
    return bars.levels_from_point_changes(read_table(spark, data_dir, "level_steps"))
