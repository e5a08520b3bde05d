"""Tests for refreshing a folder of price files, with all per-file work done in Spark tasks."""

from datetime import datetime
from math import nan
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs

from barlab import cli
from barlab.sources import csv_files, folders
from tests.awkward_data import (
    EDGE_CASE_SYMBOLS,
    make_vendor_response,
    make_download,
    write_tables,
)
from tests.compare import collect_sorted_tuples

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 12, 1)
OUTCOME_COLUMNS = ["symbol", "outcome", "n_rows", "n_lost", "n_revised"]


def make_downloads(requested_at, **closes):
    """Build a download request and its vendor response for each symbol."""
    requests = [make_download([symbol], requested_at=requested_at) for symbol in closes]
    response_rows = [
        row
        for args in zip(requests, closes, closes.values())
        for row in make_vendor_response(*args)
    ]
    return {"downloads": requests, "vendor_frames": response_rows}


FIRST_DOWNLOADS = make_downloads(
    EARLY, KEPT=[1.0], FAILED=[2.0], SHORTER=[1.0, 2.0, 3.0], GAPS=[nan, nan, 5.0, 6.0]
)
SECOND_DOWNLOADS = make_downloads(
    LATE, FAILED=[], SHORTER=[9.0], GAPS=[nan, 4.0, nan, 6.0, 7.0], ADDED=[3.0, 4.0]
)
EXPECTED_REFRESH_OUTCOMES = [
    ("ADDED", "added", 2, 0, 0),
    ("FAILED", "kept", 1, 0, 0),
    ("GAPS", "replaced", 5, 0, 2),
    ("KEPT", "kept", 1, 0, 0),
    ("SHORTER", "replaced", 1, 2, 1),
]


@pytest.fixture
def vendor(table):
    return lambda *runs: [
        table(name, sum((run[name] for run in runs), [])) for name in FIRST_DOWNLOADS
    ]


def get_csv_files_by_symbol(output_dir):
    return {
        file.parent.name.removeprefix("symbol="): file
        for file in Path(output_dir).rglob("*.csv")
    }


def test_folder_refreshed_by_cli_can_be_read_back(spark, sample_dir, tmp_path, output):
    long_symbol = EDGE_CASE_SYMBOLS[-1]
    for run in (
        make_downloads(EARLY, **{long_symbol: [1.0]}),
        make_downloads(LATE, OTHER=[2.0]),
    ):
        data_dir = write_tables(tmp_path, sample_dir, run, [])
        cli.main(["job", "refresh-price-files", "--data", data_dir, "--output", output])
    files_df = csv_files.read_price_folder(spark, f"{output}/price_files")
    assert collect_sorted_tuples(files_df, "symbol") == [("OTHER",), (long_symbol,)]


def test_flat_folder_listing_yields_batches_lazily(tmp_path, monkeypatch):
    paths = {f"{tmp_path}/{n}.csv" for n in range(250)}
    for file_path in paths:
        Path(file_path).touch()
    original_level = folders._FileSystemClient._level
    seen = []
    monkeypatch.setattr(folders, "_BATCH_ENTRIES", 100)
    monkeypatch.setattr(
        folders._FileSystemClient,
        "_level",
        lambda *args: (seen.append(e) or e for e in original_level(*args)),
    )
    root = pa.record_batch({"path": [str(tmp_path)], "is_folder": [True]})
    batches = [
        (batch, len(seen))
        for batch in folders._expand_folders(str(tmp_path), False, iter([root]))
    ]
    assert [(len(batch), n_listed) for batch, n_listed in batches] == [
        (100, 100),
        (100, 200),
        (50, 250),
    ]
    assert {path for batch, _ in batches for path in batch["path"].to_pylist()} == paths


def test_object_store_is_listed_and_read_by_uri(tmp_path, monkeypatch):
    for name in ("top.csv", "deep/er.csv", "_temporary/left-out.csv"):
        (tmp_path / "prices" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "prices" / name).write_text(name)
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(folders, "arrow_location", lambda path: (filesystem, "prices"))
    client = folders._FileSystemClient("s3a://prices")
    paths = [entry["path"] for entry in client.entries("s3a://prices", deep=True)]
    assert {path: client.read(path) for path in paths} == {
        "s3a://prices/top.csv": b"top.csv",
        "s3a://prices/deep/er.csv": b"deep/er.csv",
    }
