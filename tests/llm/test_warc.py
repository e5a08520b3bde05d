import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pytest

from barlab.llm import warc
from barlab.operators.frames import InvalidInputError
from tests.faults import fail_first_attempt
from tests.llm.texts import to_multiset, generate_text


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_parse_records(rows):
    first_page_by_payload, records = {}, []
    for page_id, _, html in sorted(rows):
        payload = (html or "").encode()
        original_id = first_page_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append((page_id, len(payload), digest(payload), *type_and_ref))
    return records


def make_warc_record(block, **headers):
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:x>",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in (default_headers | headers).items()
    )
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def test_pages_round_trip_byte_for_byte(pages, output):
    long_text = generate_text(30_000, "page")
    adversarial_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀\x00"
    rows = [
        (5, "http://a.test/", long_text),
        (3, "http://b.test/ü x", long_text),
        (9, None, long_text),
    ]
    rows += [
        (1, "http://c.test/\r\nWARC-Type: forged", adversarial_text),
        (7, "", None),
        (8, "u", ""),
    ]
    rows += [(None, "http://d.test/", adversarial_text), (10, "u", "x" * 2_000)]
    archives_df = warc.write_archives(
        pages([*rows, rows[0], rows[1]]), output, chunk_bytes=1_000, archive_bytes=600
    )
    chunks_df = warc.read_chunks(archives_df, chunk_bytes=1_000)
    original_ids = {5: 3, 9: 3, 8: 7, None: 1}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    record_types = {i: "revisit" if i in original_ids else "response" for i in payloads}
    assert to_multiset(warc.summarize_records(chunks_df).drop("record_id")) == {
        (i, len(data), digest(data), record_types[i], original_ids.get(i)): 1
        for i, data in payloads.items()
    }

    reassembled = defaultdict(bytes)
    for chunk in (
        chunks_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        reassembled[chunk.page_id] += chunk.data
        assert len(chunk.data) <= 1_000
        assert chunk.payload_digest == digest(reassembled[chunk.page_id])
        assert chunk.is_last == (reassembled[chunk.page_id] == payloads[chunk.page_id])
    assert reassembled == {
        i: data for i, data in payloads.items() if i not in original_ids
    }

    files = list(Path(output, "archives").iterdir())
    assert len(files) == archives_df.count() > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )


def test_payloads_below_minimum_size_are_not_deduplicated(pages, output):
    pages_df = pages(
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    )
    records_df = warc.summarize_records(
        warc.read_chunks(warc.write_archives(pages_df, output, 4))
    )
    original_ids = dict(records_df.select("page_id", "refers_to").collect())
    assert original_ids == {1: None, 2: None, 3: None, 4: 3}


def test_task_retries_write_each_record_exactly_once(pages, output):
    pages_df = fail_first_attempt(
        pages([(n, "u", generate_text(10, n)) for n in range(30)])
    )
    archives_df = warc.write_archives(pages_df, output)
    files = list(Path(output).rglob("*.warc.gz"))
    assert len(files) == archives_df.count()
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"WARC-Type: response") == 30


def test_empty_input_writes_no_archives(pages, output):
    archives_df = warc.write_archives(pages([]), output)
    assert (
        archives_df.count()
        == warc.summarize_records(warc.read_chunks(archives_df)).count()
        == 0
    )


def test_reads_uncompressed_third_party_archive(frame, tmp_path):
    headers = {"Content-Type": "application/http;\r\n msgtype=response"}
    content = make_warc_record(b"note", **{"WARC-Type": "metadata"}) + make_warc_record(
        b"HTTP/1.0 200\n\nbody", **headers
    )
    (tmp_path / "other.warc").write_bytes(content)
    chunks_df = warc.read_chunks(
        frame("path string", [(str(tmp_path / "other.warc"),), (None,)])
    )
    payloads = dict(chunks_df.select("record_type", "data").collect())
    assert payloads == {"metadata": b"note", "response": b"body"}


def test_streams_large_record_with_bounded_memory():
    size = 32 << 20
    stream = gzip.open(io.BytesIO(gzip.compress(make_warc_record(bytes(size)), 1)))
    tracemalloc.start()
    bytes_read = sum(len(row[-1]) for row in warc.parse_chunks(stream, 64 << 10))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == size and peak_memory < 2 << 20


# These test archives are intentionally corrupt.
@pytest.mark.parametrize(
    "content",
    [
        make_warc_record(b"payload")[:-8],
        make_warc_record(b"payload")[:30],
        make_warc_record(
            b"payload", **{"WARC-Payload-Digest": f"sha1:{digest(b'other')}"}
        ),
        b"<html>not an archive</html>",
    ],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(InvalidInputError):
        list(warc.parse_chunks(io.BytesIO(content), 4))


def test_random_pages_match_reference_with_duplicate_archive_paths(pages, output):
    rng = random.Random(8)
    payloads = [
        None,
        "",
        *(generate_text(rng.randrange(60), n) for n in range(30)),
        "é" * 5_000_000,
    ]
    ids = rng.sample(range(-99, 999), 2 * len(payloads))
    rows = [
        (n, "u", html) for n, html in zip(ids, payloads + rng.choices(payloads, k=33))
    ]
    archives_df = warc.write_archives(pages(rows), output, chunk_bytes=50_000)
    records_df = warc.summarize_records(
        warc.read_chunks(archives_df.union(archives_df), 70_000)
    )
    assert sorted(records_df.drop("record_id").collect()) == reference_parse_records(
        rows
    )
