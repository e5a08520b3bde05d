"""Streaming WARC 1.1 reader and writer, backed by a table of payload chunks.

A record is represented as rows keyed by ``record_id`` and ``chunk_no``, each with a size-bounded
chunk of the payload. The writer streams those rows into one gzip member per record. The reader
streams them back, each with the running length and SHA-1 of the payload. Neither buffers a whole
record in memory, regardless of its size.

Archives are written and read inside tasks, so their folder must be accessible to PyArrow on every
executor: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barlab.llm.joins import broadcast_if_few, salted_join, deduplicate_keys
from barlab.llm.scratch import ScratchSpace
from barlab.llm.tasks import Output, map_batches
from barlab.llm.words import rebatch_by_size
from barlab.operators.frames import InvalidInputError, aggregate, with_expr_columns
from barlab.session import get_parallelism
from barlab.sources.folders import arrow_location
from barlab.sources.workspace import Workspace

CHUNK_BYTES = 1 << 20

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Characters exempt from percent-encoding. URIs are encoded so line breaks cannot inject headers.
_URI_SAFE = "%/:?#[]@!$&'()*+,;="
_PAGE_ID_HEADER = "X-Page-Id"
_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC archives and return the manifest.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is written as a response and the rest as revisits of it. Deduplication uses digests only.
    Null html becomes an empty payload, a null url becomes ``about:blank``, null ids sort last, and
    rows identical in all three columns become one record. Pages of any length are written in
    chunks. Other columns are ignored, and empty input produces no archives.

    The manifest (``path``, ``n_records``, ``n_bytes``) is also saved as ``manifest`` in ``folder``.
    Files are renamed to their final path only when complete, and retried tasks reuse those paths.
    """
    workspace = Workspace(pages.sparkSession, folder)
    scratch = ScratchSpace(pages.sparkSession, "warc-records")
    records = _with_record_ids(pages)
    headers = scratch.store(_build_dedup_headers(records, min_revisit_bytes, scratch))
    revisits = headers.where("refers_to IS NOT NULL").drop("n_rows")
    responses = deduplicate_keys(
        records.join(
            broadcast_if_few(revisits.select("record_id")), "record_id", "anti"
        ),
        headers.where("refers_to IS NULL AND n_rows > 1").select("record_id"),
    )
    responses = with_expr_columns(responses, sha1="unhex(sha1(payload))").drop(
        "content"
    )
    chunks_expr = f"""transform(sequence(0, greatest(length(payload) - 1, 0), {chunk_bytes}),
        start -> substring(payload, start + 1, {chunk_bytes}))"""
    chunks = responses.unionByName(revisits, allowMissingColumns=True)
    chunks = chunks.selectExpr(
        "*", f"posexplode({chunks_expr}) AS (chunk_no, data)"
    ).drop("payload")

    write_partition = partial(
        _write_partition,
        prefix=workspace.qualified("archives", uuid.uuid4().hex[:12]),
        archive_bytes=archive_bytes,
        date=f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
    )
    archives = map_batches(
        chunks, write_partition, "path string, n_records long, n_bytes long"
    )
    manifest = workspace.write("manifest", archives)
    scratch.discard(headers)
    return manifest


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archive at each ``path``, from any WARC writer, into a chunk table.

    Every record has at least one row: ``record_id``, ``record_type``, ``url``, ``page_id``,
    ``refers_to``, ``chunk_no``, ``is_last``, ``data``, and the cumulative ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1) through that chunk. Payloads exclude HTTP headers. A truncated
    archive, or a payload that does not match its declared SHA-1, fails the job. Duplicate paths are
    read once, null paths and other columns are ignored, and empty input gives empty output.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Output]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = arrow_location(path)
            with fs.open_input_stream(
                fs_path, compression=None, buffer_size=CHUNK_BYTES
            ) as raw:
                for row in parse_chunks(_open_decompressed(raw, fs_path), chunk_bytes):
                    rows.append(row)
                    buffered_bytes += len(row[-1]) + 256
                    if buffered_bytes >= _BATCH_BYTES:
                        yield rows
                        rows, buffered_bytes = [], 0
        yield rows

    paths = archives.select("path").where("path IS NOT NULL").distinct()
    n_tasks = max(1, min(paths.count(), 8 * get_parallelism(archives.sparkSession)))
    schema = """record_id string, record_type string, url string, page_id long, refers_to string,
        chunk_no long, is_last boolean, payload_bytes long, payload_digest string, data binary"""
    return map_batches(
        paths.repartitionByRange(n_tasks, "path"), read_partition, schema
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the length and digest of its full payload.

    A revisit inherits both from the response it refers to, and ``refers_to`` becomes the page id of
    that response. All three are null if the response is missing from ``chunks``. Records that occur
    in multiple archives are deduplicated.
    """
    last_chunks = chunks.where(
        "is_last AND record_type IN ('response', 'revisit')"
    ).drop("data", "url")
    last_chunks = ScratchSpace(chunks.sparkSession, "warc-summary").store(
        last_chunks.dropDuplicates(["record_id"])
    )
    responses = last_chunks.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to",
        "page_id AS original",
        "payload_bytes",
        "payload_digest",
    )
    revisits = last_chunks.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = salted_join(revisits, originals, ["refers_to"], "record_id")
    records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return with_expr_columns(records, refers_to="original").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def parse_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Parse one decompressed archive into ``read_chunks`` rows, with ``data`` as the last field."""
    while version := stream.readline(CHUNK_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise InvalidInputError(f"expected a WARC record, found {version[:40]!r}")
        fields = _read_header_fields(stream)
        remaining = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            while remaining and (line := stream.readline(min(remaining, CHUNK_BYTES))):
                remaining -= len(line)
                if not line.strip():
                    break
        record_id = fields["warc-record-id"].strip("<>")
        record_type = fields["warc-type"]
        page_id = fields.get(_PAGE_ID_HEADER.lower())
        refers_to = fields.get("warc-refers-to", "").strip("<>") or None
        metadata = (
            record_id,
            record_type,
            fields.get("warc-target-uri"),
            page_id and int(page_id),
            refers_to,
        )

        hasher, size = hashlib.sha1(), remaining
        for chunk_no in range(max(1, -(-size // chunk_bytes))):
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise InvalidInputError(f"record {record_id} is cut off")
            remaining -= len(data)
            hasher.update(data)
            yield *metadata, chunk_no, not remaining, size - remaining, _base32(
                hasher.digest()
            ), data
        algorithm, _, declared_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        digests = _base32(hasher.digest()), hasher.hexdigest().upper()
        if (
            record_type == "response"
            and algorithm == "SHA1"
            and declared_digest not in digests
        ):
            raise InvalidInputError(
                f"the payload of record {record_id} does not match its digest"
            )


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Add a ``content`` digest and a deterministic ``record_id`` derived from the whole row."""
    records = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(make_valid_utf8(url), 'about:blank') AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    # Compare payloads by SHA-256, since SHA-1 collisions can be crafted.
    records = with_expr_columns(
        records, content="sha2(payload, 256)", size="bigint(length(payload))"
    )
    hash_expr = "md5(concat_ws(' ', content, coalesce(string(page_id), ''), url))"
    uuid_regex_args = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', 'urn:uuid:$1-$2-3$3-8$4-$5'"
    return with_expr_columns(
        records, record_id=f"regexp_replace({hash_expr}, {uuid_regex_args})"
    )


def _build_dedup_headers(
    records: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the records that are revisits or have duplicate input rows, without their payloads."""
    metadata = with_expr_columns(records, sha1="unhex(sha1(payload))").drop("payload")
    metadata = scratch.store(aggregate(metadata, metadata.columns, n_rows="count(*)"))
    originals = aggregate(
        metadata.where(f"size >= {min_revisit_bytes}"),
        ["content"],
        original="min(struct(page_id IS NULL, page_id, record_id)).record_id",
        n_records="count(*)",
    )
    joined = salted_join(
        metadata, originals.where("n_records > 1"), ["content"], "record_id"
    )
    headers = with_expr_columns(joined, refers_to="nullif(original, record_id)")
    return headers.where("refers_to IS NOT NULL OR n_rows > 1").drop(*originals.columns)


def _write_partition(
    batches: Iterator[pa.RecordBatch], prefix: str, archive_bytes: int, date: str
) -> Iterator[Output]:
    task = TaskContext.get()
    rows = (
        row
        for batch in rebatch_by_size(batches, _BATCH_BYTES, "data")
        for row in batch.to_pylist()
    )
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for archive_no, first_record in enumerate(records):
        path = f"{prefix}-{task.partitionId():06}-{archive_no:03}.warc.gz"
        fs, fs_path = arrow_location(path)
        fs.create_dir(fs_path.rpartition("/")[0])
        temp_path = f"{fs_path}.{task.taskAttemptId()}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            n_bytes = _write_warcinfo(out, path, date)
            for n_records, chunks in enumerate(chain([first_record], records), 1):
                n_bytes += _write_page(out, chunks, date)
                if n_bytes >= archive_bytes:
                    break
        fs.move(temp_path, fs_path)
        yield [(path, n_records, n_bytes)]


def _write_warcinfo(out: BinaryIO, path: str, date: str) -> int:
    block = b"software: barlab\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path).urn}>",
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    return _write_record(out, fields, [block])


def _write_page(out: BinaryIO, chunks: Iterator[dict], date: str) -> int:
    first_chunk = next(chunks)
    http_header = _HTTP_HEADER_TEMPLATE % first_chunk["size"]
    refers_to = first_chunk["refers_to"]
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{first_chunk['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(first_chunk["url"], _URI_SAFE),
        "WARC-Payload-Digest": f"sha1:{_base32(first_chunk['sha1'])}",
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        _PAGE_ID_HEADER: first_chunk["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if refers_to else first_chunk["size"]),
    }
    payload = (chunk["data"] or b"" for chunk in chain([first_chunk], chunks))
    return _write_record(out, fields, chain([http_header], payload))


def _write_record(out: BinaryIO, fields: dict, block: Iterable[bytes]) -> int:
    """Write one record as a separate gzip member and return the number of bytes written."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    parts = chain([f"WARC/1.1\r\n{lines}\r\n".encode()], block, [b"\r\n\r\n"])
    return sum(out.write(compressor.compress(part)) for part in parts) + out.write(
        compressor.flush()
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields, keyed by lowercase name. Indented lines continue the previous field."""
    fields, name = {}, ""
    while (line := stream.readline(CHUNK_BYTES * 16).decode(errors="replace")).strip():
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    if not {"content-length", "warc-record-id", "warc-type"} <= fields.keys():
        raise InvalidInputError("a WARC header is cut off or lacks a required field")
    return fields


def _open_decompressed(raw: pa.NativeFile, path: str) -> BinaryIO:
    return io.BufferedReader(
        pa.CompressedInputStream(raw, "gzip") if path.endswith(".gz") else raw
    )


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
