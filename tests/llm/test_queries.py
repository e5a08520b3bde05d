"""Tests for the named queries against the sample tables."""

import hashlib
import os
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barlab.llm import definitions, queries
from barlab.sources.tables import table_path
from tests.compare import assert_tables_equal
from tests.llm.test_alignment import reference_metrics
from tests.llm.test_quantization import reference_quantize
from tests.llm.test_secrets import reference_secret_spans
from tests.llm.test_url_filter import reference_match_rule
from tests.llm.test_warc import reference_parse_records

WORD = r"[^\W_]+"


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, definition",
    [
        (queries.near_duplicate_documents, definitions.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, definitions.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES),
        (queries.repeated_bytes, definitions.REPEATED_BYTES),
    ],
    ids=["documents", "embeddings", "passages", "bytes"],
)
def test_deduplication_matches_sql_definition(spark, data_dir, query, definition):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        assert_tables_equal(
            query(spark, data_dir), connection.sql(definition).to_arrow_table()
        )


def test_token_digests_match_tokenizers_library(spark, data_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded)))
    assert sorted(queries.token_digests(spark, data_dir).collect()) == sorted(expected)


def test_token_alignments_match_reference(spark, sample_dir):
    rows = list(read_column_by_id(sample_dir, "documents", "text").items())
    expected = [
        (*row, groups and sha256(groups.encode()))
        for *row, groups in reference_metrics(rows)
    ]
    assert sorted(queries.token_alignments(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_vector_codes_match_reference_with_null_labels(spark, data_dir, tmp_path):
    ids, vectors = zip(
        *sorted(read_column_by_id(data_dir, "embeddings", "embedding").items())
    )
    labels = [vec_id % 3 or None for vec_id in ids]
    columns = {"vec_id": ids, "embedding": vectors, "label": labels}
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    codebooks, codes, errors = reference_quantize(vectors)
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    )
    error_by_label = {
        key: sum(e for e, label in zip(errors, labels) if label == key)
        for key in set(labels)
    }
    assert sorted(queries.vector_codes(spark, str(tmp_path)).collect()) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]


def test_url_verdicts_match_reference(spark, data_dir):
    expected = []
    for page_id, url in sorted(read_column_by_id(data_dir, "pages", "url").items()):
        *match_fields, action = reference_match_rule(
            url, queries.ALLOWED_URLS, queries.BLOCKED_URLS
        )
        expected.append((page_id, *match_fields, action or "allow"))
    assert (
        sorted(row[:5] for row in queries.url_verdicts(spark, data_dir).collect())
        == expected
    )


def test_archived_pages_match_reference(spark, data_dir):
    rows = [
        (page_id, "", html)
        for page_id, html in read_column_by_id(data_dir, "pages", "html").items()
    ]
    assert sorted(
        queries.archived_pages(spark, data_dir).collect()
    ) == reference_parse_records(rows)


def test_contaminated_documents_include_all_exact_benchmark_matches(spark, data_dir):
    benchmark_items, texts = (
        {
            n: f" {' '.join(re.findall(WORD, (text or '').lower()))} "
            for n, text in text_by_id.items()
        }
        for text_by_id in (
            read_column_by_id(data_dir, table, "text")
            for table in ("benchmark", "documents")
        )
    )
    exact_match_ids = {
        n
        for n, text in texts.items()
        if any(item in text for item in benchmark_items.values())
    }
    rows = queries.contaminated_documents(spark, data_dir).collect()
    assert (
        {row.doc_id for row in rows if row.similarity == 1} == exact_match_ids != set()
    )
    assert len(rows) == len(texts) > 10 * sum(row.contaminated for row in rows)


def test_secret_digests_match_reference_pattern_spans(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    for row in queries.secret_spans(spark, data_dir).collect():
        spans = [
            ":".join(map(str, span))
            for span in reference_secret_spans(texts.pop(row.doc_id))
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert not texts


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_toxicity_model_meets_per_class_recall_on_held_out_documents(spark, data_dir):
    true_labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in ((1, 0.7), (0, 0.98)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
