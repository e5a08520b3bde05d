"""Full-table queries that run each operator with standard settings, given (spark, data_dir).

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from barlab.llm import (
    alignment,
    bpe,
    decontamination,
    embeddings,
    language_model,
    minhash,
    quantization,
    secrets,
    substrings,
    suffixes,
    toxicity,
    url_filter,
    warc,
)
from barlab.llm.byte_tokenizers import TokenizerFile
from barlab.llm.joins import broadcast_or_salted_join
from barlab.llm.scratch import ScratchSpace
from barlab.operators.frames import aggregate, with_expr_columns
from barlab.sources.tables import table_path
from barlab.sources.workspace import new_scratch_path

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioning if it has fewer partitions than cores."""
    df = read(spark, data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def round_trip_tokens(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each text's packed token ``ids``, with digests of the ids and the decoded text."""
    return bpe.encode(docs, vocabulary, packed=True, decoded=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return language_model.score_texts(
        read(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, based on their own URL or an alias URL."""
    rules = url_filter.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return url_filter.classify_urls(read(spark, data_dir, "pages"), rules)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return round_trip_tokens(docs, load_default_vocabulary()).drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on four-word shingles."""
    docs = read(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(
        docs, minhash.MinHashConfig(shingle_words=4)
    ).drop("n_rows")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings at a cosine similarity threshold of 0.95."""
    return embeddings.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, and return counts and digests."""
    cleaned = substrings.remove_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize the records."""
    archives = warc.write_archives(
        read(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    return warc.summarize_records(warc.read_chunks(archives)).drop("record_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using pattern matching and randomness tests."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secrets.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    score = model.score(col("text"))
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents, and return counts and digests."""
    return suffixes.remove_repeated_bytes(
        read(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and report how frequent the links are."""
    files = (
        TokenizerFile.read(tokenizer_path(name)) for name in ALIGNED_TOKENIZER_FILES
    )
    aligned = alignment.align(read_repartitioned(spark, data_dir, "documents"), *files)
    hashed = with_expr_columns(
        aligned, groups_sha256="if(n_groups = 0, '', sha2(groups, 256))"
    )
    return alignment.with_link_counts(hashed.drop("groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to a four-byte code and report the error per vector and label."""
    vectors = read(spark, data_dir, "embeddings")
    scratch = ScratchSpace(spark, "vector-codes")
    codebooks = quantization.fit_codebooks(vectors)
    codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
    # Wrap the label in an array to make the join null-safe.
    codes = with_expr_columns(
        quantization.encode(vectors, codebooks, "label"), label="array(label)"
    )
    codes = scratch.store(codes)
    total_error = "if(every(error IS NOT NULL), try_sum(error), NULL)"
    label_errors = scratch.store(aggregate(codes, ["label"], total=total_error))
    return broadcast_or_salted_join(
        codes, label_errors, ["label"], "vec_id"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "total AS label_error",
        f"'{hashlib.sha256(codebooks_csv.encode()).hexdigest()}' AS codebooks_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, for portability. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
