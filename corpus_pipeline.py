"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage,
without truncating long texts. Every stage but the last preserves its input columns, including extra
ones, and empty input produces empty output. ``data_dir`` contains the
``documents``, ``labels`` and ``benchmark`` tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
import hashlib
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from barlab.llm import decontamination, minhash, secrets, toxicity
from barlab.llm.queries import (
    TOKENIZER_FILE,
    read,
    round_trip_tokens,
    load_default_vocabulary,
    tokenizer_path,
)
from barlab.session import build_session
from barlab.sources.workspace import Workspace, new_scratch_path

TRAINING_CONFIG = toxicity.ToxicityTrainingConfig()
MINHASH_CONFIG = minhash.MinHashConfig()
MATCHING = decontamination.MatchConfig()
SCAN_OPTIONS = {"false_discovery_rate": 0.01, "min_length": 20}


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null and empty texts are scored as non-toxic. If there are no labels, all rows are kept.
    """
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels"), TRAINING_CONFIG
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at a five-word shingle similarity threshold of 0.8, keeping each cluster's lowest ID.

    Exact duplicate rows are reduced to one. Rows with a null ID or no words are kept.
    """
    return minhash.drop_near_duplicates(docs, MINHASH_CONFIG)


def drop_contaminated(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    reports: Workspace | None = None,
) -> DataFrame:
    """Drop rows that contain a benchmark item, regardless of ID. Null and empty texts are kept.

    If ``reports`` is given, per-item counts of dropped documents are written to ``dropped_by_item``.
    """
    matches = decontamination.find_matches(
        docs, read(spark, data_dir, "benchmark"), MATCHING
    )
    if reports:
        reports.write(
            "dropped_by_item", decontamination.count_documents_by_item(matches)
        )
    return decontamination.drop_matched(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = secrets.redact_secrets(
        docs, secrets.SecretScanner.calibrate(docs, **SCAN_OPTIONS)
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, with digests of the IDs and of the decoded text.

    Null text produces no tokens.
    """
    return round_trip_tokens(docs, load_default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result as Parquet.

    Results go to ``output``, which defaults to a new shared directory. Rerunning with the same
    ``output`` resumes after the last completed stage. Raises if the directory was initialized with
    a different input, tokenizer or settings.
    """
    workspace = Workspace(spark, output or new_scratch_path(spark, "corpus"))
    tokenizer_hash = hashlib.sha256(
        Path(tokenizer_path(TOKENIZER_FILE)).read_bytes()
    ).hexdigest()
    settings = (
        TRAINING_CONFIG,
        toxicity.REJECT_THRESHOLD,
        MINHASH_CONFIG,
        MATCHING,
        SCAN_OPTIONS,
        tokenizer_hash,
    )
    workspace.bind_to(sf_dir, [name for name, _ in STAGES], *settings)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage = (
            partial(stage, reports=workspace) if stage is drop_contaminated else stage
        )
        is_complete = workspace.has(name)
        docs = (
            workspace.read(name)
            if is_complete
            else workspace.write(name, stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
