import pytest

import corpus_pipeline
from barlab.llm.decontamination import MatchConfig
from tests.llm.test_secrets import KEY
from tests.llm.test_toxicity import insulting
from tests.llm.texts import to_multiset, replace_words, generate_text


@pytest.fixture
def data_dir(frame, tmp_path):
    def write_tables(documents, labels, benchmark):
        tables = {
            "documents": frame("doc_id long, text string, n_chars long", documents),
            "labels": frame("doc_id long, toxic int", labels),
            "benchmark": frame("item_id long, text string", benchmark),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
        return str(tmp_path / "data")

    return write_tables


def test_pipeline_applies_all_stages_and_resumes_completed_run(
    spark, data_dir, output, monkeypatch
):
    item = generate_text(30, "item")
    text = generate_text(200, "copied")
    labelled = {
        n: insulting(n) if n % 5 == 0 else generate_text(120, n) for n in range(150)
    }
    unlabelled = {
        201: text,
        202: text,
        203: replace_words(text, 9),
        204: f"{generate_text(99, 204)} {item}",
    }
    unlabelled |= {
        205: f"key {KEY} here",
        206: None,
        207: "",
        None: "no id",
        208: insulting(208),
    }
    unlabelled |= {209: f"{generate_text(5_000, 'ten megabytes')} " * 280}
    rows = [(n, text, len(text or "")) for n, text in (labelled | unlabelled).items()]
    input_dir = data_dir(
        [*rows, rows[1]], [(n, int(n % 5 == 0)) for n in labelled], [(1, item)]
    )

    tokens_df = corpus_pipeline.run(spark, input_dir, output)
    expected_ids = [*(n for n in labelled if n % 5), 201, 205, 206, 207, 209, None]
    assert to_multiset(tokens_df, "doc_id") == {(n,): 1 for n in expected_ids}
    redacted_df = spark.read.parquet(f"{output}/secret_scan")
    assert (
        redacted_df.dtypes
        == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    )
    assert to_multiset(redacted_df.where("doc_id = 205"), "text", "n_chars") == {
        ("key [SECRET] here", 17): 1
    }
    assert to_multiset(spark.read.parquet(f"{output}/dropped_by_item")) == {
        (1, 1, 30): 1
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert to_multiset(corpus_pipeline.run(spark, input_dir, output)) == to_multiset(
        tokens_df
    )
    monkeypatch.setattr(corpus_pipeline, "MATCHING", MatchConfig(radius=3))
    with pytest.raises(FileExistsError, match="other settings"):
        corpus_pipeline.run(spark, input_dir, output)


def test_empty_tables_pass_through_all_stages(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([], [], [])).count() == 0
