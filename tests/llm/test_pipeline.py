"""Each stage of the corpus pipeline must process the output of the previous stage."""

import pandas as pd
import pytest

import corpus_pipeline
from offcentre.sources.local import create_local_dataframe
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    normalize_rows,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows):
        make_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/output").collect()

    return run_pipeline


def test_each_stage_writes_expected_output(spark, tmp_path, run_on):
    clean_rows = [
        *((i, generate_text(i, 200)) for i in range(30)),
        (29, generate_text(29, 200)),
        (None, generate_text("long", 50_000)),
    ]
    low_quality_rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "spam " * 99,
                generate_text("marked", 200).replace(" ", " | #7 ")[::-1],
            ],
            100,
        )
    ]
    duplicate_rows = [
        (200, generate_text(1, 200)),
        (201, replace_random_words(generate_text(2, 200), 0, 1)),
    ]
    contaminated_rows = [(300, f"{generate_text('leak', 100)} {BENCHMARK_ITEM}")]
    # This is a fake password used only for testing.
    text_with_secret = generate_text("secret", 300) + " password: kalomine"
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        *contaminated_rows,
        (400, text_with_secret),
    ]
    encoded_rows = run_on([(doc_id, text, None, None, None) for doc_id, text in rows])

    redacted_rows = [
        *clean_rows,
        (400, text_with_secret.replace(": kalomine", ": [REDACTED]")),
    ]
    expected_by_stage = {
        "quality_rules": [
            *clean_rows,
            *duplicate_rows,
            *contaminated_rows,
            (400, text_with_secret),
        ],
        "near_dedup": [*clean_rows, *contaminated_rows, (400, text_with_secret)],
        "decontamination": [*clean_rows, (400, text_with_secret)],
        "secret_scan": redacted_rows,
    }
    for stage, expected_rows in expected_by_stage.items():
        stage_df = spark.read.parquet(f"{tmp_path}/output/{stage}")
        assert stage_df.dtypes == make_documents_df(spark, [], DOCUMENT_SCHEMA).dtypes
        assert normalize_rows(
            stage_df.select("doc_id", "text").collect()
        ) == normalize_rows(expected_rows), stage
    redacted_pdf = pd.read_parquet(tmp_path / "output/secret_scan")
    assert redacted_pdf.n_chars.dropna().tolist() == [len(redacted_rows[-1][1])]
    assert (redacted_pdf.iloc[:, 5:] == "extra").all(axis=None)
    expected_tokens = [
        (doc_id, brute.tokenizer().encode_ordinary(text))
        for doc_id, text in redacted_rows
    ]
    assert normalize_rows(encoded_rows) == normalize_rows(
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected_tokens
    )


def test_empty_input_returns_no_rows(run_on):
    assert run_on([]) == []


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path, capsys):
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    # This text is short enough that rerunning the quality stage would drop it.
    make_documents_df(
        spark, [(1, "kept before", None, None, 11)], DOCUMENT_SCHEMA
    ).write.parquet(f"{interrupted_dir}/decontamination")
    (interrupted_dir / "secret_scan").mkdir()
    # Simulate a partially written Parquet file.
    (interrupted_dir / "secret_scan/part-0.parquet").write_text("half-written")
    paths_before = sorted(interrupted_dir.rglob("*"))

    corpus_pipeline.main(
        [str(tmp_path), str(resumed_dir), "--resume-from", str(interrupted_dir)]
    )

    token_ids = brute.tokenizer().encode_ordinary("kept before")
    assert f"|1|{len(token_ids)}|" in capsys.readouterr().out.replace(" ", "")
    assert sorted(stage.name for stage in resumed_dir.iterdir()) == [
        "bpe_encoding",
        "secret_scan",
    ]
    assert sorted(interrupted_dir.rglob("*")) == paths_before
    result_df = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/unused", resume_from=str(resumed_dir)
    )
    assert result_df.collect() == [(1, token_ids, len(token_ids))]
    assert not (tmp_path / "unused").exists()
