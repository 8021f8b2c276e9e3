"""Perplexities must match a reference Kneser-Ney model, and the perplexity bands must reject only low-quality text."""

import math
import random
import string

import pandas as pd
from pyspark.sql.functions import col
from pytest import approx

from offcentre.llm import reports
from offcentre.llm.kneser_ney import fit_ngrams, score_texts
from offcentre.llm.quality import STATISTIC_COLUMNS, drop_low_quality, evaluate_quality
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def test_scores_match_reference_on_seen_and_unseen_text(spark, sample_rows, any_bounds):
    corpora = {
        "one": [text[:1500] for _, text in sample_rows[:8]],
        None: [generate_text(1, 200), "", None, "a 42"] * 2,
    }
    training_rows = [
        (0, text, language) for language, texts in corpora.items() for text in texts
    ]
    unseen_rows = [
        (0, text, language)
        for text in (sample_rows[9][1][:500], "日本 77", "x")
        for language in corpora
    ]
    model = fit_ngrams(make_documents_df(spark, training_rows, DOCUMENT_SCHEMA))
    docs_df = make_documents_df(
        spark, [*training_rows, *unseen_rows, (0, "text", "unknown")], DOCUMENT_SCHEMA
    )
    rows = score_texts(
        docs_df, model, [col("lang")], [col("text"), col("lang")]
    ).collect()
    reference_models = {
        language: brute.KneserNey(texts, 5) for language, texts in corpora.items()
    }
    assert len(rows) == len(training_rows) + len(unseen_rows) + 1
    for text, language, score in rows:
        assert score == (
            None
            if language == "unknown"
            else approx(reference_models[language].log_probability(text))
        )
    assert reference_models["one"].discounts[5] != reference_models[None].discounts[5]
    assert math.fsum(
        reference_models["one"].probability(b" the" + bytes([byte]))
        for byte in range(256)
    ) == approx(1)


def test_quality_report_agrees_with_human_labels_on_sample(
    spark, sample_dir, sample_rows
):
    quality_pdf = reports.quality_verdicts(spark, sample_dir).toPandas()
    expected = [(doc_id, *brute.text_statistics(text)) for doc_id, text in sample_rows]
    assert sorted(
        quality_pdf[["doc_id", *STATISTIC_COLUMNS]].itertuples(index=False)
    ) == sorted(expected)
    assert (
        quality_pdf.base_failed
        == quality_pdf.eval("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    ).all()
    assert not quality_pdf.kept[quality_pdf.base_failed].any()
    labelled_pdf = quality_pdf[~quality_pdf.base_failed].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    retention_rate = labelled_pdf.groupby("quality").kept.mean()
    assert retention_rate[1] > 0.99
    assert retention_rate[0] < 0.15


def test_perplexity_bands_are_computed_per_language(spark):
    minimal_syllables = ["a", "b"]
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=2000))
    filler = " ".join(
        random.Random(0).choices(
            ["kaka", "lolo", "mimi", "nene", "susu", "zozo", "anan"], k=400
        )
    )
    clean_rows = [(i, generate_text(i, 400), "rich") for i in range(40)] + [
        (i, generate_text(i, 400, minimal_syllables), None) for i in range(40)
    ]
    low_quality_rows = [
        (1, noise, "rich"),
        (None, filler, "rich"),
        (0, generate_text(0, 400), None),
        (3, None, None),
        (4, "short", "rich"),
    ]
    rare_language_rows = [(5, noise, "too few to have a band")] * 2
    filtered_df = drop_low_quality(
        make_documents_df(
            spark, clean_rows + low_quality_rows + rare_language_rows, DOCUMENT_SCHEMA
        )
    )
    assert normalize_rows(filtered_df.collect()) == normalize_rows(
        make_documents_df(
            spark, clean_rows + rare_language_rows, DOCUMENT_SCHEMA
        ).collect()
    )


def test_heavily_duplicated_texts_neither_shift_band_nor_fall_below_it(
    spark, any_bounds
):
    texts = [generate_text(seed, 200) for seed in range(30)] + [
        generate_text("copied", 200)
    ] * 100
    texts += [
        generate_text("varied", 200) + " " + generate_text(seed, 3)
        for seed in range(100)
    ]
    low_quality_text = generate_text("junk", 200).replace(" ", "$$$ | ")
    rows = [
        (doc_id, text, "one") for doc_id, text in enumerate([low_quality_text, *texts])
    ]
    assert [
        row.doc_id
        for row in evaluate_quality(
            make_documents_df(spark, rows, DOCUMENT_SCHEMA)
        ).collect()
        if not row.kept
    ] == [0]


def test_filler_falls_below_band_whether_distinct_or_duplicated(spark):
    # The synthetic filler has such a small vocabulary that distinct texts share some phrases.
    def generate_filler(seed):
        return " ".join(
            random.Random(seed).choices(
                ["kaka", "lolo", "mimi", "nene", "susu", "zozo", "anan"], k=300
            )
        )

    clean_texts = [generate_text(seed, 400) for seed in range(120)] + [
        generate_text("copied", 400)
    ] * 100
    clean_texts += [
        generate_text("varied", 400) + " " + generate_text(seed, 3)
        for seed in range(100)
    ]
    filler_texts = (
        [generate_filler(seed) for seed in range(30)]
        + [generate_filler("copied")] * 50
        + [generate_filler("twice")] * 2
    )
    filler_texts += [
        generate_filler("varied") + " " + generate_text(seed, 1) for seed in range(20)
    ]
    rows = [
        (doc_id, text, "one") for doc_id, text in enumerate(clean_texts + filler_texts)
    ]
    quality_pdf = evaluate_quality(
        make_documents_df(spark, rows, DOCUMENT_SCHEMA)
    ).toPandas()
    assert sorted(quality_pdf.doc_id[quality_pdf.kept]) == list(range(len(clean_texts)))
    assert (quality_pdf.log_perplexity < quality_pdf.band_low).sum() == len(
        filler_texts
    )
    assert quality_pdf.base_failed.sum() < 5


def test_duplicates_do_not_affect_perplexity_or_bands_regardless_of_id(spark):
    def compute_metrics(rows):
        results = evaluate_quality(
            make_documents_df(spark, rows, DOCUMENT_SCHEMA)
        ).collect()
        assert len(results) == len(rows)
        metric_names = ("log_perplexity", "band_low", "band_high")
        return {
            (row.lang, row.variant, name): row[name]
            for row in results
            for name in metric_names
        }

    rows = [
        (i, generate_text(i, 200), language)
        for i in range(21)
        for language in ("one", None)
    ]
    duplicate_rows = [rows[0], (None, generate_text(1, 200), None)] * 20 + [
        (i, generate_text(2, 200), "one") for i in range(40)
    ]
    assert compute_metrics(rows + duplicate_rows) == approx(compute_metrics(rows))


def test_statistics_for_edge_case_rows_and_threshold_boundaries(spark):
    repeated_phrase = generate_text("refrain", 5)
    boundary_cases = {
        generate_text(1, 9): True,
        generate_text(1, 10): False,
        f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}": False,
        f"{repeated_phrase} {generate_text(2, 39)} {repeated_phrase}": True,
        "a <b>\n \na <b>\n \n\n\na <b>\r\n#*$%&|!\na <b>": True,
    }
    rows = [*enumerate(boundary_cases), *make_edge_case_rows()]
    results = evaluate_quality(
        make_documents_df(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    ).collect()
    expected = [(doc_id, *brute.text_statistics(text)) for doc_id, text in rows]
    assert normalize_rows(
        [row[name] for name in ("doc_id", *STATISTIC_COLUMNS)] for row in results
    ) == normalize_rows(expected)
    assert {(row.doc_id, row.base_failed) for row in results} >= set(
        enumerate(boundary_cases.values())
    )
    assert {(row.log_perplexity, row.kept) for row in results if not row.n_words} == {
        (None, False)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(make_documents_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
    )
