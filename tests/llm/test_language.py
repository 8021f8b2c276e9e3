"""Tests for language identification: marginalization over segmentations, held-out accuracy and edge cases."""

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from offcentre.llm import reports
from offcentre.llm.language import fit_languages, identify_languages
from offcentre.llm.lattice import Lattice, PieceTrie
from offcentre.llm.texts import TextBatch
from tests.llm.made_up import make_documents_df, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
PIECES = [b"a", b"b", b"", b"ab", b"ba", b"aab", b"abab", b"bbbb"]
PIECE_PROBABILITIES = np.array([0.3, 0.2, 0.01, 0.2, 0.1, 0.09, 0.06, 0.04])
OTHER_SYLLABLES = ["жи", "ра", "ст", "во", "ль"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(PIECES)
        if piece and word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[piece_id]) :])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=9).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(PieceTrie(PIECES), TextBatch.of(pa.array(words)))
    weights = np.log(PIECE_PROBABILITIES)[lattice.pieces]
    likelihoods = [
        sum(
            math.prod(PIECE_PROBABILITIES[segmentation])
            for segmentation in enumerate_segmentations(word)
        )
        for word in words
    ]
    expected_counts = sum(
        np.bincount(segmentation, minlength=len(PIECES))
        * math.prod(PIECE_PROBABILITIES[segmentation])
        / likelihood
        for word, likelihood in zip(words, likelihoods, strict=True)
        for segmentation in enumerate_segmentations(word)
    )
    assert np.exp(lattice.log_likelihoods(weights)) == approx(likelihoods)
    assert np.bincount(
        lattice.pieces, lattice.posteriors(weights), len(PIECES)
    ) == approx(expected_counts)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions_pdf = reports.predicted_languages(spark, sample_dir).toPandas()
    joined_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet").merge(
        predictions_pdf, how="left", validate="one_to_one"
    )
    assert joined_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang == joined_pdf.lang_pred)[joined_pdf.held_out].mean() > 0.98
    assert joined_pdf.score.between(0, 1).all()


def test_predicts_expected_languages_for_edge_case_rows(spark, vocabulary):
    labelled_rows = [
        (1, generate_text(1, 300), "latin"),
        (1, generate_text(1, 300), "latin"),
        (None, generate_text(2, 300, OTHER_SYLLABLES), "cyr"),
    ]
    degenerate_rows = [
        (3, None, "ghost"),
        (4, generate_text(3, 50), None),
        (5, "", "latin"),
        (6, "12 34", "digits"),
    ]
    model = fit_languages(
        make_documents_df(spark, labelled_rows + degenerate_rows, DOCUMENT_SCHEMA),
        vocabulary,
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 3 ́ 😀": "und",
        generate_text(4, 5).upper(): "latin",
        generate_text(5, 5, OTHER_SYLLABLES): "cyr",
        generate_text(6, 50) + " " + generate_text(7, 100_000, OTHER_SYLLABLES): "cyr",
        "kalo" * 100_000: "latin",
    }
    rows = identify_languages(
        make_documents_df(spark, [(None, text) for text in expected] * 2), model
    ).collect()
    assert model.languages == ["cyr", "digits", "latin"]
    assert [row.lang_pred for row in rows] == list(expected.values()) * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert {row.record for row in rows} == {"extra"}


def test_ties_resolve_to_first_language_alphabetically(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(1, "same", "b"), (2, "same", "a")], DOCUMENT_SCHEMA
    )
    rows = identify_languages(
        docs_df, fit_languages(docs_df, vocabulary, iterations=1)
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("a", 0.5)}
    assert (
        identify_languages(
            docs_df.limit(0), fit_languages(docs_df, vocabulary, iterations=0)
        ).collect()
        == []
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark, vocabulary):
    model = fit_languages(make_documents_df(spark, [], DOCUMENT_SCHEMA), vocabulary)
    assert (
        identify_languages(make_documents_df(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_rejects_high_cardinality_language_column(spark, vocabulary):
    with pytest.raises(ValueError, match="cannot hold languages"):
        fit_languages(
            spark.range(1000).selectExpr("'a' AS text", "id AS lang"), vocabulary
        )
