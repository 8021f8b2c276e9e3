"""Counts, scores and statistics must not depend on batch boundaries, and workers should emit few rows to Spark."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offcentre.llm import kneser_ney, quality
from offcentre.llm.texts import TextBatch
from tests.llm import brute_force as brute
from tests.llm.made_up import generate_text


def extract_ngrams(text, language_id, order=5):
    return kneser_ney._extract_ngrams(
        order, TextBatch.of(pa.array([text], pa.string())), np.array([language_id])
    ).tolist()


def count_ngrams_per_text(texts):
    batches = (
        pa.record_batch({"text": pa.array([text], pa.string()), "language_no": [1]})
        for text in texts
    )
    return list(kneser_ney._count_ngrams(5, batches))


def test_task_aggregates_ngram_counts_across_batches():
    texts = [None, "", *(generate_text(seed, 200) for seed in range(40)), None]
    rows = [
        (row["gram"], row["n"])
        for batch in count_ngrams_per_text(texts)
        for row in batch.to_pylist()
    ]
    expected = Counter(ngram for text in texts for ngram in extract_ngrams(text, 1))
    assert len(rows) == len(expected)
    assert dict(rows) == expected


def test_respects_buffer_and_batch_limits_without_losing_counts(monkeypatch):
    texts = [generate_text(seed, 20) for seed in range(200)]
    monkeypatch.setattr(kneser_ney, "HELD_GRAMS", 300)
    batches = count_ngrams_per_text(texts)
    assert len(batches) > 1
    assert max(map(len, batches)) < 300 + max(len(text.encode()) for text in texts)
    monkeypatch.setattr(kneser_ney, "_SENT_GRAMS", 70)
    totals = Counter()
    for batch in count_ngrams_per_text(texts):
        assert len(batch) <= 70
        totals.update({row["gram"]: row["n"] for row in batch.to_pylist()})
    assert totals == Counter(
        ngram for text in texts for ngram in extract_ngrams(text, 1)
    )


@pytest.mark.parametrize("order", [1, 5, 6])
def test_short_texts_in_multilingual_batch_are_scored_independently(order):
    texts = [None, "", "日本語 77", *(generate_text(i % 50, 3) for i in range(600))]
    language_ids = np.array([(i % 100, 799 - i % 100) for i in range(len(texts))])
    rows = zip(texts, language_ids, strict=True)
    ngrams_per_text = [
        extract_ngrams(text, first_lang, order)
        + extract_ngrams(text, second_lang, order)
        for text, (first_lang, second_lang) in rows
    ]
    ngram_weights = {
        ngram: -i / 8
        for i, ngram in enumerate(sorted(set().union(*ngrams_per_text)))
        if i % 3
    }
    frequent_index = kneser_ney.SortedHashIndex.of(
        pa.table({"gram": list(ngram_weights), "value": list(ngram_weights.values())})
    )
    scores = kneser_ney._score_frequent_ngrams(
        frequent_index, order, pa.array(texts), language_ids
    ).to_pylist()
    for ngrams, score in zip(ngrams_per_text, scores, strict=True):
        assert score["log_probability"] == sum(
            ngram_weights.get(ngram, 0) for ngram in ngrams
        )
        assert sorted(score["rare"]) == sorted(
            ngram for ngram in ngrams if ngram not in ngram_weights
        )


def test_statistics_distinguish_lines_and_words_differing_only_in_last_byte():
    texts = [
        "\n".join("x" * length + suffix for suffix in "abcdefab")
        for length in (0, 7, 8, 15, 16, 40)
    ] * 2
    actual = quality._compute_text_statistics(pa.array(texts)).to_pylist()
    expected = [tuple(brute.text_statistics(text)) for text in texts]
    assert [
        tuple(row[name] for name in quality.STATISTIC_COLUMNS) for row in actual
    ] == expected
