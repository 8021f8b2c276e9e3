"""Byte and word deduplication must match a brute-force reference that stores every window in a set."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offcentre.llm import parcels, reports, reports_sql
from offcentre.llm.arrays import mix64
from offcentre.llm.recompression import remove_repeated_words, encode_spans
from offcentre.llm.suffix_array import lcp_array, suffix_array
from offcentre.llm.suffix_dedup import remove_repeated_bytes
from offcentre.sources.local import create_local_dataframe
from tests.comparing import assert_matches_sql
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)

parametrize_operators = pytest.mark.parametrize(
    ("remove", "expected"),
    [
        (remove_repeated_bytes, brute.repeated_bytes),
        (remove_repeated_words, brute.repeated_words),
    ],
    ids=["bytes", "words"],
)


def make_corpus():
    """Build a corpus of frequent documents, passages and lines, near duplicates, boundary cases and periodic text."""
    passage = generate_text("passage", 60)
    line = generate_text("line", 9)
    base = generate_text("base", 400)
    texts = [passage] * 300 + [
        f"{generate_text(i, 5)} {passage}\n{generate_text(-i, 3)}" for i in range(300)
    ]
    texts += [
        f"{generate_text(i, 30)} {line} {generate_text(-i, 30)}"
        for i in range(1000, 1300)
    ]
    texts += [replace_random_words(base, i, i) for i in range(12)] + [
        base.replace(" ", " \n"),
        f"{generate_text(1, 70)} " * 3,
    ]
    texts += [
        " ".join(generate_text(f"limit {n}", n).split()) for n in (49, 50, 51)
    ] * 2
    texts += [
        f"{delimiter}{random.Random(n).randbytes(60).hex()[:n]}{delimiter}"
        for n in (99, 100, 101)
        for delimiter in "<>"
    ]
    texts += [
        unit * n for unit in ("q", "w ", "e r ") for n in (49, 50, 51, 100, 101, 170)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@parametrize_operators
def test_edge_cases_match_brute_force(spark, any_bounds, remove, expected):
    result = remove(make_documents_df(spark, make_corpus()).coalesce(2))
    assert normalize_rows(result.collect()) == normalize_rows(expected(make_corpus()))


@parametrize_operators
def test_handles_heavily_duplicated_row(spark, remove, expected):
    rows = [
        (1, generate_text(1, 200)),
        (2, f"{generate_text(2, 30)} {generate_text(1, 200)}"),
        (3, generate_text(3, 200)),
    ]
    docs = make_documents_df(spark, [*rows, *[rows[1]] * 29_999])
    counts_df = remove(docs).groupBy("doc_id", "removed", "kept").count()
    expected_counts = [
        (doc_id, removed, kept, 30_000 if doc_id == 2 else 1)
        for doc_id, _, removed, kept in expected(rows)
    ]
    assert normalize_rows(counts_df.collect()) == normalize_rows(expected_counts)


@parametrize_operators
@pytest.mark.parametrize("width", [8, 21])
def test_random_small_alphabet_text_matches_brute_force(spark, remove, expected, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("aaab", k=rng.randrange(200))))
        for doc_id in range(150)
    ]
    assert normalize_rows(
        remove(make_documents_df(spark, rows), width).collect()
    ) == normalize_rows(expected(rows, width))


@parametrize_operators
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, remove, expected, rows):
    assert normalize_rows(
        remove(make_documents_df(spark, rows)).collect()
    ) == normalize_rows(expected(rows))


def test_repeated_bytes_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept), len(spans), brute.sha256(kept))
        for doc_id, n_bytes, spans, kept in brute.repeated_bytes(sample_rows)
    ]
    assert normalize_rows(
        reports.repeated_bytes(spark, sample_dir).collect()
    ) == normalize_rows(expected)


def test_repeated_words_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        reports.repeated_words(spark, sample_dir),
        sample_dir,
        reports_sql.REPEATED_WORDS_SQL,
    )


def test_text_shuffle_is_reused_across_joins(spark, tiny_dir, capsys):
    result = remove_repeated_bytes(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    result.collect()
    result.explain()
    assert "ReusedExchange [doc_id" in capsys.readouterr().out


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=30, max_size=150).map(bytes),
    st.integers(1, 20),
)
def test_two_stage_suffix_sort_matches_naive_sort(data, depth):
    starts = np.array([0, 7])
    ends = np.array([4, len(data) - depth + 1])
    order = suffix_array(np.frombuffer(data, np.uint8), starts, ends, depth)
    prefixes = [data[start : start + depth] for start in order]
    expected_lcp = [
        max(n for n in range(depth + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert sorted(order) == [*range(4), *range(7, ends[1])]
    assert prefixes == sorted(prefixes)
    assert lcp_array(np.frombuffer(data, np.uint8), order, depth).tolist() == [
        0,
        *expected_lcp,
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=3, max_size=3),
    st.integers(1, 30),
)
def test_window_encodings_match_iff_windows_are_equal(parts, width):
    words = (*parts[0], *parts[1], *parts[2], *parts[1], *parts[0], *parts[0])
    windows = brute.sliding_windows(words, width)
    starts = np.arange(len(windows))
    encodings, longest = encode_spans(
        mix64(np.array(words, int)),
        np.ones(len(words), int),
        starts,
        starts + width - 1,
    )
    assert (
        len(set(windows))
        == len(set(encodings))
        == len(set(zip(windows, encodings, longest, strict=True)))
    )


def test_routing_is_independent_of_row_order(spark):
    def emit_occurrences(batches):
        for docs in batches:
            yield parcels.new_records(
                parcels.OCCURRENCE_DTYPE, docs, np.arange(len(docs)), key=7, weight=1
            )

    def collect_routing_keys(doc_ids):
        docs = create_local_dataframe(
            spark,
            [(doc_id, 0, "") for doc_id in doc_ids],
            "doc_id long, variant long, text string",
        ).coalesce(1)
        return sorted(
            parcels.OCCURRENCE_EXCHANGE.run(
                docs, emit_occurrences, 999, to_record_batch, "doc_id long, key long"
            ).collect()
        )

    def to_record_batch(records):
        return pa.record_batch(
            {name: records[name].astype(np.int64) for name in ("doc_id", "key")}
        )

    assert collect_routing_keys(range(999)) == collect_routing_keys(
        reversed(range(999))
    )


def test_rows_are_deduplicated_before_shuffle(spark, setting):
    def emit_occurrences(batches):
        for docs in batches:
            yield parcels.new_records(
                parcels.OCCURRENCE_DTYPE, docs, np.arange(len(docs)), key=7, weight=1
            )

    def to_record_batch(records):
        return pa.record_batch(parcels.get_identity_arrays(records))

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    rows = [(1, 0, "a"), (1, 0, "b"), (1, 1, "b"), (2, 1, "b")]
    docs = create_local_dataframe(
        spark, rows * 25, "doc_id long, variant long, text string"
    ).coalesce(1)
    shuffled_df = parcels.OCCURRENCE_EXCHANGE.run(
        docs, emit_occurrences, 100, to_record_batch, "doc_id long, variant long"
    )
    assert normalize_rows(shuffled_df.collect()) == [row[:2] for row in rows]


def test_map_side_combine_emits_hot_key_once():
    records = np.zeros(1000, parcels.OCCURRENCE_DTYPE)
    records["key"], records["doc_id"], records["weight"] = (
        [7] * 999 + [8],
        range(1000),
        1,
    )
    combined = parcels.OCCURRENCE_EXCHANGE.combine(records)
    duplicates = parcels.filter_repeated_keys(combined)
    assert len(set(combined["key"])) == 1000
    assert (duplicates["doc_id"].tolist(), duplicates["weight"].max()) == (
        list(range(999)),
        999,
    )
