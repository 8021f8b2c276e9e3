"""Benchmark contamination matches must agree exactly with a brute-force edit distance computation."""

import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offcentre import limits
from offcentre.llm import reports
from offcentre.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    substring_edit_distance,
)
from offcentre.sources.local import create_local_dataframe
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_brute_force(item, text):
    assert substring_edit_distance(item, text) == brute.min_substring_edit_distance(
        item, text
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [limits.BROADCAST_BYTES, 700],
    ids=["one block", "several blocks"],
)
def test_finds_all_matches_within_edit_budget(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    items = [
        rng.choices("abcde", k=n_words) for n_words in (8, 9, 10, 14, 15, 23, 40, 70)
    ]
    texts = []
    for _ in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "abcde", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcde", k=rng.choice([0, 9]))
            + words
            + list("e" * rng.choice([0, 5]))
        )
    expected = [
        [
            (item_id, n_edits)
            for item_id, item in enumerate(items)
            if (n_edits := brute.min_substring_edit_distance(item, text))
            <= min(len(item) // 5, len(item) - 8)
        ]
        for text in texts
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert normalize_rows(
        matches_df.select("doc_id", "matches").collect()
    ) == normalize_rows(enumerate(expected))
    assert 30 < sum(map(bool, expected)) < 120


def test_finds_matches_within_budget_when_each_edit_breaks_two_bigrams(spark):
    item = [f"word{i}" for i in range(40)]
    texts = [
        [
            "other" if i in range(1, 3 * n_edits, 3) else word
            for i, word in enumerate(item)
        ]
        for n_edits in range(11)
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts))).coalesce(1)
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(5, " ".join(item))])
    )
    expected = [
        (n_edits, [(5, n_edits)] if n_edits <= 8 else []) for n_edits in range(11)
    ]
    assert normalize_rows(
        matches_df.select("doc_id", "matches").collect()
    ) == normalize_rows(expected)


def test_prefix_shared_by_all_items_is_not_a_match(spark):
    prefix = "which of the following statements is true about"
    items = [(i, f"{prefix} {generate_text(i, 30)}") for i in range(2000)]
    rows = [
        *((i, f"{prefix} {generate_text(f'text {i}', 50)}") for i in range(500)),
        (500, items[7][1]),
    ]
    contaminated_df = find_contamination(
        make_documents_df(spark, rows).coalesce(1), make_benchmark_df(spark, items)
    ).where("contaminated")
    assert normalize_rows(contaminated_df.select("doc_id", "matches").collect()) == [
        (500, ((7, 0),))
    ]


def test_finds_exactly_the_items_injected_into_sample(spark, sample_dir, sample_rows):
    items_pdf = pd.read_parquet(f"{sample_dir}/benchmark.parquet")
    item_ids_by_doc = {
        doc_id: [item.item_id for item in items_pdf.itertuples() if item.text in text]
        for doc_id, text in sample_rows
    }
    expected = [
        (doc_id, bool(ids), len(ids), min(ids, default=None), 0 if ids else None)
        for doc_id, ids in item_ids_by_doc.items()
    ]
    assert normalize_rows(
        reports.benchmark_contamination(spark, sample_dir).collect()
    ) == normalize_rows(expected)
    assert any(item_ids_by_doc.values())


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 30)
    null_id_item = generate_text("unnamed", 12)
    cjk_item = "春眠不覺曉處處聞啼鳥夜來風雨聲"
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, "?!"),
        (4, "yes it is"),
        (5, cjk_item),
    ]
    expected_matches = {
        item.upper().replace(" ", "—\n"): [(1, 0)],
        generate_text(1, 100_000) + " " + replace_random_words(item, 1, 6): [(1, 6)],
        f"{null_id_item} {item}": [(None, 0), (1, 0)],
        "Yes, it is!": [(4, 0)],
        "詩曰春眠不覺曉，處處聞啼雞。夜來風雨聲也": [(5, 1)],
    }
    clean_rows = [
        *make_edge_case_rows(),
        (1, replace_random_words(item, 2, 7)),
        (2, "well yes it is so"),
        (3, item[:100]),
        (4, item[100:]),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, *((None, text) for text in expected_matches)]
    )
    contaminated_df = find_contamination(
        docs_df, make_benchmark_df(spark, items)
    ).where("contaminated")
    assert normalize_rows(
        contaminated_df.select("text", "matches").collect()
    ) == normalize_rows(expected_matches.items())
    decontaminated_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert normalize_rows(decontaminated_df.collect()) == normalize_rows(
        make_documents_df(spark, clean_rows).collect()
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        )
        .first()
        .matches
        == []
    )
