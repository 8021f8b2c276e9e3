"""Near-duplicate groups must match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from offcentre.llm import near_duplicates, reports, reports_sql
from offcentre.llm.components import connected_components
from offcentre.llm.hamming_index import HammingIndex
from offcentre.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from offcentre.sources.local import create_local_dataframe
from offcentre.workspace import distribute_package
from tests.comparing import assert_matches_sql
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents_df,
    replace_random_words,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def make_near_duplicate_corpus():
    """Return rows covering the main near-duplicate patterns.

    Includes exact duplicates, a large cluster, a transitive chain, pairs on both sides of the similarity
    threshold, and near-duplicate pairs among documents that share boilerplate.
    """
    base_text = generate_text("base", 100)
    boilerplate = generate_text("boilerplate", 70)
    chain_words = generate_text("road", 400).split()
    texts = [base_text] * 300 + [
        replace_random_words(base_text, seed, seed % 7) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 9)]
    for seed, n_extra_words in enumerate([0, 1]):
        words = generate_text(seed, 65).split()
        texts += [
            " ".join(words[:49]),
            " ".join(words[: 64 + n_extra_words])
            .upper()
            .replace("É", "é")
            .replace("Ü", "ü"),
        ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(1000 + i, 14)}" for i in range(60)
    ]
    texts += (
        boilerplate_texts
        + [replace_random_words(text, 0, 1) for text in boilerplate_texts[::6]]
        + ["Two words", "two\tWORDS ", "two words more"]
    )
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def test_groups_match_all_pairs_comparison(spark, any_bounds):
    groups_df = find_near_duplicates(
        make_documents_df(spark, make_near_duplicate_corpus()).coalesce(1)
    )
    assert normalize_rows(groups_df.collect()) == normalize_rows(
        brute.near_duplicates(make_near_duplicate_corpus())
    )


def test_near_duplicate_report_matches_sql_on_sample(spark, sample_dir):
    groups_df = reports.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups_df, sample_dir, reports_sql.NEAR_DUPLICATE_GROUPS_SQL)


def test_deduplication_preserves_all_columns(spark):
    expected = [
        row
        for row, result in zip(
            make_edge_case_rows(),
            brute.near_duplicates(make_edge_case_rows()),
            strict=True,
        )
        if result[-1]
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, make_edge_case_rows())
    )
    assert normalize_rows(deduplicated_df.collect()) == normalize_rows(
        make_documents_df(spark, expected).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_hashed_ids_are_not_shuffled_with_every_minhash_value(
    spark, monkeypatch, setting
):
    def record_shuffle_bytes(packed_df, *args):
        shuffle_bytes.append(
            packed_df.selectExpr("sum(octet_length(parcel))").first()[0]
        )
        return original_repartition(packed_df, *args)

    rows = [
        (random.Random(seed).getrandbits(63), generate_text(seed, 200))
        for seed in range(1500)
    ]
    docs_df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        1
    )
    shuffle_bytes = []
    original_repartition = type(docs_df).repartitionById
    monkeypatch.setattr(type(docs_df), "repartitionById", record_shuffle_bytes)
    setting("spark.sql.shuffle.partitions", 100)
    assert near_duplicates._build_candidate_signatures(
        docs_df, SimilarityConfig()
    ).isEmpty()
    # The MinHash value itself takes six bytes.
    assert 0 < sum(shuffle_bytes) < 8 * len(rows) * SimilarityConfig().index.n_symbols


def test_preserves_extreme_duplicate_and_null_ids_across_partitions(spark):
    doc_ids = [0, -1, 2**63 - 1, -(2**63), 2**32, 7, 7, None]
    rows = [(doc_id, generate_text(i, 100)) for i, doc_id in enumerate(doc_ids)]
    rows += [
        (0, None),
        (7, ""),
        (8, " "),
        (9, generate_text("alone", 100)),
        (7, generate_text("unshared", 100)),
    ]
    rows += [
        (100 + i, replace_random_words(generate_text(i, 100), i, 1))
        for i in range(len(doc_ids))
    ] + [(9, generate_text("alone", 100))] * 2
    groups_df = find_near_duplicates(make_documents_df(spark, rows).repartition(3))
    assert normalize_rows(groups_df.collect()) == normalize_rows(
        brute.near_duplicates(rows)
    )


@pytest.mark.parametrize("symbol_bits", [8, 16])
@pytest.mark.parametrize("layout", [(), (6, 7, 2), (9, 4, 0)], ids=str)
def test_signatures_within_hamming_radius_share_a_bucket(spark, layout, symbol_bits):
    index = HammingIndex(*layout, symbol_bits=symbol_bits)
    # Worst case: one chunk is exactly at the mismatch limit and every other chunk exceeds it by one.
    rng, signatures = np.random.default_rng(0), []
    for _ in range(40):
        original = rng.integers(0, 1 << symbol_bits, index.n_symbols, index.symbol_type)
        chunk_starts = rng.permutation(range(0, index.n_symbols, index.chunk_symbols))
        mismatch_positions = np.ravel(
            [
                start + rng.permutation(index.chunk_symbols)[: index.chunk_errors + 1]
                for start in chunk_starts
            ]
        )
        signatures += [
            original,
            original
            ^ np.isin(np.arange(index.n_symbols), mismatch_positions[: index.radius]),
        ]
    distribute_package(spark)
    signatures_df = create_local_dataframe(
        spark, enumerate(map(bytes, signatures)), "row_no long, signature binary"
    )
    assert sorted(index.neighbourhoods(signatures_df).collect()) == [
        (i - i % 2, i) for i in range(80)
    ]


def test_bucket_is_pruned_only_if_contained_in_another(spark):
    index = HammingIndex(n_chunks=2, chunk_symbols=1, chunk_errors=0, symbol_bits=8)
    cluster = [(1, 1), (1, 2), (1, 2)]
    chain = [(3, 3), (3, 4), (5, 4)]
    bridged_pairs = [(6, 6), (7, 7), (6, 8), (7, 8)]
    distribute_package(spark)
    signatures_df = create_local_dataframe(
        spark,
        enumerate(map(bytes, cluster + chain + bridged_pairs)),
        "row_no long, signature binary",
    )
    expected_buckets = [[0, 1, 2], [3, 4], [4, 5], [6, 8], [7, 9], [8, 9]]
    assert sorted(index.neighbourhoods(signatures_df).collect()) == [
        (bucket[0], row_no) for bucket in expected_buckets for row_no in bucket
    ]


def test_config_requires_sufficient_index_recall_at_threshold():
    assert SimilarityConfig().miss_chance < 3e-5
    assert SimilarityConfig(min_percent=80).miss_chance < 1e-8
    with pytest.raises(ValueError, match="would miss"):
        SimilarityConfig(min_percent=50)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, node) for node in range(500, 999)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    )
    expected = [
        (node, root) for node, root in brute.components(edges).items() if node != root
    ]
    assert sorted(roots.rows.collect()) == sorted(expected)
    assert roots.n_rows == len(expected)


def test_keys_collide_with_8_bit_symbols_but_not_default_width():
    def count_collisions(symbol_bits):
        index = HammingIndex(n_chunks=1, symbol_bits=symbol_bits)
        symbols = np.random.default_rng(0).integers(
            1 << symbol_bits, size=(1_000_000, 5), dtype=index.symbol_type
        )
        return (np.diff(np.sort(index.keys(symbols), axis=None)) == 0).sum()

    assert count_collisions(8) > 400
    assert count_collisions(HammingIndex().symbol_bits) == 0
