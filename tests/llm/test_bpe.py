"""Chunked BPE encoding must match a reference tokenizer, and decoding must restore the original bytes."""

import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from offcentre.llm import bpe, reports
from offcentre.llm.merges import BpeMerger
from offcentre.llm.pre_tokens import split
from offcentre.llm.vocabulary import read_vocabulary
from offcentre.sources.local import create_local_dataframe
from tests.llm import brute_force as brute
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *"'slrevd 1!é日\n\t\x1c\x85 ",
    "  ",
    "'ll",
    "😀",
    "<|endoftext|>",
    "aaaaaaaa",
    "the",
    "\u088f",
    "\U00011de0",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join),
    st.integers(1, 9),
    st.integers(0, 9),
)
def test_stitched_chunks_match_full_text_pre_tokens(text, chunk_chars, overlap_chars):
    slices = [
        (start, text[start : start + chunk_chars + overlap_chars])
        for start in range(0, len(text), chunk_chars)
    ]
    chunks = [
        (start, chunk, list(map(len, bpe.SPLIT_PATTERN.findall(chunk))))
        for start, chunk in slices
    ]
    assert sum(bpe.stitch_chunks(chunks), []) == bpe.SPLIT_PATTERN.findall(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "'re", "'ve", "'m", "'S"]), max_size=12
        ).map("".join)
    )
)
def test_batch_split_matches_regex_for_each_text(texts):
    sliced = pa.array(["before'", *texts, "s"]).slice(1, len(texts))
    assert split(sliced).to_pylist() == [
        bpe.SPLIT_PATTERN.findall(text) for text in texts
    ]


def test_split_does_not_allocate_a_python_object_per_pre_token():
    texts = pa.array([" a" * 500_000])
    split(texts)
    tracemalloc.start()
    n_pre_tokens = len(split(texts).flatten())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_pre_tokens == 500_000
    assert peak_bytes < 40 * n_pre_tokens


@pytest.mark.parametrize(("category", "member"), [("L", "a"), ("N", "1")])
def test_unicode_letter_and_number_categories_match_reference_tokenizer(
    category, member
):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    category_filter = tiktoken.Encoding(
        "sieve", pat_str=rf"\p{category}", mergeable_ranks=ranks, special_tokens={}
    )
    pre_token_counts = (
        split(pa.array([member + character for character in characters]))
        .value_lengths()
        .to_pylist()
    )
    category_chars = {
        character
        for character, n in zip(characters, pre_token_counts, strict=True)
        if n == 1
    }
    assert not category_chars ^ set(
        category_filter.decode(category_filter.encode_ordinary("".join(characters)))
    )


def test_merges_match_reference_for_short_and_long_pre_tokens(vocabulary):
    rng = random.Random(0)
    alphabets = ("a", "ab", "etaoinsh", "é日本", ".-", " ")
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in range(1, 130)
    ]
    encoded = BpeMerger(vocabulary).encode(pa.array([[word] for word in words]))
    assert encoded.to_pylist() == [
        brute.tokenizer().encode_ordinary(word) for word in words
    ]


def test_frequent_pre_tokens_are_cached_across_batches(vocabulary, monkeypatch):
    monkeypatch.setattr("offcentre.llm.merges._REMEMBERED", 50, raising=False)
    merger, cache_misses = BpeMerger(vocabulary), []
    encode_each = merger._encode_each
    monkeypatch.setattr(
        merger,
        "_encode_each",
        lambda pre_tokens: cache_misses.extend(pre_tokens.to_pylist())
        or encode_each(pre_tokens),
    )
    for seed in range(20):
        text = generate_text(seed, 200) + " quarzwelp" * 9 + " " + "z" * 99
        assert merger.encode(split(pa.array([text, ""]))).to_pylist() == [
            brute.tokenizer().encode_ordinary(text),
            [],
        ]
    assert cache_misses.count(b" quarzwelp") == 1
    assert cache_misses.count(b" " + b"z" * 99) == 20
    assert len(merger._known) == 50


@pytest.mark.parametrize(
    "chunk_sizes",
    [{}, {"chunk_chars": 501, "overlap_chars": 4}],
    ids=["default", "small"],
)
def test_edge_case_rows_round_trip(spark, vocabulary, chunk_sizes):
    rng = random.Random(0)
    rows = [
        *((i, "".join(rng.choices(FRAGMENTS, k=100 * i))) for i in range(12)),
        *make_edge_case_rows(),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary, **chunk_sizes),
        vocabulary,
    )
    expected = [
        (doc_id, brute.tokenizer().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert normalize_rows(decoded_df.collect()) == normalize_rows(expected)


def test_duplicate_long_rows_are_spread_across_partitions(spark, vocabulary, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    text = generate_text(1, 200)
    encoded_df = bpe.encode(
        make_documents_df(spark, [(7, text)] * 400).repartition(16),
        vocabulary,
        chunk_chars=501,
    )
    rows = encoded_df.selectExpr("*", "spark_partition_id() AS task_no").collect()
    assert [row[:2] for row in rows] == [
        (7, brute.tokenizer().encode_ordinary(text))
    ] * 400
    assert len({row.task_no for row in rows}) > 3


def test_long_texts_are_encoded_in_batches_not_per_chunk(
    spark, vocabulary, monkeypatch
):
    n_calls = spark.sparkContext.accumulator(0)

    class CountingMerger:
        def __init__(self, merger):
            self.value, self._merges = self, merger

        def encode(self, pre_tokens):
            n_calls.add(1)
            return self._merges.encode(pre_tokens)

    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: (CountingMerger if type(value) is BpeMerger else broadcast)(
            value
        ),
    )
    rows = [(i, generate_text(i, 300)) for i in range(60)]
    result = bpe.encode(
        make_documents_df(spark, rows), vocabulary, chunk_chars=501
    ).collect()
    assert normalize_rows(result) == normalize_rows(
        (doc_id, brute.tokenizer().encode_ordinary(text)) for doc_id, text in rows
    )
    assert 0 < n_calls.value <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_encodes_multi_megabyte_text_alongside_shorter_texts(
    spark, vocabulary, setting
):
    setting("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    rows = [(i, generate_text(i, 6000) * (120 if i == 3 else 1)) for i in range(8)]
    result = (
        bpe.encode(make_documents_df(spark, rows), vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = [brute.tokenizer().encode_ordinary(text) for _, text in rows]
    assert [
        token_ids.values.to_numpy().tolist() for token_ids in result["token_ids"]
    ] == expected


def test_token_round_trip_report_matches_reference_on_sample(
    spark, sample_dir, sample_rows
):
    expected = []
    for doc_id, text in sample_rows:
        token_ids = brute.tokenizer().encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                brute.sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                brute.sha256(text),
            )
        )
    assert normalize_rows(
        reports.token_round_trip(spark, sample_dir).collect()
    ) == normalize_rows(expected)


def test_decode_concatenates_raw_bytes_and_skips_nulls(spark, vocabulary):
    lead_byte_id = vocabulary.index(b"\xc3")
    tokens_df = create_local_dataframe(
        spark,
        [(None, 0), ([], 0), ([lead_byte_id, None, lead_byte_id], 0)],
        "token_ids array<int>, decoded int",
    )
    assert [row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()] == [
        b"",
        b"",
        b"\xc3\xc3",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_vocabulary(f"{tmp_path}/ranks")
