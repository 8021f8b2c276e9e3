"""Shards must be balanced, contiguous and deterministic regardless of size or key skew."""

import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import col, octet_length

from offcentre.llm import reports
from offcentre.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)


def shard_documents(docs, n_shards, **options):
    return assign_shards(
        docs, n_shards, octet_length("text"), col("text"), col("doc_id"), **options
    )


def assert_balanced_and_contiguous(pdf, sizes, n_shards):
    mean_shard_size = sizes.sum() / n_shards
    shard_sizes = sizes.groupby(pdf.shard).sum().reindex(range(n_shards), fill_value=0)
    assert shard_sizes.sum() == sizes.sum()
    assert (shard_sizes - mean_shard_size).abs().max() <= max(
        0.02 * mean_shard_size, sizes.max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_sample_shards_are_balanced_by_bytes(spark, sample_dir, sample_rows):
    pdf = reports.balanced_shards(spark, sample_dir).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sample_rows
    ]
    assert sorted(pdf.iloc[:, :4].itertuples(index=False)) == sorted(expected)
    assert pdf.grown_shard.isna().all()
    assert_balanced_and_contiguous(pdf, pdf["size"], 24)


def test_splits_hot_key_and_colocates_small_groups(spark):
    texts = (
        [generate_text("hot", 9)] * 4000
        + [generate_text(i // 3, 3 + i // 3 % 20) for i in range(6000)]
        + ["."] * 3000
    )
    docs = make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    pdf = shard_documents(docs, 7).toPandas()
    shards_per_text = pdf.groupby("text").shard.nunique()
    assert_balanced_and_contiguous(pdf, pdf.text.str.encode("utf-8").str.len(), 7)
    assert shards_per_text[texts[0]] > 1
    assert shards_per_text.drop([texts[0], "."]).max() == 1
    assert normalize_rows(
        shard_documents(docs.repartition(3), 7).collect()
    ) == normalize_rows(pdf.itertuples(index=False))


@pytest.mark.parametrize("doc_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, doc_id):
    input_rows = [
        *((i, generate_text(i, 9)) for i in range(3000)),
        *[(doc_id, generate_text("hot", 9))] * 1500,
    ]
    result = shard_documents(make_documents_df(spark, input_rows), 24)
    pdf = result.toPandas()
    assert normalize_rows(result.select("doc_id", "text").collect()) == normalize_rows(
        input_rows
    )
    assert_balanced_and_contiguous(pdf, pdf.text.str.encode("utf-8").str.len(), 24)
    assert result.columns == make_documents_df(spark, input_rows).columns


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    write_shards(
        shard_documents(make_documents_df(spark, make_edge_case_rows()), 40),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert normalize_rows(
        written_df.select("doc_id", "text").collect()
    ) == normalize_rows(make_edge_case_rows())
    pdf = written_df.toPandas()
    assert_balanced_and_contiguous(
        pdf, pdf.text.str.encode("utf-8").str.len().fillna(1).clip(lower=1), 40
    )
    assert set(pdf.position) == set(pdf.range_no) == set(pdf.place) == {"extra"}
    assert all(
        pd.read_parquet(file).slot.is_monotonic_increasing
        for file in tmp_path.glob("shards/*/*.parquet")
    )


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(make_documents_df(spark, []), 3).collect() == []


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(make_documents_df(spark, []), 0)
