"""Predefined jobs that apply one operator to the full ``documents`` table in a data directory.

Each returns a narrow row per document, with counts and digests in place of texts, so that two runs over a large
corpus are cheap to store and compare. The operators themselves return the texts, spans and token ids.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from offcentre.llm import bpe, chat
from offcentre.llm.arrays import lengths_to_offsets
from offcentre.llm.decontamination import find_contamination
from offcentre.llm.frames import read_corpus_table
from offcentre.llm.language import fit_languages, identify_languages
from offcentre.llm.near_duplicates import find_near_duplicates
from offcentre.llm.quality import STATISTIC_COLUMNS, evaluate_quality
from offcentre.llm.recompression import remove_repeated_words
from offcentre.llm.secret_scan import SHAPE_RULES, find_secrets
from offcentre.llm.sharding import assign_shards
from offcentre.llm.suffix_dedup import remove_repeated_bytes
from offcentre.llm.texts import slice_batches
from offcentre.llm.vocabulary import read_vocabulary
from offcentre.sources.local import create_arrow_table

# Storage overhead per record, in addition to its text.
RECORD_HEADER_BYTES = 8


def predicted_languages(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all; ``held_out`` marks the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_languages(docs.filter(~held_out), read_vocabulary(vocabulary_path))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    records = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        records, n_shards, col("size"), col("text_hash"), col("doc_id")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains ``benchmark`` items, how many, and the closest by edit distance."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    closest = array_min(
        transform("matches", lambda match: struct(match.edits, match.item_id))
    )
    closest = closest.cast("struct<edits: long, item_id: long>")
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        closest.item_id.alias("closest_item"),
        closest.edits.alias("edits"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the ``SHAPE_RULES`` matches."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    shape_kinds = [rule.kind for rule in SHAPE_RULES]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in shape_kinds
        ),
        sha2(format_spans(filter_by_kind(*shape_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate group (five-word shingles, 75% similarity)."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids (as little-endian int32) and its decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(lengths_to_offsets(id_lists.value_lengths().to_numpy()))
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds],
            pa.string(),
        )

    vocabulary = read_vocabulary(vocabulary_path)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and report each document's removal counts and a digest of the remaining text."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word windows and report each document's removal count and a digest of the remaining text."""
    return remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, perplexity, per-language perplexity bounds and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template, then parse the output back and hash the result.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Each conversation must be hashed in order,
    but hashing only holds one part at a time.
    """
    parts = chat.format_conversations(turns).select(
        "conv_id", "first_turn", "part_no", "text", "loss_mask"
    )
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType([parts.schema["conv_id"], *StructType.fromDDL(fields)])

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        results = (
            (conv_id, *_summarise_parsed_turns(group))
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(results, 4096):
            yield from create_arrow_table(chunk, schema).to_batches()

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part_no"
    )
    return sorted_parts.mapInArrow(compute_digests, schema)


def _summarise_parsed_turns(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat.parse_marked_turns(part["text"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_mask"]:
            loss_text = chat.unescaped(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _total_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
