"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are pre-tokenised in separate tasks. A chunk may start in
the middle of a pre-token, but the split pattern has no lookbehind: once two scans share a boundary, they agree
from there on. The chunks are stitched at these boundaries, and BPE merges then turn the pre-tokens into token ids.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)

from offcentre.functions.names import column
from offcentre.llm.arrays import lengths_to_offsets
from offcentre.llm.frames import configure_workers, sanitise_text
from offcentre.llm.merges import BpeMerger
from offcentre.llm.pre_tokens import SPLIT_PATTERN, split_at_flags, split
from offcentre.llm.texts import TextBatch, list_array, slice_batches, make_text_udf

# The pattern's lookahead past the end of a match. Boundaries closer than this to the end of a chunk are unreliable.
_LOOKAHEAD_CHARS = 2

# Bytes of text encoded per batch. Larger batches have more duplicate pre-tokens, which are only merged once.
_ENCODE_BATCH_BYTES = 2 << 20

# A chunk's start offset in the document, its text, and the lengths of its pre-tokens.
type Chunk = tuple[int, str, Sequence[int]]


def encode(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, without special tokens.

    The token ids do not depend on the chunk size or overlap. A text that fits in one chunk needs no stitching
    and is not shuffled. A null or empty text produces an empty list. Rows with a null or duplicate id, and
    duplicate rows, each get their own result. Other columns are ignored.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "Chunks need at least one character, and their overlap cannot be negative."
        )
    configure_workers(docs.sparkSession)
    merges = docs.sparkSession.sparkContext.broadcast(BpeMerger(vocabulary))
    is_long = coalesce(octet_length(column(text_column)), lit(0)) > chunk_chars
    columns = [
        column(id_column).cast("long").alias("doc_id"),
        sanitise_text(text_column).alias("text"),
    ]

    encode_udf = make_text_udf(
        lambda texts: merges.value.encode(split(texts)),
        "array<int>",
        _ENCODE_BATCH_BYTES,
    )
    short_docs = (
        docs.filter(~is_long)
        .select(columns)
        .select("doc_id", encode_udf("text").alias("token_ids"))
    )

    split_chunks = partial(_split_into_chunks, chunk_chars, overlap_chars)
    # Counting the copies of each chunk preserves duplicate rows and distributes a text's chunks across tasks.
    # Copies are counted per input partition, so no task has to emit more copies than a single task has read.
    chunks = (
        docs.filter(is_long)
        .select(columns)
        .withColumn("text_hash", xxhash64("text", spark_partition_id()))
        .mapInArrow(
            split_chunks, "doc_id long, text_hash long, start long, text string"
        )
        .groupBy("doc_id", "text_hash", "start", "text")
        .agg(count("*").alias("n_copies"))
    )
    long_docs = (
        chunks.withColumn(
            "lengths", make_text_udf(_pre_token_lengths, "array<int>")("text")
        )
        .repartition("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash", "start")
        .mapInArrow(
            partial(_encode_chunks, merges),
            "doc_id long, n_copies long, token_ids array<int>",
        )
        .withColumn("copy_no", explode(sequence(lit(1), "n_copies")))
    )
    return short_docs.unionByName(long_docs.select("doc_id", "token_ids"))


def decode(
    df: DataFrame, vocabulary: Sequence[bytes], ids_column: str = "token_ids"
) -> DataFrame:
    """Append ``decoded``, the concatenated token bytes. A slice of a text's ids may not decode to valid UTF-8.

    A null list or null id produces no bytes, and an out-of-vocabulary id fails the job. An existing column
    named ``decoded`` is replaced.
    """
    configure_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.binary())
    )

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        tokens = broadcast_vocab.value.take(id_lists.flatten())
        _, token_offsets, data = tokens.buffers()
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return TextBatch(
            np.frombuffer(data, np.uint8),
            np.frombuffer(token_offsets, np.int32)[list_offsets],
        ).to_arrow()

    return df.withColumn("decoded", decode_ids(column(ids_column)))


def stitch_chunks(chunks: Sequence[Chunk]) -> Iterator[list[str]]:
    """Yield a text's pre-tokens, chunk by chunk, from each chunk's start offset, text and pre-token lengths."""
    return (pre_tokens.to_pylist() for pre_tokens in _stitch_chunks_arrow(chunks))


def _stitch_chunks_arrow(chunks: Sequence[Chunk]) -> Iterator[pa.StringArray]:
    """Yield each chunk's pre-tokens, excluding those already emitted for earlier chunks.

    If an overlap contains no shared boundary, for example inside a very long word, the text is rescanned from
    the last confirmed boundary until the scan reaches a boundary of the next chunk.
    """
    text = "".join(
        chunk[: next_start - start]
        for (start, chunk, _), (next_start, _, _) in pairwise(chunks)
    )
    text += chunks[-1][1]
    position = 0
    for start, chunk, lengths in chunks:
        boundaries = start + lengths_to_offsets(lengths)
        if start + len(chunk) < len(text):
            boundaries = boundaries[boundaries < start + len(chunk) - _LOOKAHEAD_CHARS]
        confirmed = [position]
        while (idx := boundaries.searchsorted(confirmed[-1])) < len(
            boundaries
        ) and boundaries[idx] != confirmed[-1]:
            confirmed.append(SPLIT_PATTERN.match(text, confirmed[-1]).end())
        confirmed = np.concatenate([confirmed, boundaries[idx + 1 :]])
        is_start = np.zeros(confirmed[-1] - position, bool)
        is_start[confirmed[:-1] - position] = True
        yield split_at_flags(
            TextBatch.of(pa.array([text[position : confirmed[-1]]], pa.string())),
            is_start,
        ).flatten()
        position = int(confirmed[-1])


def _pre_token_lengths(texts: pa.Array) -> pa.ListArray:
    pre_tokens = split(texts)
    return pa.ListArray.from_arrays(
        pre_tokens.offsets, pc.utf8_length(pre_tokens.flatten())
    )


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        chunk_starts = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), chunk_chars)
        ]
        chunks = batch.select(["doc_id", "text_hash"]).take(
            [row for row, _ in chunk_starts]
        )
        yield chunks.append_column(
            "start", [start for _, start in chunk_starts]
        ).append_column(
            "text",
            [
                texts[row][start : start + chunk_chars + overlap_chars]
                for row, start in chunk_starts
            ],
        )


def _encode_chunks(
    merges: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stitch sorted chunks and apply BPE merges to their pre-tokens, batching multiple texts together."""
    buffer, n_bytes = [], 0
    for (doc_id, _, n_copies), group in groupby(
        _iter_keyed_chunks(batches), itemgetter(0)
    ):
        pre_tokens = pa.concat_arrays(
            list(_stitch_chunks_arrow([chunk for _, chunk in group]))
        )
        buffer.append((doc_id, n_copies, pre_tokens))
        n_bytes += pc.sum(pc.binary_length(pre_tokens)).as_py()
        if n_bytes >= _ENCODE_BATCH_BYTES:
            yield _encode_batch(merges.value, buffer, n_bytes)
            buffer, n_bytes = [], 0
    if buffer:
        yield _encode_batch(merges.value, buffer, n_bytes)
    pa.default_memory_pool().release_unused()


def _iter_keyed_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Chunk]]:
    for batch in batches:
        for row, lengths in zip(
            batch.drop_columns("lengths").to_pylist(), batch["lengths"], strict=True
        ):
            chunk = row["start"], row["text"], lengths.values.to_numpy()
            yield (row["doc_id"], row["text_hash"], row["n_copies"]), chunk


def _encode_batch(
    merges: BpeMerger, texts: Sequence[tuple[int | None, int, pa.Array]], n_bytes: int
) -> pa.RecordBatch:
    """Encode pre-tokenised texts, using sub-batches so that a very long text does not inflate the working arrays."""
    doc_ids, n_copies, doc_pre_tokens = zip(*texts, strict=True)
    pre_tokens = pa.concat_arrays(doc_pre_tokens)
    offsets = lengths_to_offsets(list(map(len, doc_pre_tokens)))
    bounds = np.linspace(
        0, len(pre_tokens), max(1, n_bytes // _ENCODE_BATCH_BYTES) + 1, dtype=np.int64
    )
    sub_batches = [
        merges.encode(list_array(pre_tokens, offsets.clip(start, end)))
        for start, end in pairwise(bounds)
    ]
    n_ids = sum(batch.value_lengths().to_numpy() for batch in sub_batches)
    token_ids = list_array(
        pa.concat_arrays([batch.flatten() for batch in sub_batches]),
        lengths_to_offsets(n_ids),
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_copies": n_copies,
            "token_ids": token_ids,
        }
    )
