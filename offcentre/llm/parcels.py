"""Group large numbers of small records by key, shuffling them as compressed binary blocks (parcels).

Deduplication emits a record every few words. As Spark rows, these would be several times the size of the corpus.
Instead, each task serialises the records for each key range into one binary block, Spark shuffles the blocks, and
the receiving task reads one range at a time as a NumPy array.

Records use a structured dtype with a uniformly distributed ``uint64`` field ``key``. A ``text`` field must come last.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from offcentre.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    batch_ranges,
    find_runs,
)
from offcentre.llm.frames import IDENTITY_COLUMNS, configure_workers, shuffle_partitions

# Bytes of records that a task buffers before serialising them, and the target size of one key range.
PACKED_BYTES = 24 << 20
RANGE_BYTES = 16 << 20

# Uncompressed bytes of records per output batch. Spark receives these batches off-heap.
_OUTPUT_BATCH_BYTES = 2 << 20

# Maximum number of blocks per buffer. Additional ranges are reached through multiple shuffles, to keep blocks large.
FAN_OUT = 4096

# A key with more records than this in one buffer is combined map-side, before the shuffle.
HOT_KEY_THRESHOLD = 256

# A key at a position in a document, representing ``weight`` occurrences. Weight 0 marks a known duplicate.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("variant", "u4"),
        ("start", "u4"),
        ("weight", "f4"),
    ]
)

# Mask of the key bits worth shuffling when a hash collision only costs extra work.
FILTER_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)

_DOCUMENT_COLUMNS = [*IDENTITY_COLUMNS, "text"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Exchange:
    """A shuffle defined by a record dtype and a map-side combiner that prevents skew from hot keys."""

    record: np.dtype
    combine: Callable[[np.ndarray], np.ndarray]

    def run(
        self,
        docs: DataFrame,
        mapper: Callable[[Batches], Iterable[np.ndarray]],
        n_records: float,
        reducer: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Map documents to roughly ``n_records`` records, shuffle them, and call ``reducer`` once per key range.

        The combiner's routing of a record depends on the rest of its buffer. Each task therefore sorts its input
        first, so that a retry after executor loss produces the same buffers. It also drops duplicate input rows.
        """
        configure_workers(docs.sparkSession)
        n_partitions = shuffle_partitions(docs)
        ranges_per_partition = max(
            1, math.ceil(n_records * self.record.itemsize / RANGE_BYTES / n_partitions)
        )
        ranges_per_stage = [n_partitions * ranges_per_partition]
        while ranges_per_stage[0] > FAN_OUT:
            ranges_per_stage.insert(0, math.ceil(ranges_per_stage[0] / FAN_OUT))

        block_schema = "range_no int, parcel binary"
        sorted_docs = docs.sortWithinPartitions(_DOCUMENT_COLUMNS)
        blocks = sorted_docs.mapInArrow(
            lambda batches: self._packed(
                mapper(_drop_consecutive_duplicates(batches)), ranges_per_stage[0]
            ),
            block_schema,
        )
        for n_ranges in ranges_per_stage[1:]:
            salted = blocks.repartition(
                n_partitions, "range_no", pmod(F.hash("parcel"), lit(FAN_OUT))
            )
            repack = partial(self._relayed, n_ranges)
            blocks = salted.sortWithinPartitions("range_no", "parcel").mapInArrow(
                repack, block_schema
            )

        def reduce_ranges(batches: Batches) -> Batches:
            for _, group in groupby(self._unpacked(batches), itemgetter(0)):
                yield reducer(self._joined([records for _, records in group]))

        partitioned = blocks.repartitionById(
            n_partitions, col("range_no") % n_partitions
        )
        return partitioned.sortWithinPartitions("range_no").mapInArrow(
            reduce_ranges, schema
        )

    @property
    def _number_bytes(self) -> int:
        return (
            self.record.fields["text"][1]
            if "text" in self.record.names
            else self.record.itemsize
        )

    def _joined(self, chunks: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self.record
        )

    def _packed(self, chunks: Iterable[np.ndarray], n_ranges: int) -> Batches:
        """Buffer records and flush them as compressed blocks, holding only one buffer in memory at a time."""
        buffer = bytearray()
        for chunk in chunks:
            buffer += chunk.view(np.uint8).data
            if len(buffer) >= PACKED_BYTES:
                yield from self._parcels(buffer, n_ranges)
                buffer = bytearray()
        if buffer:
            yield from self._parcels(buffer, n_ranges)

    def _parcels(self, buffer: bytearray, n_ranges: int) -> Batches:
        """Compress one block per key range. Numeric fields are byte-transposed so that constant bytes compress away."""
        compress = zstandard.ZstdCompressor(level=3).compress
        numeric_width = self._number_bytes
        records = self.combine(np.frombuffer(buffer, self.record))
        range_ids = ((records["key"] >> 32) * n_ranges >> 32).astype(
            np.min_scalar_type(n_ranges)
        )
        order = np.argsort(range_ids, kind="stable")
        starts, lengths = find_runs(changes(range_ids[order]))
        range_ids = range_ids[order[starts]].astype(np.int32)
        rows_by_range = np.split(order, starts[1:])
        byte_matrix = records.view(np.uint8).reshape(-1, self.record.itemsize)
        for start, end in batch_ranges(
            lengths_to_offsets(lengths) * self.record.itemsize, _OUTPUT_BATCH_BYTES
        ):
            payloads = (
                byte_matrix.take(rows, axis=0) for rows in rows_by_range[start:end]
            )
            # Copying a strided view first makes the conversion to bytes several times faster.
            blocks = [
                compress(
                    b"".join(
                        [
                            payload[:, :numeric_width].T.copy(),
                            payload[:, numeric_width:].copy(),
                        ]
                    )
                )
                for payload in payloads
            ]
            yield pa.record_batch({"range_no": range_ids[start:end], "parcel": blocks})

    def _unpacked(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        decompress = zstandard.ZstdDecompressor().decompress
        numeric_width = self._number_bytes
        for batch in batches:
            for range_id, block in zip(
                batch["range_no"].to_pylist(), batch["parcel"], strict=True
            ):
                payload = np.frombuffer(decompress(block.as_buffer()), np.uint8)
                n_records = len(payload) // self.record.itemsize
                byte_matrix = np.empty((n_records, self.record.itemsize), np.uint8)
                byte_matrix[:, :numeric_width] = (
                    payload[: n_records * numeric_width]
                    .reshape(numeric_width, n_records)
                    .T
                )
                byte_matrix[:, numeric_width:] = payload[
                    n_records * numeric_width :
                ].reshape(n_records, -1)
                yield range_id, byte_matrix.ravel().view(self.record)

    def _relayed(self, n_ranges: int, batches: Batches) -> Batches:
        return self._packed(
            (records for _, records in self._unpacked(batches)), n_ranges
        )


def _drop_consecutive_duplicates(batches: Batches) -> Batches:
    """Drop each document that equals the previous one, including across batch boundaries."""
    previous_doc = None
    for batch in filter(len, batches):
        docs = batch.select(_DOCUMENT_COLUMNS)
        is_duplicate = reduce(
            pc.and_, (pc.equal(values[1:], values[:-1]) for values in docs.columns)
        ).fill_null(False)
        is_duplicate = np.append(
            docs[:1] == previous_doc, is_duplicate.to_numpy(zero_copy_only=False)
        )
        previous_doc = docs[-1:]
        yield batch.filter(~is_duplicate) if is_duplicate.any() else batch


def new_records(
    record: np.dtype, docs: pa.RecordBatch, rows: np.ndarray, **fields: object
) -> np.ndarray:
    """Create one record per index in ``rows``, with that document's identity columns. Other fields default to zero."""
    records = np.zeros(len(rows), record)
    for name in ("doc_id", "variant"):
        records[name] = docs[name].to_numpy()[rows]
    for name, values in fields.items():
        records[name] = values
    return records


def get_identity_arrays(records: np.ndarray) -> dict[str, np.ndarray]:
    """Return the columns that identify each record's document."""
    return {name: records[name].astype(np.int64) for name in ("doc_id", "variant")}


def find_hot_key_records(records: np.ndarray) -> np.ndarray:
    """Return the indices of records whose key occurs more than ``HOT_KEY_THRESHOLD`` times, sorted by key."""
    keys = np.sort(records["key"])
    hot_keys = np.unique(
        keys[HOT_KEY_THRESHOLD:][keys[HOT_KEY_THRESHOLD:] == keys[:-HOT_KEY_THRESHOLD]]
    )
    rows = np.flatnonzero(pd.Index(hot_keys).get_indexer(records["key"]) >= 0)
    return rows[np.argsort(records["key"][rows], kind="stable")]


def rekey_by_document(records: np.ndarray, rows: np.ndarray) -> None:
    """Rekey ``rows`` by document in place, to spread records that need no grouping across all tasks."""
    selected = records.take(rows)
    records["key"][rows] = mix64(
        mix64(selected["doc_id"]) + selected["variant"] + (selected["start"] >> 16)
    )


def _combine_occurrences(records: np.ndarray) -> np.ndarray:
    rows = find_hot_key_records(records)
    is_first = changes(records["key"][rows])
    totals = np.add.reduceat(records["weight"][rows], np.flatnonzero(is_first))
    records["weight"][rows] = 0
    records["weight"][rows[is_first]] = totals
    rekey_by_document(records, rows[~is_first])
    return records


OCCURRENCE_EXCHANGE = Exchange(OCCURRENCE_DTYPE, _combine_occurrences)


def filter_repeated_keys(occurrences: np.ndarray) -> np.ndarray:
    """Return the occurrences of repeated keys. The first of each key gets the total weight, and the rest get 0."""
    key_ids, _ = pd.factorize(occurrences["key"])
    totals = np.bincount(key_ids, occurrences["weight"])[key_ids]
    rows = np.flatnonzero((totals > 1) | (occurrences["weight"] == 0))
    repeated = occurrences.take(rows)
    repeated["weight"] = totals[rows] * changes(np.maximum.accumulate(key_ids))[rows]
    return repeated
