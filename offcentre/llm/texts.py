"""Text batches stored as one UTF-8 byte array, for vectorised tokenisation and hashing."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from offcentre.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    batch_ranges,
    concat_ranges,
    sums,
)

# Bytes of text that a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


_WORD_BYTES = ~byte_set(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a batch, such as words. The spans of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def translated(self, lookup_table: np.ndarray) -> np.ndarray:
        """Map every byte through a lookup table of 256 bytes or booleans. The result is read-only."""
        return np.frombuffer(
            self.data.tobytes().translate(lookup_table.tobytes()), lookup_table.dtype
        )

    def words(self, word_bytes: np.ndarray = _WORD_BYTES) -> Spans:
        """Return the maximal runs of ``word_bytes`` in each text. The default splits on ASCII whitespace."""
        in_word = self.translated(word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def eights(self) -> np.ndarray:
        """Return the little-endian uint64 at every byte offset, zero-padding past the end of the data."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the bytes of each span. Spans must be non-empty."""
        blocks = self.eights()
        lengths = spans.ends - spans.starts

        def hash_blocks(starts: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[starts] & _LOW_BYTE_MASKS.take(n_left, mode="clip"))
                + n_left.view(np.uint64) * GOLDEN_RATIO_64
            )

        # Most words fit in one 8-byte block, so only the longer ones need extra blocks hashed.
        totals = hash_blocks(spans.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) >> 3
        starts = spans.starts[long_idx].repeat(n_extra) + 8 * concat_ranges(1, n_extra)
        totals[long_idx] += sums(
            hash_blocks(starts, spans.ends[long_idx].repeat(n_extra) - starts),
            lengths_to_offsets(n_extra),
        )
        return mix64(totals)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``slice_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in batch_ranges(lengths_to_offsets(lengths), slice_bytes):
            yield batch.slice(start, end - start)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``slice_bytes`` bytes of text at a time.

    ``func`` receives the text column followed by any other columns. The UDF is marked nondeterministic
    only to stop Spark from evaluating it twice, once for a filter and again for the projection.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        result = pa.concat_arrays(
            [func(*chunk.columns) for chunk in slice_batches([batch], slice_bytes)]
        )
        # Workers are reused across tasks, and NumPy cannot use freed memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_in_slices, result_type).asNondeterministic()


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()
