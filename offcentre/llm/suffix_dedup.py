"""Exact substring deduplication with suffix arrays: remove long byte strings that occur earlier in the corpus.

A suffix array of the whole corpus does not fit on one machine. Instead, each window is keyed by its minimizer (the
minimum hash of its shorter substrings, or anchors), and Spark shuffles the text segments that share a minimizer to
the same task (see ``repeats``). The task sorts their suffixes in two stages, and adjacent suffixes with a long common
prefix are duplicates. Hashes are only used for partitioning: every removal is based on an exact byte comparison.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from offcentre.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    sums,
)
from offcentre.llm.parcels import Batches
from offcentre.llm.repeats import Windows, removed_spans, with_repeats
from offcentre.llm.suffix_array import lcp_array, suffix_array
from offcentre.llm.texts import TextBatch, slice_batches


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings may overlap,
    never cross document boundaries, and are matched against the original input. For each row, returns ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal spans, with exclusive ends) and ``kept``, the remaining bytes, which may
    end in the middle of a UTF-8 character.

    Null text is treated as empty. Rows with a null id are excluded from matching. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by CRC-32. Other columns are ignored.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return with_repeats(
        docs, _SuffixMatcher(min_bytes), id_column, text_column
    ).mapInArrow(_remove_repeats, schema)


@dataclass(frozen=True)
class _SuffixMatcher:
    width: int
    within_document = True

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes. Longer anchors match less often by chance; shorter ones cover more windows."""
        return max(8, self.width // 3 // 8 * 8)

    @property
    def windows_per_record(self) -> int:
        return self.width - self.anchor_bytes + 1

    @property
    def bytes_per_run(self) -> float:
        return (self.windows_per_record + 1) / 2

    @property
    def record_bytes(self) -> int:
        return -(-(self.windows_per_record + self.width - 1) // 8) * 8

    @property
    def content_field(self) -> tuple:
        return "text", "u1", (self.record_bytes,)

    def parse(self, texts: TextBatch) -> Windows:
        block_hashes = mix64(texts.eights())
        hashes = block_hashes[
            : max(len(block_hashes) - self.anchor_bytes + 1, 0)
        ].copy()
        for shift in range(8, self.anchor_bytes, 8):
            hashes *= GOLDEN_RATIO_64
            hashes += block_hashes[shift : shift + len(hashes)]
        minimizers, window_size = hashes, 1
        while step := min(window_size, self.windows_per_record - window_size):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size += step
        # Also start a run when the minimizer leaves the window, since in periodic text an equal hash replaces it.
        is_run_start = changes(minimizers) | np.roll(
            minimizers == hashes[: len(minimizers)], 1
        )

        def extract_segments(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
            segments = sliding_window_view(
                np.pad(texts.data, (0, self.record_bytes)), self.record_bytes
            )[starts]
            return (
                segments
                * np.tri(self.record_bytes, dtype=np.uint8)[n_windows + self.width - 2]
            )

        # Minimum hashes tend to have leading zeros, so multiply to remix the high bits.
        return Windows(
            texts.offsets, minimizers * GOLDEN_RATIO_64, is_run_start, extract_segments
        )

    def classes(self, records: np.ndarray) -> np.ndarray:
        data = records["text"].ravel()
        starts = np.arange(len(records)) * self.record_bytes
        suffixes = suffix_array(data, starts, starts + records["n_windows"], self.width)
        window_ids = (
            suffixes
            + (lengths_to_offsets(records["n_windows"])[:-1] - starts)[
                suffixes // self.record_bytes
            ]
        )
        class_ids = np.empty(len(suffixes), np.int64)
        class_ids[window_ids] = (
            np.cumsum(lcp_array(data, suffixes, self.width) < self.width) - 1
        )
        return class_ids


def _remove_repeats(batches: Batches) -> Batches:
    for docs in slice_batches(batches):
        texts = TextBatch.of(docs["text"])
        removed, starts, ends = removed_spans(docs["repeats"], texts.offsets)
        new_lengths = texts.lengths - sums(ends - starts, removed.offsets.to_numpy())
        deduped = TextBatch(
            texts.data[~spans_to_mask(starts, ends, len(texts.data))],
            lengths_to_offsets(new_lengths),
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": texts.lengths,
                "removed": removed,
                "kept": deduped.to_arrow(),
            }
        )
