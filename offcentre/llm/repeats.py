"""Find every fixed-width window of a corpus that also occurs earlier, without shuffling a record per window.

A matcher assigns each window an anchor: a hash that depends only on the window's content and is usually shared
by adjacent windows. The search takes three passes:

1. Group runs of windows by their shared anchor. A run with a unique anchor cannot contain duplicates.
2. Group the remaining runs again, now with their content, and use the matcher to identify equal windows.
3. Join the spans of duplicate windows (all but the first occurrence) back to their documents.

Duplicates are resolved before the shuffle wherever a task sees many of them, so a passage may appear in any
fraction of the documents. A hot anchor shared by different windows is replaced by a hash of the whole window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, octet_length, struct

from offcentre.functions.names import column
from offcentre.llm import parcels
from offcentre.llm.arrays import (
    changes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    parent_indices,
    batch_ranges,
    concat_ranges,
    find_runs,
    sums,
)
from offcentre.llm.frames import IDENTITY_COLUMNS, identity_columns, materialise
from offcentre.llm.parcels import Batches
from offcentre.llm.texts import TextBatch, list_array, slice_batches, struct_array

# An anchor with more runs than this is hot. The hottest are broadcast; any others are still matched exactly.
HOT_RUNS = 20_000
HOT_ANCHORS = 1_000_000

# Batch sizes for parsing text and comparing windows. Both fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_COMPARE_BATCH_WINDOWS = 1 << 17


@dataclass(frozen=True)
class Windows:
    """The windows of a batch of texts, indexed by their start position in the concatenated texts.

    ``offsets`` holds the start of each text, in units. ``opens_run`` flags each change of anchor, and one window
    between any two that could be duplicates of each other. ``content(starts, n_windows)`` returns the data the
    matcher needs to compare those runs of windows, in whole 64-bit words.
    """

    offsets: np.ndarray
    anchors: np.ndarray
    opens_run: np.ndarray
    content: Callable[[np.ndarray, np.ndarray], np.ndarray]


class WindowMatcher(Protocol):
    """Interface for anchoring and comparing windows of ``width`` units, such as bytes or words."""

    width: int
    within_document: bool
    bytes_per_run: float
    windows_per_record: int
    content_field: tuple

    def parse(self, texts: TextBatch) -> Windows:
        """Compute the anchor of every window in a batch."""

    def classes(self, records: np.ndarray) -> np.ndarray:
        """Return a zero-based equivalence class id per window. Windows share an id if and only if they are equal."""


def with_repeats(
    docs: DataFrame, matcher: WindowMatcher, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's identity columns, ``text`` and ``repeats`` (null, or spans to pass to ``removed_spans``)."""
    texts = docs.select(
        *identity_columns(id_column, text_column),
        column(text_column).cast("binary").alias("text"),
    )
    ((n_bytes,),) = texts.agg(F.sum(octet_length("text"))).fillna(0).collect()
    repeated_runs = parcels.OCCURRENCE_EXCHANGE.run(
        texts,
        partial(_anchor_occurrences, matcher),
        n_bytes / matcher.bytes_per_run,
        partial(_find_repeated_runs, HOT_RUNS),
        "doc_id long, variant long, start int, hot_anchor long, n_runs float",
    )
    repeated_runs = materialise(repeated_runs, "recurring-anchors")
    top_anchors = (
        repeated_runs.where(col("hot_anchor").isNotNull())
        .orderBy(desc("n_runs"))
        .limit(HOT_ANCHORS)
    )
    hot = docs.sparkSession.sparkContext.broadcast(
        top_anchors.toArrow()["hot_anchor"].to_numpy().view(np.uint64)
    )

    header = [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("variant", "u4"),
        ("start", "u4"),
        ("n_windows", "u4"),
    ]
    record_dtype = np.dtype([*header, ("is_settled", "u4"), matcher.content_field])
    spans = parcels.Exchange(
        record_dtype, partial(_resolve_hot_key_duplicates, matcher)
    ).run(
        _join_marks(texts, repeated_runs, col("start"), "starts"),
        partial(_candidates, matcher, record_dtype, hot),
        repeated_runs.count()
        * max(1.0, matcher.width / 4 / matcher.windows_per_record),
        partial(_find_duplicate_spans, matcher),
        "doc_id long, variant long, start int, end int",
    )
    return _join_marks(texts, spans, struct("start", "end"), "repeats")


def removed_spans(
    repeats: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Merge each text's repeats into maximal spans. Return per-text span lists and batch-relative starts and ends."""
    # Leave a one-unit gap between texts so that spans cannot merge across text boundaries.
    padded_offsets = offsets + np.arange(len(offsets))
    shifts = np.repeat(
        padded_offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(bounds.to_numpy() + shifts for bounds in repeats.flatten().flatten())
    )
    text_indices = np.searchsorted(padded_offsets, starts, "right") - 1
    spans = struct_array(
        start=starts - padded_offsets[text_indices],
        end=ends - padded_offsets[text_indices],
    )
    return (
        list_array(spans, np.searchsorted(starts, padded_offsets)),
        starts - text_indices,
        ends - text_indices,
    )


def _join_marks(
    texts: DataFrame, marks: DataFrame, value: Column, output_column: str
) -> DataFrame:
    """Left join each document to its distinct marks. ``texts`` is not filtered, so both joins reuse one shuffle."""
    marks_by_doc = marks.groupBy(IDENTITY_COLUMNS).agg(
        collect_set(value).alias(output_column)
    )
    return texts.join(marks_by_doc.hint("shuffle_hash"), IDENTITY_COLUMNS, "left")


def _anchor_runs(
    windows: Windows, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first window and length of each run of windows sharing an anchor within a text."""
    text_starts = windows.offsets[:-1]
    window_ends = np.maximum(windows.offsets[1:] - width + 1, windows.offsets[:-1])
    is_run_start = windows.opens_run.copy()
    boundaries = np.concatenate([text_starts, window_ends])
    is_run_start[boundaries[boundaries < len(is_run_start)]] = True
    starts, lengths = find_runs(is_run_start)
    text_indices = np.searchsorted(windows.offsets, starts, "right") - 1
    in_bounds = starts < window_ends[text_indices]
    return text_indices[in_bounds], starts[in_bounds], lengths[in_bounds]


def _anchor_occurrences(
    matcher: WindowMatcher, batches: Batches
) -> Iterator[np.ndarray]:
    for docs in slice_batches(
        (batch.filter(batch["doc_id"].is_valid()) for batch in slice_batches(batches)),
        _SLICE_BYTES,
    ):
        windows = matcher.parse(TextBatch.of(docs["text"]))
        rows, starts, _ = _anchor_runs(windows, matcher.width)
        keys = windows.anchors[starts] & parcels.FILTER_BITS
        yield parcels.new_records(
            parcels.OCCURRENCE_DTYPE,
            docs,
            rows,
            key=keys,
            start=starts - windows.offsets[rows],
            weight=1,
        )


def _find_repeated_runs(hot_runs: int, occurrences: np.ndarray) -> pa.RecordBatch:
    repeated = parcels.filter_repeated_keys(occurrences)
    is_cold = repeated["weight"] <= hot_runs
    return pa.record_batch(
        {
            **parcels.get_identity_arrays(repeated),
            "start": repeated["start"].astype(np.int32),
            "hot_anchor": pa.array(repeated["key"].astype(np.int64), mask=is_cold),
            "n_runs": pa.array(repeated["weight"].copy(), mask=is_cold),
        }
    )


def _candidates(
    matcher: WindowMatcher, record: np.dtype, hot: Broadcast, batches: Batches
) -> Iterator[np.ndarray]:
    hot_anchors = pd.Index(hot.value)
    for docs in slice_batches(
        (batch.filter(batch["starts"].is_valid()) for batch in slice_batches(batches)),
        _SLICE_BYTES,
    ):
        windows = matcher.parse(TextBatch.of(docs["text"]))
        candidate_starts = (
            np.repeat(windows.offsets[:-1], docs["starts"].value_lengths())
            + docs["starts"].flatten().to_numpy()
        )
        rows, starts, lengths = _anchor_runs(windows, matcher.width)
        run_indices = np.flatnonzero(np.isin(starts, candidate_starts, kind="table"))
        keys = windows.anchors[starts[run_indices]] & parcels.FILTER_BITS
        is_hot = hot_anchors.get_indexer(keys) >= 0

        # Split each run into records. Runs with a hot anchor get one record per window.
        steps = np.where(is_hot, 1, matcher.windows_per_record)
        n_records = -(-lengths[run_indices] // steps)
        run_indices, keys, is_hot, steps = (
            values.repeat(n_records) for values in (run_indices, keys, is_hot, steps)
        )
        shifts = concat_ranges(0, n_records) * steps
        rows = rows[run_indices]
        starts = starts[run_indices] + shifts
        n_windows = np.minimum(lengths[run_indices] - shifts, steps)
        content = windows.content(starts, n_windows)
        words = content[is_hot].view(np.uint64)
        keys[is_hot] = mix64(words + mix64(np.arange(words.shape[1]))).sum(axis=1)
        fields = {
            "key": keys,
            "start": starts - windows.offsets[rows],
            matcher.content_field[0]: content,
        }
        yield parcels.new_records(record, docs, rows, n_windows=n_windows, **fields)


def _flag_duplicate_windows(matcher: WindowMatcher, records: np.ndarray) -> np.ndarray:
    """Flag windows that are already marked as duplicates or equal an earlier one. Records must be sorted by key."""
    is_duplicate = np.repeat(records["is_settled"] > 0, records["n_windows"])
    records = records.take(np.flatnonzero(records["is_settled"] == 0))
    key_starts = np.append(np.flatnonzero(changes(records["key"])), len(records))
    key_ranges = batch_ranges(
        lengths_to_offsets(records["n_windows"])[key_starts], _COMPARE_BATCH_WINDOWS
    )
    if key_ranges:
        chunks = (
            records[key_starts[start] : key_starts[end]] for start, end in key_ranges
        )
        is_duplicate[~is_duplicate] = np.concatenate(
            [_has_earlier_copy(matcher, chunk) for chunk in chunks]
        )
    return is_duplicate


def _has_earlier_copy(matcher: WindowMatcher, records: np.ndarray) -> np.ndarray:
    ranks = _document_ranks(records)
    n_windows = records["n_windows"].astype(np.int64)
    positions = (
        concat_ranges((ranks << 32) + records["start"], n_windows)
        if matcher.within_document
        else ranks.repeat(n_windows)
    )
    class_ids = matcher.classes(records)
    min_positions = np.full(len(class_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_positions, class_ids, positions)
    return positions > min_positions[class_ids]


def _document_ranks(records: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(changes(records["doc_id"], records["variant"]))
    doc_ids = records["doc_id"][starts]
    variants = records["variant"][starts]
    order = np.lexsort((variants, doc_ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changes(doc_ids[order], variants[order]))
    return ranks.repeat(lengths)


def _resolve_hot_key_duplicates(
    matcher: WindowMatcher, records: np.ndarray
) -> np.ndarray:
    """Mark hot-key records as duplicates if all their windows have an earlier copy in the same batch."""
    hot_rows = parcels.find_hot_key_records(records)
    hot_records = records.take(hot_rows)
    duplicate_rows = hot_rows[
        sums(
            _flag_duplicate_windows(matcher, hot_records),
            lengths_to_offsets(hot_records["n_windows"]),
        )
        == hot_records["n_windows"]
    ]
    records["is_settled"][duplicate_rows] = 1
    parcels.rekey_by_document(records, duplicate_rows)
    records[matcher.content_field[0]][duplicate_rows] = 0
    return records


def _find_duplicate_spans(
    matcher: WindowMatcher, records: np.ndarray
) -> pa.RecordBatch:
    records = records.take(np.argsort(records["key"], kind="stable"))
    n_windows = records["n_windows"].astype(np.int64)
    is_duplicate = _flag_duplicate_windows(matcher, records)
    rows = parent_indices(n_windows)[is_duplicate]
    starts = concat_ranges(records["start"].astype(np.int64), n_windows)[is_duplicate]
    run_starts, lengths = find_runs(
        changes(
            records["doc_id"][rows],
            records["variant"][rows],
            starts - np.arange(len(rows)),
        )
    )
    bounds = {
        "start": starts[run_starts],
        "end": starts[run_starts] + lengths + matcher.width - 1,
    }
    return pa.record_batch(
        parcels.get_identity_arrays(records.take(rows[run_starts]))
        | {name: bound.astype(np.int32) for name, bound in bounds.items()}
    )
