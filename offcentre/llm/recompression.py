"""Remove long word sequences that also appear in an earlier document, using recompression (Jeż, 2015).

At each level, runs of one symbol or pairs of a left and a right symbol are replaced by new symbols. A symbol is
identified by a hash of its children, and one bit of that hash marks it as left or right, so all tasks agree on every
symbol without a shared dictionary. Identical word sequences are therefore parsed the same way at any position,
except for the few boundary symbols that could merge with the surrounding context.

Popping those boundary symbols at every level gives each window a canonical encoding that depends only on its words.
The longest popped symbol is the anchor used to find candidate matches (see ``repeats``), and the full encoding
verifies them. Hashes are 64-bit, and two windows are considered equal if their anchor and encoding hashes both match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offcentre.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    find_runs,
    sums,
)
from offcentre.llm.parcels import Batches
from offcentre.llm.repeats import Windows, removed_spans, with_repeats
from offcentre.llm.texts import TextBatch, list_array, slice_batches

# Runs are rare in prose, and compressing them pops a symbol off both ends of every window, so most levels merge pairs.
_LEVELS_PER_RUN_LEVEL = 4

# Number of windows encoded per batch. Bounds the memory used across levels for very long texts.
_ENCODE_BATCH_WINDOWS = 1 << 15


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, and sequences are matched against the
    original input. Returns ``doc_id``, ``n_words``, ``removed`` (maximal spans of word indices, end-exclusive) and
    ``kept`` (the remaining words joined by single spaces) for each row.

    A null text has no words. A row with a null id is never compared. Duplicate rows count as one document and get
    the same result; different texts with the same id are ordered by their CRC-32. Other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("Repeats must be at least one word long.")
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string"
    return with_repeats(
        docs, _GrammarMatcher(min_words), id_column, text_column
    ).mapInArrow(_remove_repeats, schema)


def encode_spans(
    symbols: np.ndarray,
    sizes: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    level: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoding hash and the anchor (longest symbol) of each span. ``span_ends`` is inclusive.

    ``sizes`` holds the number of words in each symbol. An anchor packs its size in the top byte, followed by its hash.
    """
    if not len(span_starts):
        return symbols[:0], symbols[:0]
    if level % _LEVELS_PER_RUN_LEVEL:
        is_right = (symbols >> level % 64 & 1).astype(bool)
        is_parent_start = ~is_right
        is_parent_start[1:] |= is_right[:-1]
        is_parent_start[0] = True
        pop_first = is_right[span_starts]
        pop_last = ~is_right[span_ends]
    else:
        is_parent_start = changes(symbols)
        pop_first = pop_last = True

    starts, n_children = find_runs(is_parent_start)
    parents = symbols[starts]
    parent_sizes = np.add.reduceat(sizes, starts)
    merged = np.flatnonzero(n_children > 1)
    parents[merged] = mix64(
        mix64(parents[merged] + n_children[merged].view(np.uint64))
        + symbols[starts[merged] + 1]
    )

    # What remains of a span is a span of parents. Adjacent spans often reduce to the same one, which is encoded once.
    parent_ids = np.cumsum(is_parent_start) - 1
    inner_starts = parent_ids[span_starts] + pop_first
    inner_ends = parent_ids[span_ends] - pop_last
    has_inner = inner_starts <= inner_ends
    is_distinct = changes(inner_starts, inner_ends) & has_inner
    inner_results = encode_spans(
        parents,
        parent_sizes,
        inner_starts[is_distinct],
        inner_ends[is_distinct],
        level + 1,
    )
    inner_ids = np.cumsum(is_distinct) * has_inner
    hashes, anchors = (
        np.append(np.uint64(0), values)[inner_ids] for values in inner_results
    )

    parent_offsets = np.append(starts, len(symbols))
    ranks = np.minimum(sizes, 255).astype(np.uint64) << 56 | symbols >> 8
    for endpoints, n_popped in (
        (
            span_starts,
            np.minimum(parent_offsets[inner_starts], span_ends + 1) - span_starts,
        ),
        (
            span_ends,
            span_ends + 1 - np.maximum(parent_offsets[inner_ends + 1], span_starts),
        ),
    ):
        hashes = hashes * GOLDEN_RATIO_64 + symbols[endpoints] * n_popped.view(
            np.uint64
        )
        np.maximum(anchors, ranks[endpoints] * (n_popped > 0), out=anchors)
    return mix64(hashes), anchors


@dataclass(frozen=True)
class _GrammarMatcher:
    width: int
    within_document = False
    windows_per_record = 1
    content_field = ("spelling", "u8", (1,))

    @property
    def bytes_per_run(self) -> float:
        return self.width

    def parse(self, texts: TextBatch) -> Windows:
        words = texts.words()
        symbols = texts.hashes(words)
        hashes, anchors = np.empty(
            (2, max(len(symbols) - self.width + 1, 0)), np.uint64
        )
        for offset in range(0, len(hashes), _ENCODE_BATCH_WINDOWS):
            batch = symbols[offset : offset + _ENCODE_BATCH_WINDOWS + self.width - 1]
            span_starts = np.arange(len(batch) - self.width + 1)
            batch_slice = slice(offset, offset + _ENCODE_BATCH_WINDOWS)
            hashes[batch_slice], anchors[batch_slice] = encode_spans(
                batch,
                np.ones(len(batch), np.int64),
                span_starts,
                span_starts + self.width - 1,
            )
        return Windows(
            words.offsets,
            mix64(anchors),
            changes(anchors),
            lambda starts, _: hashes[starts, None],
        )

    def classes(self, records: np.ndarray) -> np.ndarray:
        encoding_ids = (
            pa.array(records["spelling"].ravel()).dictionary_encode().indices.to_numpy()
        )
        return (
            pa.array(np.cumsum(changes(records["key"])) << 32 | encoding_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )


def _remove_repeats(batches: Batches) -> Batches:
    for docs in slice_batches(batches):
        texts = TextBatch.of(docs["text"])
        words = texts.words()
        removed, starts, ends = removed_spans(docs["repeats"], words.offsets)
        n_kept = words.counts - sums(ends - starts, removed.offsets.to_numpy())
        separators_and_words = TextBatch(
            texts.data, np.append(0, np.column_stack([words.starts, words.ends]))
        ).to_arrow()
        kept_words = separators_and_words.take(
            2 * np.flatnonzero(~spans_to_mask(starts, ends, len(words.starts))) + 1
        )
        deduplicated_text = pc.binary_join(
            list_array(kept_words, lengths_to_offsets(n_kept)), b" "
        ).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "removed": removed,
                "kept": deduplicated_text,
            }
        )
