"""Find documents that contain a benchmark item, exactly or within a few edits, using pigeonhole matching.

An item allowed k edits is split into k + 1 pieces, so any match contains at least one piece intact. Tasks look up
all pieces by hash and verify the text around each hit with Myers' bit-parallel edit distance. Most hits are common
phrases, which a count filter rejects first: an edit changes at most two of an item's word bigrams, so a span that
contains too few of those bigrams cannot match (Jokinen and Ukkonen, 1991).

An edit inserts, deletes or replaces a word. Words are lower-cased runs of letters and digits, so case, whitespace
and punctuation are ignored; in scripts written without spaces, each character is a word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from offcentre import limits
from offcentre.functions.names import column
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
    window_hashes,
)
from offcentre.llm.frames import (
    configure_workers,
    materialise,
    unique_column_name,
    sanitise_text,
)
from offcentre.llm.texts import (
    TextBatch,
    byte_set,
    list_array,
    struct_array,
    make_text_udf,
)
from offcentre.operators.joins import lookup_join, measure_table

_WORD_BYTES = byte_set(b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

# Batch sizes within a task: (hit, item) pairs held in memory, and surrounding words looked up at once.
_CANDIDATES_PER_BATCH = 1 << 19
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class ErrorBudget:
    """Allow ``rate`` edits per word of an item, provided at least ``least_words`` words remain unchanged.

    A shorter item could appear in any text by chance, so it only matches a document consisting solely of that item.
    """

    rate: float = 0.2
    least_words: int = 8

    def __post_init__(self):
        if not 0 <= self.rate < 1 or self.least_words < 1:
            raise ValueError(
                "The rate must be at least 0 and below 1, and at least one word must stay."
            )

    def edits(self, n_words: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.minimum(
                (n_words * self.rate).astype(np.int64), n_words - self.least_words
            ),
            0,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    budget: ErrorBudget = ErrorBudget(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Append ``matches``, the sorted ``item_id`` and minimum ``edits`` of each matched item, and ``contaminated``.

    The benchmark is measured and broadcast in blocks of bounded size, each requiring one pass over the
    documents. In the common case of a single block, the documents are not shuffled.

    Texts and items that are null or contain no words never match. Items with a null id are matched normally, and
    duplicate items are listed once. Documents need no id, duplicate rows get the same result, and existing
    ``matches`` and ``contaminated`` columns are replaced.
    """
    configure_workers(docs.sparkSession)
    items = benchmark.select(
        column(item_id_column).alias("item_id"),
        sanitise_text(item_text_column).alias("text"),
    )
    items = items.distinct()
    # An index can be up to three times the size of its items.
    n_blocks = max(
        1, math.ceil(3 * measure_table(items).n_bytes / limits.BROADCAST_BYTES)
    )

    def match_block(block_idx: int) -> Column:
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(_PieceIndex(block, budget))
        result_type = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, edits: long>>"
        return make_text_udf(lambda texts: index.value.search(texts), result_type)(
            sanitise_text(text_column)
        )

    matches = match_block(0)
    digest_column = unique_column_name(docs, "text_digest")
    other_matches_column = unique_column_name(docs, "other_matches")
    if n_blocks > 1:
        docs = docs.withColumn(digest_column, md5(sanitise_text(text_column)))
        hits = [
            docs.select(digest_column, explode(match_block(block_idx)).alias("hit"))
            for block_idx in range(1, n_blocks)
        ]
        hits = reduce(
            DataFrame.union,
            (materialise(block_hits, "benchmark-hits") for block_hits in hits),
        )
        hits_by_digest = hits.groupBy(digest_column).agg(
            collect_set("hit").alias(other_matches_column)
        )
        docs = lookup_join(
            docs,
            measure_table(materialise(hits_by_digest, "benchmark-hits")),
            [digest_column],
        )
        matches = concat(matches, coalesce(other_matches_column, array()))
    result = docs.withColumn("matches", sort_array(array_distinct(matches))).drop(
        digest_column, other_matches_column
    )
    return result.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options: object
) -> DataFrame:
    """Filter out documents flagged by ``find_contamination``, leaving all input columns unchanged."""
    wrapped = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        column(text_column).alias("text"),
    )
    return (
        find_contamination(wrapped, benchmark, **options)
        .where(~col("contaminated"))
        .select("row.*")
    )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between a non-empty ``pattern`` and any substring of ``text`` (Myers, 1999).

    Bit i of ``vert_pos`` or ``vert_neg`` is set when the vertical delta at row i of the distance matrix's
    current column is +1 or -1, respectively.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos, vert_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return min_distance


class _PieceIndex:
    """Hash index over the pieces of a block of benchmark items. Pieces with the same hash are stored contiguously."""

    def __init__(self, items: pa.Table, budget: ErrorBudget):
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.offsets = _word_hashes(items["text"].combine_chunks())
        self.n_words = np.diff(self.offsets)
        self.edits = budget.edits(self.n_words)
        self.is_short = self.n_words < budget.least_words

        n_pieces = np.minimum(self.edits + 1, self.n_words)
        item_idxs = parent_indices(n_pieces)
        piece_idxs = concat_ranges(0, n_pieces)
        starts, ends = (
            idxs * self.n_words[item_idxs] // n_pieces[item_idxs]
            for idxs in (piece_idxs, piece_idxs + 1)
        )
        self.widths = np.unique(ends - starts).tolist()
        hashes = np.empty(len(starts), np.uint64)
        for width in self.widths:
            has_width = ends - starts == width
            hashes[has_width] = window_hashes(self.words, width)[
                self.offsets[item_idxs[has_width]] + starts[has_width]
            ]
        order = np.argsort(hashes)
        self.piece_items = item_idxs[order]
        self.piece_starts = starts[order]
        self.first_pieces, self.n_pieces = find_runs(changes(hashes[order]))
        self.hashes = pd.Index(hashes[order][self.first_pieces])

    def search(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _word_hashes(texts)
        min_edits = {}
        for text_idx, item_idx, start, end in self._candidates(words, offsets):
            item = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            edits = substring_edit_distance(item.tolist(), words[start:end].tolist())
            if edits <= min_edits.get((text_idx, item_idx), self.edits[item_idx]):
                min_edits[text_idx, item_idx] = edits
        text_idxs, item_idxs, edits = (
            np.array([(*pair, min_edits[pair]) for pair in sorted(min_edits)], int)
            .reshape(-1, 3)
            .T
        )
        matches = struct_array(item_id=self.item_ids.take(item_idxs), edits=edits)
        return list_array(
            matches, np.searchsorted(text_idxs, np.arange(len(texts) + 1))
        )

    def _hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each piece occurrence and the index of its hash."""
        positions = [np.empty(0, int)]
        keys = [np.empty(0, int)]
        for width in self.widths:
            hash_idxs = self.hashes.get_indexer(window_hashes(words, width))
            positions.append(np.flatnonzero(hash_idxs >= 0))
            keys.append(hash_idxs[positions[-1]])
        return np.concatenate(positions), np.concatenate(keys)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield the text index, item index, start and end of each span that passes the bigram count filter."""
        (positions, keys), bigrams = self._hits(words), window_hashes(words, 2)
        for start, end in batch_ranges(
            lengths_to_offsets(self.n_pieces[keys]), _CANDIDATES_PER_BATCH
        ):
            n_pieces = self.n_pieces[keys[start:end]]
            pieces = concat_ranges(self.first_pieces[keys[start:end]], n_pieces)
            spans = self._stretches(
                offsets, positions[start:end].repeat(n_pieces), pieces
            )
            _, item_idxs, starts, ends = spans.T
            min_bigrams = self.n_words[item_idxs] - 1 - 2 * self.edits[item_idxs]
            yield from spans[
                self._count_pairs(bigrams, item_idxs, starts, ends) >= min_bigrams
            ].tolist()

    def _stretches(
        self, offsets: np.ndarray, hits: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return a (text index, item index, start, end) row for each merged candidate span around the hits."""
        text_idxs = np.searchsorted(offsets, hits, "right") - 1
        item_idxs = self.piece_items[pieces]
        aligned_starts = hits - self.piece_starts[pieces]
        starts = np.maximum(aligned_starts - self.edits[item_idxs], offsets[text_idxs])
        ends = np.minimum(
            aligned_starts + self.n_words[item_idxs] + self.edits[item_idxs],
            offsets[text_idxs + 1],
        )
        may_match = ~self.is_short[item_idxs] | (
            np.diff(offsets)[text_idxs] == self.n_words[item_idxs]
        )

        # Pad texts by one word and give each item its own offset range, so spans only merge within a (text, item) pair.
        padded_offsets = offsets + np.arange(len(offsets))
        shifts = item_idxs * padded_offsets[-1] + text_idxs
        starts, ends = merge_spans(
            (starts + shifts)[may_match], (ends + shifts)[may_match]
        )
        item_idxs = starts // padded_offsets[-1]
        text_idxs = (
            np.searchsorted(padded_offsets, starts % padded_offsets[-1], "right") - 1
        )
        shifts = item_idxs * padded_offsets[-1] + text_idxs
        return np.column_stack([text_idxs, item_idxs, starts - shifts, ends - shifts])

    def _count_pairs(
        self,
        bigrams: np.ndarray,
        item_idxs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Count the word bigrams in each span that also occur in its benchmark item."""
        counts = np.empty_like(starts)
        n_bigrams = ends - starts - 1
        for batch in starmap(
            slice, batch_ranges(lengths_to_offsets(n_bigrams), _WORDS_PER_BATCH)
        ):
            keys = bigrams[concat_ranges(starts[batch], n_bigrams[batch])] + mix64(
                item_idxs[batch]
            ).repeat(n_bigrams[batch])
            counts[batch] = sums(
                self._item_pairs.get_indexer(keys) >= 0,
                lengths_to_offsets(n_bigrams[batch]),
            )
        return counts

    @cached_property
    def _item_pairs(self) -> pd.Index:
        """Each item's word bigrams, hashed with the item index. Built lazily in tasks, so it is not broadcast."""
        n_bigrams = np.maximum(self.n_words - 1, 0)
        bigrams = window_hashes(self.words, 2)[
            concat_ranges(self.offsets[:-1], n_bigrams)
        ]
        return pd.Index(bigrams + mix64(parent_indices(n_bigrams))).unique()


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    batch = TextBatch.of(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \0 ")
    )
    words = batch.words(_WORD_BYTES)
    return batch.hashes(words), words.offsets
