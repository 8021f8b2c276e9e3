"""The merge step of byte-pair encoding (BPE), which converts the distinct pre-tokens of a batch to token ids."""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offcentre.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, concat_ranges
from offcentre.llm.texts import TextBatch, list_array

# Pre-tokens of up to this many bytes use the vectorised merge; longer ones are merged one at a time.
_SHORT_BYTES = 48

# Short pre-tokens are bucketed by length; these are the inclusive upper bounds of the buckets.
_WIDTHS = (8, 12, 16, _SHORT_BYTES)

# Bytes per vectorised merge batch, small enough for the working arrays to fit in the CPU cache.
_MERGE_BATCH_BYTES = 1 << 17

# Maximum number of short pre-tokens whose ids are cached across batches.
_REMEMBERED = 1 << 16

# Sentinel for a missing token or an unmergeable pair. Sized so that a rank and a position pack into 32 bits.
_NO_RANK = np.iinfo(np.int32).max // _SHORT_BYTES - 1


class BpeMerger:
    """Merges the lowest-rank adjacent pair (leftmost on ties) until no pair is in the vocabulary."""

    def __init__(self, vocabulary: Sequence[bytes]):
        ranks = {piece: rank for rank, piece in enumerate(vocabulary) if piece}
        self._vocabulary = pa.array(vocabulary, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rank_by_pair = {
            ranks[piece[:split]] << 32 | ranks[piece[split:]]: rank
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        }
        self._pairs = np.array(list(rank_by_pair), np.int64)
        self._ranks = np.array([*rank_by_pair.values(), _NO_RANK], np.int32)
        self._two_byte_ranks = np.array(
            [ranks.get(pair.to_bytes(2), _NO_RANK) for pair in range(1 << 16)], np.int32
        )
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._n_uses = np.zeros(0, np.int64)

    def encode(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        """Encode lists of pre-tokens as lists of token ids, merging each distinct uncached pre-token once."""
        n_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, pre_tokens.flatten().cast(pa.binary())]
        ).dictionary_encode()
        distinct = encoded.dictionary
        indices = encoded.indices[n_cached:]
        distinct_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(distinct[n_cached:])]
        )
        self._remember(
            distinct,
            distinct_ids,
            np.bincount(indices.to_numpy(), minlength=len(distinct)),
        )
        ids = distinct_ids.take(indices)
        return list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[
                lengths_to_offsets(pre_tokens.value_lengths().to_numpy())
            ],
        )

    def _remember(
        self, pre_tokens: pa.BinaryArray, ids: pa.ListArray, counts: np.ndarray
    ) -> None:
        """Cache the most frequent short pre-tokens (newest on ties). Inputs must list already cached entries first."""
        counts[: len(self._n_uses)] += self._n_uses
        to_cache = np.flatnonzero(
            pc.binary_length(pre_tokens).to_numpy() <= _SHORT_BYTES
        )
        if len(to_cache) > _REMEMBERED:
            priorities = counts[to_cache] * len(counts) + to_cache
            to_cache = to_cache[
                priorities >= np.partition(priorities, -_REMEMBERED)[-_REMEMBERED]
            ]
        self._known, self._known_ids, self._n_uses = (
            pre_tokens.take(to_cache),
            ids.take(to_cache),
            counts[to_cache],
        )

    def _encode_each(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        texts = TextBatch.of(pre_tokens)
        starts, n_ids = texts.offsets[:-1], texts.lengths
        # Each pre-token starts as one id per byte; its merged ids overwrite the start of that range.
        ids = self._byte_ids[texts.data]
        exact_match_ids = (
            pc.index_in(pre_tokens, self._vocabulary).fill_null(_NO_RANK).to_numpy()
        )
        is_token = exact_match_ids != _NO_RANK
        ids[starts[is_token]], n_ids[is_token] = exact_match_ids[is_token], 1
        pair_ranks = self._two_byte_ranks.take(
            texts.data.astype(np.uint16) << 8 | np.roll(texts.data, -1)
        )
        for prev_width, width in pairwise((1, *_WIDTHS)):
            bucket = np.flatnonzero((n_ids > prev_width) & (n_ids <= width))
            batch_size = _MERGE_BATCH_BYTES // width
            for offset in range(0, len(bucket), batch_size):
                rows = bucket[offset : offset + batch_size]
                n_ids[rows] = self._merge_short(
                    ids, pair_ranks, starts[rows], n_ids[rows]
                )
        for row in np.flatnonzero(n_ids > _SHORT_BYTES):
            result = self._merge_long(
                ids[starts[row] : starts[row] + n_ids[row]].tolist()
            )
            ids[starts[row] : starts[row] + len(result)], n_ids[row] = result, len(
                result
            )
        return list_array(ids[concat_ranges(starts, n_ids)], lengths_to_offsets(n_ids))

    def _merge_short(
        self,
        ids: np.ndarray,
        pair_ranks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Merge in place and return the new lengths. Each grid column holds a pre-token as a doubly linked list."""
        # An extra sentinel row terminates every column.
        rows = np.arange(lengths.max() + 1, dtype=np.int32)[:, None]
        n_columns = len(starts)
        offsets = starts + rows
        symbol_grid = np.where(rows < lengths, ids.take(offsets, mode="clip"), _NO_RANK)
        key_grid = (
            np.where(
                rows < lengths - 1, pair_ranks.take(offsets, mode="clip"), _NO_RANK
            )
            * _SHORT_BYTES
            + rows
        )
        symbols = symbol_grid.ravel()
        keys = key_grid.ravel()
        prev_idx = np.arange(-n_columns, len(keys) - n_columns)
        next_idx = np.arange(n_columns, len(keys) + n_columns)
        while len(
            active_columns := np.flatnonzero(
                (min_keys := key_grid.min(axis=0)) < _NO_RANK * _SHORT_BYTES
            )
        ):
            token, pos = np.divmod(min_keys[active_columns], _SHORT_BYTES)
            left = pos * n_columns + active_columns
            previous, right = prev_idx[left], next_idx[left]
            following = next_idx[right]
            symbols[left], symbols[right], keys[right] = (
                token,
                _NO_RANK,
                _NO_RANK * _SHORT_BYTES,
            )
            next_idx[left], prev_idx[following] = following, left
            keys[left] = (
                self._pair_ranks(token, symbols[following]) * _SHORT_BYTES + pos
            )
            previous = previous[pos > 0]
            token = token[pos > 0]
            keys[previous] = (
                self._pair_ranks(symbols[previous], token) * _SHORT_BYTES
                + previous // n_columns
            )
        has_token = symbol_grid != _NO_RANK
        merged_lengths = has_token.sum(axis=0)
        ids[concat_ranges(starts, merged_lengths)] = symbol_grid.T[has_token.T]
        return merged_lengths

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[
            self._pair_index.get_indexer(pairs.view(np.uint64) * GOLDEN_RATIO_64)
        ]

    @cached_property
    def _pair_index(self) -> pd.Index:
        """Index of pair keys, mixed with a bijective hash because the raw keys cluster in a few hash buckets."""
        return pd.Index(self._pairs.view(np.uint64) * GOLDEN_RATIO_64)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks[:-1].tolist(), strict=True))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge a pre-token of any length in O(n log n) time using a heap and a linked list."""
        symbols = [*symbols, _NO_RANK]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair in self._rank_of_pair:
                heapq.heappush(heap, (self._rank_of_pair[pair], left, pair))

        for pos in range(len(symbols) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if pair == symbols[left] << 32 | symbols[right]:
                symbols[left], symbols[right] = rank, _NO_RANK
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return [symbol for symbol in symbols if symbol != _NO_RANK]
