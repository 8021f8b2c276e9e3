"""Segmentation lattices of vocabulary pieces for batches of words, with forward-backward inference."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from offcentre.llm.arrays import changes, parent_indices
from offcentre.llm.texts import TextBatch


class PieceTrie:
    """A byte-level trie of vocabulary pieces."""

    def __init__(self, vocabulary: Sequence[bytes]):
        prefixes = list(
            dict.fromkeys(
                piece[:end] for piece in vocabulary for end in range(len(piece) + 1)
            )
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.n_pieces = len(vocabulary)
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]], np.int64
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[nodes[piece] for piece in vocabulary]] = np.arange(
            len(vocabulary)
        )
        self._piece_at[0] = -1

    def occurrences(self, words: TextBatch) -> list[np.ndarray]:
        """Return the start offset, end offset and piece id of every vocabulary match within a word."""
        starts = np.arange(len(words.data))
        word_ends = np.repeat(words.offsets[1:], words.lengths)
        nodes, matches = np.zeros_like(starts), []
        for length in count(1):
            nodes = (
                self._steps.get_indexer(nodes << 8 | words.data[starts + length - 1])
                + 1
            )
            piece_ids = self._piece_at[nodes]
            hits = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[hits], starts[hits] + length, piece_ids[hits]))
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            if not len(active):
                return [np.concatenate(parts) for parts in zip(*matches, strict=True)]
            starts, nodes = starts[active], nodes[active]


class Lattice:
    """A segmentation graph whose states are the byte boundaries of each word and whose edges are pieces."""

    def __init__(self, trie: PieceTrie, words: TextBatch):
        starts, ends, self.pieces = trie.occurrences(words)
        self.words = parent_indices(words.lengths)[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._firsts = words.offsets[:-1] + np.arange(len(words.lengths))
        self._lasts = self._firsts + words.lengths
        self._n_states = len(words.data) + len(words.lengths)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Marginalise over each word's segmentations. ``weights`` has a log-probability, or a row of them, per edge."""
        return self._sweep(self._firsts, self._sources, self._targets, weights)[
            self._lasts
        ]

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        forward = self._sweep(self._firsts, self._sources, self._targets, weights)
        backward = self._sweep(self._lasts, self._targets, self._sources, weights)
        return np.exp(
            forward[self._sources]
            + weights
            + backward[self._targets]
            - forward[self._lasts][self.words]
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm, vectorised over words. Edges leaving the same depth have distinct targets."""
        log_probs = np.full(
            (self._n_states, *weights.shape[1:]), -np.inf, weights.dtype
        )
        log_probs[origins] = 0
        depths = np.abs(sources - origins[self.words])
        sort_order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for edges in np.split(sort_order, np.flatnonzero(changes(depths[sort_order]))):
            next_states = targets[edges]
            incoming = log_probs.take(sources[edges], axis=0) + weights.take(
                edges, axis=0
            )
            log_probs[next_states] = np.logaddexp(
                log_probs.take(next_states, axis=0), incoming
            )
        return log_probs
