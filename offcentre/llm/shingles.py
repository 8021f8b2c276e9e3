"""Sets of word shingles for a batch of texts, as 64-bit hashes, and their MinHash signatures."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offcentre.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sums,
    window_hashes,
)
from offcentre.llm.texts import TextBatch


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, shingle_words: int) -> Self:
        """Shingle ASCII-lowercased texts. A text shorter than a shingle yields one, or none if it has no words."""
        texts = TextBatch.of(pc.ascii_lower(strings))
        words = texts.words()
        # Zero-pad each text so that short texts still fill one shingle.
        padded_offsets = lengths_to_offsets(words.counts + shingle_words)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(
            words
        )
        n_shingles = np.maximum(
            words.counts - shingle_words + 1, np.minimum(words.counts, 1)
        )
        hashes = window_hashes(padded_hashes, shingle_words)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ]
        offsets = lengths_to_offsets(n_shingles)
        for shingles in np.split(hashes, offsets[1:-1]):
            shingles.sort()
        is_first_occurrence = changes(hashes)
        is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(sums(is_first_occurrence, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def minima(self, n_hashes: int) -> np.ndarray:
        """Return a MinHash signature of ``n_hashes`` values for each non-empty set, one per row."""
        starts = self.offsets[:-1][self.sizes > 0]
        min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
        permuted = np.empty_like(self.hashes)
        for row, multiplier in zip(
            min_hashes, mix64(np.arange(n_hashes)) | 1, strict=True
        ):
            np.minimum.reduceat(
                np.multiply(self.hashes, multiplier, out=permuted), starts, out=row
            )
        return np.ascontiguousarray(mix64(min_hashes).T)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint for each set, one per row, for identifying equal sets."""
        return np.column_stack(
            [sums(self.hashes, self.offsets), sums(mix64(self.hashes), self.offsets)]
        )
