"""A multi-index Hamming join (based on Norouzi, Punjani and Fleet, 2012) on signatures of b-bit symbols.

Each signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer than
``n_chunks * (chunk_errors + 1)`` symbols have a chunk with at most ``chunk_errors`` mismatches. Each chunk is
indexed once per combination of that many omitted symbols, so any two such signatures share a key.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode_outer

from offcentre.llm.arrays import GOLDEN_RATIO_64, mix64
from offcentre.llm.frames import materialise
from offcentre.llm.texts import TextBatch, list_array


@dataclass(frozen=True)
class HammingIndex:
    """A Hamming index defined by its chunk layout, the mismatches allowed per chunk and the bits per symbol.

    Unrelated rows start to collide once the row count approaches the size of the key space. Four 8-bit symbols are
    enough for a few million rows; 16-bit symbols are enough for any corpus, but double the signature size.
    """

    n_chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1
    symbol_bits: int = 16

    def __post_init__(self):
        if (
            self.n_chunks < 1
            or self.chunk_errors < 0
            or not 1 <= self.chunk_symbols - self.chunk_errors <= 6
        ):
            raise ValueError(
                "An index needs a chunk, and each must keep between one and six symbols in its keys."
            )
        if self.symbol_bits not in (8, 16):
            raise ValueError("A symbol must have 8 or 16 bits.")

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def symbol_type(self) -> np.dtype:
        return np.dtype(f"<u{self.symbol_bits // 8}")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        """Return binary signatures as a matrix of symbols, one row per signature."""
        return (
            TextBatch.of(signatures)
            .data.view(self.symbol_type)
            .reshape(-1, self.n_symbols)
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature, each hashing the chunk index, omitted positions and remaining symbols."""
        subsets = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        positions = np.concatenate(
            [
                subsets + chunk_idx * self.chunk_symbols
                for chunk_idx in range(self.n_chunks)
            ]
        )
        keys = np.tile(mix64(np.arange(len(positions))), (len(symbols), 1))
        for column in positions.T:
            keys *= GOLDEN_RATIO_64
            keys += symbols[:, column]
        return keys.view(np.int64)

    def near(self, symbols: np.ndarray, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose signatures are within the Hamming radius of the signature at ``row``."""
        return candidates[
            (symbols[candidates] != symbols[row]).sum(axis=1, dtype=np.int32)
            <= self.radius
        ]

    def neighbourhoods(self, signatures_df: DataFrame) -> DataFrame:
        """Group (``row_no``, ``signature``) rows so that any two within the radius share a ``pivot``.

        A key's pivot is the minimum ``row_no`` with that key. Similar rows share many keys but few pivots, so they
        appear in only a few groups, and no pairs are generated. Rows that share no key are omitted, as is any
        group whose rows all have the same, smaller pivot as their minimum.
        """

        @arrow_udf("array<long>")
        def compute_keys(signatures: pa.Array) -> pa.Array:
            keys = self.keys(self.symbols(signatures))
            return list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

        entries = signatures_df.select(
            "row_no", explode_outer(compute_keys("signature")).alias("key")
        )
        buckets = entries.groupBy("key").agg(
            F.min("row_no").alias("pivot"), count("*").alias("n_rows")
        )
        # Materialise the buckets so this side of the join is a plain scan, which lets AQE split skewed keys.
        shared_keys = materialise(
            buckets.filter(col("n_rows") > 1).drop("n_rows"), "shared-keys"
        )
        return _drop_redundant_neighbourhoods(
            entries.join(shared_keys.hint("merge"), "key")
            .select("pivot", "row_no")
            .distinct()
        )


def _drop_redundant_neighbourhoods(members: DataFrame) -> DataFrame:
    """Drop neighbourhoods whose rows all have the same, smaller minimum pivot, which already groups them together."""
    members = materialise(
        members.withColumn("least", F.min("pivot").over(Window.partitionBy("row_no"))),
        "pivots",
    )
    is_redundant = (F.min("least") == F.max("least")) & (F.max("least") < col("pivot"))
    redundant_pivots = (
        members.groupBy("pivot")
        .agg(is_redundant.alias("is_enclosed"))
        .filter("is_enclosed")
        .select("pivot")
    )
    return members.drop("least").join(
        materialise(redundant_pivots, "enclosed-pivots").hint("merge"),
        "pivot",
        "left_anti",
    )
