"""Cluster near-duplicate documents using b-bit MinHash signatures and a multi-index Hamming join.

1. A document can be within the Hamming radius of another only if enough of its MinHash values are shared. Most
   documents fail this prefilter, even those that share boilerplate, and are not indexed.
2. Documents with identical shingle sets are connected by edges, and only one representative is indexed.
3. The index groups the signatures into neighbourhoods (see ``hamming_index``). In each, the pairs within the radius
   are verified against their full shingle sets, and only the edges needed to connect them are kept.
4. A neighbourhood that is too large for one task is first searched in random slices, which connects a large group
   of duplicates at linear cost. Tiles (pairs of slices) then cover every pair not yet in its largest component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from offcentre.functions.names import column
from offcentre.llm import parcels
from offcentre.llm.arrays import mix64, lengths_to_offsets, concat_ranges, sums
from offcentre.llm.components import connected_components
from offcentre.llm.frames import materialise, unique_column_name
from offcentre.llm.hamming_index import HammingIndex
from offcentre.llm.parcels import Batches
from offcentre.llm.shingles import ShingleSets
from offcentre.llm.texts import TextBatch, slice_batches, make_text_udf
from offcentre.operators.joins import (
    SizedTable,
    grouped_for_heavy_work,
    lookup_join,
    measure_table,
    bloom_prefilter,
)

# Approximate maximum number of shingles and documents per neighbourhood slice. A task holds two slices at once.
SLICE_SHINGLES = 250_000
SLICE_DOCUMENTS = 250

# Bytes of text hashed per batch, sized so that the shingles stay in the CPU cache across all MinHash permutations.
_HASH_BATCH_BYTES = 1 << 18

# Shuffles MinHash occurrences. A document id may be a hash, which is incompressible and larger than the value itself,
# so ``doc_id`` holds a sequential surrogate id and a single extra record per text carries the ``real_id``.
_MINHASH_EXCHANGE = replace(
    parcels.OCCURRENCE_EXCHANGE,
    record=np.dtype([*parcels.OCCURRENCE_DTYPE.descr, ("real_id", "i8")]),
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold, shingle size and index settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold falls outside the radius with probability 0.00002, and a
    pair at 80 percent similarity with probability 0.000000005.
    """

    min_percent: int = 75
    shingle_words: int = 5
    index: HammingIndex = HammingIndex()

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be a percentage above 0, and a shingle needs a word."
            )
        if self.miss_chance > 0.01:
            raise ValueError(
                "This index would miss pairs at the threshold: use shorter chunks or allow more errors."
            )

    @property
    def miss_chance(self) -> float:
        """The probability that the signatures of a pair at the threshold differ by more than the radius."""
        n = self.index.n_symbols
        p_match = self.min_percent / 100
        return sum(
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k)
            for k in range(self.index.radius + 1, n + 1)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and the document with that id is kept.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing and is kept. Rows
    that share an id are treated as one document, with the edges of all their texts. Other columns are ignored.
    """
    roots = find_group_roots(docs, similarity, id_column, text_column)
    count_shingles = make_text_udf(
        lambda texts: pa.array(ShingleSets.of(texts, similarity.shingle_words).sizes),
        "long",
    )
    shingle_counts = docs.select(
        column(id_column).cast("long").alias("node"),
        count_shingles(column(text_column).cast("string")).alias("n_shingles"),
    )
    return lookup_join(shingle_counts, roots, ["node"]).select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged."""
    join_key = unique_column_name(docs, "node")
    duplicate_ids = (
        find_group_roots(docs, similarity, id_column, text_column)
        .for_join()
        .select(col("node").alias(join_key))
    )
    return docs.join(
        duplicate_ids, column(id_column).cast("long") == col(join_key), "left_anti"
    )


def find_group_roots(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> SizedTable:
    """Map each duplicate's id (``node``) to the smallest id in its connected component (``root``), omitting roots."""
    texts = docs.select(
        column(id_column).cast("long"), column(text_column).cast("string")
    ).toDF("doc_id", "text")
    signatures = _build_candidate_signatures(
        texts.where(col("doc_id").isNotNull()), similarity
    )
    first_rows = signatures.groupBy("fingerprint").agg(
        F.min("row_no").alias("first_row"), F.min("doc_id").alias("first_id")
    )
    exact_matches = signatures.drop("text").join(
        materialise(first_rows, "distinct-sets").hint("merge"), "fingerprint"
    )
    exact_matches = materialise(exact_matches.drop("fingerprint"), "copies")
    distinct = exact_matches.where(col("row_no") == col("first_row")).select(
        "row_no",
        "signature",
        col("first_id").alias("node"),
        greatest("n_shingles", lit(SLICE_SHINGLES // SLICE_DOCUMENTS)).alias("weight"),
    )
    members = materialise(
        similarity.index.neighbourhoods(distinct).join(
            distinct.hint("merge"), "row_no"
        ),
        "neighbours",
    )
    slice_counts = members.groupBy("pivot").agg(
        _n_slices(F.sum("weight"), count("*")).alias("n_slices")
    )
    oversized = measure_table(
        materialise(slice_counts.where(col("n_slices") > 1), "large-neighbourhoods")
    )

    edges = exact_matches.select("doc_id", "first_id").union(
        _find_duplicate_edges(
            _assign_random_slices(members, oversized), signatures, similarity
        )
    )
    roots = connected_components(edges)
    if not oversized.n_rows:
        return roots
    tiles = _remaining_tiles(
        members.join(oversized.for_join(), "pivot", "left_semi"), roots
    )
    extra_edges = materialise(
        _find_duplicate_edges(tiles, signatures, similarity), "links"
    )
    return (
        connected_components(roots.rows.union(extra_edges))
        if extra_edges.count()
        else roots
    )


def _build_candidate_signatures(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialise the documents that could be within the radius of another, with a row number and signature."""
    index = similarity.index
    shared_minhashes = _MINHASH_EXCHANGE.run(
        texts.withColumn("variant", lit(0)),
        partial(_minhash_occurrences, similarity),
        texts.count() * (index.n_symbols + 1),
        _find_shared_minhashes,
        "text_no long, real_id long",
    )
    # Each text has one record carrying its id, plus one record with ``real_id`` 0 per shared MinHash value.
    shared_counts = shared_minhashes.groupBy("text_no").agg(
        F.sum("real_id").alias("doc_id"), (count("*") - 1).alias("n_values")
    )
    eligible = shared_counts.where(col("n_values") >= index.n_symbols - index.radius)
    candidates = measure_table(materialise(eligible.select("doc_id"), "candidates"))
    signatures = texts.join(candidates.for_join(), "doc_id", "left_semi").mapInArrow(
        partial(_compute_signatures, similarity),
        "doc_id long, text string, n_shingles long, fingerprint binary, signature binary",
    )
    return materialise(
        signatures.withColumn("row_no", monotonically_increasing_id()), "signatures"
    )


def _minhash_occurrences(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield one record per MinHash value, plus an id record per text with weight 0 so it is never filtered out.

    The input is sorted, so a retried task assigns the same surrogate ids.
    """
    base_id = TaskContext.get().partitionId() << 32
    for docs in slice_batches(batches, _HASH_BATCH_BYTES):
        shingle_sets = ShingleSets.of(docs["text"], similarity.shingle_words)
        keys = (
            shingle_sets.minima(similarity.index.n_symbols).ravel()
            & parcels.FILTER_BITS
        )
        nonempty_rows = np.flatnonzero(shingle_sets.sizes)
        rows = nonempty_rows.repeat(similarity.index.n_symbols)
        yield parcels.new_records(
            _MINHASH_EXCHANGE.record,
            docs,
            rows,
            doc_id=base_id + rows,
            key=keys,
            weight=1,
        )
        text_ids = base_id + nonempty_rows
        doc_ids = docs["doc_id"].to_numpy()[nonempty_rows]
        yield parcels.new_records(
            _MINHASH_EXCHANGE.record,
            docs,
            nonempty_rows,
            doc_id=text_ids,
            key=mix64(text_ids),
            real_id=doc_ids,
        )
        base_id += len(docs)


def _find_shared_minhashes(occurrences: np.ndarray) -> pa.RecordBatch:
    shared = parcels.filter_repeated_keys(occurrences)
    return pa.record_batch(
        {"text_no": shared["doc_id"].copy(), "real_id": shared["real_id"].copy()}
    )


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for docs in slice_batches(batches, _HASH_BATCH_BYTES):
        shingle_sets = ShingleSets.of(docs["text"], similarity.shingle_words)
        rows = np.flatnonzero(shingle_sets.sizes)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(rows),
                "text": docs["text"].take(rows),
                "n_shingles": shingle_sets.sizes[rows],
                "fingerprint": _rows_to_binary(shingle_sets.fingerprints()[rows]),
                "signature": _rows_to_binary(
                    shingle_sets.minima(similarity.index.n_symbols).astype(
                        similarity.index.symbol_type
                    )
                ),
            }
        )


def _rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    rows = matrix.view(np.uint8)
    return TextBatch(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]).to_arrow()


def _n_slices(weight: Column, n_rows: Column) -> Column:
    return least(ceil(weight / SLICE_SHINGLES), ceil(n_rows / 2))


def _slice_no(n_slices: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("pivot", "row_no", lit(seed)), n_slices)


def _assign_random_slices(members: DataFrame, oversized: SizedTable) -> DataFrame:
    """Assign each member of an oversized neighbourhood to up to two slices, so duplicates connect across slices."""
    n_slices = coalesce("n_slices", lit(1))
    slice_ids = array_distinct(array(_slice_no(n_slices, 0), _slice_no(n_slices, 1)))
    return lookup_join(members, oversized, ["pivot"]).withColumn(
        "tile_no", explode(slice_ids)
    )


def _remaining_tiles(members: DataFrame, roots: SizedTable) -> DataFrame:
    """Slice the largest component and the other members separately, then pair the latter's slices with all others."""
    members = materialise(
        lookup_join(members, roots, ["node"]).withColumn(
            "node", coalesce("root", "node")
        ),
        "neighbours",
    )
    components = members.groupBy("pivot", "node").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_rows")
    )
    largest = F.max(struct("weight", "n_rows", "node"))
    layouts = components.groupBy("pivot").agg(
        largest.node.alias("main_node"),
        _n_slices(largest.weight, largest.n_rows).alias("n_main"),
        _n_slices(
            F.sum("weight") - largest.weight, F.sum("n_rows") - largest.n_rows
        ).alias("n_other"),
    )
    layouts = measure_table(
        materialise(layouts.where(col("n_other") > 0), "tile-layouts")
    )
    is_main = col("node") == col("main_node")
    n_main = col("n_main")
    n_other = col("n_other")
    slice_id = when(is_main, n_other + _slice_no(n_main)).otherwise(_slice_no(n_other))
    partner_slices = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    paired = members.join(layouts.for_join(), "pivot").withColumn(
        "partner", explode(array_remove(partner_slices, slice_id))
    )
    return paired.withColumn(
        "tile_no", greatest(slice_id, "partner") * n_other + least(slice_id, "partner")
    )


def _find_duplicate_edges(
    tiles: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Match signatures within each tile, then join in the texts of the candidate rows and verify them."""
    keys = ["pivot", "tile_no"]
    tiles = tiles.select(*keys, "row_no", "node", "signature")
    matched = grouped_for_heavy_work(tiles, keys).applyInArrow(
        lambda tile: _filter_candidate_rows(similarity.index, tile),
        tiles.schema.toNullable(),
    )
    matched = materialise(matched, "matched-signatures")
    texts = bloom_prefilter(signatures.select("row_no", "text"), matched, "row_no")
    with_texts = matched.join(texts.hint("merge"), "row_no")
    return grouped_for_heavy_work(with_texts, keys).applyInArrow(
        lambda tile: _verify_candidates(similarity, tile), "node long, other long"
    )


def _filter_candidate_rows(index: HammingIndex, tile: pa.Table) -> pa.Table:
    """Return the rows that are within the Hamming radius of a row in another component."""
    symbols = index.symbols(tile["signature"].combine_chunks())
    nodes = tile["node"].to_numpy()
    has_match = np.zeros(len(nodes), bool)
    for row in range(len(nodes)):
        if not has_match[row]:
            matches = index.near(symbols, row, np.flatnonzero(nodes != nodes[row]))
            has_match[matches], has_match[row] = True, len(matches) > 0
    return tile.filter(has_match)


def _verify_candidates(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return edges connecting a tile's rows that meet the Jaccard threshold, skipping pairs already connected."""
    symbols = similarity.index.symbols(tile["signature"].combine_chunks())
    nodes = tile["node"].to_numpy()
    shingle_sets = ShingleSets.of(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes, (shingle_ids, unique_hashes) = shingle_sets.sizes, pd.factorize(
        shingle_sets.hashes
    )
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shared = shingle_ids[is_shared]
    n_shared = sums(is_shared, shingle_sets.offsets)
    offsets = lengths_to_offsets(n_shared)

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, n_common: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * n_common
            >= similarity.min_percent * (sizes[row] + sizes[candidates] - n_common)
        ]

    roots = nodes.copy()
    last_seen_row = np.full(len(unique_hashes), -1, np.int32)
    for row in range(len(nodes) - 1):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        candidates = similarity.index.near(
            symbols,
            row,
            filter_by_jaccard(
                row, candidates, np.minimum(n_shared[row], n_shared[candidates])
            ),
        )
        if len(candidates):
            last_seen_row[shared[offsets[row] : offsets[row + 1]]] = row
            is_common = (
                last_seen_row[
                    shared[concat_ranges(offsets[candidates], n_shared[candidates])]
                ]
                == row
            )
            merged_roots = roots[
                np.append(
                    filter_by_jaccard(
                        row,
                        candidates,
                        sums(is_common, lengths_to_offsets(n_shared[candidates])),
                    ),
                    row,
                )
            ]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": nodes, "other": roots}).filter(nodes != roots)
