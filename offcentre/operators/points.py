"""Store training points as a cached DataFrame of dense blocks and run aggregation passes over them.

Clustering reads the same points dozens of times, so they are packed once into blocks that NumPy uses
without decoding. Blocks stay in their source partitions: no row is shuffled, and a heavily skewed group
remains as distributed as the table itself. One pass serves any number of models, and tasks return only
partial aggregates.
"""

import functools
import math
import operator
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id
from pyspark.sql.types import StructType

from offcentre import limits
from offcentre.functions.features import Features
from offcentre.functions.kernels import Block, as_block
from offcentre.workspace import limit_arrow_batch_bytes, distribute_package

# The group number assigned to ungrouped points.
DEFAULT_GROUP = 0

# Small enough for a block and its distances to fit in the CPU cache.
BLOCK_ROWS = 8192

# Maximum size of an Arrow batch of blocks sent to a Python worker, regardless of partition size.
_BATCH_BYTES = 6 << 20

_BLOCK_SCHEMA = StructType().add("group_no", "long").add("block", "binary")
_PARTIAL_SCHEMA = StructType().add("measure_no", "long").add("total", "binary")

type Measure = tuple[int, Callable[[Block], Any]]
type Piece = tuple[int, Block]


class Points(Protocol):
    """Common interface for task-local and distributed points in numbered groups."""

    def totals(self, measures: Sequence[Measure]) -> list:
        """For each ``(group, function)``, apply the function to the group's blocks and sum the results.

        Results must be mergeable with ``+`` and must not grow with the data. An empty group's total is None.
        """


class TaskPoints:
    """The points of one small group, held in memory within a single task."""

    def __init__(self, block: Block) -> None:
        self._blocks = _split_block(block)

    def totals(self, measures: Sequence[Measure]) -> list:
        return [_sum_results(map(agg_fn, self._blocks)) for _, agg_fn in measures]


class PointBlocks:
    """Points distributed across the cluster. Cached inside a ``with`` block, otherwise recomputed on each pass."""

    def __init__(
        self, blocks_df: DataFrame, parent: "PointBlocks | None" = None
    ) -> None:
        self._blocks, self._parent = blocks_df, parent
        limit_arrow_batch_bytes(blocks_df.sparkSession, _BATCH_BYTES)

    @classmethod
    def of(
        cls, df: DataFrame, features: Features, group_no: Column | None = None
    ) -> Self:
        """Pack rows into blocks, optionally grouped by an integer column. All features must be finite."""
        distribute_package(df.sparkSession)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            labelled_blocks = (
                (as_block(batch[0], features.width), batch[1].to_numpy())
                for batch in batches
            )
            return _serialize_blocks(
                chunk
                for block, labels in labelled_blocks
                for chunk in split_by_label(block, labels)
            )

        group_no = lit(DEFAULT_GROUP) if group_no is None else group_no
        vectors_df = df.select(
            features.vector().alias("vector"), group_no.alias("group_no")
        )
        return cls(vectors_df.mapInArrow(pack_blocks, _BLOCK_SCHEMA))

    @classmethod
    def by_label(
        cls, df: DataFrame, features: Features, label_fn: Callable[[Block], np.ndarray]
    ) -> Self:
        """Pack rows into blocks grouped by the labels from ``label_fn``, using a single Python worker per task."""
        distribute_package(df.sparkSession)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = (as_block(batch[0], features.width) for batch in batches)
            return _serialize_blocks(
                chunk
                for block in blocks
                for chunk in split_by_label(block, label_fn(block))
            )

        return cls(
            df.select(features.vector().alias("vector")).mapInArrow(
                pack_blocks, _BLOCK_SCHEMA
            )
        )

    def __enter__(self) -> Self:
        self._cached = self._blocks.persist()
        self._join_small_partitions()
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    def regrouped(self, split_fn: Callable[[Block], Iterable[Piece]]) -> "PointBlocks":
        """Regroup without a shuffle, using ``split_fn`` to split every block into ``(group, block)`` chunks."""

        def repack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(
                chunk
                for _, block in _deserialize_blocks(batches)
                for chunk in split_fn(block)
            )

        return PointBlocks(
            self._blocks.mapInArrow(repack_blocks, _BLOCK_SCHEMA), parent=self
        )

    def totals(self, measures: Sequence[Measure]) -> list:
        if not measures:
            return []
        partials_df = self._blocks.mapInArrow(
            functools.partial(_compute_partial_aggregates, measures), _PARTIAL_SCHEMA
        )
        if self._n_partitions * len(measures) > limits.FETCHED_PARTIALS:
            partials_df = _tree_merge_partials(
                partials_df, n_lanes=math.isqrt(self._n_partitions)
            )
        partials = defaultdict(list)
        for measure_no, total in partials_df.collect():
            partials[measure_no].append(pickle.loads(total))
        return [
            _sum_results(partials[index]) if index in partials else None
            for index in range(len(measures))
        ]

    def _join_small_partitions(self) -> None:
        """Coalesce partitions by their packed size, which may be far below the input split size. Avoids a shuffle."""
        min_partitions = 2 * self._blocks.sparkSession.sparkContext.defaultParallelism
        if self._n_partitions > min_partitions:
            ((n_bytes,),) = self._blocks.agg(F.sum(length("block"))).collect()
            self._n_partitions = min(
                self._n_partitions,
                max(min_partitions, (n_bytes or 0) // limits.PASS_TASK_BYTES),
            )
            self._blocks = self._blocks.coalesce(self._n_partitions)

    @functools.cached_property
    def _n_partitions(self) -> int:
        if self._parent:
            return self._parent._n_partitions
        # A derived DataFrame is planned against the cache, so any upstream join runs only once.
        return self._blocks.select("group_no").rdd.getNumPartitions()


def split_by_label(block: Block, labels: np.ndarray) -> Iterator[Piece]:
    """Split a block into one ``(label, block)`` chunk per label."""
    order = np.argsort(labels, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(indices):
            yield int(labels[indices[0]]), block.take(indices, axis=1)


def _split_block(block: Block) -> list[Block]:
    return np.array_split(block, max(1, block.shape[1] // BLOCK_ROWS), axis=1)


def _serialize_blocks(chunks: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
    """Merge each group's small chunks into full serialized blocks, buffering less than one block per group."""
    buffers = defaultdict(list)
    buffered_counts = defaultdict(int)

    def flush(group_no: int) -> pa.RecordBatch:
        del buffered_counts[group_no]
        blocks = [
            pickle.dumps(block)
            for block in _split_block(np.hstack(buffers.pop(group_no)))
        ]
        return pa.record_batch({"group_no": [group_no] * len(blocks), "block": blocks})

    for group_no, chunk in chunks:
        buffers[group_no].append(chunk)
        buffered_counts[group_no] += chunk.shape[1]
        if buffered_counts[group_no] >= BLOCK_ROWS:
            yield flush(group_no)
    yield from map(flush, list(buffers))


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        for group_no, block in zip(
            batch["group_no"].to_pylist(), batch["block"], strict=True
        ):
            yield group_no, pickle.loads(block.as_buffer())


def _compute_partial_aggregates(
    measures: Sequence[Measure], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    measures_by_group = defaultdict(list)
    for measure_no, (group_no, agg_fn) in enumerate(measures):
        measures_by_group[group_no].append((measure_no, agg_fn))
    totals = {}
    for group_no, block in _deserialize_blocks(batches):
        for measure_no, agg_fn in measures_by_group[group_no]:
            result = agg_fn(block)
            totals[measure_no] = (
                totals[measure_no] + result if measure_no in totals else result
            )
    if totals:
        yield pa.record_batch(
            {
                "measure_no": list(totals),
                "total": list(map(pickle.dumps, totals.values())),
            }
        )


def _tree_merge_partials(partials_df: DataFrame, n_lanes: int) -> DataFrame:
    """Merge in two stages so that no task gets all partials, and in partition order so that sums are deterministic."""

    def merge_partials(table: pa.Table) -> pa.Table:
        table = table.sort_by("part_no")
        total = _sum_results(
            pickle.loads(value.as_buffer()) for value in table["total"]
        )
        return (
            table[:1]
            .drop_columns("total")
            .add_column(1, "total", [[pickle.dumps(total)]])
        )

    salted_df = partials_df.withColumn("part_no", spark_partition_id()).withColumn(
        "lane", col("part_no") % n_lanes
    )
    subtotals_df = salted_df.groupBy("measure_no", "lane").applyInArrow(
        merge_partials, salted_df.schema
    )
    return (
        subtotals_df.groupBy("measure_no")
        .applyInArrow(merge_partials, salted_df.schema)
        .select(partials_df.columns)
    )


def _sum_results(results: Iterable) -> Any:
    return functools.reduce(operator.add, results)
