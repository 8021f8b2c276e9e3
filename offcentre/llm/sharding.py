"""Size-balanced sharding using sample-based range partitioning.

Records are sorted by a hash of their key, which gives a deterministic pseudorandom order and keeps equal keys
adjacent. A size-weighted sample gives quantile boundaries for many small ranges. Range sizes are computed exactly,
and oversized ranges are resampled and split further. Consecutive ranges are then packed into shards.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from offcentre.llm.arrays import changes
from offcentre.llm.frames import (
    configure_workers,
    shuffle_partitions,
    materialise,
    unique_column_name,
)
from offcentre.sources.local import create_local_dataframe

SAMPLES_PER_RANGE = 8

# A position is the hex hash of the key followed by that of the tie-breaker. The key hash alone therefore sorts
# before all of that key's positions, and the key hash followed by a non-hex letter sorts after them.
_KEY_DIGITS = 16
_MAX_KEY_SENTINEL = "g"

# Minimum record weight when sizing ranges, as a fraction of the mean size, so no range gets too many tiny records.
_MIN_WEIGHT = 0.125


@dataclass(frozen=True)
class _RangeLimits:
    """The target weight of a range, its maximum weight, and the maximum for a single-key range."""

    target: float
    most: float
    most_of_one_key: float


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tie_breaker: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a zero-based ``shard`` id and a ``slot``, the row's contiguous zero-based index within its shard.

    A shard's total ``size`` differs from the mean by at most ``tolerance`` times the mean or the largest row
    size, whichever is greater. Rows with the same ``key`` share a shard unless their total exceeds that bound, in
    which case they are split by ``tie_breaker``. Rows that tie on both get consecutive slots, and are split based
    on input order if they also exceed the bound.

    Null is treated as a regular key, and a size that is null or below 1 counts as 1. Small inputs may leave some
    shards empty. Existing ``shard`` and ``slot`` columns are replaced. The rows are shuffled once; only the
    ranges and their samples are collected, about ``20 * n_shards / tolerance`` values.
    """
    if n_shards < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "There must be at least one shard, and the tolerance must be above 0 and at most 1."
        )
    configure_workers(rows.sparkSession)
    position_column, range_column, assignment_column = (
        unique_column_name(rows, name) for name in ("position", "range_no", "place")
    )
    n_ranges = max(2 * n_shards / tolerance, shuffle_partitions(rows))
    hashed_rows = rows.withColumn(
        position_column, concat(_hex_hash(key), _hex_hash(tie_breaker))
    )
    weights, limits = _compute_position_weights(
        hashed_rows, position_column, size, n_ranges
    )
    # Each hot position exceeds twice the target range weight, so there are fewer hot positions than ranges.
    hot_positions = weights.where(
        (col("n_rows") > 1) & (col("weight") > limits.most)
    ).select(col("position").alias(position_column))
    if not hot_positions.isEmpty():
        hashed_rows = _salt_hot_positions(
            hashed_rows, position_column, broadcast(hot_positions)
        )
        weights, limits = _compute_position_weights(
            hashed_rows, position_column, size, n_ranges
        )
    splitters, range_stats = _split_ranges(weights, limits)

    assignments = create_local_dataframe(
        rows.sparkSession,
        _assign_ranges_to_shards(range_stats, n_shards),
        f"{range_column} long, {assignment_column} struct<shard: int, first_slot: long>",
    )
    hashed_rows = hashed_rows.withColumn(
        range_column, _range_id(splitters, col(position_column))
    )
    slot = (
        col(assignment_column).first_slot
        + row_number().over(Window.partitionBy(range_column).orderBy(position_column))
        - 1
    )
    sharded = hashed_rows.join(broadcast(assignments), range_column, "left")
    return sharded.withColumns(
        {"shard": col(assignment_column).shard, "slot": slot}
    ).drop(position_column, range_column, assignment_column)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _hex_hash(value: Column) -> Column:
    return lpad(F.hex(xxhash64(value)), _KEY_DIGITS, "0")


def _compute_position_weights(
    hashed_rows: DataFrame, position_column: str, size: Column, n_ranges: float
) -> tuple[DataFrame, _RangeLimits]:
    """Materialise the row count and total size per position, then derive the weights and range limits."""
    position_stats = hashed_rows.groupBy(col(position_column).alias("position")).agg(
        F.count("*").alias("n_rows"),
        F.sum(greatest(size.cast("long"), lit(1))).alias("size"),
    )
    position_stats = materialise(position_stats, "shard-keys")
    ((n_rows, total_size, max_size),) = (
        position_stats.agg(F.sum("n_rows"), F.sum("size"), F.max("size"))
        .fillna(1)
        .collect()
    )
    target = total_size / n_ranges
    weight = greatest("size", col("n_rows") * (_MIN_WEIGHT * total_size / n_rows))
    return position_stats.withColumn("weight", weight), _RangeLimits(
        target, 2 * target, max(2 * target, max_size)
    )


def _salt_hot_positions(
    hashed_rows: DataFrame, position_column: str, hot_positions: DataFrame
) -> DataFrame:
    """Salt each row at a hot position with its own tie-breaker, materialised so that it is stable across passes."""
    salted_position = concat(
        substring(position_column, 1, _KEY_DIGITS),
        _hex_hash(monotonically_increasing_id()),
    )
    salted_rows = materialise(
        hashed_rows.join(hot_positions, position_column, "left_semi").withColumn(
            position_column, salted_position
        ),
        "repeated-rows",
    )
    return hashed_rows.join(hot_positions, position_column, "left_anti").unionByName(
        salted_rows
    )


def _split_ranges(
    weights: DataFrame, limits: _RangeLimits
) -> tuple[list[str], pd.DataFrame]:
    """Split ranges until none is oversized. Return the splitters and the statistics of the non-empty ranges."""
    splitters = []
    for iteration in count():
        bucketed = weights.withColumn("range_no", _range_id(splitters, col("position")))
        totals = [F.sum(name).alias(name) for name in ("n_rows", "size", "weight")]
        range_stats = bucketed.groupBy("range_no").agg(
            *totals, F.min("position").alias("low"), F.max("position").alias("high")
        )
        range_stats = (
            range_stats.toArrow().to_pandas().set_index("range_no").sort_index()
        )
        range_stats["one_key"] = (
            range_stats.low.str[:_KEY_DIGITS] == range_stats.high.str[:_KEY_DIGITS]
        )
        max_weights = np.where(range_stats.one_key, limits.most_of_one_key, limits.most)
        oversized = range_stats[
            (range_stats.weight > max_weights) & (range_stats.low != range_stats.high)
        ]
        if oversized.empty:
            return splitters, range_stats
        splitters = sorted(
            {*splitters, *_quantile_splitters(bucketed, oversized, limits, iteration)}
        )


def _quantile_splitters(
    bucketed: DataFrame, oversized: pd.DataFrame, limits: _RangeLimits, seed: int
) -> list[str]:
    """Sample oversized ranges by weight and split where estimated cumulative weight crosses a target multiple."""
    step = limits.target / SAMPLES_PER_RANGE
    random_value = pmod(xxhash64("position", lit(seed)), lit(1 << 53)) / float(1 << 53)
    oversized_ids = create_local_dataframe(
        bucketed.sparkSession, zip(oversized.index), "range_no long"
    )
    sampled_rows = bucketed.where(random_value * step < col("weight")).join(
        broadcast(oversized_ids), "range_no"
    )
    sample = (
        sampled_rows.select("range_no", "position", "weight")
        .toArrow()
        .sort_by("position")
        .to_pandas()
    )
    split_points = sample[
        changes(np.cumsum(np.maximum(sample.weight.to_numpy(), step)) // limits.target)
    ]
    # Also split at each range's last position to guarantee progress regardless of the sample.
    split_points = pd.concat(
        [split_points.set_index("range_no").position, oversized.high]
    )
    is_single_key = oversized.one_key.loc[split_points.index].to_numpy()
    keys = split_points[~is_single_key].str[:_KEY_DIGITS]
    return [*split_points[is_single_key], *keys, *(keys + _MAX_KEY_SENTINEL)]


def _range_id(splitters: list[str], position: Column) -> Column:
    if not splitters:
        return lit(0).cast("long")
    bounds = np.array(splitters, "S")

    @arrow_udf("long")
    def find_range_ids(positions: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds, np.array(positions.to_numpy(zero_copy_only=False), "S"), "right"
            )
        )

    return find_range_ids(position)


def _assign_ranges_to_shards(
    range_stats: pd.DataFrame, n_shards: int
) -> list[tuple[int, tuple[int, int]]]:
    """Assign each range to the shard containing its midpoint, and compute the slot of its first row."""
    midpoints = range_stats["size"].cumsum() - range_stats["size"] / 2
    shards = (midpoints * n_shards / range_stats["size"].sum()).astype(int)
    first_slots = range_stats.n_rows.groupby(shards).cumsum() - range_stats.n_rows
    return list(
        zip(range_stats.index, zip(shards, first_slots, strict=True), strict=True)
    )
