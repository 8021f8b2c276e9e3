"""Join and grouping helpers that choose a strategy from measured table sizes and key skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from offcentre import limits
from offcentre.functions.names import column
from offcentre.workspace import checkpoint_table

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True, eq=False)
class SizedTable:
    """A DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= limits.BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the memory a row takes in a join's hash table, in bytes."""
    size = lit(_ROW_OVERHEAD_BYTES + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size += coalesce(octet_length(column(field.name).cast("string")), lit(0))
    return size


def measure_table(df: DataFrame) -> SizedTable:
    """Compute the row count and estimated size of ``df``, which should be cheap to rescan."""
    ((n_rows, n_bytes),) = df.agg(
        count("*"), F.sum(estimate_row_bytes(df.schema))
    ).collect()
    return SizedTable(df, n_rows, n_bytes or 0)


def materialise_and_measure(df: DataFrame) -> SizedTable:
    """Checkpoint ``df`` to the shared directory and measure its size."""
    return measure_table(checkpoint_table(df))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> SizedTable:
    """Return the keys with too many rows for one task and their ``group_size``, optionally only the top ``at_most``."""
    counts_df = df.groupBy(*map(column, keys)).agg(count("*").alias("group_size"))
    hot_df = counts_df.filter(col("group_size") > limits.TASK_ROWS)
    return materialise_and_measure(
        hot_df if at_most is None else hot_df.orderBy(desc("group_size")).limit(at_most)
    )


def grouped_for_heavy_work(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` over all shuffle partitions, which AQE would otherwise coalesce based on byte size alone."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def lookup_join(
    df: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``keys`` and an optional extra condition.

    A small lookup table is broadcast. For a large one, skew is handled by finding the hot keys of ``df``
    first: their rows are broadcast-joined to just the matching lookup entries, and only the rest are shuffled.
    """
    if lookup.is_small:
        return _left_join(df, lookup, keys, condition)
    hot_keys = find_hot_keys(df, keys, at_most=limits.HOT_KEYS)
    if not hot_keys.n_rows:
        return _left_join(df, lookup, keys, condition)
    hot_lookup = materialise_and_measure(semi_join(lookup.rows, hot_keys, keys))
    return _left_join(
        semi_join(df, hot_keys, keys), hot_lookup, keys, condition
    ).unionByName(_left_join(anti_join(df, hot_keys, keys), lookup, keys, condition))


def semi_join(df: DataFrame, lookup: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are in ``lookup``, using null-safe equality."""
    return _filter_join(df, lookup, keys, "left_semi")


def anti_join(df: DataFrame, lookup: SizedTable, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``lookup``: the complement of ``semi_join``."""
    return _filter_join(df, lookup, keys, "left_anti") if lookup.n_rows else df


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, without shuffling ``df``. Matching rows are always kept.

    Each key in ``keys_df`` sets three bits in a Bloom filter. The filter is broadcast as a table of 64-bit words,
    whose size is bounded regardless of the size of ``keys_df``.
    """
    n_words = max(1, limits.BROADCAST_BYTES // (_ROW_OVERHEAD_BYTES + 16))
    key_hash = xxhash64(column(key))
    word_idx = pmod(key_hash, lit(n_words))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(key_hash, lit(salt)))
        for salt in range(3)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = keys_df.groupBy(word_idx.alias("_word_no")).agg(
        bit_or(bitmask).alias("_word")
    )
    might_contain = (word_idx == col("_word_no")) & (
        col("_word").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _filter_join(
    df: DataFrame, lookup: SizedTable, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = _key_aliases(keys)
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.for_join().withColumnsRenamed(aliases), join_conditions, how)


def _left_join(
    df: DataFrame, lookup: SizedTable, keys: Sequence[str], condition: Column | None
) -> DataFrame:
    aliases = _key_aliases(keys)
    join_conditions = [column(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup.for_join().withColumnsRenamed(aliases), join_conditions, "left"
    ).drop(*aliases.values())


def _key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_key_{position}" for position, key in enumerate(keys)}
