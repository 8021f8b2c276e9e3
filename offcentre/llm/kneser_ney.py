"""Byte n-gram language models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram of every document, per language, without pruning. The weights are stored as arrays sorted
by hash, and the shard count scales with the number of weights. Only a bounded set of the most frequent n-grams is
broadcast to scoring tasks; the rest are looked up in the shards by a join, so scores do not depend on that bound.

Modelling bytes rather than words avoids the need for a tokeniser and makes the model sensitive to spelling and
markup. All digits are normalised to ``0`` so that numbers are not scored as noise.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from offcentre.functions.names import column
from offcentre.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from offcentre.llm.frames import (
    language_index,
    count_by_language,
    configure_workers,
    materialise,
)
from offcentre.llm.parcels import Batches
from offcentre.llm.texts import (
    TextBatch,
    list_array,
    slice_batches,
    struct_array,
    make_text_udf,
)
from offcentre.sources.local import create_local_dataframe

# Maximum number of n-gram probabilities to broadcast, and target number of weights per shard (12 bytes each).
COMMON_GRAMS = 1_000_000
SHARD_WEIGHTS = 200_000

# Bytes of text per counting batch and per n-gram extraction chunk. Extraction makes several copies of its input.
_COUNT_BATCH_BYTES = 4 << 20
_NGRAM_CHUNK_BYTES = 1 << 17

# Distinct n-grams a task buffers before flushing their counts, and n-grams per output batch (16 bytes each).
HELD_GRAMS = 1_000_000
_SENT_GRAMS = 1 << 17

# An n-gram is packed into one integer: language, context (backoff weight) flag, order, then up to six bytes.
_ORDER_SHIFT, _LANGUAGE_SHIFT = 48, 52
_LANGUAGE_BITS = 0x7FF << _LANGUAGE_SHIFT
_CONTEXT_FLAG = 1 << 51

# The shard key is the language and the two bytes before the last, which all weights of order 3 and above for one
# prediction share. Lower orders have at most 66,049 weights per language and are broadcast.
_SHARD_BITS = _LANGUAGE_BITS | 0xFFFF00
_SHORT_ORDER = 2
_SHORT_SHARD = -1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_DIGIT_FOLD_TABLE = np.frombuffer(bytes.maketrans(b"123456789", b"0" * 9), np.uint8)


@dataclass(frozen=True, eq=False)
class SortedHashIndex:
    """Maps n-gram hashes to values using binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        """Build an index from a table with ``gram`` and ``value`` columns."""
        hashes = mix64(table["gram"].to_numpy())
        sort_order = np.argsort(hashes)
        return cls(
            hashes[sort_order], table["value"].to_numpy().astype(np.float32)[sort_order]
        )

    @classmethod
    def of_shard(cls, shard: pa.Table) -> Self:
        """Load an index from a table containing at most one serialised shard."""
        hashes, values = (
            b"".join(shard[name].to_pylist()) for name in ("hashes", "values")
        )
        return cls(np.frombuffer(hashes, np.uint64), np.frombuffer(values, np.float32))

    def get(self, grams: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(grams), default)
        hashes = mix64(grams)
        # Search in sorted order for CPU cache locality.
        # Sorting by the high bits is enough, so pack the row index into the low bits, which is faster than argsort.
        row_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sort_order = (
            np.sort(hashes & ~row_mask | np.arange(len(hashes), dtype=np.uint64))
            & row_mask
        ).view(np.int64)
        hashes, result = hashes[sort_order], np.empty(len(hashes))
        positions = np.searchsorted(self.hashes[:-1], hashes)
        result[sort_order] = np.where(
            self.hashes[positions] == hashes,
            self.values[positions],
            np.float64(default),
        )
        return result


@dataclass(frozen=True, eq=False)
class NgramModel:
    """Per-language n-gram models, stored as weight ``shards`` and highest-order n-gram ``counts``."""

    languages: list[str | None]
    order: int
    n_shards: int
    shards: DataFrame
    counts: DataFrame

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with ``value``, the log-probability of its last byte given its context."""
        order = self.order
        low_order_index = SortedHashIndex.of_shard(
            self.shards.filter(col("shard") == _SHORT_SHARD).toArrow()
        )
        low_order_index = grams.sparkSession.sparkContext.broadcast(low_order_index)

        def interpolate(queries: pa.Table, shard: pa.Table) -> pa.Table:
            high_order_index = SortedHashIndex.of_shard(shard)
            query_grams = queries["gram"].to_numpy()
            probs = np.full(len(query_grams), 1 / 256)
            for n in range(1, order + 1):
                weights = (
                    low_order_index.value if n <= _SHORT_ORDER else high_order_index
                )
                suffixes = query_grams & _suffix_mask(n) | n << _ORDER_SHIFT
                probs = (
                    weights.get(suffixes, 0)
                    + weights.get(suffixes & ~0xFF | _CONTEXT_FLAG, 1) * probs
                )
            return pa.table(
                {"gram": query_grams, "value": np.log(probs).astype(np.float32)}
            )

        queries = (
            grams.select("gram")
            .distinct()
            .withColumn("shard", _shard_id(col("gram"), self.n_shards))
        )
        by_shard = queries.groupBy("shard").cogroup(self.shards.groupBy("shard"))
        return by_shard.applyInArrow(interpolate, "gram long, value float")


def fit_ngrams(
    docs: DataFrame,
    order: int = 5,
    text_column: str = "text",
    language_column: str = "lang",
) -> NgramModel:
    """Fit on all rows, including duplicates. Null is treated as its own language, and null text as empty."""
    if not 1 <= order <= 6:
        raise ValueError("The order must be between 1 and 6.")
    configure_workers(docs.sparkSession)
    languages = list(count_by_language(docs, language_column))
    language_id = language_index(column(language_column), languages)
    texts = docs.select(column(text_column).cast("string"), language_id).toDF(
        "text", "language_no"
    )
    counts = texts.mapInArrow(
        partial(_count_ngrams, order), "gram long, n long"
    ).groupBy("gram")
    levels = [materialise(counts.agg(F.sum("n").alias("n")), "ngram-counts")]
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    for n in range(order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(_suffix_mask(n)).bitwiseOR(n << _ORDER_SHIFT)
        levels.append(
            levels[-1].groupBy(suffix.alias("gram")).agg(count("*").alias("n"))
        )
    grams = materialise(reduce(DataFrame.union, levels), "ngram-counts").withColumns(
        {"level": shiftright("gram", _ORDER_SHIFT), "tier": least("n", lit(3))}
    )
    count_of_counts = grams.groupBy("level", least("n", lit(5))).count().collect()
    count_of_counts = Counter(
        {(level, n): n_grams for level, n, n_grams in count_of_counts}
    )
    discounts = [
        (level, tier, discount)
        for level in {level for level, _ in count_of_counts}
        for tier, discount in enumerate(
            estimate_discounts([count_of_counts[level, n] for n in range(1, 5)]), 1
        )
    ]
    discounts = create_local_dataframe(
        docs.sparkSession, discounts, "level long, tier long, discount double"
    )

    n_shards = max(1, math.ceil(count_of_counts.total() / SHARD_WEIGHTS))
    is_low_order = shiftright("gram", _ORDER_SHIFT).bitwiseAND(7) <= _SHORT_ORDER
    shards = (
        _compute_weights(grams.join(broadcast(discounts), ["level", "tier"]))
        .withColumn(
            "shard",
            when(is_low_order, _SHORT_SHARD).otherwise(
                _shard_id(col("gram"), n_shards)
            ),
        )
        .groupBy("shard")
        .applyInArrow(_build_sorted_shard, "shard long, hashes binary, values binary")
    )
    return NgramModel(
        languages, order, n_shards, materialise(shards, "ngram-model"), levels[0]
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the numbers of n-grams that have counts 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return _FALLBACK_DISCOUNTS
    base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        n - (n + 1) * base * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    languages: Sequence[Column],
    passthrough_columns: Sequence[Column],
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``passthrough_columns`` and the ``log_probability`` (natural log) of its full text.

    The log-probability is averaged over the row's one or more ``languages``. It is 0 for null or empty text, and
    null if any of the languages is missing from the model.
    """
    configure_workers(docs.sparkSession)
    frequent_index = SortedHashIndex.of(
        model.log_probabilities(_select_frequent_ngrams(model.counts)).toArrow()
    )
    frequent_index, order = (
        docs.sparkSession.sparkContext.broadcast(frequent_index),
        model.order,
    )
    score_udf = make_text_udf(
        lambda texts, *ids: _score_frequent_ngrams(
            frequent_index.value, order, texts, np.column_stack(ids)
        ),
        "log_probability double, rare array<long>",
    )
    language_ids = (language_index(language, model.languages) for language in languages)
    scores = score_udf(column(text_column).cast("string"), *language_ids)
    scored = docs.select(
        struct(*passthrough_columns).alias("carried"), scores.alias("score")
    )
    scored = materialise(
        scored.select(
            monotonically_increasing_id().alias("row_no"), "carried", "score.*"
        ),
        "scores",
    )
    rare_grams = scored.select("row_no", explode("rare").alias("gram"))
    rare_scores = materialise(model.log_probabilities(rare_grams), "rare-ngrams")
    rare_totals = (
        rare_grams.join(rare_scores.hint("merge"), "gram")
        .groupBy("row_no")
        .agg(F.sum("value").alias("rest"))
    )
    mean = (col("log_probability") + coalesce("rest", lit(0))) / len(languages)
    return scored.join(rare_totals.hint("merge"), "row_no", "left").select(
        "carried.*", mean.alias("log_probability")
    )


def _suffix_mask(order: int) -> int:
    return _LANGUAGE_BITS | (1 << 8 * order) - 1


def _shard_id(gram: Column, n_shards: int) -> Column:
    return pmod(xxhash64(gram.bitwiseAND(_SHARD_BITS)), lit(n_shards))


def _byte_windows(order: int, texts: TextBatch) -> np.ndarray:
    """Return the ``order`` bytes ending at each byte. Texts are left-padded with 0xFF, which UTF-8 never uses."""
    padded = TextBatch(
        np.concatenate([np.zeros(7, np.uint8), texts.translated(_DIGIT_FOLD_TABLE)]),
        texts.offsets,
    )
    windows = padded.eights()[: len(texts.data)].view(">i8") & (1 << 8 * order) - 1
    for pos in range(order - 1):
        windows[texts.offsets[:-1][texts.lengths > pos] + pos] |= (1 << 8 * order) - (
            1 << 8 * (pos + 1)
        )
    return windows


def _extract_ngrams(
    order: int, texts: TextBatch, language_ids: np.ndarray
) -> np.ndarray:
    """Return the packed n-gram ending at each byte."""
    grams = _byte_windows(order, texts)
    grams |= np.repeat(
        language_ids << _LANGUAGE_SHIFT | order << _ORDER_SHIFT, texts.lengths
    )
    return grams


def _count_ngrams(order: int, batches: Batches) -> Batches:
    """Pre-aggregate n-gram counts across batches. Most n-grams recur, so far fewer rows are sent to Spark."""
    acc = None
    for docs in slice_batches(batches, _COUNT_BATCH_BYTES):
        acc = (
            _count_batch_ngrams(order, docs)
            if acc is None
            else _merge_counts(acc, _count_batch_ngrams(order, docs))
        )
        if len(acc) >= HELD_GRAMS:
            yield from _split_into_batches(acc)
            acc = None
    if acc is not None:
        yield from _split_into_batches(acc)


def _count_batch_ngrams(order: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    buffer = bytearray()
    for chunk in slice_batches([docs], _NGRAM_CHUNK_BYTES):
        buffer += _extract_ngrams(
            order, TextBatch.of(chunk["text"]), chunk["language_no"].to_numpy()
        ).data
    grams = np.frombuffer(buffer, np.int64)
    grams.sort()
    starts, counts = find_runs(changes(grams))
    return pa.record_batch({"gram": grams[starts], "n": counts})


def _merge_counts(one: pa.RecordBatch, other: pa.RecordBatch) -> pa.RecordBatch:
    grams, counts = (
        np.concatenate([one[name].to_numpy(), other[name].to_numpy()])
        for name in ("gram", "n")
    )
    # Both inputs are already sorted, so a stable sort only has to merge them.
    sort_order = np.argsort(grams, kind="stable")
    grams = grams[sort_order]
    starts = np.flatnonzero(changes(grams))
    return pa.record_batch(
        {"gram": grams[starts], "n": np.add.reduceat(counts[sort_order], starts)}
    )


def _split_into_batches(counts: pa.RecordBatch) -> Batches:
    return (
        counts.slice(offset, _SENT_GRAMS)
        for offset in range(0, len(counts), _SENT_GRAMS)
    )


def _compute_weights(grams: DataFrame) -> DataFrame:
    """Return the discounted probability of each n-gram and the backoff weight of each context."""
    context = col("gram").bitwiseAND(~0xFF).bitwiseOR(_CONTEXT_FLAG)
    # Window partitions stay small: a context has at most 256 n-grams.
    window = Window.partitionBy(context)
    total = F.sum("n").over(window)
    prob = struct("gram", ((col("n") - col("discount")) / total).alias("value"))
    backoff = struct(
        context.alias("gram"), (F.sum("discount").over(window) / total).alias("value")
    )
    weights = when(
        col("gram") == F.min("gram").over(window), array(prob, backoff)
    ).otherwise(array(prob))
    return grams.select(weights.alias("weights")).select(inline("weights"))


def _build_sorted_shard(weights: pa.Table) -> pa.Table:
    shard = SortedHashIndex.of(weights)
    arrays = {"hashes": [shard.hashes.tobytes()], "values": [shard.values.tobytes()]}
    return pa.table({"shard": weights["shard"][:1], **arrays})


def _select_frequent_ngrams(counts: DataFrame) -> DataFrame:
    """Filter n-grams by the lowest power-of-two count threshold that fits the broadcast limit."""
    log2_count = floor(log2("n"))
    n_grams = 0
    for bucket, bucket_size in sorted(
        counts.groupBy(log2_count).count().collect(), reverse=True
    ):
        n_grams += bucket_size
        if n_grams > COMMON_GRAMS:
            return counts.filter(log2_count > bucket)
    return counts


def _score_frequent_ngrams(
    index: SortedHashIndex, order: int, strings: pa.Array, language_ids: np.ndarray
) -> pa.StructArray:
    """Sum the log-probabilities of each text's frequent n-grams over its languages, and list its rare n-grams."""
    language_combos, combo_ids = np.unique(language_ids, axis=0, return_inverse=True)
    n_texts = len(strings)
    text_bits = len(strings).bit_length()
    if len(language_combos).bit_length() + 8 * order + text_bits > 63:
        halves = slice(n_texts // 2), slice(n_texts // 2, None)
        return pa.concat_arrays(
            [
                _score_frequent_ngrams(index, order, strings[half], language_ids[half])
                for half in halves
            ]
        )
    has_known_languages = (language_ids >= 0).all(axis=1)
    texts = TextBatch.of(pc.if_else(has_known_languages, strings, ""))
    # Pack the language combination, n-gram bytes and text id into one key. Sorting the keys groups equal n-grams
    # several times faster than a hash table, which would not fit in the CPU cache.
    keys = _byte_windows(order, texts)
    keys <<= text_bits
    keys |= np.repeat(
        combo_ids << (8 * order + text_bits) | np.arange(n_texts), texts.lengths
    )
    keys.sort()
    text_ids = keys & (1 << text_bits) - 1
    keys >>= text_bits
    starts, counts = find_runs(changes(keys))
    distinct_keys = keys[starts]
    prefixes = language_combos.T << _LANGUAGE_SHIFT | order << _ORDER_SHIFT
    grams = (
        prefixes.take(distinct_keys >> 8 * order, axis=1)
        | distinct_keys & (1 << 8 * order) - 1
    )
    log_probs = index.get(grams.ravel(), np.nan).reshape(grams.shape)
    totals = np.bincount(text_ids, np.nansum(log_probs, axis=0).repeat(counts), n_texts)
    rare_rows, rare_cols = np.nonzero(np.isnan(log_probs))
    rare_text_ids = text_ids[
        concat_ranges(starts[rare_cols], counts[rare_cols])
    ].astype(np.min_scalar_type(n_texts))
    rare_grams = grams[rare_rows, rare_cols].repeat(counts[rare_cols])[
        np.argsort(rare_text_ids, kind="stable")
    ]
    return struct_array(
        log_probability=pa.array(totals, pa.float64(), mask=~has_known_languages),
        rare=list_array(
            rare_grams,
            lengths_to_offsets(np.bincount(rare_text_ids, minlength=n_texts)),
        ),
    )
