"""Filter out documents that are too short, too repetitive, or outside their language's n-gram perplexity band.

Perplexity is per token, a run of letters and digits. Symbols lower the probability without adding tokens, so markup
scores above the band even where it is common, as do noise and text in the wrong language. Overly predictable text,
such as filler, scores below it. Each band is centred on the language's median and scaled by its median absolute
deviation (MAD). Both are robust to outliers, and the band rejects nothing if all documents are similar.

A model gives even noise a low perplexity if it was trained on it, while a held-out model heavily penalises even a
quotation. So one model is fitted on each half of the corpus, and a text's perplexity is the geometric mean under
both. Exact and near duplicates would lower it further and could dominate the medians, so each duplicate group (the
verified near duplicates within one language) counts as one document in both the models and the medians. Both bounds
still apply to every member of the group.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    octet_length,
    percentile,
    pmod,
    sinh,
    sqrt,
    struct,
    when,
    xxhash64,
)

from offcentre.functions.names import column
from offcentre.llm.arrays import (
    changes,
    spans_to_mask,
    mix64,
    parent_indices,
    concat_ranges,
    sums,
    window_hashes,
)
from offcentre.llm.frames import identity_columns, materialise, unique_column_name
from offcentre.llm.kneser_ney import NgramModel, fit_ngrams, score_texts
from offcentre.llm.near_duplicates import SimilarityConfig, find_group_roots
from offcentre.llm.texts import Spans, TextBatch, byte_set, struct_array, make_text_udf
from offcentre.operators.joins import (
    SizedTable,
    lookup_join,
    semi_join,
    measure_table,
    anti_join,
)
from offcentre.sources.local import create_local_dataframe

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

_SYMBOL_BYTES = byte_set(b"#*$%&|<>")
_TOKEN_BYTES = byte_set(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_LINE_BYTES = ~byte_set(b"\n")
_REPEAT_WORDS = 5

# Scale factor from the median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The band is in log-perplexity, with widths in robust standard deviations.

    Perplexity is noisier for short texts, so below ``steady_tokens`` the band widens with the inverse square root
    of the length. The standard deviation has a floor of ``least_sigma``. A language has no band if fewer than
    ``least_documents`` of its documents pass the other rules.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    sigmas_below: float = 8.0
    sigmas_above: float = 5.0
    steady_tokens: int = 400
    least_sigma: float = 0.2
    least_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's identity columns, ``lang``, text statistics, perplexity, band and filter results.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in any repeated five-word window).
    ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if it is neither and its
    ``log_perplexity`` is between ``band_low`` and ``band_high``. Optionally pass a ``model`` fitted on a separate,
    trusted corpus. Otherwise one is fitted on each half of ``docs``, with each group of ``family_size`` duplicates
    represented by its shortest text.

    A null or empty text has no words and no perplexity, and is rejected. A null language is treated as a separate
    language. If a text has no perplexity or no band, only the other rules apply. Rows with a null or duplicate id,
    and duplicate rows, each get their own result. Other columns are ignored.
    """
    texts = docs.select(
        *identity_columns(id_column, text_column),
        column(language_column).cast("string").alias("lang"),
        column(text_column).cast("string").alias("text"),
    )
    texts = texts.withColumn("node", xxhash64("doc_id", "lang", "variant", "text"))
    duplicates = _find_duplicate_groups(texts)
    languages = [col("lang")]
    if model is None:
        folds = texts.withColumn(
            "lang", concat_ws(" ", pmod(xxhash64("text"), lit(2)), "lang")
        )
        model = fit_ngrams(
            _select_representatives(folds.select("node", "lang", "text"), duplicates)
        )
        languages = [concat_ws(" ", lit(fold), "lang") for fold in (0, 1)]
    stats_schema = ", ".join(
        f"{name} long" for name in [*STATISTIC_COLUMNS, "n_tokens"]
    )
    passthrough_columns = [
        *map(col, texts.drop("text").columns),
        make_text_udf(_compute_text_statistics, stats_schema)("text").alias(
            "statistics"
        ),
    ]
    scored = score_texts(texts, model, languages, passthrough_columns).select(
        "*", "statistics.*"
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics = {
        "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
        "log_perplexity": when(
            col("n_words") > 0, -col("log_probability") / col("n_tokens")
        ),
    }
    scored = materialise(scored.withColumns(metrics).drop("statistics"), "perplexities")
    with_bands = _with_perplexity_bands(_with_group_sizes(scored, duplicates), rules)
    in_band = col("log_perplexity").between(col("band_low"), col("band_high"))
    return with_bands.withColumn(
        "kept", ~col("base_failed") & coalesce(in_band, lit(True))
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    results = evaluate_quality(
        docs, rules, model, id_column, text_column, language_column
    )
    join_key = unique_column_name(docs, "rejected")
    rejected = results.where(~col("kept")).select(
        struct("doc_id", "variant", "lang").alias(join_key)
    )
    doc_key = struct(
        *identity_columns(id_column, text_column),
        column(language_column).cast("string").alias("lang"),
    )
    return docs.join(
        measure_table(materialise(rejected, "rejected")).for_join(),
        doc_key == col(join_key),
        "left_anti",
    )


def _find_duplicate_groups(texts: DataFrame) -> SizedTable:
    """Return each ``node`` in a duplicate group, with its ``n_rows``, group size and representative flag (``stands_in``)."""
    roots = find_group_roots(texts, SimilarityConfig(), "node", "text")
    nodes = texts.groupBy("node", "lang", octet_length("text").alias("n_bytes")).agg(
        count("*").alias("n_rows")
    )
    members = lookup_join(materialise(nodes, "distinct-rows"), roots, ["node"])
    members = members.withColumn("family", xxhash64(coalesce("root", "node"), "lang"))
    # Use the shortest text as the representative, since a text that repeats another many times is also its near duplicate.
    shortest = F.min(struct("n_bytes", "node")).node
    groups = members.groupBy("family").agg(
        F.sum("n_rows").alias("family_size"), shortest.alias("shortest")
    )
    groups = measure_table(
        materialise(groups.where(col("family_size") > 1), "family-sizes")
    )
    is_representative = (col("node") == col("shortest")).alias("stands_in")
    duplicates = members.join(groups.for_join(), "family").select(
        "node", "n_rows", "family_size", is_representative
    )
    return measure_table(materialise(duplicates, "family-members"))


def _select_representatives(texts: DataFrame, duplicates: SizedTable) -> DataFrame:
    """Return the unique rows plus one row per duplicate group. Only repeated representatives go through ``distinct``."""
    is_representative = col("stands_in")
    is_repeated = col("n_rows") > 1
    unique_rows = anti_join(
        texts,
        measure_table(
            duplicates.rows.where(~is_representative | is_repeated).select("node")
        ),
        ["node"],
    )
    repeated = measure_table(
        duplicates.rows.where(is_representative & is_repeated).select("node")
    )
    return (
        unique_rows.union(semi_join(texts, repeated, ["node"]).distinct())
        if repeated.n_rows
        else unique_rows
    )


def _with_group_sizes(scored: DataFrame, duplicates: SizedTable) -> DataFrame:
    with_sizes = lookup_join(scored, duplicates, ["node"]).fillna(1, "family_size")
    return materialise(with_sizes.drop("node", "n_rows", "stands_in"), "families")


def _with_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    log_perplexity = col("log_perplexity")
    length_factor = sqrt(greatest(lit(1), rules.steady_tokens / col("n_tokens")))
    with_centre = _with_median(scored, log_perplexity, "centre", rules)
    with_deviation = _with_median(
        with_centre,
        F.abs(log_perplexity - col("centre")) / length_factor,
        "deviation",
        rules,
    )
    sigma = length_factor * greatest(
        _MAD_TO_SIGMA * col("deviation"), lit(rules.least_sigma)
    )
    centre = col("centre")
    bounds = {
        "band_low": centre - rules.sigmas_below * sigma,
        "band_high": centre + rules.sigmas_above * sigma,
    }
    return with_deviation.withColumns(bounds).drop("centre", "deviation")


def _with_median(
    scored: DataFrame, value: Column, output_column: str, rules: QualityRules
) -> DataFrame:
    """Add the per-language median of ``value``, computed from a histogram of all documents that pass the base rules."""
    eligible = scored.where(~col("base_failed") & value.isNotNull())
    # Bin width grows with the value, so outliers cannot inflate the number of bins.
    bins = eligible.groupBy("lang", sinh(F.round(asinh(value), 3)).alias("value"))
    histogram = bins.agg(F.sum(1 / col("family_size")).alias("n_families"))
    median = percentile("value", 0.5, F.round(1000 * col("n_families")).cast("long"))
    medians = (
        histogram.groupBy("lang").agg(median, F.round(F.sum("n_families"))).collect()
    )
    medians = [
        (language, median)
        for language, median, n_texts in medians
        if n_texts >= rules.least_documents
    ]
    medians = create_local_dataframe(
        scored.sparkSession, medians, f"language string, {output_column} double"
    )
    return scored.join(
        broadcast(medians), col("lang").eqNullSafe(col("language")), "left"
    ).drop("language")


def _flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Flag all hashes that occur more than once. Sorting first means only the few duplicates need a hash table."""
    sorted_hashes = np.sort(hashes)
    return pd.Index(hashes).isin(sorted_hashes[~changes(sorted_hashes)])


def _compute_text_statistics(strings: pa.Array) -> pa.StructArray:
    texts = TextBatch.of(strings)
    words = texts.words()
    lines = texts.words(_LINE_BYTES)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    # Salt hashes with the text's index so that identical lines and windows in different texts do not match.
    salts = mix64(np.arange(len(strings)))
    # A line can only be a duplicate if another line in the same text has the same length.
    candidates = np.flatnonzero(
        _flag_duplicates(
            mix64(lines.ends - lines.starts) + salts[parent_indices(lines.counts)]
        )
    )
    lines = Spans(
        lines.starts[candidates],
        lines.ends[candidates],
        np.searchsorted(candidates, lines.offsets),
    )
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = pd.Index(
        texts.hashes(lines) + salts[parent_indices(lines.counts)]
    ).duplicated()
    n_windows = np.maximum(words.counts - _REPEAT_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_windows)
    windows = window_hashes(texts.hashes(words), _REPEAT_WORDS)[starts]
    repeat_starts = starts[_flag_duplicates(windows + salts.repeat(n_windows))]
    return struct_array(
        n_words=words.counts,
        word_chars=sums(words.ends - words.starts, words.offsets)
        - count_per_text(texts.data & 0xC0 == 0x80),
        n_symbols=count_per_text(texts.translated(_SYMBOL_BYTES)),
        n_dup_lines=sums(has_word & is_duplicate, lines.offsets),
        n_repeat_words=sums(
            spans_to_mask(
                repeat_starts, repeat_starts + _REPEAT_WORDS, len(words.starts)
            ),
            words.offsets,
        ),
        n_tokens=np.maximum(texts.words(_TOKEN_BYTES).counts, 1),
    )
