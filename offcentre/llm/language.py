"""Language identification with unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language has a probability for every piece of a public byte-level vocabulary. The likelihood of a word is
the sum over all its segmentations, which avoids tokeniser bias towards any language. The probabilities are
fitted by expectation maximisation (EM) on word counts that Spark aggregates from all labelled documents.

A word is a lower-cased run of letters and marks, prefixed with a space. Long runs are split every 64 characters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from offcentre.functions.names import column
from offcentre.llm.arrays import batch_ranges
from offcentre.llm.frames import (
    language_index,
    count_by_language,
    configure_workers,
    ensure_min_partitions,
    materialise,
    sanitise_text,
    with_struct_fields,
)
from offcentre.llm.lattice import Lattice, PieceTrie
from offcentre.llm.texts import TextBatch, slice_batches, struct_array, make_text_udf

UNDETERMINED = "und"

# Weight of the uniform distribution mixed into each language, so that no piece has zero probability.
_UNIFORM_SMOOTHING_WEIGHT = 1e-3

# Bytes of text per batch when deduplicating words.
_SLICE_BYTES = 6 << 20

# Budgets for text bytes per scoring batch and states per lattice; both are divided by the number of languages.
_SCORE_BATCH_BYTES = 96 << 20
_LATTICE_CELLS = 1 << 17


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language log-priors and the log-probability of each piece (rows) in each language (columns)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie


def fit_languages(
    docs: DataFrame,
    vocabulary: Sequence[bytes],
    text_column: str = "text",
    language_column: str = "lang",
    iterations: int = 3,
) -> LanguageModel:
    """Fit on all rows with a non-null text and language, including duplicates.

    The model size depends only on the vocabulary and the number of languages. If there are no such rows,
    the model has no languages.
    """
    spark = docs.sparkSession
    configure_workers(spark, _SLICE_BYTES)
    labelled = docs.filter(
        column(text_column).isNotNull() & column(language_column).isNotNull()
    )
    doc_counts = count_by_language(labelled, language_column)
    trie = PieceTrie(vocabulary)
    log_probs = np.full(
        (trie.n_pieces, len(doc_counts)), -np.log(trie.n_pieces), np.float32
    )
    word_counts = (
        labelled.select(
            language_index(column(language_column), list(doc_counts)),
            sanitise_text(text_column),
        )
        .toDF("language_no", "text")
        .mapInArrow(_count_words, "language_no long, word binary, n long")
        .groupBy("language_no", "word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = ensure_min_partitions(materialise(word_counts, "word-counts"))
    for _ in range(iterations):
        broadcast_params = spark.sparkContext.broadcast((trie, log_probs))
        partial_counts = word_counts.mapInArrow(
            partial(_expected_counts, broadcast_params), "cell long, n double"
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        broadcast_params.unpersist()
        counts = np.zeros(log_probs.shape)
        counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
        probs = counts / np.maximum(counts.sum(axis=0), 1)
        log_probs = np.log(
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * probs
            + _UNIFORM_SMOOTHING_WEIGHT / trie.n_pieces
        ).astype(np.float32)
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        list(doc_counts), np.log(priors / priors.sum()), log_probs, trie
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Append ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

    Ties are broken by language name, ascending. Text that is null or has no letters gets ``und`` and score 0,
    as does all text if the model has no languages. Rows are scored independently, without a shuffle. Existing
    ``lang_pred`` and ``score`` columns are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    configure_workers(docs.sparkSession, _SLICE_BYTES)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = min(_SLICE_BYTES, _SCORE_BATCH_BYTES // len(model.languages))
    udf = make_text_udf(
        lambda texts: _predict(broadcast_model.value, texts),
        "lang_pred string, score double",
        slice_bytes,
    )
    return with_struct_fields(docs, udf(sanitise_text(text_column)))


def _index_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"[^\pL\pM]+", " "
    )
    parts = pc.ascii_split_whitespace(
        pc.replace_substring_regex(letters, "[^ ]{64}", r"\0 ")
    )
    flat = parts.flatten()
    words = pc.if_else(
        pc.equal(flat, ""), None, pc.utf8_replace_slice(flat, 0, 0, " ")
    ).dictionary_encode()
    words_by_token = pa.ListArray.from_arrays(
        parts.offsets, words.indices.fill_null(-1)
    ).take(encoded_tokens.indices)
    word_ids = words_by_token.flatten().to_numpy()
    text_ids = (
        tokens.value_parent_indices()
        .take(words_by_token.value_parent_indices())
        .to_numpy()
    )
    return (
        words.dictionary.cast(pa.binary()),
        word_ids[word_ids >= 0],
        text_ids[word_ids >= 0],
    )


def _build_lattices(
    trie: PieceTrie, words: pa.BinaryArray, n_languages: int = 1
) -> Iterator[tuple[slice, Lattice]]:
    for start, end in batch_ranges(
        TextBatch.of(words).offsets, _LATTICE_CELLS // n_languages
    ):
        yield slice(start, end), Lattice(trie, TextBatch.of(words[start:end]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, word_ids, text_ids = _index_words(batch["text"])
        pairs, counts = np.unique(
            batch["language_no"].to_numpy()[text_ids] << 32 | word_ids,
            return_counts=True,
        )
        yield pa.record_batch(
            {
                "language_no": pairs >> 32,
                "word": words.take(pairs & 0xFFFFFFFF),
                "n": counts,
            }
        )


def _expected_counts(
    current: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie, log_probs = current.value
    expected = np.zeros(log_probs.size)
    for batch in batches:
        language_ids = batch["language_no"].to_numpy()
        counts = batch["n"].to_numpy()
        for rows, lattice in _build_lattices(trie, batch["word"]):
            cells = (
                lattice.pieces * log_probs.shape[1] + language_ids[rows][lattice.words]
            )
            np.add.at(
                expected,
                cells,
                counts[rows][lattice.words] * lattice.posteriors(log_probs.take(cells)),
            )
    nonzero_cells = np.flatnonzero(expected)
    yield pa.record_batch({"cell": nonzero_cells, "n": expected[nonzero_cells]})


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words, word_ids, text_ids = _index_words(texts)
    word_scores = np.empty((len(model.languages), len(words)))
    for rows, lattice in _build_lattices(model.trie, words, len(model.languages)):
        word_scores[:, rows] = lattice.log_likelihoods(
            model.log_probabilities.take(lattice.pieces, axis=0)
        ).T
    log_joint = model.log_priors + np.column_stack(
        [np.bincount(text_ids, row[word_ids], len(texts)) for row in word_scores]
    )
    scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return struct_array(
        lang_pred=pc.if_else(
            has_letter,
            pa.array(model.languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED,
        ),
        score=pc.if_else(has_letter, scores, 0.0),
    )
