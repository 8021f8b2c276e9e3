"""Brute-force reference implementations of the corpus operators. They share no code with the library."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text):
    return WORD_PATTERN.findall(text or "")


def sliding_windows(tokens, width):
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


@cache
def tokenizer():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "multi", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def find_pattern_secrets(text):
    """Return ``(kind, start, end)`` for each secret found by regex search over the whole text."""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text, width=5):
    lowercase_words = tuple(words((text or "").encode().lower().decode()))
    return (
        set(sliding_windows(lowercase_words, width) or [lowercase_words])
        if lowercase_words
        else set()
    )


def components(edges):
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node = {}
    for src, dst in edges:
        component = component_by_node.setdefault(src, {src})
        if dst not in component:
            component |= component_by_node.get(dst, {dst})
            component_by_node.update(dict.fromkeys(component, component))
    return {node: min(members) for node, members in component_by_node.items()}


def near_duplicates(rows, threshold_pct=75):
    """Return id, shingle count, component id and keep flag per ``(id, text)``, using all-pairs Jaccard similarity."""
    docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = sorted(
        (doc for doc in docs if doc[0] is not None and doc[1]),
        key=lambda doc: len(doc[1]),
    )
    roots = components(
        (left_id, right_id)
        for (left_id, smaller), (right_id, larger) in combinations(valid_docs, 2)
        if 100 * len(smaller) >= threshold_pct * len(larger)
        and (100 + threshold_pct) * len(smaller & larger)
        >= threshold_pct * (len(smaller) + len(larger))
    )
    return [
        (
            doc_id,
            len(ngrams),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, ngrams in docs
    ]


def remove_repeats(rows, tokenize, width, within_document):
    """Return id, token count, removed spans and kept tokens per ``(id, text)``, using a set of all seen windows."""
    seen, removal_masks = set(), {}
    documents = {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0], zlib.crc32(row[1].encode()))
    ):
        windows = sliding_windows(tokenize(text), width)
        mask = removal_masks[doc_id, text] = [False] * len(tokenize(text))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + width] = [True] * width
            if within_document:
                seen.add(window)
        seen.update(windows)
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text or "")
        mask = removal_masks.get((doc_id, text or ""), [False] * len(tokens))
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(tokens)), mask.__getitem__)
            if is_removed
        ]
        kept_tokens = [
            token
            for token, is_removed in zip(tokens, mask, strict=True)
            if not is_removed
        ]
        results.append(
            (
                doc_id,
                len(tokens),
                [(indices[0], indices[-1] + 1) for indices in runs],
                kept_tokens,
            )
        )
    return results


def repeated_bytes(rows, width=100):
    return [
        (*row[:3], bytes(row[3]))
        for row in remove_repeats(rows, str.encode, width, within_document=True)
    ]


def repeated_words(rows, width=50):
    results = remove_repeats(
        rows, lambda text: tuple(words(text)), width, within_document=False
    )
    return [(*row[:3], " ".join(row[3])) for row in results]


def min_substring_edit_distance(query, text):
    """Return the minimum edit distance from ``query`` to any substring of ``text``, computing the full DP table."""
    row = [0] * (len(text) + 1)
    for i, query_word in enumerate(query, 1):
        previous_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (word != query_word),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def text_statistics(text):
    text, tokens = text or "", tuple(words(text))
    lines = [line for line in text.split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 5))
    repeated = {
        start + k
        for start, window in enumerate(sliding_windows(tokens, 5))
        if counts[window] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


class KneserNey:
    """Byte-level interpolated modified Kneser-Ney model for one language, following the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(count_freq):
        if all(count_freq[count] for count in (1, 2, 3, 4)):
            base = count_freq[1] / (count_freq[1] + 2 * count_freq[2])
            discounts = [
                count - (count + 1) * base * count_freq[count + 1] / count_freq[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        return sliding_windows(
            b"\xff" * (self.order - 1) + re.sub("[0-9]", "0", text or "").encode(),
            self.order,
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        counts = self.following.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - discounts[min(ngram_count, 3)]
            + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def log_probability(self, text):
        return sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
