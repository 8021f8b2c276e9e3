"""Pre-tokenize texts for byte-level BPE, using the Unicode 16 definitions of letters and digits.

``tiktoken`` uses Unicode 16, while the ``regex`` package supports later versions. Without this adjustment, a text
containing a newly encoded letter would get different token ids than the model's own tokenizer produces.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from offcentre.llm.arrays import lengths_to_offsets
from offcentre.llm.texts import TextBatch, list_array

# Code points that ``regex`` classifies as letters or digits but Unicode 16 does not.
_NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NEWER_UNICODE_CLASS = regex.sub(
    r"\s*(\w+)\s*",
    lambda match: chr(int(match[1], 16)),
    f"[{_NEWER_UNICODE_LETTERS}{_NEWER_UNICODE_DIGITS}]",
)

_LETTERS = rf"[\p{{L}}--{_NEWER_UNICODE_CLASS}]+"
_DIGITS = rf"[\p{{N}}--{_NEWER_UNICODE_CLASS}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# The published GPT-2 split pattern, with characters added after Unicode 16 treated as symbols.
SPLIT_PATTERN = regex.compile(
    "|".join(_CONTRACTIONS)
    + rf"| ?{_LETTERS}| ?{_DIGITS}| ?[[^\s\p{{L}}\p{{N}}]{_NEWER_UNICODE_CLASS}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)

_SYMBOL, _LETTER, _DIGIT, _BLANK = range(4)


def split(texts: pa.Array) -> pa.ListArray:
    """Return the matches of ``SPLIT_PATTERN`` in non-null texts.

    Whether a match starts at a character depends only on nearby characters, so boundary detection is vectorised.
    """
    batch = TextBatch.of(texts)
    code_points = np.frombuffer(str(batch.data, "utf-8").encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next token.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_boundary[1:-1]
    )
    is_token_start[:-2] |= is_last_whitespace
    is_token_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_start[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_token_start[starts + 1], is_token_start[starts + len(contraction)] = (
            False,
            True,
        )
    return split_at_flags(batch, is_token_start[:-1])


def split_at_flags(texts: TextBatch, is_token_start: np.ndarray) -> pa.ListArray:
    """Split texts into lists of strings at the flagged characters. Each text's first character must be flagged."""
    is_char_start = texts.data & 0xC0 != 0x80
    is_boundary = np.append(is_char_start, True)
    is_boundary[:-1][is_char_start] = is_token_start
    token_offsets = np.flatnonzero(is_boundary)
    return list_array(
        TextBatch(texts.data, token_offsets).to_arrow().view(pa.string()),
        np.searchsorted(token_offsets, texts.offsets),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from each code point to one of the pattern's four character classes."""
    characters = str(np.arange(0x110000, dtype="<u4"), "utf-32-le", "surrogatepass")
    char_classes = np.full(len(characters), _SYMBOL, np.uint8)
    for char_class, pattern in (
        (_LETTER, _LETTERS),
        (_DIGIT, _DIGITS),
        (_BLANK, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters, regex.VERSION1):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
