"""Detect credentials in text using a keyword prefilter, anchored regex matching and checksum validation.

A single Aho-Corasick pass searches for the keywords of all rules. It scans a normalised copy of the text, in
which letters are lowercased and every hexadecimal digit is mapped to ``0``. A run of digits can then be treated
as an ordinary keyword, so no regular expression has to search the full text.
"""

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from offcentre.functions.names import column
from offcentre.llm.frames import configure_workers, sanitise_text
from offcentre.llm.texts import make_text_udf

# Alphabets of the two encodings used by keys with embedded checksums.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"0123456789abcdef", b"0" * 16))
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords`` after normalisation, and no keyword may be
    a substring of another. The secret is the capture group named ``secret``, or else the whole match. A match
    whose secret fails ``is_valid`` is dropped, and the rule resumes after it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


class Finding(NamedTuple):
    """The spans of a match and its secret, as code point offsets with exclusive ends."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


def has_crc32(token: str) -> bool:
    """Check that the last six base-62 digits are the CRC-32 of the preceding 30 characters."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], BASE62)


def has_double_sha256(key: str) -> bool:
    """Check that the last four bytes of a Base58Check value equal the first four of its payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_luhn_digit(card: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    digits = [int(digit) for digit in reversed(card) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Secrets detected by pattern alone.
SHAPE_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
)

# Published formats with an embedded checksum, which filters out false positives.
CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        has_crc32,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", has_crc32),
    Rule("wallet", ("xprv",), rf"\bxprv[{BASE58}]{{107}}\b", has_double_sha256),
    Rule(
        "card",
        ("0" * 13, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b[2-6]\d{3}(?:\d{9,15}|([ -])\d{4}\1\d{4}\1\d{4})\b",
        has_luhn_digit,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES

_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), *((name, pa.int32()) for name in Finding._fields[1:])]
    )
)


def find_secrets(
    docs: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column of findings, ordered by start offset and then by rule. Does not shuffle.

    Each rule returns its leftmost non-overlapping matches; matches from different rules may overlap.
    Null or empty text yields an empty list. Rows are scanned independently, so duplicate rows and null ids
    are preserved. An existing ``secrets`` column is replaced.
    """
    configure_workers(docs.sparkSession)

    def scan(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [scanner.findings(text) for text in texts.to_pylist()], _FINDINGS_ARROW_TYPE
        )

    return docs.withColumn(
        "secrets", make_text_udf(scan, _FINDINGS_TYPE)(sanitise_text(text_column))
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret detected by ``find_secrets`` with ``mask``; overlapping secrets get a single mask.

    All rows and columns are preserved, and null text stays null.
    """
    configure_workers(docs.sparkSession)

    def redact(texts: pa.Array) -> pa.Array:
        scanner = _Scanner(rules)
        return pa.array(
            [
                mask.join(_iter_non_secret_segments(text, scanner.findings(text)))
                for text in texts.to_pylist()
            ]
        )

    redacted = make_text_udf(redact, "string")(sanitise_text(text_column))
    return docs.withColumn(text_column, when(column(text_column).isNotNull(), redacted))


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(set)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_fold_text(keyword)].add(rule_index)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_indices))
        self.automaton.make_automaton()

    def findings(self, text: str) -> list[Finding]:
        results, resume_at = {}, [0] * len(self.rules)
        for last_index, (length, rule_indices) in self.automaton.iter(_fold_text(text)):
            start = last_index + 1 - length
            for rule_index in rule_indices:
                if start >= resume_at[rule_index] and (
                    match := self.patterns[rule_index].match(text, start)
                ):
                    resume_at[rule_index] = match.end()
                    rule = self.rules[rule_index]
                    secret_group = match.re.groupindex.get("secret", 0)
                    if rule.is_valid(match[secret_group]):
                        results[start, rule_index] = Finding(
                            rule.kind, *match.span(), *match.span(secret_group)
                        )
        return [results[key] for key in sorted(results)]


def _fold_text(text: str) -> str:
    """Normalise text for the prefilter, preserving code point offsets."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _iter_non_secret_segments(text: str, findings: list[Finding]) -> Iterator[str]:
    position = 0
    for start, end in sorted(
        (finding.secret_start, finding.secret_end) for finding in findings
    ):
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]
