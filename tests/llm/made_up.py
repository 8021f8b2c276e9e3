"""Synthetic document generators for tests."""

import random

from offcentre.sources.local import create_local_dataframe

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "zo", "ber", "ing", "an", "ü"]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    variant start end key node root row_no n weight record position range_no place shard slot score lang_pred kept
    matches contaminated secrets repeats starts removed token_ids decoded gram carried rejected original row block
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "a",
    "\x00",
    "İ ſ K ß x y\x1c",
    "日本語のテキスト。",
    "😀" * 40,
]


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return ``(doc_id, text)`` rows covering edge-case and very long texts, null ids, duplicate rows and a reused id."""
    shared_text = generate_text("shared", 120)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 60_000) + " " + shared_text,
        "ab " * 5000,
        "z" * 20_000,
    ]
    duplicate_rows = [
        (-5, shared_text),
        (-5, shared_text),
        (-5, generate_text("other", 80) + " " + shared_text),
        (2**62, shared_text),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_rows,
        (None, shared_text),
        (None, shared_text),
        (None, None),
    ]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from the rows, adding columns whose names collide with those the operators use."""
    df = create_local_dataframe(spark, rows, schema)
    return df.selectExpr(
        "*",
        "'extra' AS `odd.name`",
        *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


def normalize_rows(rows):
    """Convert Spark rows or plain tuples to a sorted list of tuples for order-independent comparison."""

    def normalize_value(value):
        if isinstance(value, list | tuple):
            return tuple(map(normalize_value, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(map(normalize_value, rows), key=repr)
