"""The prefiltered scan must match a full-text scan. All credentials here are fake test data."""

import hashlib
import random
import zlib

from offcentre.llm import reports
from offcentre.llm.secret_scan import (
    BASE58,
    BASE62,
    SHAPE_RULES,
    find_secrets,
    redact_secrets,
)
from tests.llm import brute_force as brute
from tests.llm.made_up import make_documents_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    *[
        "token",
        "ToKen",
        "toKen",
        "password",
        "passwd",
        "SECRET",
        "ſecret",
        "api_key",
        "apikey",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "é",
        "😀",
        "x",
        "0123456789ab",
        "ABCDEF012345",
        "cafe",
        "ZZ99ZZ99",
        "= ",
    ],
]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_shape_rules_match_full_scan(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(2000)]
    texts += [
        "token=token:abcdefg",
        "a" * 23,
        "a" * 24,
        "F" * 30 + "f" * 200_000,
        generate_text(1, 99_000) + " token:abcdef",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = (
        find_secrets(make_documents_df(spark, rows), rules=SHAPE_RULES)
        .select("secrets")
        .collect()
    )
    expected = [brute.find_pattern_secrets(text) for _, text in rows]
    assert [[secret[:3] for secret in row.secrets] for row in result] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_checksum_validation_rejects_false_positives(spark):
    body = "MadeUpForTheTestOnly0123456789"
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    token = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    keys = {
        "ghp_" + token: "github",
        "npm_" + token: "npm",
        encode_base_n(int.from_bytes(payload_with_checksum), BASE58, 111): "wallet",
        "4111111111111111": "card",
        "4111-1111-1111-1111": "card",
    }
    texts = [f"é {key}." for key in keys] + [f"é {key[:-2]}22." for key in keys]
    result = find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    expected = [[(kind, 2, 2 + len(key))] for key, kind in keys.items()] + [[]] * len(
        keys
    )
    assert [[secret[:3] for secret in row.secrets] for row in result] == expected


def test_redaction_masks_only_secrets(spark):
    redactions = {
        f'😀 token = "{"ab12" * 10}" ok': '😀 token = "[REDACTED]" ok',
        "AKIA" + "Z" * 16: "[REDACTED]",
    }
    redacted_df = redact_secrets(
        make_documents_df(spark, [*make_edge_case_rows(), *enumerate(redactions)])
    )
    assert (
        redacted_df.collect()
        == make_documents_df(
            spark, [*make_edge_case_rows(), *enumerate(redactions.values())]
        ).collect()
    )
    assert find_secrets(redacted_df).filter("size(secrets) > 0").count() == 0


def test_secret_spans_report_matches_brute_force(spark, sample_dir, sample_rows):
    rows_by_id = {
        row.doc_id: row for row in reports.secret_spans(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        secrets = brute.find_pattern_secrets(text)
        expected_spans = [":".join(map(str, secret)) for secret in secrets]
        counts = [
            sum(secret[0] == kind for secret in secrets)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            brute.sha256(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(redact_secrets(make_documents_df(spark, []))).collect() == []
