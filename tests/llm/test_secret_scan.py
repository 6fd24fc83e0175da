"""Test secret scanning against a brute-force regex search. All secrets here are fake."""

import base64
import hashlib
import re
import string
import zlib
from random import Random

import pytest

from reeltally.llm import plans
from reeltally.llm.secret_scan import RULES, SecretScanner, find_secrets
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_expected_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def build_span_report(doc_id, spans, kinds):
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def registry_token():
    payload = "MadeUpForThisTest0123456789XYZ"
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return "npm_" + payload + encode_base_n(zlib.crc32(payload.encode()), alphabet, 6)


def wallet_key():
    key = bytes.fromhex("0488ade4") + bytes(74)
    key_with_checksum = key + hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    return encode_base_n(int.from_bytes(key_with_checksum), alphabet, 111)


def web_token():
    return (
        base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
        + ".e30.bWFkZS11cA"
    )


def test_sample_documents(spark, sample_dir, sample_rows):
    expected = [
        build_span_report(doc_id, find_expected_spans(text), REFERENCE_RULES)
        for doc_id, text in sample_rows
    ]
    assert_rows_equal(plans.secret_spans(spark, sample_dir).drop("spans"), expected)


def test_edge_case_and_fuzzed_texts(spark):
    rng = Random(9)
    fragments = [
        *"=: \"'\N{PEAR}İK",
        "secreTOKEN",
        "Api_key",
        "passwd",
        "AKIA",
        "akia",
        "0123456",
    ]
    fuzzed_rows = [
        (1, "".join(rng.choices([*fragments, "fade" * 3], k=20))) for _ in range(5000)
    ]
    rows = [
        *make_edge_case_rows(),
        *fuzzed_rows,
        (2, "a" * 300_000),
        (3, "token=" * 50_000),
    ]
    results = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert [(row.doc_id, row.spans) for row in results] == [
        (n, find_expected_spans(t)) for n, t in rows
    ]


@pytest.mark.parametrize("make", [registry_token, wallet_key, web_token])
def test_secret_is_reported_only_if_it_passes_validation(make):
    secret, scanner = make(), SecretScanner(RULES)
    assert scanner.scan(f"\N{PEAR} {secret} ") == [(make.__name__, 2, 2 + len(secret))]
    assert scanner.scan(f"{secret[:5]}Q{secret[6:]}") == []


def test_private_key_requires_end_marker():
    begin, end = (f"-----{word} TEST PRIVATE KEY-----" for word in ("BEGIN", "END"))
    text = f"{begin} {begin}\nProc-Type: made up\n{end}"
    assert SecretScanner(RULES).scan(text) == [
        ("private_key", len(begin) + 1, len(text))
    ]


def test_empty_input(spark):
    assert_rows_equal(find_secrets(documents(spark, [])), [])
