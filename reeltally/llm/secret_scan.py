"""Detect passwords, keys and tokens in text.

An Aho-Corasick automaton finds the keywords of all rules in one pass. A rule's regular expression
is tried only where one of its keywords starts, and a match is reported only if it passes the rule's
validator, which for several formats verifies a checksum embedded in the secret.
"""

import base64
import binascii
import hashlib
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE_58 = re.sub("[0OIl]", "", _BASE_62)

# Byte translation tables for keyword search. Hex secrets have no keyword, so they use a mask.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_MASK_TABLE = bytes(
    ord("x" if chr(value) in "0123456789abcdef" else " ") for value in range(256)
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. After applying ``folding``, every match starts with one of ``keywords``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    folding: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _has_crc32(match: re.Match) -> bool:
    """Check that the token ends with the Base62-encoded CRC-32 of its random part."""
    return zlib.crc32(match["random"].encode()) == _decode_base_n(
        match["checksum"], _BASE_62
    )


def _has_double_sha256(match: re.Match) -> bool:
    """Check that the key ends with a valid four-byte double SHA-256 checksum (Base58Check)."""
    value = _decode_base_n(match[0], _BASE_58)
    key = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(key[:-4]).digest()).digest()[:4] == key[-4:]


def _has_jwt_algorithm(match: re.Match) -> bool:
    """Check that the JWT header decodes to a JSON object with an ``alg`` field."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match["header"] + "=="))
    except (binascii.Error, ValueError, RecursionError):
        return False


RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda match: len(match["value"]) >= 6,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ("x" * 24,), "[0-9a-f]{24,}", folding=HEX_MASK_TABLE),
    SecretRule(
        "registry_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_(?P<random>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE_58}]{{107}}\b",
        _has_double_sha256,
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]+)\.[\w-]+\.[\w-]+",
        _has_jwt_algorithm,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN (?P<label>[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))*+-----END (?P=label)-----",
    ),
)


class SecretScanner:
    """Finds the leftmost, non-overlapping matches of each rule in one text at a time."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each valid match, sorted by start, then rule order."""
        matches = []
        for rule_idx, starts in self._keyword_starts(text).items():
            prev_end = 0
            for start in sorted(starts):
                if start >= prev_end and (
                    match := self._patterns[rule_idx].match(text, start)
                ):
                    prev_end = match.end()
                    if self._rules[rule_idx].is_valid(match):
                        matches.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(matches)
        ]

    def _keyword_starts(self, text: str) -> dict[int, list[int]]:
        ascii_bytes = text.encode("ascii", errors="replace")
        starts = defaultdict(list)
        for folding, automaton in self._automata.items():
            for end_idx, hits in automaton.iter(
                ascii_bytes.translate(folding).decode("ascii")
            ):
                for rule_idx, length in hits:
                    starts[rule_idx].append(end_idx + 1 - length)
        return starts


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and the secret ``spans`` (kind, start, end) in its ``text``.

    Offsets are in code points and the end is exclusive. Spans of different kinds may overlap; those
    with the same start follow the order of ``rules``. Null or empty text has no spans. Rows are
    scanned independently, so null and duplicate ids pass through. Other columns are ignored, and
    empty input produces empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in batches:
            spans = [scanner.scan(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_partition, _RESULT_SCHEMA
    )
