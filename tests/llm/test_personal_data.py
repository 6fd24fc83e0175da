"""Test PII spans against a Python reference. All names, addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest

from reeltally.llm import plans
from reeltally.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from reeltally.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    logit,
    sigmoid,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_secret_scan import build_span_report


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda t: 12 <= len(extract_digits(t)) <= 19 and passes_luhn(extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}

# These cases are not in the classifier's training data.
HELD_OUT_CASES = {
    "Write to jane.doe@example.com today": "Write to [EMAIL] today",
    "\N{PEAR} from 203.0.113.7, \N{PEAR}.": "\N{PEAR} from [IP], \N{PEAR}.",
    "Call +1 (202) 555-0143 or (202) 555-0199": "Call [PHONE] or [LOCAL_PHONE]",
    "+4111 1111 1117": "[PHONE]",
    "my card is 4111 1111 1111 1112": "my card is [LIKELY_CARD]",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "Dear Zed Quill, meet Maria Nowhere.": "Dear [NAME], meet [NAME].",
    "She lives at 12 Imaginary Lane now": "She lives at [ADDRESS] now",
    "order 4111111111111112 and 4111111111111113": None,
    "version 10.400.2.1, part 123-45-0000": None,
    "See the General Public License and Some Other Thing.": None,
}


def find_expected_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        "a@example.org",
        "tel +44 20 7946 0000",
        "visa 4242-4242-4242-4242",
        "Mr John Roe",
    ]
    return fit_span_classifier(documents(spark, enumerate(texts * 20)))


def test_sample_documents_without_python_udfs(spark, sample_dir, sample_rows):
    report_df = plans.personal_data_spans(spark, sample_dir)
    expected = [
        build_span_report(doc_id, find_expected_spans(text), REFERENCE_RULES)
        for doc_id, text in sample_rows
    ]
    assert_rows_equal(report_df.drop("spans"), expected)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().toString()
    )


def test_edge_case_fuzzed_and_long_texts(spark, classifier):
    rng = Random(12)
    fragments = [
        *"@.+- (\N{PEAR}\na",
        *"0 25 256 .1. 007. 4111 a@b.c +1".split(),
        "1111 ",
    ]
    fuzzed_rows = [(1, "".join(rng.choices(fragments, k=25))) for _ in range(4000)]
    long_texts = [
        "1 " * 100_000,
        "a" * 5000 + " x@" + "b." * 50_000 + "c",
        "at 1.2.3.4, " * 10_000,
    ]
    rows = [*make_edge_case_rows(), *fuzzed_rows, *enumerate(long_texts)]
    results = find_personal_data(
        with_conflicting_columns(documents(spark, rows)), classifier
    ).collect()
    rule_spans = [
        (row.doc_id, [span for span in row.spans if span.kind in REFERENCE_RULES])
        for row in results
    ]
    assert rule_spans == [(doc_id, find_expected_spans(text)) for doc_id, text in rows]
    assert {span.kind for _, spans in rule_spans for span in spans} == set(
        REFERENCE_RULES
    )


def test_redacts_held_out_texts_without_false_positives(spark, classifier):
    cases = {**HELD_OUT_CASES, "": None, None: None}
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)), classifier)
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), enumerate(cases[t] or t for t in cases)
    )


def test_estimates_reliabilities_from_vote_agreement_without_labels():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = labels * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(patterns, np.full(len(counts), 0.5), counts)
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)

    weights = fit_logistic(
        patterns, sigmoid(patterns @ logit(estimates)), counts, np.zeros(4)
    )
    model_accuracy, majority_accuracy = (
        np.mean(np.sign(votes @ w) == labels[:, 0]) for w in (weights, np.ones(4))
    )
    assert model_accuracy > majority_accuracy + 0.05


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert_rows_equal(find_personal_data(empty_df, fit_span_classifier(empty_df)), [])
