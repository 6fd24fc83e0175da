"""Detect personally identifiable information (PII) with weak supervision, using only Spark SQL.

Labelers vote on candidate spans. Their reliabilities are estimated from their agreement across the
corpus and used to assign each candidate a probabilistic label. These labels train the final
classifier. Both passes over the text are row-local; only vote pattern counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.binding import let
from reeltally.llm.labelers import PII_TYPES, LABELERS, PiiType, apply_labelers
from reeltally.llm.spans import redact_spans, find_regex_spans
from reeltally.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    logit,
    sigmoid,
)

_CONTEXT_CHARACTERS = 40

# Span features used by the classifier in addition to the PII type and labeler votes.
_SPAN_FEATURES = (
    lambda span: span["before"].rlike(r"[\p{L}\p{N}_]\z"),
    lambda span: span["after"].rlike(r"^[\p{L}\p{N}_]"),
    lambda span: span["before"].rlike(r"[:=] ?\z"),
    lambda span: F.length(span["value"]) > 32,
)


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model with a bias per PII type and weights for votes and features."""

    kinds: Sequence[PiiType]
    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]

    def spans(self, text: Column) -> Column:
        """Return each PII span's ``kind``, ``start`` and ``end``, sorted by start, then PII type.

        Offsets are in code points and ``end`` is exclusive. For types marked ``is_certain``, valid
        addresses and numbers are always included. An invalid one that the classifier accepts, such
        as a mistyped card number, has its kind prefixed with ``likely_``. Null and empty texts
        have no spans.
        """

        def classify_span(type_index: int, span: Column, features: Column) -> Column:
            pii_type = self.kinds[type_index]
            terms = (features[i] * weight for i, weight in enumerate(self.weights))
            is_accepted = sum(terms, F.lit(self.biases[type_index])) > 0
            is_valid = features[LABELERS.index("validity")] > 0
            label = F.when(is_accepted, pii_type.name)
            if pii_type.is_certain:
                label = F.when(is_valid, pii_type.name).when(
                    is_accepted, f"likely_{pii_type.name}"
                )
            fields = dict(
                start=span["start"], rank=F.lit(type_index), end=span["end"], kind=label
            )
            return F.struct(*(value.alias(field) for field, value in fields.items()))

        accepted = F.filter(
            _extract_candidate_spans(text, self.kinds, classify_span),
            lambda s: s["kind"].isNotNull(),
        )
        return F.transform(
            F.sort_array(accepted),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )


def _extract_candidate_spans(
    text: Column,
    pii_types: Sequence[PiiType],
    map_span: Callable[[int, Column, Column], Column],
) -> Column:
    """Return ``map_span(type_index, span, features)`` for each candidate span in ``text``.

    ``features`` holds the labeler votes followed by the span features.
    """
    text = F.coalesce(text, F.lit(""))

    def extract_for_type(type_index: int, has_digit: Column) -> Column:
        pii_type = pii_types[type_index]

        def featurize_and_map(span: Column) -> Column:
            features = F.array(
                *apply_labelers(pii_type, span),
                *(feature(span).cast("int") for feature in _SPAN_FEATURES),
            )
            return let(features, lambda values: map_span(type_index, span, values))

        spans = F.transform(
            find_regex_spans(text, pii_type.pattern, _CONTEXT_CHARACTERS),
            featurize_and_map,
        )
        return F.when(
            text.contains(pii_type.needs) if pii_type.needs else has_digit, spans
        )

    def extract_for_all_types(has_digit: Column) -> Column:
        return F.array(*(extract_for_type(i, has_digit) for i in range(len(pii_types))))

    return F.flatten(F.array_compact(let(text.rlike("[0-9]"), extract_for_all_types)))


def fit_span_classifier(
    documents: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> SpanClassifier:
    """Train on all candidate spans in ``text``. If there are none, labelers get equal weights."""

    def build_vote_pattern(type_index: int, span: Column, features: Column) -> Column:
        return F.array_prepend(features, type_index)

    # There are at most len(pii_types) * 3 ** len(LABELERS) * 2 ** len(_SPAN_FEATURES) patterns.
    patterns = documents.select(
        F.explode_outer(
            _extract_candidate_spans(F.col("text"), pii_types, build_vote_pattern)
        ).alias("p")
    )
    rows = [
        [*values, count]
        for values, count in patterns.groupBy("p").count().collect()
        if values
    ]
    table = np.array(sorted(rows), np.int64).reshape(
        -1, 2 + len(LABELERS) + len(_SPAN_FEATURES)
    )
    type_indices = table[:, 0]
    features = table[:, 1:-1]
    counts = table[:, -1]

    base_rates = np.array([pii_type.base_rate for pii_type in pii_types])
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, base_rates[type_indices], counts)
    soft_labels = sigmoid(
        logit(base_rates[type_indices]) + votes @ logit(reliabilities)
    )
    prior = np.concatenate(
        [logit(base_rates), np.full(len(LABELERS), 2.0), np.zeros(len(_SPAN_FEATURES))]
    )
    design_matrix = np.hstack([np.eye(len(pii_types))[type_indices], features])
    weights = fit_logistic(design_matrix, soft_labels, counts, prior).tolist()
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return SpanClassifier(
        pii_types,
        reliability_by_labeler,
        weights[: len(pii_types)],
        weights[len(pii_types) :],
    )


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its ``text``.

    Rows are classified independently, so null and duplicate ids pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    return documents.select("doc_id", classifier.spans(F.col("text")).alias("spans"))


def redact_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``[EMAIL]``, preserving nulls and other data."""
    return documents.withColumn(
        "text", redact_spans(F.col("text"), classifier.spans(F.col("text")))
    )
