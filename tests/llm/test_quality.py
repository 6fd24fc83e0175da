"""Test text statistics against a Python reference, and the robust fit on known distributions."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from reeltally.llm import plans
from reeltally.llm.quality import evaluate_quality
from reeltally.llm.robust import RobustCovarianceEstimator, chi_square_quantile
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_statistics(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_sample_documents_match_reference_statistics_and_labels(
    spark, sample_dir, sample_rows
):
    quality_df = plans.quality_outliers(spark, sample_dir)
    assert_rows_equal(
        quality_df.select(*BASE_COLUMNS, "base_failed"),
        [compute_expected_statistics(*r) for r in sample_rows],
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_rows = (
        quality_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    )
    assert np.mean([row.kept for row in labelled_rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in labelled_rows if row.quality == 0]) == 0


def test_edge_case_rows_have_well_defined_results(spark):
    rng = Random(3)
    fuzzed_rows = [(99, " ".join(rng.choices("ab", k=size))) for size in range(1, 12)]
    rows = [*make_edge_case_rows(), *fuzzed_rows, (100, "again " * 30_000)]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (*stats, not stats[-1])
        for stats in (compute_expected_statistics(*row) for row in rows)
    ]
    assert_rows_equal(quality_df.select(*BASE_COLUMNS, "base_failed", "kept"), expected)


def test_outliers_are_detected_per_source(spark):
    rng = Random(5)
    rows = [(n, generate_text(rng, 150), "en", "calm") for n in range(40)]
    rows += [(n, generate_text(rng, 150).upper(), "en", None) for n in range(40, 80)]
    # These duplicates are the majority of their source, but count as one document in the fit.
    uppercase_text = generate_text(rng, 150).upper()
    rows += [(n, uppercase_text, "en", "calm") for n in range(80, 180)]
    quality_df = evaluate_quality(documents(spark, rows)).select("doc_id", "kept")
    assert_rows_equal(quality_df, [(n, n < 80) for n in range(180)])


def test_small_groups_fall_back_to_language_or_corpus_estimates(spark):
    rng = Random(8)
    inliers = [(generate_text(rng, 150), "en", "large") for _ in range(60)]
    inliers += [(generate_text(rng, 150).upper(), "de", "large") for _ in range(20)]
    inliers += [
        (generate_text(rng, 150).upper(), "de", "tiny"),
        (generate_text(rng, 150), "fr", None),
    ]
    inliers += [(generate_text(rng, 150), "en", None) for _ in range(6)]
    # The corrupted text is synthetic. Its duplicates do not count towards the group size.
    corrupted_text = generate_text(rng, 150).replace(" ", "$$$ ")
    outliers = [(corrupted_text, "en", None), (corrupted_text, "fr", None)] * 10
    rows = [(n, *row) for n, row in enumerate(inliers + outliers)]
    quality_df = evaluate_quality(documents(spark, rows)).select("doc_id", "kept")
    assert_rows_equal(quality_df, [(n, n < len(inliers)) for n in range(len(rows))])


def test_robust_fit_recovers_covariance_with_one_third_outliers(spark, no_broadcasts):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    # Multivariate outliers: each coordinate on its own is within the normal range.
    outliers = rng.multivariate_normal([85, -55], 25 * np.eye(2), 2000)
    rows = [(7, *point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = frame(spark, [*rows, (8, 1.0, 2.0)], "group long, x0 double, x1 double")

    estimator = RobustCovarianceEstimator(2)
    estimates_df = estimator.fit(points_df)
    fit, singleton_fit = estimates_df.orderBy("group").collect()
    estimated_covariance = np.linalg.inv([[fit.c0_0, fit.c0_1], [fit.c0_1, fit.c1_1]])
    assert (fit.m0, fit.m1) == pytest.approx((50, -20), abs=1.5)
    assert estimated_covariance == pytest.approx(covariance, rel=0.1)
    assert fit.log_det == pytest.approx(np.log(np.linalg.det(estimated_covariance)))
    assert (singleton_fit.m0, singleton_fit.m1, singleton_fit.c0_0) == (1, 2, 1)
    outliers_df = estimator.with_distances(points_df, estimates_df).filter(
        "squared_distance > 20"
    )
    assert outliers_df.count() == pytest.approx(2000, abs=5)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841459)
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449375)


def test_empty_input(spark):
    assert_rows_equal(evaluate_quality(documents(spark, [])), [])
