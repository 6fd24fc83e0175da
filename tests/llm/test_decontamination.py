"""Test phrase search, proximity search and contamination detection against a brute-force scan."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from reeltally.llm import plans
from reeltally.llm.decontamination import find_contamination
from reeltally.llm.phrase_index import PhraseIndex
from reeltally.llm.tables import read_benchmark
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def compute_expected_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), 0 < len(words) <= 20 * len(matched_positions)


@pytest.fixture
def index(spark, tmp_path):
    return PhraseIndex(spark, str(tmp_path / "index"))


def test_contamination_matches_brute_force_on_sample_documents(
    spark, sample_dir, sample_rows
):
    benchmark = read_benchmark(spark, sample_dir).collect()
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in compute_expected_contamination(
            sample_rows, benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(plans.benchmark_contamination(spark, sample_dir), expected)


def test_contamination_handles_edge_cases_and_threshold_boundary(spark, index):
    passage = [f"Q{i}" for i in range(20)]
    excerpt = ", ".join(passage[2:15]).lower()
    rows = [
        *make_edge_case_rows(),
        (60, excerpt + " z" * 247),
        (61, excerpt + " z" * 248),
    ]
    rows += [(62, " ".join(passage[:12])), (63, " ".join(passage[12:] + passage * 2))]
    items = [
        (9, "-".join(passage)),
        (10, excerpt),
        (10, excerpt),
        (None, "ONE"),
        (3, None),
        (4, "?"),
    ]
    items += [(5, "same line"), (6, "Élan Élan"), (7, "élan")]
    index.build(with_conflicting_columns(documents(spark, rows)))
    result_df = find_contamination(
        index, with_conflicting_columns(frame(spark, items, BENCHMARK_SCHEMA))
    )
    assert_rows_equal(result_df, compute_expected_contamination(rows, items))
    assert_rows_equal(
        result_df.filter("doc_id IN (60, 61)").select("contaminated"),
        [(True,), (False,)],
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_matches_respect_document_boundaries_with_small_segments_and_blocks(
    spark, index, slop
):
    rng = Random(slop)

    def make_random_text(word_limit):
        return " ".join(
            rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(word_limit))
        )

    rows = [(n, make_random_text(12)) for n in range(120)]
    phrases = [(str(n), make_random_text(6)) for n in range(60)]
    expected = [
        (doc_id, phrase_id, start, len(phrase_words))
        for doc_id, words in ((doc_id, text.split()) for doc_id, text in rows)
        for phrase_id, phrase_words in (
            (phrase_id, text.split()) for phrase_id, text in phrases if text
        )
        for start in range(len(words))
        if words[start] == phrase_words[0]
        and all(
            word in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, word in enumerate(phrase_words, start)
        )
    ]
    index.build(documents(spark, rows), segment_bytes=800)
    matches_df = index.find(
        frame(spark, phrases, "phrase_id string, text string"), slop, 200
    )
    assert_rows_equal(matches_df.drop("segment", "ordinal"), expected)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [])]
)
def test_contamination_handles_empty_corpus_or_benchmark(spark, index, rows, items):
    index.build(documents(spark, rows))
    assert_rows_equal(
        find_contamination(index, frame(spark, items, BENCHMARK_SCHEMA)),
        compute_expected_contamination(rows, items),
    )
