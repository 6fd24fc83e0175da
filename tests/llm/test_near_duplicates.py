"""Test near-duplicate grouping against an all-pairs reference, and the pigeonhole guarantee."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from reeltally.llm import plans
from reeltally.llm.hamming import MultiIndex
from reeltally.llm.near_duplicates import NearDuplicates
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)


def compute_expected_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[start : start + width]) for start in starts}
    shingles.pop(None, None)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if groups[a] is not groups[b] and (overlap := len(shingles_a & shingles_b)):
            if 100 * overlap >= 80 * (len(shingles_a) + len(shingles_b) - overlap):
                merged = groups[a] | groups[b]
                groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]


def apply_random_edits(rng, base, num_edits):
    edited = list(base)
    for position in rng.sample(range(len(base)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def test_sample_documents(spark, sample_dir, sample_rows):
    assert_rows_equal(
        plans.near_duplicate_groups(spark, sample_dir),
        compute_expected_groups(sample_rows, 4),
    )


def test_edge_case_rows_and_pairs_at_similarity_threshold(spark):
    unique_words = [f"w{i}" for i in range(105)]
    # The longest text has 100 shingles; the others have Jaccard similarity 0.80 and 0.79 with it.
    boundary_cases = [
        (60, unique_words[:104]),
        (61, unique_words[:84]),
        (62, unique_words[21:104]),
    ]
    rows = [
        *make_edge_case_rows(),
        (63, "ONE"),
        *((doc_id, " ".join(text)) for doc_id, text in boundary_cases),
    ]
    groups_df = NearDuplicates().group(with_conflicting_columns(documents(spark, rows)))
    expected = compute_expected_groups(rows, 5)
    assert {(61, 80, 60, False), (62, 79, 62, True), (63, 1, -7, False)} <= set(
        expected
    )
    assert_rows_equal(groups_df, expected)


def test_clusters_spanning_many_tiles_stay_connected(spark, no_broadcasts):
    rng = Random(2)
    base, chain = words(rng, 120), [words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # The smallest ids become hubs, and those documents are too dissimilar to match any other.
    variants = [
        apply_random_edits(rng, base, num_edits)
        for num_edits in [5] * 25 + [1, 2, 2, 3, 4] * 12
    ]
    rows = list(
        enumerate(
            " ".join(text) for text in [*variants, *rng.sample(chain, len(chain))]
        )
    )
    groups_df = NearDuplicates(width=4, block_size=16).group(documents(spark, rows))
    assert_rows_equal(groups_df, compute_expected_groups(rows, 4))


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(4)
    candidate_counts = []
    original_links = NearDuplicates._links

    def links_spy(self, candidates, texts):
        candidate_counts.append(candidates.count())
        return original_links(self, candidates, texts)

    monkeypatch.setattr(NearDuplicates, "_links", links_spy)
    base = words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, base, n % 2))) for n in range(10_000)]
    groups_df = NearDuplicates().group(documents(spark, rows))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 10_000)])
    assert sum(candidate_counts) < 5 * len(rows)


def test_duplicate_id_uses_text_with_lowest_hash(spark, no_broadcasts):
    rng = Random(7)
    rows = [(None, "no id"), (None, None), (100, None), (101, "")]
    for base_id in range(0, 60, 2):
        base = words(rng, 100)
        for doc_id, text in [
            (base_id, base),
            (base_id + 1, apply_random_edits(rng, base, 1)),
        ]:
            conflicting_text = rng.choice([None, " ".join(words(rng, 100))])
            rows += [
                (doc_id, " ".join(text)),
                (doc_id, conflicting_text),
                (doc_id, " ".join(text)),
            ]
    corpus_df = documents(spark, rows)
    deduplicated_rows = (
        corpus_df.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text"))).collect()
    )
    expected = compute_expected_groups(deduplicated_rows, 5)
    assert 0 < sum(not is_kept for *_, is_kept in expected) < 30
    assert_rows_equal(NearDuplicates().group(corpus_df), expected)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 7, 2), MultiIndex(6, 3, 0)]
)
def test_finds_all_pairs_within_hamming_radius_regardless_of_error_positions(
    spark, index
):
    rng, rows = Random(6), []
    for pair_id in range(1100):
        signature = rng.randbytes(index.symbols)
        mutated, matching_chunk = bytearray(signature), rng.randrange(index.chunks)
        for chunk in range(index.chunks):
            num_errors = index.chunk_errors + (chunk != matching_chunk)
            for position in rng.sample(range(index.chunk_symbols), num_errors):
                mutated[chunk * index.chunk_symbols + position] ^= rng.randint(1, 255)
        assert sum(a != b for a, b in zip(signature, mutated)) == index.radius
        rows += [(2 * pair_id, signature), (2 * pair_id + 1, bytes(mutated))]
    members = set(
        index.neighbourhoods(frame(spark, rows, "id long, signature binary")).collect()
    )
    assert members >= {(2 * pair_id, 2 * pair_id + 1) for pair_id in range(1100)}


def test_empty_input(spark):
    assert_rows_equal(NearDuplicates().group(documents(spark, [])), [])
