"""Test that packing assigns each chunk once, without gaps, to near-minimal sequence counts."""

import math
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from reeltally.llm import plans
from reeltally.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from reeltally.llm.packing_plan import SumIndex, plan_layouts
from reeltally.llm.tokenizing import resolve_tokenizer_path
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.llm.test_tokens import serialize_token_ids, compute_expected_token_ids


def compute_expected_chunks(rows, capacity):
    all_ids = compute_expected_token_ids(
        resolve_tokenizer_path("word_bpe_49k.json"), [text for _, text in rows], 0
    )
    for (doc_id, _), ids in zip(rows, all_ids):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), serialize_token_ids(chunk)


def get_sequence_lengths(packed_df):
    end_offsets = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_sample_documents(spark, sample_dir, sample_rows):
    packed_df = plans.packed_sequences(spark, sample_dir)
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for chunk in compute_expected_chunks(sample_rows, 2048)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_are_assembled_into_token_sequences(spark):
    rows = make_edge_case_rows(long_words=3000)
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)), tokenizer_path, 0, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), compute_expected_chunks(rows, 64)
    )
    assert max(get_sequence_lengths(packed_df)) == 64
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert chunk.offset in sequence.offsets


def test_invalid_lengths_are_unassigned_and_other_columns_are_preserved(spark):
    rows = [(length, "a", "b", 7) for length in (5, 5, 5, 5, None, 0, 11)]
    packed_df = pack_chunks(
        frame(spark, rows, "length long, rank string, row string, offset long"), 10
    )
    assert get_sequence_lengths(packed_df.dropna()) == [10, 10]
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [row[:-1] for row in rows]
    )


def test_exact_fit_outperforms_best_fit_decreasing():
    # Best-fit decreasing would pack both 5s together and need three sequences.
    assert sum(layout.sequences for layout in plan_layouts({5: 2, 4: 2, 3: 2}, 12)) == 2


@pytest.mark.parametrize("seed", range(30))
def test_sum_index_finds_combination_iff_one_exists(seed):
    rng = Random(seed)
    lengths = rng.choices(range(1, 21), k=9)
    index = SumIndex(Counter(lengths), 40)
    for _ in range(3):
        index.add(lengths.pop(), -1)
    for size in (1, 2, 3):
        sums = set(map(sum, combinations(lengths, size)))
        for target in range(1, 41):
            subset = index.complete((), target, size)
            assert bool(subset) == (target in sums)
            assert not subset or (
                sum(subset) == target and Counter(subset) <= Counter(lengths)
            )


@pytest.mark.parametrize("copies", [1, 10**9])
def test_plan_covers_all_chunks_with_bounded_layout_count(copies):
    rng = Random(1)
    base_counts = Counter(
        min(512, math.ceil(rng.lognormvariate(4.8, 0.9))) for _ in range(3000)
    )
    length_counts = {length: count * copies for length, count in base_counts.items()}
    layouts = plan_layouts(length_counts, 512)
    packed_counts = Counter()
    for layout in layouts:
        assert sum(length * count for length, count in layout.runs) <= 512
        for length, count in layout.runs:
            packed_counts[length] += count * layout.sequences
    assert packed_counts == length_counts and len(layouts) < 4 * 512
    lower_bound = sum(length * count for length, count in length_counts.items()) / 512
    assert sum(layout.sequences for layout in layouts) <= 1.002 * lower_bound


def test_plan_is_near_optimal_for_skewed_lengths():
    rng = Random(2)
    length_counts = Counter(
        math.ceil(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(20_000)
    )
    length_counts[700] += 10_000
    # A sequence fits at most two chunks of 700+ tokens, and only one if that chunk exceeds 1,348.
    lower_bound = (
        sum(
            n * ((length >= 700) + (length > 1348))
            for length, n in length_counts.items()
        )
        / 2
    )
    assert (
        sum(layout.sequences for layout in plan_layouts(length_counts, 2048))
        <= 1.02 * lower_bound
    )


def test_empty_input(spark):
    assert_rows_equal(plans.packing_layout(documents(spark, [])), [])
