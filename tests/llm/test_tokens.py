"""Test tokenization against the reference tokenizer, and lossless token shard round trips."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reeltally.llm import plans
from reeltally.llm.batches import sizes_to_offsets
from reeltally.llm.grammar import MIN_PAIR_COUNT, _disjoint_occurrences, compress
from reeltally.llm.token_shards import (
    Shard,
    encode_shard,
    list_shards,
    read_token_shards,
    write_token_shards,
)
from reeltally.llm.tokenizing import BatchEncoder, _encode_each, resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"aZé漢 \n\t.,!'s1<\xa0\x85 　̸́я", "  ", "'ll", "<|endoftext|>"]


def compute_expected_token_ids(tokenizer_path, texts, eos_id):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def assert_encoding_matches_tokenizer(spark, tokenizer_path, texts):
    encoder = BatchEncoder(spark, tokenizer_path)
    expected = compute_expected_token_ids(tokenizer_path, texts, 9)
    # The second call reuses the fragments cached by the first.
    for start_row in (len(texts) // 2, 0):
        ids, offsets = encoder.encode(pa.array(texts, pa.string())[start_row:], 9)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected[
            start_row:
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_texts_into_fragments_preserves_token_ids(spark, name):
    rng = Random(8)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert_encoding_matches_tokenizer(
        spark, resolve_tokenizer_path(name), [*texts, *EDGE_CASE_TEXTS]
    )
    assert_encoding_matches_tokenizer(spark, resolve_tokenizer_path(name), [None, ""])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_encoding_matches_tokenizer(
        spark, str(tmp_path / "prefixed.json"), EDGE_CASE_TEXTS
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=200), min_size=1, max_size=6),
    st.sampled_from([1, 30_000, 2**20]),
    st.integers(0, 120),
    st.integers(0, 250),
)
def test_shard_round_trip_supports_full_and_range_reads(docs, id_scale, start, size):
    docs = [[value * id_scale for value in doc] * 2 for doc in docs]
    ids = np.array(sum(docs, []), np.uint32)
    offsets = sizes_to_offsets(list(map(len, docs)))
    shard = Shard(
        pa.BufferReader(encode_shard(pa.array(range(len(docs))), ids, offsets))
    )
    assert [part.tolist() for part in shard.all_tokens()] == [
        ids.tolist(),
        offsets.tolist(),
    ]
    for doc_index, doc in enumerate(docs):
        assert (
            shard.tokens(doc_index, start, start + size).tolist()
            == doc[start : start + size]
        )


def test_nested_rules_compress_repeats_to_few_symbols():
    for ids in (
        np.zeros(100_000, np.uint32),
        np.tile(np.arange(50, dtype=np.uint32), 2000),
    ):
        grammar, symbols, _ = compress(ids, np.array([0, len(ids)]))
        assert len(symbols) + len(grammar.rules) < 200
        assert grammar.lengths(symbols).sum() == len(ids)


def test_sample_documents(spark, sample_dir, sample_rows):
    doc_ids, texts = zip(*sorted(sample_rows))
    ids = compute_expected_token_ids(
        resolve_tokenizer_path("byte_bpe_50k.json"), texts, 2
    )
    sizes = list(map(len, ids))
    checksums = [zlib.crc32(serialize_token_ids(token_ids)) for token_ids in ids]
    expected = zip(doc_ids, accumulate([0, *sizes]), sizes, checksums)
    assert_rows_equal(plans.token_shard_round_trip(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_shards_ignoring_orphan_file(spark, tmp_path):
    rows = make_edge_case_rows()
    path = tmp_path / "a b"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_shards(
        with_conflicting_columns(documents(spark, rows)),
        str(path),
        tokenizer_path,
        2,
        100,
    )
    (path / "shard-000000-00000-lost.rpr").write_bytes(b"half a file")

    result_df = read_token_shards(spark, str(path))
    ids = compute_expected_token_ids(tokenizer_path, [text for _, text in rows], 2)
    assert_rows_equal(
        result_df.select("doc_id", "ids"),
        [(r[0], serialize_token_ids(i)) for r, i in zip(rows, ids)],
    )
    doc_ids, offsets, sizes, _ = zip(*result_df.orderBy("start").collect())
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert offsets == (0, *accumulate(sizes[:-1]))
    assert list_shards(spark, str(path)).count() > 8


def test_empty_input(spark, tmp_path):
    write_token_shards(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        2,
    )
    assert_rows_equal(read_token_shards(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    "repeated, noise, width", [(80_000, 0, 4), (8_000, 300_000, 2)]
)
def test_symbol_dtype_widens_when_extra_rules_reduce_size(repeated, noise, width):
    rng = np.random.default_rng(2)
    repeated_ids = np.tile(rng.integers(60_000, size=repeated), 8)
    ids = np.concatenate([repeated_ids, rng.integers(60_000, size=noise)]).astype("<u4")
    grammar, symbols, _ = compress(ids, np.array([0, len(ids)]))
    assert np.array_equal(grammar.expand(symbols), ids)
    assert symbols.itemsize == width
    if width == 4:
        assert len(symbols) < 20
    else:
        assert grammar.terminals + len(grammar.rules) == 2**16 - 1


@pytest.fixture
def passes(monkeypatch):
    """Record the pair count and the pair width in bytes for each compression pass."""
    pass_stats = []

    def disjoint_occurrences_spy(pairs, selected):
        pass_stats.append((len(pairs), pairs.itemsize))
        return _disjoint_occurrences(pairs, selected)

    monkeypatch.setattr(
        "reeltally.llm.grammar._disjoint_occurrences", disjoint_occurrences_spy
    )
    return pass_stats


@pytest.mark.parametrize("vocabulary", [50_000, 2**20])
def test_compression_skips_finalized_symbols_and_replaces_all_frequent_pairs(
    passes, vocabulary
):
    rng = np.random.default_rng(3)
    phrases = [rng.integers(vocabulary, size=size) for size in (2, 7, 300)] + [
        np.full(9, 5)
    ]
    docs = [
        np.concatenate([prefix, rng.integers(vocabulary, size=5000), suffix])
        for prefix in phrases
        for suffix in phrases
    ]
    ids = np.concatenate(docs).astype("<u4")
    offsets = sizes_to_offsets(list(map(len, docs)))
    grammar, symbols, symbol_offsets = compress(ids, offsets)

    parts = np.split(symbols, symbol_offsets[1:-1])
    assert [grammar.expand(part).tolist() for part in parts] == [
        doc.tolist() for doc in docs
    ]
    pair_counts = Counter(pair for part in parts for pair in pairwise(part.tolist()))
    assert max(pair_counts.values()) < MIN_PAIR_COUNT
    assert sum(size for size, _ in passes) < len(ids)


def test_skips_wide_symbols_when_they_cannot_reduce_size(passes):
    rng = np.random.default_rng(4)
    repeated_ids = np.tile(rng.integers(60_000, size=8_000), 8)
    ids = np.concatenate([repeated_ids, rng.integers(60_000, size=300_000)]).astype(
        "<u4"
    )
    grammar, _, _ = compress(ids, np.array([0, len(ids)]))
    assert grammar.terminals + len(grammar.rules) == 2**16 - 1
    assert {width for _, width in passes} == {4}


def test_byte_level_tokenizer_encodes_uncached_words_in_one_call(spark, monkeypatch):
    batch_sizes = []

    def encode_spy(tokenizer, texts):
        batch_sizes.append(len(texts))
        return _encode_each(tokenizer, texts)

    monkeypatch.setattr("reeltally.llm.tokenizing._encode_each", encode_spy)
    text = " ".join(f"wörd{number}" for number in range(1000))
    assert_encoding_matches_tokenizer(
        spark, resolve_tokenizer_path("byte_bpe_50k.json"), [text]
    )
    assert batch_sizes == [1]


def test_encoding_matches_tokenizer_with_incomplete_byte_vocabulary(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "partial.json"))
    texts = ["ab xa bxxb ab", "x b xa", " xa ab"]
    assert_encoding_matches_tokenizer(spark, str(tmp_path / "partial.json"), texts)
