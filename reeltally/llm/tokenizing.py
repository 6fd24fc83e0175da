"""Batch tokenization that encodes each distinct word only once.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are therefore split at
guaranteed boundaries, and the token ids of the fragments are looked up and concatenated.
"""

import json
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from reeltally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    slice_by_size,
    sizes_to_offsets,
)

TOKEN_ID = np.dtype("<u4")

_WHITESPACE = b" \n"
_PUNCTUATION = b".,;:!?#$%&*"

# Pre-tokenizer pattern for vocabularies that use end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_MAX_CACHE_ENTRIES = 2**20
_MAX_CACHED_FRAGMENT_LENGTH = 48
_BYTES_PER_CALL = 2**16


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes text in Spark tasks using a ``tokenizers`` file, without adding special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self._cuts_texts = _supports_safe_splits(config)
        token_bytes = _token_bytes(tokenizer, config) if self._cuts_texts else None
        # Python workers reuse their copy of a broadcast, so the fragment cache persists across tasks.
        empty = pa.array([], pa.large_binary())
        self._memory = spark.sparkContext.broadcast(
            SimpleNamespace(
                tokenizer=tokenizer, token_bytes=token_bytes, known=(empty, empty)
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts``, each terminated by ``end_id``, and their offsets.

        Null text is treated as empty. The last offset is the total token count.
        """
        data, text_offsets = flatten_bytes(texts)
        is_split = (
            _find_safe_splits(data)
            if self._cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        fragments = to_binary_array(data, split_offsets).dictionary_encode()
        encoded_fragments = self._ids_of(fragments.dictionary)
        token_ids, fragment_offsets = flatten_bytes(
            encoded_fragments.take(fragments.indices)
        )
        offsets = (
            fragment_offsets[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID.itemsize
        )
        return np.insert(
            token_ids.view(TOKEN_ID), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``fragments`` as bytes and update the LRU cache."""
        state = self._memory.value
        cached_fragments, cached_ids = state.known
        positions = (
            pc.index_in(cached_fragments, value_set=fragments).fill_null(-1).to_numpy()
        )
        is_hit = positions >= 0
        take_indices = np.full(len(fragments), -1)
        take_indices[positions[is_hit]] = np.flatnonzero(is_hit)
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(cached_fragments) + np.arange(
            len(miss_indices)
        )
        new_ids = _tokenize(
            state.tokenizer, fragments.take(miss_indices), state.token_bytes
        )
        token_ids = pa.concat_arrays([cached_ids, *new_ids]).take(take_indices)

        is_cacheable = pc.less_equal(
            pc.binary_length(fragments), _MAX_CACHED_FRAGMENT_LENGTH
        )
        state.known = tuple(
            pa.concat_arrays([current.filter(is_cacheable), cached.filter(~is_hit)])[
                :_MAX_CACHE_ENTRIES
            ]
            for current, cached in (
                (fragments, cached_fragments),
                (token_ids, cached_ids),
            )
        )
        return token_ids


def _tokenize(
    tokenizer: Tokenizer, fragments: pa.Array, token_bytes: np.ndarray | None
) -> list[pa.Array]:
    """Return the token ids of each fragment as bytes.

    The tokenizer has per-input overhead, so fragments are concatenated at safe split points when
    ``token_bytes`` is available to recover their boundaries afterwards.
    """
    parts = []
    for chunk in slice_by_size(pc.binary_length(fragments).to_numpy(), _BYTES_PER_CALL):
        if token_bytes is None:
            parts.append(to_binary_array(*_encode_each(tokenizer, fragments[chunk])))
            continue
        data, offsets = flatten_bytes(fragments[chunk])
        token_ids, _ = _encode_each(
            tokenizer, to_binary_array(data, offsets[~_find_safe_splits(data)[offsets]])
        )
        parts.append(
            to_binary_array(
                token_ids,
                np.searchsorted(sizes_to_offsets(token_bytes[token_ids]), offsets),
            )
        )
    return parts


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism by default: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    strings = texts.view(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    token_ids = pa.array(
        [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
    )
    flat_ids = token_ids.values.to_numpy().astype(TOKEN_ID, copy=False)
    return flat_ids, sizes_to_offsets(token_ids.value_lengths().to_numpy())


def _token_bytes(tokenizer: Tokenizer, config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if tokens may not match the input exactly."""
    model = config["model"]
    if config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel":
        return None
    if (
        model["type"] != "BPE"
        or model["continuing_subword_prefix"]
        or model["end_of_word_suffix"]
    ):
        return None
    if not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet()):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        size = len(token.content.encode())
        if sizes.setdefault(token_id, size) != size:
            return None
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a split mask: spaces or newlines after non-whitespace, punctuation after a letter."""
    candidates = np.flatnonzero(_is_one_of(data[3:], _WHITESPACE + _PUNCTUATION)) + 3
    prev1, prev2, prev3 = (data[candidates - lag] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    follows_non_whitespace = (
        _is_one_of(prev1, bytes(range(0x21, 0x7F)))
        | _is_one_of(prev2, bytes(range(0xC3, 0xE0)))
        | _is_one_of(prev3, bytes([0xE0, *range(0xE4, 0xF0)]))
    )
    follows_letter = _is_one_of(prev1 | 0x20, bytes(range(ord("a"), ord("z") + 1)))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = follows_letter | follows_non_whitespace & _is_one_of(
        data[candidates], _WHITESPACE
    )
    return is_split


def _supports_safe_splits(config: dict) -> bool:
    """Return whether the tokenizer is known to split wherever :func:`_find_safe_splits` does."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def has_settings(component: dict, **expected) -> bool:
        return all(component.get(key) == value for key, value in expected.items())

    for token in config["added_tokens"]:
        split_chars = set(token["content"].encode()) & set(_WHITESPACE + _PUNCTUATION)
        if split_chars or not has_settings(
            token, single_word=False, lstrip=False, rstrip=False
        ):
            return False
    normalizers = get_steps(config["normalizer"], "normalizers")
    *splitters, last_step = get_steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    if config["model"].get("dropout") or not has_settings(
        last_step, type="ByteLevel", add_prefix_space=False
    ):
        return False
    if not splitters:
        return has_settings(last_step, use_regex=True) and not normalizers
    uses_word_pattern = has_settings(
        splitters[0], pattern={"Regex": _WORD_PATTERN}, behavior="Removed", invert=True
    )
    return (
        uses_word_pattern
        and len(splitters) == 1
        and all(n in _WORD_NORMALIZERS for n in normalizers)
    )
