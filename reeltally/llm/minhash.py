"""Fixed-size sketches of each text's set of word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from reeltally.llm.batches import rebatch_by_bytes, split_words

PARITY_BYTES = 256

_SKETCH_ARROW_SCHEMA = pa.schema(
    {
        "size": pa.int64(),
        **dict.fromkeys(["fingerprint", "signature", "parity"], pa.binary()),
    }
)
_SKETCH_SCHEMA = "size long, fingerprint binary, signature binary, parity binary"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BATCH = 2**22
_SHINGLES_PER_CHUNK = 1024


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    """Return the ``width``-word shingles, lowercasing ASCII only. A shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def sketch_texts(texts: DataFrame, width: int, num_hashes: int) -> DataFrame:
    """Replace ``text`` with sketches of its :func:`shingle_set`, built from 64-bit shingle hashes.

    - ``size`` is the number of shingles. If it is 0, ``signature`` and ``parity`` are null.
    - ``fingerprint`` is a 128-bit hash that is equal for identical sets.
    - ``signature`` keeps 8 bits of each of ``num_hashes`` MinHash values (Li and König, 2010).
    - ``parity`` has one bit per hash bin, set if the bin holds an odd number of shingles. The
      Hamming distance between two of these is a lower bound on the sets' symmetric difference.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(num_hashes)
        ]
        permutations = np.array(odd_multipliers, np.uint32)
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            shingle_hashes = _iter_shingle_hashes(batch["text"], width)
            sketches = [
                _compute_sketch(hashes, permutations) for hashes in shingle_hashes
            ]
            result = batch.drop_columns("text")
            for field, values in zip(_SKETCH_ARROW_SCHEMA, zip(*sketches)):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return texts.mapInArrow(
        sketch_partition, f"{texts.drop('text').schema.toDDL()}, {_SKETCH_SCHEMA}"
    )


def _iter_shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's shingles."""
    words = split_words(texts)
    terms = words.terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[
        words.codes
    ]
    for doc_word_hashes in np.split(word_hashes, words.starts[1:-1]):
        hashes = doc_word_hashes[: max(len(doc_word_hashes) - width, 0) + 1].copy()
        for offset in range(1, min(width, len(doc_word_hashes))):
            hashes *= _GOLDEN_RATIO
            hashes += doc_word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_sketch(hashes: np.ndarray, permutations: np.ndarray) -> tuple:
    if not len(hashes):
        return 0, b"", None, None
    hashes32 = (hashes >> 32).astype(np.uint32)
    min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), _SHINGLES_PER_CHUNK):
        permuted = permutations[:, None] * hashes32[start : start + _SHINGLES_PER_CHUNK]
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    signature = (min_hashes * _GOLDEN_RATIO >> 56).astype(np.uint8)
    num_bins = 8 * PARITY_BYTES
    parity = np.packbits(
        np.bincount(hashes32 % num_bins, minlength=num_bins).astype(np.uint8) & 1
    )
    return (
        len(hashes),
        xxhash.xxh3_128_digest(hashes),
        signature.tobytes(),
        parity.tobytes(),
    )
