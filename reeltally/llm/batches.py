"""Helpers for processing Arrow batches of text within a task using bounded memory."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.memory import release_unused_memory

# Fixed per-row overhead, so that batches of empty texts also reach the size limit.
_ROW_BYTES = 32


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices that exceed ``limit`` by less than the size of their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch, preserving order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        offsets, start = sizes_to_offsets(sizes), 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - buffered_bytes
                    )
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            buffered_bytes += offsets[stop] - offsets[start]
            start = stop
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
                release_unused_memory()
    if buffered:
        yield pa.concat_batches(buffered)
        release_unused_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, treating nulls as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as an Arrow binary array, split at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words.

    ``codes[starts[i]:starts[i + 1]]`` holds the words of text ``i`` as indices into ``terms``.
    """

    terms: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> EncodedWords:
    """Lowercase ASCII letters and split on ASCII whitespace and any extra ASCII ``separators``."""
    data, offsets = flatten_bytes(texts)
    translation = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(translation), np.uint8), offsets
    )
    trimmed = pc.ascii_trim_whitespace(normalized.view(pa.large_string()))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    counts = pc.list_value_length(words).fill_null(0).to_numpy()
    return EncodedWords(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        sizes_to_offsets(counts),
    )
