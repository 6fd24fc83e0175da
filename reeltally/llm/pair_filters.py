"""Task-side filters for near-duplicate pairs: sketch-based pruning, then exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa

from reeltally.llm.batches import flatten_bytes
from reeltally.llm.memory import iter_with_memory_release
from reeltally.llm.minhash import shingle_set

Batches = Iterator[pa.RecordBatch]

_PAIRS_PER_CHUNK = 2**13


@dataclass(frozen=True)
class _Sketches:
    """Document sketches stored as NumPy arrays, with one row per document."""

    sizes: np.ndarray
    signatures: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, sketches: pa.StructArray) -> "_Sketches":
        sizes, *blobs = sketches.flatten()
        signatures, parities = (
            flatten_bytes(blob)[0].reshape(len(sizes), -1) for blob in blobs
        )
        return cls(sizes.to_numpy(), signatures, parities.view(np.uint64))

    def take(self, indices: np.ndarray) -> "_Sketches":
        return _Sketches(
            self.sizes[indices], self.signatures[indices], self.parities[indices]
        )


@dataclass(frozen=True)
class PairFilter:
    """Filters document pairs by signature distance and Jaccard similarity.

    A pair matches if its signatures are within Hamming distance ``radius`` and its ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` percent.
    """

    width: int
    percent: int
    radius: int

    def plausible(self, batches: Batches) -> Batches:
        """Yield ``(first, second)`` pairs not pruned by ``first_sketch`` and ``second_sketch``."""
        for batch in iter_with_memory_release(batches):
            left = _Sketches.of(batch["first_sketch"])
            right = _Sketches.of(batch["second_sketch"])
            within_radius = self._are_near(left.signatures, right.signatures)
            pairs = batch.select(["first", "second"])
            yield pairs.filter(within_radius & (self._margin(left, right) >= 0))

    def likeliest(self, batches: Batches, partners: int) -> Batches:
        """Yield the top ``partners`` candidates per ``tile`` member; ``has_more`` flags truncation.

        A tile holds the sorted ``block``, ``id``, ``root`` and ``sketch`` entries of one or two
        blocks of a ``hub``. With two blocks, only cross-block pairs are generated. Members with
        the same root are never paired.
        """
        for batch in iter_with_memory_release(batches):
            tile_pairs = [
                self._search_tile(tile.values, partners) for tile in batch["tile"]
            ]
            hubs = np.repeat(
                batch["hub"].to_numpy(), [len(pairs[0]) for pairs in tile_pairs]
            )
            columns = [*map(np.concatenate, zip(*tile_pairs)), hubs]
            yield pa.record_batch(columns, ["first", "second", "has_more", "hub"])

    def confirmed(self, batches: Batches) -> Batches:
        """Yield ``(first, second)`` pairs that meet the Jaccard similarity threshold.

        The exact similarity is computed from ``first_text`` and ``second_text``.
        """
        get_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=self.width))

        def is_similar(first_text: pa.Scalar, second_text: pa.Scalar) -> bool:
            left = get_shingles(first_text.as_py())
            right = get_shingles(second_text.as_py())
            n_shared = len(left & right)
            return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

        for batch in iter_with_memory_release(batches):
            mask = list(map(is_similar, batch["first_text"], batch["second_text"]))
            yield batch.select(["first", "second"]).filter(mask)

    def _are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=-1, dtype=np.uint16) <= self.radius

    def _margin(self, left: _Sketches, right: _Sketches) -> np.ndarray:
        """Score pairs using a lower bound on the size of their symmetric difference.

        A pair with a negative margin cannot meet the similarity threshold.
        """
        parity_diff = np.bitwise_count(left.parities ^ right.parities).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(parity_diff, np.abs(left.sizes - right.sizes))
        threshold = (100 - self.percent) * (left.sizes + right.sizes)
        return threshold - (100 + self.percent) * min_diff

    def _near_pairs(self, blocks: np.ndarray, signatures: np.ndarray) -> np.ndarray:
        left_end = np.searchsorted(blocks, blocks[0], side="right")
        right_start = np.searchsorted(blocks, blocks[-1])
        step = max(1, _PAIRS_PER_CHUNK // len(blocks))
        pairs = []
        for row in range(0, left_end, step):
            column = max(right_start, row)
            left = signatures[row : min(row + step, left_end), None]
            pairs.append(
                np.argwhere(self._are_near(left, signatures[column:])) + (row, column)
            )
        return np.concatenate(pairs).T

    def _search_tile(
        self, tile: pa.StructArray, partners: int
    ) -> tuple[np.ndarray, ...]:
        *id_columns, sketch_column = tile.flatten()
        blocks, ids, roots = (column.to_numpy() for column in id_columns)
        sketches = _Sketches.of(sketch_column)
        left, right = self._near_pairs(blocks, sketches.signatures)
        is_eligible = (left < right) & (roots[left] != roots[right])
        left = left[is_eligible]
        right = right[is_eligible]

        margin = np.empty(len(left), np.int64)
        for start in range(0, len(left), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            margin[chunk] = self._margin(
                sketches.take(left[chunk]), sketches.take(right[chunk])
            )
        candidates = np.flatnonzero(margin >= 0)
        order = candidates[np.lexsort((-margin[candidates], left[candidates]))]
        left, right = left[order], right[order]
        is_top_k = np.arange(len(left)) - np.searchsorted(left, left) < partners
        has_more = np.bincount(left)[left] > partners
        return ids[left[is_top_k]], ids[right[is_top_k]], has_more[is_top_k]
