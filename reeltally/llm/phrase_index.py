"""A positional inverted index over a corpus, for exact phrase and proximity searches.

The corpus is split into segments of bounded size, with word positions numbered consecutively
within each segment. The index is a Parquet table with the ``positions`` of each ``term`` in each
``segment``, so even the most frequent term's posting list is evenly distributed, and building the
index needs no shuffle. The empty term's row stores a segment's document ids and start positions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.batches import (
    EncodedWords,
    rebatch_by_bytes,
    slice_by_size,
    split_words,
    sizes_to_offsets,
)
from reeltally.llm.memory import release_unused_memory, limit_arrow_batch_bytes
from reeltally.scratch import save_step

# Words are runs of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

_POSTINGS_SCHEMA = (
    "segment long, term string, positions array<int>, doc_ids array<long>"
)
_MATCH_SCHEMA = "segment long, ordinal long, doc_id long, phrase_id string, position long, length long"
_CANDIDATES_PER_CHUNK = 2**20


def extract_words(text: Column) -> Column:
    """Split ``text`` on the index's word boundaries, preserving case. Null yields no words."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored at ``path``. Only ASCII letters are lowercased.

    Each indexed row is a document identified by its ``segment`` and its ``ordinal`` within that
    segment, so rows with null or duplicate ids remain distinct. Null or empty text has no words,
    and empty input produces an empty index.
    """

    spark: SparkSession
    path: str

    def build(self, documents: DataFrame, segment_bytes: int = 2**23) -> None:
        """Index the full ``text`` of each row under its ``doc_id``, ignoring other columns."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                rebatch_by_bytes(batches, "text", segment_bytes), first_segment
            ):
                yield _build_postings(segment, batch)

        texts = documents.select(F.col("doc_id").cast("long"), "text")
        # Positions are unique within a segment, so dictionary encoding would only add overhead.
        writer = texts.mapInArrow(index_partition, _POSTINGS_SCHEMA).write.option(
            "parquet.enable.dictionary", False
        )
        with limit_arrow_batch_bytes(self.spark):
            writer.parquet(self.path, compression="zstd")

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` of every document."""
        doc_stats = F.transform(
            "doc_ids",
            lambda doc_id, i: F.struct(
                i.cast("long").alias("ordinal"),
                doc_id.alias("doc_id"),
                (F.col("positions")[i + 1] - F.col("positions")[i])
                .cast("long")
                .alias("n_words"),
            ),
        )
        return (
            self._postings()
            .filter(F.col("term") == "")
            .select("segment", F.inline(doc_stats))
        )

    def find(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = 2**23
    ) -> DataFrame:
        """Return every occurrence of each ``text`` in ``phrases``, labelled with its ``phrase_id``.

        Each result row holds the document, the ``position`` of the phrase's first word in it, and
        the phrase's ``length`` in words. Each subsequent word may be up to ``slop`` positions from
        its exact-match position. Phrases without words match nothing, and duplicate phrase rows
        are dropped. Any number of phrases can be searched, in blocks of about ``block_bytes``.
        """
        distinct_phrases = phrases.select(
            F.col("phrase_id").cast("string"), "text"
        ).distinct()
        saved_phrases = save_step(distinct_phrases)
        row_bytes = F.octet_length(F.concat_ws(" ", "phrase_id", "text"))
        n_blocks = max(
            1,
            math.ceil(
                (saved_phrases.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes
            ),
        )
        block_id = F.pmod(F.xxhash64("phrase_id", "text"), n_blocks)
        matches = [
            self._find_block(saved_phrases.filter(block_id == i).toArrow(), slop)
            for i in range(n_blocks)
        ]
        return reduce(DataFrame.union, matches)

    def _find_block(self, phrases: pa.Table, slop: int) -> DataFrame:
        words = split_words(phrases["text"].combine_chunks(), _SEPARATORS)
        broadcast_phrases = self.spark.sparkContext.broadcast(
            (phrases["phrase_id"], vars(words))
        )

        def search(segment_postings: pa.Table) -> pa.Table:
            phrase_ids, fields = broadcast_phrases.value
            matches = _search_segment(
                segment_postings, phrase_ids, EncodedWords(**fields), slop
            )
            release_unused_memory()
            return matches

        terms = pa.table({"term": pa.concat_arrays([pa.array([""]), words.terms])})
        postings = self._postings().join(
            F.broadcast(self.spark.createDataFrame(terms)), "term"
        )
        matches = save_step(
            postings.groupBy("segment").applyInArrow(search, _MATCH_SCHEMA)
        )
        broadcast_phrases.destroy()
        return matches

    def _postings(self) -> DataFrame:
        return self.spark.read.schema(_POSTINGS_SCHEMA).parquet(self.path)


def _build_postings(segment: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], _SEPARATORS)
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    sizes = np.concatenate([[len(words.starts)], np.bincount(words.codes)])
    positions = np.concatenate([words.starts, sorted_keys]).astype(np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(sizes), segment),
            "term": pa.concat_arrays([pa.array([""]), words.terms]),
            "positions": pa.ListArray.from_arrays(sizes_to_offsets(sizes), positions),
            "doc_ids": pa.ListArray.from_arrays(
                np.concatenate([[0], np.full(len(sizes), len(batch))]), batch["doc_id"]
            ),
        }
    )


def _search_segment(
    postings: pa.Table, phrase_ids: pa.ChunkedArray, phrases: EncodedWords, slop: int
) -> pa.Table:
    metadata = postings.slice(pc.index(postings["term"], "").as_py(), 1)
    posting_lists = _PostingLists(
        postings["positions"], metadata["positions"][0].values.to_numpy()
    )
    term_list_ids = pc.index_in(
        phrases.terms, value_set=postings["term"].combine_chunks()
    )
    word_list_ids = (
        term_list_ids.fill_null(-1).to_numpy().astype(np.int64)[phrases.codes]
    )

    lengths = np.diff(phrases.starts)
    matches = [np.empty((2, 0), np.int64)]
    for length in np.unique(lengths[lengths > 0]).tolist():
        same_length_phrases = np.flatnonzero(lengths == length)
        list_ids = word_list_ids[
            phrases.starts[same_length_phrases, None] + np.arange(length)
        ]
        has_all_terms = (list_ids >= 0).all(axis=1)
        for rows, starts in posting_lists.intersect(list_ids[has_all_terms], slop):
            matches.append(np.stack([same_length_phrases[has_all_terms][rows], starts]))
    phrase_indices, match_starts = np.concatenate(matches, axis=1)
    ordinals = posting_lists.document_at(match_starts)
    return pa.table(
        {
            "segment": np.full(len(match_starts), metadata["segment"][0].as_py()),
            "ordinal": ordinals,
            "doc_id": metadata["doc_ids"][0].values.take(ordinals),
            "phrase_id": phrase_ids.take(phrase_indices),
            "position": match_starts - posting_lists.document_starts[ordinals],
            "length": lengths[phrase_indices],
        }
    )


class _PostingLists:
    """A subset of a segment's posting lists, as a sorted array of packed (list id, position)."""

    def __init__(self, positions: pa.ChunkedArray, document_starts: np.ndarray):
        self.document_starts = document_starts.astype(np.int64)
        self._sizes = pc.list_value_length(positions).to_numpy().astype(np.int64)
        self._firsts = sizes_to_offsets(self._sizes)
        key_prefixes = np.repeat(np.arange(len(self._sizes)) << 32, self._sizes)
        self._keys = np.append(
            key_prefixes | pc.list_flatten(positions).to_numpy(), 2**63 - 1
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, side="right") - 1

    def intersect(
        self, list_ids: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and start positions of matching phrases.

        Each row of ``list_ids`` holds one phrase's posting list ids. The rarest term generates
        candidate positions, and the other terms filter them in order of increasing frequency.
        """
        offsets = np.argsort(self._sizes[list_ids], axis=1, kind="stable")
        sorted_ids = np.take_along_axis(list_ids, offsets, axis=1)
        candidate_counts = self._sizes[sorted_ids[:, 0]] * (2 * slop + 1)
        for chunk in slice_by_size(candidate_counts, _CANDIDATES_PER_CHUNK):
            rows, starts = self._propose(sorted_ids[chunk, 0], offsets[chunk, 0], slop)
            rows += chunk.start
            # Recheck the rarest term last, as it may fall in a different document than the start.
            for rank in [*range(1, list_ids.shape[1]), 0]:
                is_match = self._holds(
                    sorted_ids[rows, rank], offsets[rows, rank], starts, slop
                )
                rows, starts = rows[is_match], starts[is_match]
            yield rows, starts

    def _propose(self, list_ids: np.ndarray, offsets: np.ndarray, slop: int):
        sizes = self._sizes[list_ids]
        rows = np.repeat(np.arange(len(list_ids)), sizes)
        key_indices = (
            np.arange(len(rows))
            + (self._firsts[list_ids] - sizes_to_offsets(sizes)[:-1])[rows]
        )
        exact_starts = (self._keys[key_indices] & 0xFFFFFFFF) - offsets[rows]
        starts = exact_starts[:, None] + np.arange(-slop, slop + 1)
        in_bounds = (starts >= 0) & (starts < self.document_starts[-1])
        packed = (rows[:, None] << 32 | starts)[in_bounds]
        return np.divmod(np.unique(packed) if slop else packed, 2**32)

    def _holds(
        self, list_ids: np.ndarray, offsets: np.ndarray, starts: np.ndarray, slop: int
    ):
        """Check each posting list for a position near ``starts + offsets`` in the same document."""
        ordinals = self.document_at(starts)
        tolerance = slop * (offsets > 0)
        min_pos = np.maximum(
            starts + offsets - tolerance, self.document_starts[ordinals]
        )
        max_pos = np.minimum(
            starts + offsets + tolerance, self.document_starts[ordinals + 1] - 1
        )
        next_keys = self._keys[np.searchsorted(self._keys, list_ids << 32 | min_pos)]
        return next_keys <= list_ids << 32 | max_pos
