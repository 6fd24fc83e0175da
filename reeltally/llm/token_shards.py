"""Store tokenized corpora as grammar-compressed binary shards with random access.

A shard file is little-endian and has the following layout:

- the header: ``RPR1``, the bytes per symbol, and the terminal, rule and document counts;
- two symbols per rule, then each rule's expansion length (64-bit in memory, 32 bits on disk);
- each document's id (64 bits), then a null mask with one byte per document (1 if the id is null);
- each document's start offset into the symbols, then the total symbol count (64 bits);
- the symbols.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.batches import to_binary_array, rebatch_by_bytes, sizes_to_offsets
from reeltally.llm.files import binary_folder, commit_index, read_index
from reeltally.llm.frames import with_exclusive_prefix_sum
from reeltally.llm.grammar import Grammar, compress
from reeltally.llm.tokenizing import TOKEN_ID, BatchEncoder

_MAGIC = b"RPR1"
_HEADER_FORMAT = "<4sIIII"
_INDEX_SCHEMA = (
    "file string, part long, number long, first_doc_id long, last_doc_id long,"
    " n_documents long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def encode_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Serialize a shard in which document ``i`` is ``token_ids[offsets[i]:offsets[i + 1]]``."""
    grammar, symbols, symbol_offsets = compress(token_ids, offsets)
    sections = [
        grammar.rules,
        grammar.rule_lengths.astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        symbol_offsets.astype("<i8"),
        symbols,
    ]
    sizes = (symbols.itemsize, grammar.terminals, len(grammar.rules), len(doc_ids))
    return struct.pack(_HEADER_FORMAT, _MAGIC, *sizes) + b"".join(
        map(np.ndarray.tobytes, sections)
    )


class Shard:
    """A shard reader that loads the grammar and document index eagerly and symbols on demand."""

    def __init__(self, file: pa.NativeFile):
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        magic, symbol_bytes, n_terminals, n_rules, n_documents = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        self._file = file
        self._kind = np.dtype(f"<u{symbol_bytes}")
        rules = self._read(self._kind, 2 * n_rules).reshape(-1, 2)
        self.grammar = Grammar(
            n_terminals, rules, self._read("<u4", n_rules).astype(np.int64)
        )
        self.doc_ids = pa.array(
            self._read("<i8", n_documents), mask=self._read(bool, n_documents)
        )
        self._symbol_starts = self._read("<i8", n_documents + 1)
        self._symbols_at = file.tell()

    def tokens(self, doc_idx: int, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` of the document at ``doc_idx`` in the shard."""
        symbols = self._symbols(doc_idx, doc_idx + 1)
        return self.grammar.expand_range(symbols, start, stop).astype(TOKEN_ID)

    def all_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and each document's start offset into them."""
        symbols = self._symbols(0, len(self.doc_ids))
        offsets = sizes_to_offsets(self.grammar.lengths(symbols))[self._symbol_starts]
        return self.grammar.expand(symbols).astype(TOKEN_ID), offsets

    def _symbols(self, start_doc_idx: int, end_doc_idx: int) -> np.ndarray:
        start, end = self._symbol_starts[[start_doc_idx, end_doc_idx]].tolist()
        self._file.seek(self._symbols_at + start * self._kind.itemsize)
        return self._read(self._kind, end - start)

    def _read(self, dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read(count * np.dtype(dtype).itemsize), dtype, count
        )


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 2**22,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write shards sorted by ``doc_id``.

    Each shard holds whole documents totalling about ``shard_text_bytes`` of text. Null or empty
    text produces only ``end_id``. Every row is written: null ids sort first, and ties on ``doc_id``
    are broken by a hash of the text. Other columns are ignored, and empty input produces a
    directory with no shards.
    """
    spark = documents.sparkSession
    encoder = BatchEncoder(spark, tokenizer_path)
    folder = binary_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, batch in enumerate(
            rebatch_by_bytes(batches, "text", shard_text_bytes)
        ):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            content = encode_shard(batch["doc_id"], token_ids, offsets)
            yield pa.record_batch(
                {
                    "file": [
                        folder.write(
                            f"shard-{partition_id:06}-{shard_idx:05}", ".rpr", content
                        )
                    ],
                    "part": [partition_id],
                    "number": [shard_idx],
                    "first_doc_id": batch["doc_id"][:1],
                    "last_doc_id": batch["doc_id"][-1:],
                    "n_documents": [len(batch)],
                    "n_tokens": [len(token_ids)],
                    "n_bytes": [len(content)],
                }
            )

    sort_keys = ["doc_id", "tie"]
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    commit_index(sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA), path)


def list_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's ``file``, ``doc_id`` range, sizes and global token offset ``start``."""
    shards = read_index(spark, path, _INDEX_SCHEMA)
    return with_exclusive_prefix_sum(
        shards, [], "part", "number", F.col("n_tokens"), "start"
    )


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The token ids are little-endian unsigned 32-bit integers.
    """
    folder = binary_folder(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(entry["file"]) as file:
                shard = Shard(file)
                token_ids, offsets = shard.all_tokens()
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets).cast(pa.binary()),
                }
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        list_shards(spark, path)
        .select("file", "start")
        .repartition(n_partitions, "file")
    )
    return shards.mapInArrow(read_partition, _DOCUMENT_SCHEMA)
