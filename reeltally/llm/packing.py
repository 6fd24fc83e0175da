"""Packing of documents into fixed-capacity training sequences with little padding.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it
assigns a slot to the n-th chunk of each length, and is applied to the chunks with a join.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.batches import to_binary_array, rebatch_by_bytes, sizes_to_offsets
from reeltally.llm.frames import with_exclusive_prefix_sum
from reeltally.llm.memory import limit_arrow_batch_bytes
from reeltally.llm.packing_plan import Layout, plan_layouts
from reeltally.llm.tokenizing import BatchEncoder
from reeltally.scratch import save_step

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]
_TEXT_BYTES_PER_BATCH = 2**22


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split documents longer than ``capacity``.

    Each output row has ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in
    the document), ``length`` and ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text produces only ``end_id``. Every input row is a document, even if its id is null or
    duplicated. Other columns are ignored, and empty input gives empty output.
    """
    encoder = BatchEncoder(documents.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            token_ids, doc_offsets = encoder.encode(batch["text"], end_id)
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - sizes_to_offsets(chunk_counts)[doc_indices]
            )
            chunk_offsets = np.append(
                doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids, chunk_offsets).cast(pa.binary()),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset``, using few sequences.

    Every row, including duplicates, is assigned once and keeps its other columns; existing
    ``sequence_id`` and ``offset`` columns are replaced. Chunks of equal length are ordered
    deterministically by row values. Empty input gives empty output. Both columns are null if
    ``length`` is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    with limit_arrow_batch_bytes(spark):
        saved_chunks = save_step(chunks.drop("sequence_id", "offset"))
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    length_counts = dict(
        saved_chunks.filter(has_valid_length).groupBy("length").count().collect()
    )
    slots = _build_slot_table(spark, plan_layouts(length_counts, capacity))

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid_chunks = saved_chunks.filter(has_valid_length).select(
        "length", F.struct("*").alias("row")
    )
    valid_chunks = valid_chunks.withColumn("draw", F.xxhash64("row")).withColumn(
        "part", F.pmod("draw", num_partitions)
    )
    ranked = with_exclusive_prefix_sum(
        valid_chunks, ["length"], "part", "draw", F.lit(1), "rank"
    )
    packed_chunks = (
        ranked.join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return packed_chunks.unionByName(
        saved_chunks.filter(~has_valid_length), allowMissingColumns=True
    )


def _build_slot_table(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Map each length's rank ranges to sequence slots. The capacity bounds the row count."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            end_rank = next_rank[length] + copies * layout.sequences
            rows.append(
                (length, next_rank[length], end_rank, copies, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += copies * length
        sequence_id += layout.sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into each sequence's ``ids``, with their start ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["offset"].alias("offsets"),
    )
