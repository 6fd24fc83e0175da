"""Corpus operators exposed as functions of ``(spark, data_dir)``, each processing a full table.

Large values, such as token ids and span lists, are reported as digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.decontamination import find_contamination
from reeltally.llm.main_text import extract_main_text, fit_weights, label_by_markup
from reeltally.llm.near_duplicates import NearDuplicates
from reeltally.llm.packing import tokenize_and_chunk, pack_chunks
from reeltally.llm.personal_data import find_personal_data, fit_span_classifier
from reeltally.llm.phrase_index import PhraseIndex
from reeltally.llm.quality import evaluate_quality
from reeltally.llm.secret_scan import find_secrets
from reeltally.llm.tables import read_benchmark, read_documents, read_pages
from reeltally.llm.token_shards import read_token_shards, write_token_shards
from reeltally.llm.tokenizing import resolve_tokenizer_path
from reeltally.llm.warc import list_records, read_records, write_archive
from reeltally.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality with base rules and outlier detection per language and source."""
    return evaluate_quality(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 80 percent."""
    return NearDuplicates(width=4).group(read_documents(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Pack chunks of ``documents`` into training sequences, with a checksum of their token ids."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    chunks = tokenize_and_chunk(
        documents, tokenizer_path, end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the passwords, keys and tokens in every document."""
    return _build_span_report(
        find_secrets(read_documents(spark, data_dir)), ["assign", "access", "hex"]
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, then read back and summarize each one."""
    path = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_shards(read_documents(spark, data_dir), path, tokenizer_path, end_id=2)
    return (
        read_token_shards(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    index = PhraseIndex(spark, new_scratch_path(spark, "postings"))
    index.build(read_documents(spark, data_dir))
    return find_contamination(index, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans (addresses, numbers and names) in every document."""
    documents = read_documents(spark, data_dir)
    detections = find_personal_data(documents, fit_span_classifier(documents))
    return _build_span_report(detections, ["email", "ip", "card", "phone"])


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back and summarize each record."""
    path = new_scratch_path(spark, "archive")
    write_archive(read_pages(spark, data_dir), path)
    records = read_records(list_records(spark, path), path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies it."""
    pages = read_pages(spark, data_dir)
    texts = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the ``spans`` of ``base_kinds``; serialize all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
