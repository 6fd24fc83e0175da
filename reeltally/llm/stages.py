"""Corpus cleaning pipeline stages, each a function of ``(spark, documents, data_dir)``.

Every stage but the last preserves its input columns, and empty input produces empty output. Rows
are filtered by ``doc_id``, so rows that share an id are removed together. A row with a null id is
evaluated under a surrogate key derived from its text, and its id stays null in the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.decontamination import find_contamination
from reeltally.llm.frames import semi_join_ids, anti_join_ids
from reeltally.llm.near_duplicates import NearDuplicates
from reeltally.llm.personal_data import fit_span_classifier, redact_personal_data
from reeltally.llm.phrase_index import PhraseIndex
from reeltally.llm.plans import packing_layout
from reeltally.llm.quality import evaluate_quality
from reeltally.llm.tables import read_benchmark
from reeltally.scratch import save_step, new_scratch_path


def _doc_id_or_surrogate() -> Column:
    """Return ``doc_id`` or, if null, a surrogate large enough that real ids win deduplication."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + 2**62
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def _fill_missing_doc_ids(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_id", _doc_id_or_surrogate())


def _drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return anti_join_ids(
        documents, _doc_id_or_surrogate(), save_step(rejected.select("doc_id"))
    )


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by :func:`evaluate_quality`, including null and empty texts."""
    return _drop_rejected(
        documents, evaluate_quality(_fill_missing_doc_ids(documents)).filter("NOT kept")
    )


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    If several rows share that id, the one whose text was used for comparison is kept. Texts
    without words are never treated as near duplicates.
    """
    with_ids = _fill_missing_doc_ids(documents)
    near_duplicates = NearDuplicates().group(with_ids).filter("NOT kept")
    retained = _drop_rejected(documents, near_duplicates)
    duplicate_ids = save_step(
        with_ids.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if not duplicate_ids.count():
        return retained
    first_row = F.min_by(
        F.struct("*"), F.struct(F.xxhash64("text"), F.to_json(F.struct("*")))
    )
    deduplicated = (
        semi_join_ids(retained, _doc_id_or_surrogate(), duplicate_ids)
        .groupBy(_doc_id_or_surrogate())
        .agg(first_row.alias("row"))
    )
    return anti_join_ids(retained, _doc_id_or_surrogate(), duplicate_ids).union(
        deduplicated.select("row.*")
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose overlap with the benchmark in ``data_dir`` reaches 5% of their words.

    Null and empty texts are kept.
    """
    index = PhraseIndex(spark, new_scratch_path(spark, "postings"))
    index.build(_fill_missing_doc_ids(documents))
    contamination = find_contamination(index, read_benchmark(spark, data_dir))
    return _drop_rejected(documents, contamination.filter("contaminated"))


def mask_personal_data(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags, keeping every row and updating ``n_chars`` where the text changes."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    masked = redact_personal_data(rows, fit_span_classifier(rows))
    columns = {name: F.col("row")[name] for name in documents.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        is_changed = F.col("text") != F.col("row.text")
        columns["n_chars"] = F.when(is_changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return masked.select(*(value.alias(name) for name, value in columns.items()))


def pack_into_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return each document chunk's packed position. Null or empty text is just an end token."""
    return packing_layout(documents)
