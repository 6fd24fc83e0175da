"""Measure benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.binding import let
from reeltally.llm.phrase_index import PhraseIndex, extract_words


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's word n-grams. An item shorter than ``ngram_size`` yields one phrase."""

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, ngram_size), " ")
        )

    return benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("phrase_id"),
        F.explode(let(extract_words(F.col("text")), build_ngrams)).alias("text"),
    )


def find_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` per document.

    ``n_hit`` counts the words of an indexed document covered by an n-gram from a benchmark item's
    ``text``; overlapping matches count each word once. ``items`` holds the distinct matching
    ``item_id`` values as sorted strings, with null mapped to the empty string. A document is
    ``contaminated`` if it has hits and they cover at least ``min_percent`` percent of its words.
    ``slop`` allows n-grams to match with slightly displaced words. Null and empty texts have no
    words in either input, an empty benchmark matches nothing, and other benchmark columns are
    ignored.
    """

    def span_positions(span: Column) -> Column:
        return F.sequence(span["position"], span["position"] + span["length"] - 1)

    matches = index.find(extract_benchmark_ngrams(benchmark, ngram_size), slop)
    hits = matches.groupBy("segment", "ordinal").agg(
        F.collect_set(F.struct("position", "length")).alias("spans"),
        F.sort_array(F.collect_set("phrase_id")).alias("items"),
    )
    hit_positions = F.array_distinct(F.flatten(F.transform("spans", span_positions)))
    n_hit = F.zeroifnull(
        F.array_size(F.filter(hit_positions, lambda pos: pos < F.col("n_words")))
    )
    return (
        index.documents()
        .join(hits, ["segment", "ordinal"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent:d} * n_words"),
        )
    )
