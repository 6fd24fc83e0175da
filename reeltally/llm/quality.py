"""Flag documents whose text statistics are outliers for their language and source.

Implemented entirely in Spark SQL. The text is scanned once; later steps use only its statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.binding import let
from reeltally.llm.robust import RobustCovarianceEstimator, chi_square_quantile
from reeltally.scratch import save_step

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3

# Maps each statistic, transformed to be roughly normal, to its minimum standard deviation.
# Variation on this scale is always tolerated, however homogeneous a document's group is.
FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_non_letters / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash and position are packed into one long, and sorting these finds candidate
    duplicates cheaply. Only the candidates are then compared by their text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_NGRAM_SIZE)]

    def pack_ngram(pos: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    def find_duplicates(items: Column, key) -> Column:
        def filter_adjacent_duplicates(sorted_items: Column) -> Column:
            return F.filter(
                sorted_items,
                lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
                | (key(item) == key(F.get(sorted_items, i + 1))),
            )

        return let(F.sort_array(items), filter_adjacent_duplicates)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), pack_ngram)
    candidates = find_duplicates(hashes, lambda packed: F.shiftright(packed, 32))
    positions = find_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["place"]
    covered = F.transform(
        positions, lambda pos: F.array(*(pos + i for i in range(_NGRAM_SIZE)))
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > _NGRAM_SIZE, count).otherwise(0)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by :data:`FEATURES`. All counts are 0 for null text."""
    text = F.coalesce(text, F.lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def evaluate_quality(
    documents: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-6,
    features: Mapping[str, float] = FEATURES,
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept`` and robust ``distance``.

    A document fails the base rules if it has too few words (including null or empty text) or too
    many repeated words; its distance is then null. Other documents are kept unless their squared
    Mahalanobis distance from their group exceeds the chi-square cutoff for ``false_positive_rate``.

    Null is treated as a regular language or source. Duplicates count once when fitting their group
    and get the same result. A group too small for outlier detection falls back to a coarser one by
    dropping trailing ``group_by`` columns: first to its language, then to the whole corpus.
    Outliers go undetected only if the corpus itself is that small. Null and duplicate ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    estimator = RobustCovarianceEstimator(len(features))
    group_keys = (
        F.xxhash64(F.to_json(F.struct(F.lit(depth), *group_by[:depth])))
        for depth in range(len(group_by), -1, -1)
    )
    counts = F.inline(F.array(compute_text_statistics(F.col("text"))))
    statistics = save_step(
        documents.select("doc_id", F.array(*group_keys).alias("groups"), counts)
    )
    is_short = F.col("n_words") < max(min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    points = statistics.withColumn("base_failed", is_short | is_repetitive).withColumns(
        {
            name: F.expr(f"IF(base_failed, NULL, {feature} / {scale}d)")
            for name, (feature, scale) in zip(estimator.coordinates, features.items())
        }
    )
    scored = estimator.with_peer_distances(points)
    is_inlier = F.col("squared_distance") <= chi_square_quantile(
        1 - false_positive_rate, len(features)
    )
    return scored.select(
        *statistics.drop("groups").columns,
        "base_failed",
        (~F.col("base_failed") & is_inlier).alias("kept"),
        F.sqrt(F.abs("squared_distance")).alias("distance"),
    )
