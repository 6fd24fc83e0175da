"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept n_words group x0 id size salt root original row length offset sequence_id spans listed"
    " count segment term position license content payload tie part start"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree\n",
    "Élan ÉLAN İ ß \N{PEAR}\N{PEAR} e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x",
    "nul\x00inside and\N{NO-BREAK SPACE}no break\N{LINE SEPARATOR}here \x1c \x85 end",
    "漢字だけの文。\N{IDEOGRAPHIC SPACE} 漢字 , Слово  слово.\n\n",
    "it's we'll <|endoftext|>  <|startoftext|>x 12.5%, a!!b ?!\n \n",
    "same line\nsame line\n\nsame line \nsame line",
]

_SYLLABLES = "ba ce di fo gu han jel kim lo mu ner pas qui ros tu ver".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    """Generate ``count`` random words, grouped into sentences and lines."""
    sentences, remaining_words = [], words(rng, count)
    while remaining_words:
        size = rng.randint(4, 14)
        sentences.append(
            " ".join(remaining_words[:size]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        del remaining_words[:size]
    return "".join(sentences).rstrip()


def make_edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with nulls, empty and long texts, duplicate rows and IDs."""
    rng = Random(11)
    duplicate_text = generate_text(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, long_words),
        "x" * 100_000,
        duplicate_text,
        duplicate_text,
    ]
    return [
        *enumerate(texts),
        (50, duplicate_text),
        (50, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (-7, "one"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return frame(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
