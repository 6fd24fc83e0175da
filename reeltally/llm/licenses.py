"""License detection for files across many repositories, using only Spark SQL.

License-related passages are matched to templates by the cosine similarity of their sparse TF-IDF
vectors. A file without its own notice inherits from the nearest folder with a license file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.binding import let
from reeltally.llm.frames import broadcast_or_salted_join
from reeltally.llm.license_texts import PROPRIETARY_LICENSE, TEMPLATES, VARIANT_OF
from reeltally.operators.rows import last_per_key
from reeltally.operators.skew import skew_safe_join
from reeltally.scratch import save_step

_LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*|\.(?:lesser|md|rst|txt))?$"
)
# The words of a phrase may be separated by line breaks and comment markers.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights\W++reserved|public\W++domain|hereby\W++granted"
    r"|redistribution\W++and\W++use"
)
# The conditions that follow a license grant may not contain a license keyword.
_KEYWORD_OR_CONDITION_PATTERN = (
    rf"{_LICENSE_KEYWORD_PATTERN}|above\W++copyright|endorse\W++or\W++promote"
)
_TITLE = r"(?imd)^.*licen[cs]e\W++version [0-9].*+"
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?){2,}+"
# An unterminated block matches to the end of the input, which avoids rescanning text.
_DELIMITED_BLOCKS = [
    rf"(?s){opening}.*?(?:{closing}|\z)"
    for opening, closing in (
        (r"/\*", r"\*/"),
        ("<!--", "-->"),
        ('"{3}', '"{3}'),
        ("'{3}", "'{3}"),
    )
]
# A line without a letter or digit, such as a bare comment marker, counts as blank.
_PARAGRAPH = r"(?md)(?:^[^\p{L}\p{N}\n]*+.++\n?)++"
# Copyright years and holders are irrelevant to the license terms.
_COPYRIGHT_CLAIM = r"(?:copyright|©) ?(?:\(c\)|©)? ?[0-9]{4}[^.\n]*+"
_TERM = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"

_FILE_KEY = ["doc_id", "path"]
_MATCH_RANKING_COLUMNS = ["grants", "similarity", "license"]
_MATCH_ROW_BYTES = 96


def extract_license_passages(text: Column, is_license_file: Column) -> Column:
    """Extract license-related lines, titles, paragraphs, comments and whole license files.

    Adjacent paragraphs of license terms are also merged, regardless of the surrounding text.
    """

    def append_merged_paragraphs(paragraphs: Column) -> Column:
        clauses = F.transform(
            paragraphs, lambda p: F.when(p.rlike(_KEYWORD_OR_CONDITION_PATTERN), p)
        )
        return F.concat(
            paragraphs, _find_all(F.array_join(clauses, "", "\n"), _PARAGRAPH)
        )

    candidates = F.concat(
        F.split(text, "\n"),
        let(_find_all(text, _PARAGRAPH), append_merged_paragraphs),
        *(
            _find_all(text, pattern)
            for pattern in (_TITLE, _COMMENT_BLOCK, *_DELIMITED_BLOCKS)
        ),
        F.array(F.when(is_license_file, text)),
    )
    passages = F.transform(
        F.filter(candidates, lambda p: p.rlike(_LICENSE_KEYWORD_PATTERN)),
        _trim_whitespace,
    )
    return F.when(
        text.rlike(_LICENSE_KEYWORD_PATTERN), F.array_distinct(passages)
    ).otherwise(F.array())


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def _count_terms(text: Column) -> Column:
    """Return a ``term`` and ``count`` struct for each hashed unigram and bigram in the text."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.transform(
            F.concat(words, F.array_compact(bigrams)), lambda term: F.xxhash64(term)
        )

    def run_length_encode(terms: Column) -> Column:
        def to_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    terms[end - 1].alias("term"),
                    (end - F.zeroifnull(F.get(run_ends, i - 1))).alias("count"),
                ),
            )

        boundaries = F.transform(
            terms, lambda t, i: F.when(~t.eqNullSafe(F.get(terms, i + 1)), i + 1)
        )
        return let(F.array_compact(boundaries), to_term_counts)

    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(
        F.regexp_replace(normalized, _COPYRIGHT_CLAIM, " "), F.lit(_TERM), 0
    )
    return let(F.sort_array(let(words, hash_ngrams)), run_length_encode)


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the hash ``key``, closest ``license`` and ``similarity`` of each distinct ``text``.

    Document frequencies are computed over all distinct passages and the templates. Texts that
    share no term with any template are dropped.
    """
    template_structs = F.arrays_zip(
        *(F.lit(list(column)) for column in zip(*templates))
    )
    template_texts = (
        passages.sparkSession.range(1)
        .select(F.inline(template_structs))
        .toDF("license", "text")
    )
    corpus = (
        passages.select("text")
        .unionByName(template_texts, allowMissingColumns=True)
        .distinct()
    )
    key = F.xxhash64("text", "license")
    terms = _count_terms(F.col("text"))
    texts = save_step(corpus.select(key.alias("key"), "license", terms.alias("terms")))

    # Most terms have a document frequency of 1, so omit them and default to 1 after the join.
    doc_freqs = (
        texts.select(F.inline("terms"))
        .groupBy("term")
        .agg(F.count("*").alias("spread"))
    )
    doc_freqs = save_step(doc_freqs.filter("spread > 1"))
    tfidf_expr = (
        f"(1 + ln(count)) * (1 + ln({1 + texts.count()} / (1 + coalesce(spread, 1))))"
    )

    def compute_tfidf(condition: str) -> DataFrame:
        term_counts = texts.filter(condition).select(
            "key", "license", F.inline("terms")
        )
        return broadcast_or_salted_join(
            term_counts, doc_freqs, "term", ["key"], "left"
        ).withColumn("weight", F.expr(tfidf_expr))

    # Safe to broadcast: the size is bounded by the caller's template list.
    inverted_index = (
        compute_tfidf("license IS NOT NULL")
        .selectExpr(
            "*", "weight / sqrt(sum(weight * weight) OVER (PARTITION BY key)) AS factor"
        )
        .groupBy("term")
        .agg(
            F.expr("collect_list(struct(key AS template, license, factor)) AS partners")
        )
    )
    # A null template entry yields each vector's dot product with itself, i.e. its squared norm.
    self_entry = "struct(bigint(NULL) AS template, license, weight AS factor)"
    return (
        compute_tfidf("license IS NULL")
        .join(F.broadcast(inverted_index), "term", "left")
        .selectExpr(
            "key",
            "weight",
            f"inline(array_append(coalesce(partners, array()), {self_entry}))",
        )
        .groupBy("key", "template", "license")
        .agg(F.expr("sum(weight * factor) AS product"))
        .groupBy("key")
        .agg(
            F.expr("sqrt(max(product) FILTER (WHERE template IS NULL)) AS length"),
            F.expr(
                "max(struct(round(product, 9) AS product, license))"
                " FILTER (WHERE template IS NOT NULL) AS best"
            ),
        )
        .selectExpr(
            "key", "best.license", "round(best.product / length, 6) AS similarity"
        )
        .dropna()
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``repo`` and ``path`` with the license of its ``text``.

    ``basis`` is ``own`` if any passage in the file reaches ``min_similarity``. Otherwise it is
    ``inherited`` from the nearest folder with a matching license file, or ``none``, with a null
    ``license`` and ``similarity``. ``license_path`` is the file that supplied the match. A license
    grant ranks above a reservation of rights, and a match on a whole license file ranks above a
    partial match. ``similarity`` is the score of the license's best passage, and ties go to the
    last license and path alphabetically. A null text is treated as empty, a null ``repo`` as a
    separate repository, and a null ``path`` as a file in the root folder. Null ids, duplicate ids
    and duplicate rows pass through, other columns are ignored, and empty input gives empty output.
    """
    summaries = save_step(_summarize_files(files))
    best_matches = _find_best_matches(summaries, templates, min_similarity)
    match_struct = F.struct(
        *_MATCH_RANKING_COLUMNS, F.col("path").alias("license_path")
    )
    file_matches = broadcast_or_salted_join(
        summaries.drop("passages", "whole"),
        best_matches,
        "notices",
        _FILE_KEY,
        "left",
        _MATCH_ROW_BYTES,
    )
    file_matches = file_matches.withColumn(
        "own", F.when(F.col("license").isNotNull(), match_struct)
    )
    return (
        skew_safe_join(
            file_matches,
            _resolve_inherited_licenses(file_matches),
            ["folder"],
            _FILE_KEY,
            "left",
        )
        .withColumn("finding", F.coalesce("own", "inherited"))
        .selectExpr(
            "doc_id",
            "repo",
            "path",
            "finding.license",
            "IF(finding IS NULL, 'none', IF(own IS NULL, 'inherited', 'own')) AS basis",
            "finding.similarity",
            "finding.license_path",
        )
    )


def _summarize_files(files: DataFrame) -> DataFrame:
    """Extract each file's location, ``passages`` and, for license files, text hash ``whole``.

    ``notices`` is the hash of ``passages`` and ``whole``.
    """
    path_parts = F.array_remove(F.split(F.coalesce("path", F.lit("")), "/"), "")
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE)
    return files.select(
        "doc_id",
        "repo",
        "path",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "folders"
        ),
        is_license_file.alias("is_license_file"),
        extract_license_passages(F.col("text"), is_license_file).alias("passages"),
        F.when(is_license_file, F.xxhash64(_trim_whitespace(F.col("text")))).alias(
            "whole"
        ),
    ).withColumns(
        {
            "notices": F.xxhash64("passages", "whole"),
            "folder": _folder_key(F.col("folders")),
        }
    )


def _find_best_matches(
    summaries: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the top-ranked ``license`` across the passages of each distinct ``notices`` hash."""
    passages = summaries.select("notices", "whole", F.explode("passages").alias("text"))
    matches = match_templates(passages, templates).filter(
        F.col("similarity") >= min_similarity
    )
    passage_keys = passages.select(
        "notices", "whole", F.xxhash64("text").alias("key")
    ).distinct()
    scored = broadcast_or_salted_join(
        passage_keys, save_step(matches), "key", ["notices"], row_bytes=_MATCH_ROW_BYTES
    )
    with_family = scored.withColumn("family", F.col("license")).replace(
        VARIANT_OF, subset="family"
    )
    ranked = with_family.select(
        "notices",
        "license",
        "similarity",
        (F.col("license") != PROPRIETARY_LICENSE).alias("grants"),
        F.expr("any(key <=> whole)")
        .over(Window.partitionBy("notices", "family"))
        .alias("wholly"),
    )
    order_by = ["grants", "wholly", "similarity", "license"]
    return save_step(last_per_key(ranked, ["notices"], order_by).drop("wholly"))


def _folder_key(path_parts: Column) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct("repo", path_parts.alias("names")))))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Map each ``folder`` to the best license file match in the nearest folder at or above it."""
    licensed_folders = (
        files.filter("is_license_file AND own IS NOT NULL")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max("own").alias("inherited"))
    )
    ancestor_key = _folder_key(F.slice("folders", 1, F.col("depth")))
    ancestors = (
        files.select("folder", "repo", "folders")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folders"))))
        .select("folder", "depth", ancestor_key.alias("ancestor"))
    )
    licensed_ancestors = skew_safe_join(
        save_step(ancestors), licensed_folders, ["ancestor"], ["folder"]
    ).drop("ancestor")
    return save_step(
        last_per_key(licensed_ancestors, ["folder"], ["depth"]).drop("depth")
    )
