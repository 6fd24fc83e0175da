"""Main text extraction using a page's maximum-scoring subsequence of tokens.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words have positive scores and tags negative, so the best contiguous span is
where text is densest. Boilerplate inside that span, such as an ad between paragraphs, is removed.

Pages with a content marker element have their own weights. Weights for all other pages are
learned from the same labelled pages, with their semantic tags and names masked.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, product, starmap
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.frames import bounded_sample
from reeltally.llm.html_tokens import (
    CONTENT_TAGS,
    BOILERPLATE_TAG,
    BOILERPLATE_WORD,
    INLINE_TAGS,
    LINK_WORD,
    PLAIN_WORD,
    WRAPPER_TAG,
    PageTokenizer,
)

_WORD_FEATURES = (PLAIN_WORD, LINK_WORD, BOILERPLATE_WORD)
_PROSE_TAGS = (
    "blockquote dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header li ol p pre td th tr ul"
).split()
_CONTENT_MARKERS = [f"<{tag}>" for tag in sorted(CONTENT_TAGS)]
_MIN_WEIGHT = 0.001

# Initial training weights, which are also the defaults for tags not seen in training.
_OTHER_TAG_WEIGHT = -2.0
_INITIAL_WEIGHTS = {
    PLAIN_WORD: 1.0,
    LINK_WORD: 0.2,
    BOILERPLATE_WORD: _MIN_WEIGHT,
    BOILERPLATE_TAG: -0.5,
    WRAPPER_TAG: -2.0,
    **dict.fromkeys(_CONTENT_MARKERS, -10.0),
    **{f"<{tag}>": -0.25 for tag in (*_PROSE_TAGS, *sorted(INLINE_TAGS))},
}

_EXAMPLE_SCHEMA = "features array<string>, counts array<long>, first long, end long"
_PAGE_SECTIONS = ("before", "content", "after")


class TokenWeights(NamedTuple):
    """Token weights for pages with and without a content marker element."""

    marked: Mapping[str, float] = _INITIAL_WEIGHTS
    unmarked: Mapping[str, float] = {**_INITIAL_WEIGHTS, WRAPPER_TAG: -10.0}


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first contiguous slice with the highest positive sum (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = current_sum
    return best_slice


def _find_content_region(
    tokens: Sequence[tuple], weights: Mapping[str, float]
) -> slice:
    return find_max_subarray(
        [weights.get(token[0], _OTHER_TAG_WEIGHT) * token[1] for token in tokens]
    )


def _has_content_marker(tokens: Sequence[tuple]) -> bool:
    return any(token[0] in _CONTENT_MARKERS for token in tokens)


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return a page's main text as whitespace-normalized blocks separated by blank lines."""
    tokenizer = PageTokenizer()
    tokenizer.feed(html)
    tokenizer.close()
    tokens = tokenizer.tokens
    region = _find_content_region(
        tokens, weights.marked if _has_content_marker(tokens) else weights.unmarked
    )
    fragments = (token.text for token in tokens[region])
    blocks = (
        "".join(group)
        for is_boundary, group in groupby(fragments, lambda text: text is None)
        if not is_boundary
    )
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    The text is empty for null, empty and boilerplate-only pages. Ties between regions go to the
    first. Rows are processed independently, so null and duplicate ids and URLs pass through.
    Other columns are ignored, and empty input gives empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_page_text(html.as_py() or "", weights) for html in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    raw_pages = pages.select("page_id", "url", F.col("html").alias("text"))
    return raw_pages.mapInArrow(extract_partition, raw_pages.schema)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Split ``html`` with exactly one article element into ``before``, ``content`` and ``after``.

    The page author's markup serves as the training label.
    """
    pattern = r"(?is)\A(.*?<article(?:\s[^<>]*+)?>)(.*)(</article>.*)\z"
    article_pages = pages.filter(
        F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1
    )
    return article_pages.select(
        *(
            F.regexp_extract("html", pattern, i).alias(name)
            for i, name in enumerate(_PAGE_SECTIONS, start=1)
        )
    )


def fit_weights(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_tokens: int = 4000,
    epochs: int = 12,
) -> TokenWeights:
    """Learn token weights from pages that are split into ``before``, ``content`` and ``after``.

    Training samples at most ``max_pages`` pages by hash and skips any with more than
    ``max_tokens`` tokens (tags and text spans). Empty input returns the initial weights.
    """

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = starmap(
                _build_training_example, product(batch.to_pylist(), (False, True))
            )
            valid_examples = [
                example
                for example in examples
                if example and len(example["counts"]) <= max_tokens
            ]
            if valid_examples:
                yield pa.RecordBatch.from_pylist(valid_examples)

    sample = bounded_sample(
        labelled_pages.select(*_PAGE_SECTIONS).fillna(""), _PAGE_SECTIONS, max_pages
    )
    rows = sorted(sample.mapInArrow(featurize_partition, _EXAMPLE_SCHEMA).collect())
    examples = [
        (list(zip(row.features, row.counts)), slice(row.first, row.end)) for row in rows
    ]
    marked = [example for example in examples if _has_content_marker(example[0])]
    unmarked = [example for example in examples if not _has_content_marker(example[0])]
    initial = TokenWeights()
    return TokenWeights(
        _train_perceptron(initial.marked, marked, epochs),
        _train_perceptron(initial.unmarked, unmarked, epochs),
    )


def _build_training_example(page: dict[str, str], blind: bool) -> dict | None:
    """Tokenize a labelled page. The target region spans the first to the last content word."""
    tokenizer, section_ends = PageTokenizer(blind), []
    for section in _PAGE_SECTIONS:
        tokenizer.feed(page[section])
        section_ends.append(len(tokenizer.tokens))
    tokenizer.close()
    tokens = tokenizer.tokens
    word_indices = [
        i
        for i in range(section_ends[0], section_ends[1])
        if (tokens[i].text or "").strip()
    ]
    if not word_indices:
        return None
    features, counts, _ = zip(*tokens)
    return {
        "features": features,
        "counts": counts,
        "first": word_indices[0],
        "end": word_indices[-1] + 1,
    }


def _train_perceptron(
    initial_weights: Mapping[str, float],
    examples: Sequence[tuple[list, slice]],
    epochs: int,
) -> dict[str, float]:
    """Train a passive-aggressive structured perceptron and keep the epoch with the fewest errors.

    The plain word weight is fixed at 1 to set the scale, and no weight may change sign.
    """

    def compute_feature_diff(tokens: list, target_region: slice) -> Counter:
        feature_diff = Counter()
        for region, sign in (
            (target_region, 1),
            (_find_content_region(tokens, weights), -1),
        ):
            for feature, count in tokens[region]:
                feature_diff[feature] += sign * count
        return (
            feature_diff
            if feature_diff[PLAIN_WORD] or feature_diff[LINK_WORD]
            else Counter()
        )

    weights, history = dict(initial_weights), []
    for _ in range(epochs + 1):
        mispredicted = [
            example for example in examples if compute_feature_diff(*example)
        ]
        history.append((len(mispredicted), dict(weights)))
        if not mispredicted:
            break
        for example in mispredicted:
            _update_weights(weights, compute_feature_diff(*example))
    return min(history, key=lambda entry: entry[0])[1]


def _update_weights(weights: dict[str, float], feature_diff: Counter) -> None:
    """Apply the smallest update that gives the target region a margin of 0.5 (half a word)."""
    margin = sum(
        weights.setdefault(name, _OTHER_TAG_WEIGHT) * n
        for name, n in feature_diff.items()
    )
    trainable = {
        name: n
        for name, n in feature_diff.items()
        if name not in (PLAIN_WORD, BOILERPLATE_WORD)
    }
    squared_norm = sum(n * n for n in trainable.values())
    for name, n in trainable.items() if squared_norm else ():
        new_weight = weights[name] + (0.5 - margin) * n / squared_norm
        is_word = name in _WORD_FEATURES
        weights[name] = (
            max(new_weight, _MIN_WEIGHT) if is_word else min(new_weight, -_MIN_WEIGHT)
        )
