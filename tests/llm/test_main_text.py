"""Test main text extraction on synthetic pages with known article text."""

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import plans
from reeltally.llm.main_text import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from reeltally.llm.tables import read_pages
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns, words

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = " ".join(["word"] * 60)

EXTRACTION_CASES = {
    "<p>a &amp;&#x20;b&nbsp;\n c<b>d</b><br>e</p><p> </p><p>f &lt;p&gt;": "a & b cd e\n\nf <p>",
    f"<title>{LONG_TEXT}</title><style>{LONG_TEXT}</style><script>x = '</p>{LONG_TEXT}'</script><p>a": "a",
    f"<nav>{LONG_TEXT}</nav><div class='cookie-notice'>{LONG_TEXT}</div><p>a b</p><footer>{LONG_TEXT}": "a b",
    f"<p>{LONG_TEXT}</p><div class='adSlot'><p>buy</div><p>the very end</p>": f"{LONG_TEXT}\n\nthe very end",
    f"<article><header><h1>Title</h1></header><p>{LONG_TEXT}</article>": f"Title\n\n{LONG_TEXT}",
    f"<main><p>a</p></main><div id='comments'><article><p>{LONG_TEXT}</p></article></div>": "a",
    f"<body class='sidebar'><div class='has-sidebar'><p>a b<p hidden>{LONG_TEXT}<p>c d": "a b\n\nc d",
    f"<form><label>{LONG_TEXT}</label></form><ul><li>a b<li>c d</ul><!-- {LONG_TEXT}": "a b\n\nc d",
    "<nav><a href='/'>only a menu</a></nav>": "",
    "<article>first tie</article><article>second tie</article>": "first tie",
    "</div></span>a b c d e f<![odd x]><p": "a b c d e f",
    "<div>" * 50_000 + "deep": "deep",
}


def test_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, html in read_pages(spark, sample_dir).collect():
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        text = "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(plans.page_main_texts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "html, text", EXTRACTION_CASES.items(), ids=range(len(EXTRACTION_CASES))
)
def test_extracts_main_text_across_layouts(html, text):
    assert extract_page_text(html, TokenWeights()) == text


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarrays = (
        scores[start:end] for end in range(len(scores) + 1) for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


def test_weights_fitted_on_labelled_pages_outperform_defaults(spark):
    rng = Random(13)

    def make_sentence(max_words):
        return " ".join(words(rng, rng.randint(1, max_words)))

    def make_page():
        blocks = [
            make_sentence(3),
            f"{make_sentence(40)} {LONG_TEXT}",
            make_sentence(3),
        ]
        content = "".join(f"<div>{block}</div>" for block in blocks)
        return (
            f"<p>{make_sentence(15)}</p><section>",
            content,
            f"</section><p>{make_sentence(15)}",
            blocks,
        )

    schema = "before string, content string, after string"
    labelled_df = frame(spark, [make_page() for _ in range(150)], schema)
    weights = fit_weights(labelled_df, max_pages=100)
    held_out = [make_page() for _ in range(200)]

    def accuracy(weights):
        correct = [
            extract_page_text("".join(page[:3]), weights) == "\n\n".join(page[3])
            for page in held_out
        ]
        return sum(correct) / len(correct)

    assert accuracy(TokenWeights()) < 0.2 and accuracy(weights) > 0.95
    assert all(
        (weight > 0) == name.endswith("word")
        for name, weight in weights.unmarked.items()
    )


def test_fitted_weights_generalize_to_pages_without_semantic_markup(spark, sample_dir):
    pages_df = read_pages(spark, sample_dir)
    weights = fit_weights(label_by_markup(pages_df.filter("page_id % 2 = 0")))
    held_out = [row.html for row in pages_df.filter("page_id % 2 = 1").collect()]

    def strip_semantic_markup(html):
        return re.sub("<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", html)

    correct = [
        extract_page_text(strip_semantic_markup(html), weights)
        == extract_page_text(html, weights)
        for html in held_out
    ]
    assert sum(correct) > 0.95 * len(correct)


def test_edge_case_rows(spark):
    long_article = "\n\n".join([LONG_TEXT] * 5000)
    rows = [(None, None, None), (1, "u", ""), *[(2, "u", "<article>a</article>")] * 2]
    rows += [(3, "u", "<article><p>" + long_article.replace("\n\n", "<p>"))]
    pages_df = with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA))
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (2, "u", "a"),
        (2, "u", "a"),
        (3, "u", long_article),
    ]
    assert_rows_equal(
        extract_main_text(pages_df, fit_weights(label_by_markup(pages_df))), expected
    )


def test_empty_input(spark):
    empty_df = frame(spark, [], PAGE_SCHEMA)
    assert fit_weights(label_by_markup(empty_df)) == TokenWeights()
    assert_rows_equal(extract_main_text(empty_df, TokenWeights()), [])
