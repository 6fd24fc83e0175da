"""Test license matching against dense cosine similarity, and inheritance on synthetic repos."""

import math
import re
import textwrap
from collections import Counter
from importlib import resources
from itertools import pairwise

from reeltally.llm.license_texts import NOTICES, TEMPLATES
from reeltally.llm.licenses import match_templates, scan_licenses
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns

FILE_SCHEMA = "doc_id long, repo string, path string, text string"


def get_longest_template(license_id):
    return max((text for name, text in NOTICES if name == license_id), key=len)


def read_license_text(license_id):
    return (
        resources.files("reeltally.llm") / f"full_licenses/{license_id}.txt"
    ).read_text("utf-8")


def format_license_header(text):
    return (
        "".join(f"# {line}\n" for line in re.findall(r".{1,70}(?: |$)", text))
        + "\nprint(1)\n"
    )


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    passages = [
        "this code is licensed under the mit license, enjoy",
        "gnu general public license version 2 or so",
        "licensed under cc by-nc-sa 4.0 by its author",
        "my driving license license expired",
    ]
    counts = {}
    for text in [*passages, *(text for _, text in TEMPLATES)]:
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)*", text.lower())
        counts[text] = Counter([*words, *pairwise(words)])
    doc_freq = Counter(term for terms in counts.values() for term in terms)

    def vectorize(text):
        idf = {
            t: 1 + math.log((1 + len(counts)) / (1 + doc_freq[t])) for t in counts[text]
        }
        weights = {
            term: (1 + math.log(n)) * idf[term] for term, n in counts[text].items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def cosine(left, right):
        return round(sum(weight * right[term] for term, weight in left.items()), 6)

    best_matches = [
        max((cosine(vectorize(p), vectorize(text)), name) for name, text in TEMPLATES)
        for p in passages
    ]
    matched_df = match_templates(
        frame(spark, zip(passages * 2), "text string"), TEMPLATES
    )
    assert_rows_equal(matched_df.select("similarity", "license"), best_matches)
    assert [name for _, name in best_matches[:3]] == [
        "MIT",
        "GPL-2.0",
        "CC-BY-NC-SA-4.0",
    ]


def test_files_use_own_notice_or_inherit_nearest_license_file(spark, no_broadcasts):
    copyright_notice = "Copyright (c) 2020 Made-Up Makers.\nAll rights reserved.\n\n"
    root_license = ("MIT", "inherited", "LICENSE")
    vendor_license = ("BSD-3-Clause", "inherited", "lib/x/COPYING")
    source_tree = {
        ("a", "LICENSE"): (get_longest_template("MIT"), "MIT"),
        ("a", "lib/x/COPYING"): (
            copyright_notice + get_longest_template("BSD-3-Clause"),
            "BSD-3-Clause",
        ),
        ("a", "lib/gpl.py"): (
            format_license_header(get_longest_template("GPL-2.0")),
            "GPL-2.0",
        ),
        ("a", "lib/lesser.py"): (
            format_license_header(get_longest_template("LGPL-3.0")),
            "LGPL-3.0",
        ),
        ("a", "lib/late.c"): (
            "x;\n" * 99_999 + "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
        ),
        ("a", "lib/closed.c"): (copyright_notice, "LicenseRef-Proprietary"),
        ("a", "lib/LICENSE.txt"): ("Ask us about a license some day.", root_license),
        ("a", "lib/xy/near.c"): ("My fishing licence has run out.", root_license),
        ("a", "/lib//x/deep/er/file.c"): (None, vendor_license),
        ("a", None): ("", root_license),
        ("b", "lib/x/file.c"): ("code", (None, "none", None)),
        (None, "licence.md"): ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (None, "d/file.c"): ("code", ("CC-BY-4.0", "inherited", "licence.md")),
    }
    rows = [(1, *file_key, text) for file_key, (text, _) in source_tree.items()]
    expected = [
        (
            1,
            *file_key,
            *((finding, "own", file_key[1]) if isinstance(finding, str) else finding),
        )
        for file_key, (_, finding) in source_tree.items()
    ]
    rows += [(doc_id, "a", "odd", text) for doc_id, text in make_edge_case_rows()]
    expected += [
        (doc_id, "a", "odd", *root_license) for doc_id, _ in make_edge_case_rows()
    ]
    result_df = scan_licenses(with_conflicting_columns(frame(spark, rows, FILE_SCHEMA)))
    assert_rows_equal(result_df.drop("similarity"), expected)


def test_detects_wrapped_headers_without_per_line_comment_markers(spark):
    def wrap_license(license_id, opening, separator):
        terms = next(
            text for name, text in TEMPLATES if name == license_id and opening in text
        )
        clauses = re.split(r" (?=Redistributions|Neither|The above)", terms)
        return separator.join(textwrap.fill(clause, 40) for clause in clauses)

    # The copyright holder and the code around the headers are synthetic.
    copyright_notice = "Copyright (c) 2020 Made-Up Makers.\nAll rights reserved.\n\n"
    code = "".join(f"total_{n} = {n}\n" for n in range(300))
    openings = {
        "MIT": "Permission",
        "BSD-2-Clause": "Redistrib",
        "BSD-3-Clause": "Redistrib",
    }
    delimiters = [
        ("/*", "*/"),
        ("<!--", "-->"),
        ('"' * 3, '"' * 3),
        ("'" * 3, "'" * 3),
        ("\n", "\n"),
    ]
    headers = [
        (
            name,
            f"{code}{start}{copyright_notice}{wrap_license(name, opening, separator)}{end}\n{code}".replace(
                "\n", eol
            ),
        )
        for name, opening in openings.items()
        for start, end in delimiters
        for separator in ("\n", "\n\n")
        for eol in ("\n", "\r\n")
    ]
    rows = [(n, "a", f"{n}.src", text) for n, (_, text) in enumerate(headers)]
    result_df = scan_licenses(frame(spark, rows, FILE_SCHEMA)).select(
        "doc_id", "license", "basis"
    )
    assert_rows_equal(
        result_df, [(n, name, "own") for n, (name, _) in enumerate(headers)]
    )


def test_license_file_is_classified_by_full_text(spark):
    names = (
        "GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 Apache-2.0 MPL-2.0 CC0-1.0 MIT ISC Unlicense"
    )
    texts = [
        (name, read_license_text(name))
        for name in [*names.split(), "BSD-2-Clause", "BSD-3-Clause"]
    ]
    # The appended notice and the retitled license texts are synthetic.
    texts.append(
        (
            "GPL-2.0",
            read_license_text("GPL-2.0")
            + "\nIcons:\nLicensed under the MIT License.\n",
        )
    )
    body = read_license_text("GPL-3.0").split("\n", 2)[2]
    texts += [
        (
            "AGPL-3.0",
            f"GNU AFFERO GENERAL PUBLIC LICENSE{separator}Version 3, 19 November 2007\n{body}",
        )
        for separator in ("\n", "\n\n")
    ]
    rows, expected = [], []
    for doc_id, (name, text) in enumerate(texts):
        rows += [
            (doc_id, str(doc_id), "COPYING", text),
            (doc_id, str(doc_id), "src/a.c", "code"),
        ]
        expected += [(doc_id, name, "own"), (doc_id, name, "inherited")]
    result_df = scan_licenses(frame(spark, rows, FILE_SCHEMA)).filter(
        "similarity > 0.99"
    )
    assert_rows_equal(result_df.select("doc_id", "license", "basis"), expected)


def test_empty_input(spark):
    assert_rows_equal(scan_licenses(frame(spark, [], FILE_SCHEMA)), [])
