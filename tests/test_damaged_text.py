"""Fuzz tests comparing the Spark text parsers with pure Python reference implementations.

All inputs are synthetic and randomly corrupted for these tests.
"""

import json
import re
from random import Random

from reeltally.operators.export_lines import good_lines, parse_export_lines
from reeltally.operators.messages import decode_messages
from reeltally.operators.responses import (
    VIDEOS,
    is_usable,
    parse_responses,
    flatten_video_items,
)
from reeltally.schemas import EXPORT_LINE, VIDEO_COLUMNS
from tests.builders import (
    at,
    frame,
    make_message,
    make_messages_df,
    make_response,
    make_video_body,
    make_video_item,
    make_video_responses_df,
)
from tests.comparing import assert_rows_equal

JSON_FRAGMENTS = [
    *"{}[],:\"\\ \n\t\x000-+.e'",
    "",
    "null",
    "},{",
    "]}",
    "1,",
    '"id":[],',
    '"VIEWS":3,',
]


def generate_corrupted_variants(text: str, count: int) -> list[str]:
    rng, variants = Random(text), []
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(variant) + 1)
            end = start + rng.choice([0, 0, 1, 2])
            variant = variant[:start] + rng.choice(JSON_FRAGMENTS) + variant[end:]
        variants.append(variant)
    return variants


def as_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_field(value, name: str):
    return value.get(name) if isinstance(value, dict) else None


def parse_counter(value) -> int | None:
    return int(value) if re.fullmatch("-?[0-9]+", str(value)) else None


def split_line(line: str) -> list[str | None] | None:
    """Split a CSV export line into fields, or return None if its quoting is malformed."""
    fields, characters = [], iter(line + ",")
    for character in characters:
        text, is_quoted = "", character == '"'
        if is_quoted:
            while (character := next(characters, '"')) != '"':
                text += next(characters, "") if character == "\\" else character
            character = next(characters, None)
        while not is_quoted and character not in ',"':
            text = text + character
            character = next(characters)
        if character != ",":
            return None
        fields.append(text if text or is_quoted else None)
    return fields


def test_message_decoding_matches_reference(spark):
    texts = generate_corrupted_variants(
        make_message(title='a"b\\', views=12).decode(), 20_000
    )
    decoded = decode_messages(
        make_messages_df(spark, *(text.encode() for text in texts))
    )
    assert_rows_equal(
        decoded.select("msg_offset", "is_object", "views"),
        [
            (offset, value is not None, parse_counter(get_field(value, "VIEWS")))
            for offset, value in enumerate(map(as_object, texts))
        ],
    )


def test_response_parsing_matches_reference(spark):
    valid_body = make_video_body(make_video_item("a", "12"), make_video_item("b", 3))
    wrong_schema_body = make_video_body(
        [{"id": "x"}], {"statistics": [{}], "id": "c"}, make_video_item("d")
    )
    bodies = [
        *generate_corrupted_variants(valid_body, 10_000),
        *generate_corrupted_variants(wrong_schema_body, 10_000),
    ]
    pages = {
        response_id: get_field(as_object(body), "items")
        for response_id, body in enumerate(bodies, 1)
    }
    usable_pages = {
        response_id: items
        for response_id, items in pages.items()
        if isinstance(items, list)
    }
    expected = []
    for response_id, items in usable_pages.items():
        for item_no, item in enumerate(items, 1):
            views = get_field(get_field(item, "statistics"), "viewCount")
            if get_field(item, "id") is not None:
                expected.append(
                    (response_id, item_no, 0 if views is None else parse_counter(views))
                )

    responses = make_video_responses_df(
        spark, *(make_response("v", body) for body in bodies)
    )
    parsed = parse_responses(responses, VIDEOS)
    assert_rows_equal(
        parsed.filter(is_usable()).select("response_id"), zip(usable_pages)
    )
    assert_rows_equal(
        flatten_video_items(parsed).select("response_id", "item_no", "views"), expected
    )


def test_export_line_parsing_matches_reference(spark):
    texts = [
        *generate_corrupted_variants('v,"a, \\"b\\" \\\\",12,,"3"', 10_000),
        *generate_corrupted_variants("v,t\\,1,2,3", 5000),
    ]
    expected = []
    for line_no, fields in enumerate(map(split_line, texts)):
        if fields and len(fields) == 5 and fields[0] is not None:
            counters = [parse_counter(text) for text in fields[2:]]
            if counters.count(None) == fields[2:].count(None):
                expected.append((line_no, *fields[:2], *counters))

    rows = [("file", line_no, at(), text) for line_no, text in enumerate(texts)]
    lines = frame(spark, rows, EXPORT_LINE)
    assert_rows_equal(
        good_lines(parse_export_lines(lines)).select("line_no", *VIDEO_COLUMNS),
        expected,
    )
