"""Test encoding and decoding of counter messages. The malformed messages are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltally.functions.times import floor_time, seconds_between
from reeltally.operators.messages import (
    get_accepted_snapshots,
    decode_messages,
    decode_with_exact_time,
    encode_messages,
    get_rejected_messages,
    validate_messages,
)
from reeltally.reports.topic import profile_message_fields
from tests.builders import (
    at,
    frame,
    make_message,
    make_messages_df,
    make_snapshot,
    make_snapshots_df,
)
from tests.comparing import assert_rows_equal


def assert_decodes(spark, column, cases):
    decoded = decode_messages(make_messages_df(spark, *cases)).collect()
    assert {row.msg_value: row[column] for row in decoded} == cases


def test_is_object_requires_single_valid_utf8_json_object(spark):
    valid = [
        b"{}",
        b' {"VIDEO_ID": "v"}\n',
        b'{"corrupt": 1}',
        b'{"X": {"a": 1, "a": 2}}',
    ]
    malformed = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"42",
            b'"text"',
            b'[{"VIDEO_ID": "v"}]',
            b'{"VIDEO_ID": "v"',
        ),
        *(
            b'{"VIDEO_ID": "v"} x',
            b"{}{}",
            b"{},{}",
            b"{}]}",
            b"{},",
            b'{"VIDEO_ID": "v",}',
        ),
        *(b"{'VIDEO_ID': 'v'}", b'{"VIEWS": NaN}', b'{"VIEWS": 007}', b'{"X": "\\q"}'),
        *(b'{"VIDEO_ID": "\xff"}', b'{"VIDEO_ID": "v", "TITLE": "raw\ttab"}'),
        *(
            b'{"VIDEO_ID": "v"},{"seal": "1"}',
            b'{"VIDEO_ID": "v"},{"seal": "1"}]}',
            b"{1.5: 1.5}",
        ),
        "{}".encode("utf-16"),
    ]
    assert_decodes(
        spark, "is_object", dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    )
    assert_decodes(spark, "video_id", dict.fromkeys(malformed))


def test_text_fields_are_matched_by_exact_top_level_name(spark):
    cases = {
        b'{"TITLE": "a: b, "}': "a: b, ",
        b'{"TITLE": "\\ud83c\\udf50 \\"x\\""}': '\N{PEAR} "x"',
        b'{"TITLE": "first", "TITLE": "last"}': "last",
        b'{"TITLE": "first", "TITLE": null}': None,
        b'{"title": "lower case"}': None,
        b'{"X": {"TITLE": "nested"}}': None,
        b'{"TITLE": 12}': "12",
        b'{"TITLE": [true,{"a":null}]}': '[true,{"a":null}]',
    }
    assert_decodes(spark, "title", cases)


def test_counters_must_be_64_bit_integers(spark):
    valid = {"12": 12, '"12"': 12, '"-007"': -7, str(2**63 - 1): 2**63 - 1, "-3": -3}
    invalid = [
        str(2**63),
        "12.0",
        "1e3",
        "true",
        '""',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"1,5"',
        "[1]",
    ]
    cases = valid | dict.fromkeys(invalid)
    values = {
        f'{{"VIEWS": {text}, "LIKES": 5}}'.encode(): views
        for text, views in cases.items()
    }
    assert_decodes(spark, "views", values)
    assert_decodes(spark, "likes", dict.fromkeys(values, 5))


def test_oversized_number_does_not_affect_other_fields(spark):
    digits = "9" * 1500
    messages = make_messages_df(
        spark, f'{{"TITLE": "\\"{digits}", "VIEWS": {digits}, "LIKES": 5}}'.encode()
    )
    assert_rows_equal(
        decode_messages(messages).select("title", "views", "likes"),
        [(f'"{digits}', None, 5)],
    )
    assert_rows_equal(
        profile_message_fields(messages).select("expected"), [(True,)] * 3
    )


def test_numbers_in_text_fields_are_preserved_verbatim(spark):
    long_numbers = ["1" * 999 + "2", "1" * 999 + "3", "0.12345678901234567890123"]
    texts = [*long_numbers, "1e999", "1e3", "1.50", "-0", '[1.50,"2.50",{"a":-1E+2}]']
    cases = {
        f'{{"X": "\\":1.0,", "VIDEO_ID": {text} }}'.encode(): text for text in texts
    }
    assert_decodes(spark, "video_id", cases)


def test_long_decimal_or_deep_nesting_does_not_affect_other_fields(spark):
    extras = ["1" * 600 + "." + "1" * 600, "[" * 1100 + "]" * 1100]
    values = [
        f'{{"VIDEO_ID": "a: 1.0,", "X": {extra}, "LIKES": 5}}'.encode()
        for extra in extras
    ]
    decoded = decode_messages(
        make_messages_df(spark, *values, values[0].replace(b'"X"', b'"VIEWS"'))
    )
    assert_rows_equal(
        decoded.select("video_id", "views", "likes"), [("a: 1.0,", None, 5)] * 3
    )


def test_poll_times_are_truncated_to_seconds_and_timezone_naive(spark):
    valid = {
        "2024-03-09 23:59:59.999999": at(-1),
        "2024-03-10 02:30:00": at(9000),
        "2024-03-10 00:00:00+05:00": at(0),
    }
    invalid = [
        "2024-02-30 00:00:00",
        "2024-03-10T00:00:00",
        "2024-03-10",
        "0000-01-01 00:00:00",
        "",
    ]
    cases = valid | dict.fromkeys(
        [*invalid, "2024-03-10 24:00:00", " 2024-03-10 00:00:00"]
    )
    assert_decodes(
        spark,
        "observed_at",
        {make_message(time=text): time for text, time in cases.items()},
    )


def test_message_format(spark):
    rows = [
        make_snapshot(1, "a", 2**40, at(9000.5)),
        make_snapshot(2, "b", None, at(1), title=None),
    ]
    template = (
        '{"VIDEO_ID":"%s","TITLE":%s,"VIEWS":%s,"COMMENTS":2,"LIKES":3,"DATE":"%s"}'
    )
    assert_rows_equal(
        encode_messages(make_snapshots_df(spark, rows)),
        [
            (
                b"a",
                (template % ("a", '"t"', 2**40, "2024-03-10 02:30:00.500000")).encode(),
            ),
            (b"b", (template % ("b", "null", "null", "2024-03-10 00:00:01")).encode()),
        ],
    )


texts = st.none() | st.text()
counters = st.none() | st.integers(-(2**63), 2**63 - 1)
poll_times = st.none() | st.datetimes(min_value=datetime(1970, 1, 2))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(texts, texts, counters, counters, counters, poll_times), min_size=20
    )
)
def test_encode_decode_round_trip(spark, videos):
    snapshots = make_snapshots_df(spark, [(0, *video) for video in videos])
    assert_rows_equal(decode_with_exact_time(encode_messages(snapshots)), videos)


def test_rejects_only_messages_without_video_id(spark):
    values = [
        None,
        b"oops",
        b'{"VIDEO_ID": null}',
        b'{"VIDEO_ID": "", "VIEWS": "many"}',
    ]
    validated = validate_messages(make_messages_df(spark, *values))
    assert_rows_equal(
        get_accepted_snapshots(validated), [(3, "", None, None, None, None, None)]
    )
    assert_rows_equal(
        get_rejected_messages(validated).select("msg_value", "reason"),
        zip(values, ["null_value", "not_a_json_object", "no_video_id"]),
    )


def test_field_profile_uses_last_type_of_each_top_level_key(spark):
    value = (
        b'{"VIEWS": 1, "VIEWS": "1", "LIKES": 1e999, "TITLE": "", "a\\"b": "{", "": false, '
        b'"DATE": null, "X": {"LIKES": 1, "LIKES": 2}, "Y": [], "Z": "\\\\"}'
    )
    field_profile = profile_message_fields(make_messages_df(spark, value, value + b"x"))
    assert_rows_equal(
        field_profile.select("field_name", "json_type", "messages", "expected"),
        [
            ("VIEWS", "string", 1, False),
            ("LIKES", "number", 1, True),
            ("TITLE", "string", 1, True),
            ('a"b', "string", 1, False),
            ("", "boolean", 1, False),
            ("DATE", "null", 1, False),
            ("X", "object", 1, False),
            ("Y", "array", 1, False),
            ("Z", "string", 1, False),
        ],
    )


def test_time_arithmetic_rounds_down_and_ignores_daylight_saving(spark):
    intervals = [(at(3600), at(12_600.9)), (at(0.5), at(0)), (at(2), at(0))]
    df = frame(spark, intervals, "start timestamp_ntz, finish timestamp_ntz")
    start, finish = F.col("start"), F.col("finish")
    assert_rows_equal(
        df.select(seconds_between(start, finish), floor_time(finish, 7200)),
        [(9000, at(7200)), (-1, at(0)), (-2, at(0))],
    )
