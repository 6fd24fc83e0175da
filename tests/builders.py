"""Builders for small test inputs. All IDs, titles and malformed strings are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally import schemas

# Daylight saving time starts on this date in the test session's time zone (02:00 jumps to 03:00).
START_TIME = datetime(2024, 3, 10)
RUN_DATE = date(2024, 3, 10)

EDGE_CASE_TITLES = [
    None,
    "",
    "null",
    "\\N",
    " padded ",
    "a, b: c, ",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines\r\nthree\r",
    "tab\tand\x00nul",
    "#hash",
    "Vie\N{COMBINING DOT BELOW}t \N{PEAR} \N{KATAKANA LETTER RA}",
    "long " * 8000,
]


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START_TIME + timedelta(days=days, seconds=seconds)


def day(offset: int) -> date:
    return START_TIME.date() + timedelta(days=offset)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_message(
    video_id="v", views=1, time=START_TIME, title="t", comments=2, likes=3
) -> bytes:
    fields = {
        "VIDEO_ID": video_id,
        "TITLE": title,
        "VIEWS": views,
        "COMMENTS": comments,
    }
    return json.dumps({**fields, "LIKES": likes, "DATE": time and str(time)}).encode()


def make_topic_rows(
    values: Iterable[bytes | None], first_offset: int = 0
) -> list[tuple]:
    return [
        (offset, None, value, "counters", 0, at(offset), 0)
        for offset, value in enumerate(values, first_offset)
    ]


def make_messages_df(spark: SparkSession, *values: bytes | None) -> DataFrame:
    return frame(spark, make_topic_rows(values), schemas.TOPIC_MESSAGE)


def make_snapshot(
    offset, video_id="v", views=1, time=START_TIME, title="t", comments=2, likes=3
) -> tuple:
    return offset, video_id, title, views, comments, likes, time


def make_snapshots_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, schemas.SNAPSHOT)


def make_stored_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, schemas.STORED_VIDEO)


def make_edge_case_videos() -> list[tuple]:
    """Build stored rows with all edge-case titles, near-duplicate IDs, null dates and counters."""
    ids = [
        "a",
        "A",
        "a ",
        " a",
        '"a"',
        "",
        "a,b",
        "it's",
        "#a",
        "a\nb",
        "b",
        "c",
        "d",
        "e",
    ]
    counters = [(1, 2, 3), (None, None, None), (2**63 - 1, -(2**63), 0)]
    dates = [day(0), day(1), None, day(-40)]
    return [
        (video_id, title, *counters[index % 3], dates[index % 4])
        for index, (video_id, title) in enumerate(
            zip(ids, EDGE_CASE_TITLES, strict=True)
        )
    ]


def make_playlist_body(
    video_ids: Iterable[str | None], next_token: str | None = None
) -> str:
    items = [
        {"contentDetails": {} if video_id is None else {"videoId": video_id}}
        for video_id in video_ids
    ]
    pagination = {} if next_token is None else {"nextPageToken": next_token}
    return json.dumps({"items": items, **pagination})


def make_video_item(video_id: str | None, views="1", title="t") -> dict:
    return {
        "id": video_id,
        "snippet": {"title": title},
        "statistics": {"viewCount": views},
    }


def make_video_body(*items) -> str:
    return json.dumps({"items": items})


def make_response(
    resource_id, body, token=None, time=START_TIME, status=200, run=RUN_DATE
) -> tuple:
    return run, resource_id, token, time, status, body


def add_row_ids(responses: Iterable[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(responses, 1)]


def make_playlist_responses_df(spark: SparkSession, *responses: tuple) -> DataFrame:
    return frame(spark, add_row_ids(responses), schemas.PLAYLIST_RESPONSE)


def make_video_responses_df(spark: SparkSession, *responses: tuple) -> DataFrame:
    return frame(spark, add_row_ids(responses), schemas.VIDEO_RESPONSE)
