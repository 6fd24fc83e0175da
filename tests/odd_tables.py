"""Small synthetic random tables with many ties, nulls, duplicates and malformed values."""

import json
from datetime import date
from pathlib import Path
from random import Random

from pyarrow import parquet

from reeltally.sources.tables import TABLE_SCHEMAS, get_table_path
from tests import builders
from tests.builders import at, day, make_response

_EDGE_CASE_IDS = ["a", "A", "a ", '"a"', "", "\N{PEAR}", "\N{FULLWIDTH TILDE}"]
_IDS = ["hot"] * 10 + [*_EDGE_CASE_IDS, *"bcdefghijklm"]
_TITLES = builders.EDGE_CASE_TITLES[:-1]
_PLAYLISTS = [f"p{number}" for number in range(14)]
_RUN_DATES = [day(0), day(1), day(3)]
_PAGE_TOKENS = ["", "t", "T", "u", "v"]
_FAILED_RESPONSES = [
    (None, None),
    (500, '{"items": []}'),
    (200, '{"items": ['),
    (200, "{}"),
    (200, None),
]
_MALFORMED_MESSAGES = [
    None,
    b"",
    b"[]",
    b"null",
    b"\xff\xfe",
    b'{"VIDEO_ID": "a"',
    b'{"VIDEO_ID": "a"} x',
    b"{}",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to the data directory; tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = builders.make_arrow_table(tables.get(name, []), schema)
        parquet.write_table(arrow_table, get_table_path(str(data_dir), name))
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "watched_playlists": [
            (
                rng.choice([*_PLAYLISTS, "unpolled"]),
                rng.choice([None, *_RUN_DATES, day(9)]),
            )
            for _ in range(30)
        ],
        "playlist_pages": _generate_playlist_responses(rng),
        "video_pages": _generate_video_responses(rng),
        "topic_messages": _generate_topic_messages(rng),
        "video_snapshots": _generate_video_snapshots(rng),
        "stored_videos": _generate_stored_videos(rng),
        "export_lines": _generate_export_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _generate_response(
    rng: Random, resource_id: str, token: str | None, body: str
) -> tuple:
    status, body = rng.choice(_FAILED_RESPONSES) if rng.random() < 0.2 else (200, body)
    timestamp = at(7000 + 450 * rng.randrange(8) + rng.choice([0, 0, 0.25]))
    return make_response(
        resource_id, body, token, timestamp, status, rng.choice(_RUN_DATES)
    )


def _generate_playlist_responses(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(260):
        index = rng.randrange(len(_PLAYLISTS))
        candidate_ids = [
            "hot",
            None,
            *_IDS[9 + index : 12 + index + index % 2],
            f"own{index}",
        ]
        entries = rng.choices(candidate_ids, k=rng.randrange(4))
        body = builders.make_playlist_body(
            entries, rng.choice([None, None, *_PAGE_TOKENS])
        )
        token = rng.choice([None, None, *_PAGE_TOKENS])
        rows.append(_generate_response(rng, _PLAYLISTS[index], token, body))
    return builders.add_row_ids(rows)


def _generate_video_responses(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(140):
        video_id = rng.choice(_IDS)
        items = [
            builders.make_video_item(
                rng.choice([video_id] * 6 + [None, rng.choice(_IDS)]),
                rng.choice(["7", "7", 9, "0", "-2", None, "1.5", "many", "9" * 20]),
                rng.choice(_TITLES),
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        token = rng.choice([None, None, "t"])
        rows.append(
            _generate_response(rng, video_id, token, builders.make_video_body(*items))
        )
    return builders.add_row_ids(rows)


def _generate_topic_messages(rng: Random) -> list[tuple]:
    values = []
    for index in range(500):
        draw = rng.random()
        if draw < 0.08:
            values.append(rng.choice(_MALFORMED_MESSAGES))
        elif draw < 0.16 and values:
            values.append(rng.choice(values))
        else:
            lateness = rng.choice([0, 0, 0, 600, 3600, 3601, 90_000, -0.5, 601])
            observed_at = _maybe_null(rng, at(600 * (index // 2) - lateness))
            views = rng.choice([index, index, 5, "6", -1, 2**40, 1.5, None])
            title = rng.choice(_TITLES)
            values.append(
                builders.make_message(
                    _maybe_null(rng, rng.choice(_IDS)), views, observed_at, title
                )
            )
    return [
        (7 * index - 20, None, value, "counters", 0, at(300 * index), 0)
        for index, value in enumerate(values)
    ]


def _generate_video_snapshots(rng: Random) -> list[tuple]:
    rows = []
    for offset in rng.sample(range(-50, 10_000), 2500):
        days = rng.randrange(-22, 8)
        views = rng.choice([40 * (days + 30) ** 2] * 6 + [0, 999, 1000, 10**10])
        title = rng.choice(_TITLES) if rng.random() < 0.1 else "usual"
        observed_at = at(rng.choice([0, 9000, 9000, 86_399]), days)
        values = (
            rng.choice(_IDS),
            title,
            views,
            rng.randrange(3),
            rng.randrange(-1, 3),
        )
        rows.append(
            (offset, *(_maybe_null(rng, value) for value in (*values, observed_at)))
        )
    return rows + rng.choices(rows, k=200)


def _generate_stored_videos(rng: Random) -> list[tuple]:
    extra_ids = [
        text for number in range(40) for text in (f"s{number}", f'"s{number}"')
    ]
    json_titles = [json.dumps(title) for title in _TITLES]
    titles = [
        *_TITLES,
        *json_titles,
        *(text[:-1] for text in json_titles),
        '"bad \\x"',
        '"a" "b"',
    ]
    dates = [
        None,
        date(2024, 1, 31),
        date(2024, 2, 1),
        *(day(n) for n in (-22, -10, -9, 0, 1, 6)),
    ]
    counters = [None, 0, -1, 9, 10, 10, 999, 1000, 10**15 - 1]
    return [
        (video_id, rng.choice(titles), *rng.choices(counters, k=3), rng.choice(dates))
        for video_id in sorted(
            {*rng.sample(_IDS, 20), *rng.sample(extra_ids, 60), '"', '""'}
        )
    ]


def _generate_export_lines(rng: Random) -> list[tuple]:
    partitions = [
        "2024-03-10",
        "2024-03-01",
        "2024-02-30",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    ids = ["a", "a ", "hot", "s1", "s2", "s3", '""', '"\\"a\\""', ""]
    titles = ["t", "", '""', "null", " padded ", '"a, b"', '"q\\"\\\\"', "b\\"]
    titles += ['"cut', 'a"b', "a,b"]
    counters = ["1", "10", "10", "0", "", "-1", '"9"'] * 3 + [
        '""',
        "+1",
        " 1",
        "9" * 20,
    ]
    fragments = [
        's4,"two',
        'lines, \\"here\\"",1,2,3',
        's5,"cut',
        's6,"',
        '",,,',
        's7,"a',
        'b",x,2,3',
    ]
    split_lines = [
        ("export/split.csv", number, at(), text)
        for number, text in enumerate(fragments, 1)
    ]
    return split_lines + [
        (
            f"export/updated_at={rng.choice(partitions)}/part-{rng.randrange(3)}.csv",
            line_no,
            at(days=rng.randrange(2)),
            ",".join(
                [rng.choice(ids), rng.choice(titles), *rng.choices(counters, k=3)]
            ),
        )
        for line_no in range(1, 200)
    ]
