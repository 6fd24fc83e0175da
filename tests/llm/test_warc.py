"""Test WARC archives with exact round trips and a standard decompressor. The pages are synthetic."""

import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard

from reeltally.llm import plans
from reeltally.llm.tables import read_pages
from reeltally.llm.warc import list_records, read_records, write_archive
from tests.builders import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def compute_expected_records(pages, min_revisit_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other in pages
            if (other or "") == (html or "") and n is not None
        ]
        first_id = min(matching_ids, default=None)
        is_revisit = (
            first_id not in (None, page_id) and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_id, None) if is_revisit else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def test_sample_pages_round_trip(spark, sample_dir):
    expected = [
        row[:-1]
        for row in compute_expected_records(read_pages(spark, sample_dir).collect())
    ]
    assert_rows_equal(plans.web_archive_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts, min_revisit_bytes):
    pages = [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    pages += [
        (70, "http://a.invalid/ é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
        (None, "", "p"),
    ]
    path = str(tmp_path)
    pages_df = with_conflicting_columns(frame(spark, pages, PAGE_SCHEMA))
    write_archive(
        pages_df, path, None, min_revisit_bytes, frame_bytes=900, bundle_bytes=999
    )
    records = read_records(list_records(spark, path), path)
    assert_rows_equal(
        records.select(*SUMMARY_COLUMNS, "payload"),
        compute_expected_records(pages, min_revisit_bytes),
    )
    response_ids = {
        row.record_id for row in records.collect() if row.record_type == "response"
    }
    assert {row.refers_to_record for row in records.collect()} - {None} <= response_ids


@pytest.fixture
def bundle(spark, tmp_path):
    pages = frame(
        spark,
        [(n, f"http://a.invalid/{n}", f"<p>{n}</p>") for n in range(40)],
        PAGE_SCHEMA,
    )
    captured_at = datetime(2024, 3, 1, tzinfo=UTC)
    write_archive(pages.coalesce(1), str(tmp_path), captured_at, frame_bytes=2000)
    (file,) = tmp_path.glob("*.warc.zst")
    return file


def test_bundle_is_standard_zstd_file_of_warc_records(bundle):
    stream_reader = zstandard.ZstdDecompressor().stream_reader
    stream = io.BytesIO(
        stream_reader(bundle.read_bytes(), read_across_frames=True).read()
    )
    for page_id in range(40):
        assert stream.readline() == b"WARC/1.1\r\n"
        headers = dict(
            line.decode().strip().split(": ") for line in iter(stream.readline, b"\r\n")
        )
        assert headers["WARC-Target-URI"] == f"http://a.invalid/{page_id}"
        assert headers["WARC-Date"] == "2024-03-01T00:00:00Z"
        assert stream.read(int(headers["Content-Length"])).endswith(
            b"\r\n\r\n<p>%d</p>" % page_id
        )
        assert stream.read(4) == b"\r\n\r\n"
    assert stream.read() == b""


def test_reads_record_without_decompressing_other_frames(spark, bundle):
    content = bytearray(bundle.read_bytes())
    content[40] ^= 0xFF
    bundle.write_bytes(content)
    path = str(bundle.parent)
    last_record = read_records(list_records(spark, path).filter("page_id = 39"), path)
    assert_rows_equal(
        last_record.select("url", "payload"), [("http://a.invalid/39", b"<p>39</p>")]
    )
    with pytest.raises(Exception, match="ZstdError"):
        read_records(list_records(spark, path).filter("page_id = 0"), path).collect()


def test_empty_input_round_trip(spark, tmp_path):
    write_archive(frame(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert_rows_equal(
        read_records(list_records(spark, str(tmp_path)), str(tmp_path)), []
    )
