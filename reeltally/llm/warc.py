"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles with deduplicated payloads.

An archive is a directory of ``.warc.zst`` bundles and an index that maps each record id to its
bundle, frame and offset within that frame. Reading a record decompresses only one frame.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.llm.batches import rebatch_by_bytes
from reeltally.llm.files import binary_folder, commit_index, read_index
from reeltally.llm.frames import broadcast_or_salted_join
from reeltally.llm.seekable import SeekableReader, SeekableWriter
from reeltally.scratch import save_step

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"

_INDEX_SCHEMA = "record_id string, page_id long, frame long, offset long, length long, bundle string"
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, payload_bytes long,"
    " payload_digest string, refers_to long, refers_to_record string, payload binary"
)
_FRAMES_PER_TASK = 64


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**25,
    level: int = 3,
) -> None:
    """Write a WARC record per (``page_id``, ``url``, ``html``) row, with UTF-8 HTML as the payload.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets the
    response record and the others get revisit records. Null ``html`` is written as empty, and a
    null ``url`` as ``about:blank``. Rows with the same id and payload each get the same record.
    Rows with a null id are never revisit targets. Other columns are ignored, and empty input
    produces an archive with no bundles.
    """
    folder = binary_folder(pages.sparkSession, path)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for bundle_idx, batch in enumerate(
            rebatch_by_bytes(batches, "payload", bundle_bytes)
        ):
            writer = SeekableWriter(frame_bytes, level)
            entries = []
            for page in batch.to_pylist():
                record_id = _record_id(page["page_id"], page["content"])
                record = _format_record(record_id, page, warc_date)
                entries.append(
                    (record_id, page["page_id"], *writer.add(record), len(record))
                )
            bundle = folder.write(
                f"bundle-{partition_id:06}-{bundle_idx:05}",
                ".warc.zst",
                writer.finish(),
            )
            yield pa.record_batch(
                [*zip(*entries), [bundle] * len(entries)], schema=schema
            )

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # Deduplicate on SHA-256, because the SHA-1 payload digest is open to collision attacks.
    content_hash = F.unhex(F.sha2(payload, 256))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        content_hash.alias("content"),
    )
    duplicate_payloads = save_step(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    with_original_ids = broadcast_or_salted_join(
        hashed_pages,
        duplicate_payloads,
        "content",
        ["page_id", "url"],
        "left",
        row_bytes=64,
    )
    commit_index(with_original_ids.mapInArrow(write_partition, _INDEX_SCHEMA), path)


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``record_id`` with its ``page_id``, bundle, frame, offset and length."""
    return read_index(spark, path, _INDEX_SCHEMA)


def read_records(index_rows: DataFrame, path: str) -> DataFrame:
    """Read and parse the records for rows from :func:`list_records`, loading only their frames.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) describe the full payload, and a
    response that does not match them raises an error. A revisit record has a null ``payload`` and
    references the original response by page id (``refers_to``) and record id (``refers_to_record``).
    """
    spark = index_rows.sparkSession
    folder = binary_folder(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with folder.open(bundle) as file:
                reader = SeekableReader(file)
                for frame_idx, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                    records = [
                        _parse_record(frame[offset : offset + length])
                        for offset, length in byte_ranges
                    ]
                    yield pa.record_batch(list(zip(*records)), schema=schema)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_rows.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", F.expr(f"frame DIV {_FRAMES_PER_TASK}"))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}/{content_hash.hex()}").urn


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _END_OF_HEADERS


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = data.partition(_END_OF_HEADERS)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _format_record(record_id: str, page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    is_revisit = original_id is not None and original_id != page["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{_record_id(original_id, page['content'])}>"
        headers["WARC-Refers-To-Page-ID"] = original_id
    return _format_headers("WARC/1.1", headers) + block + _END_OF_HEADERS


def _parse_record(record: bytes) -> tuple:
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} is damaged."
        )

    def get_optional_header(name: str, convert):
        return convert(headers[name]) if name in headers else None

    return (
        headers["WARC-Record-ID"].strip("<>"),
        get_optional_header("WARC-Page-ID", int),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        size,
        digest,
        get_optional_header("WARC-Refers-To-Page-ID", int),
        get_optional_header("WARC-Refers-To", lambda value: value.strip("<>")),
        payload if is_response else None,
    )
