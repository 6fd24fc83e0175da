"""Fetch playlist pages and video details from the web API inside Spark tasks.

Tasks only send the requests and return the raw response of every attempt. Parsing is left to Spark.
"""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import requests
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.schemas import ATTEMPT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL, query parameters and a timeout. Returns (status, body), or (None, None) if no
# response was received.
Transport = Callable[[str, Mapping[str, str], float], tuple[int | None, str | None]]

# Permanent HTTP errors that a retry cannot fix.
_NON_RETRYABLE_STATUSES = {400, 401, 404, 410}

_ATTEMPT_SCHEMA = f"ids array<string>, {ATTEMPT}"
_ATTEMPTS_PER_BATCH = 256


def utc_clock() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


class HttpTransport:
    """Sends HTTP requests, reusing one connection per task."""

    def __init__(self):
        self._session = requests.Session()

    def __call__(self, url: str, params: Mapping[str, str], timeout: float):
        try:
            response = self._session.get(url, params=params, timeout=timeout)
        except requests.RequestException:
            # Suppress the exception: its message contains the URL, which would leak the API key.
            return None, None
        return response.status_code, response.content.decode("utf-8", errors="replace")


@dataclass(frozen=True)
class WebApi:
    """API client configuration. ``calls_per_second`` is split evenly across ``tasks``."""

    base_url: str
    key: str = field(repr=False)
    calls_per_second: float = 10.0
    tasks: int = 8
    attempts: int = 4
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    entries_per_page: int = 50
    videos_per_call: int = 50
    open_transport: Callable[[], Transport] = HttpTransport
    clock: Callable[[], datetime] = utc_clock


class RateLimitedClient:
    """Per-task client for a single API resource, with rate limiting and retries."""

    def __init__(self, api: WebApi, resource: str):
        self._api = api
        self._url = f"{api.base_url.rstrip('/')}/{resource}"
        self._transport = api.open_transport()
        self._next_call_at = 0.0

    def all_pages(
        self,
        params: Mapping[str, str],
        token: str | None = None,
        fetched_tokens: Iterable[str] = (),
    ) -> Iterator[tuple]:
        """Paginate from ``token``, yielding every request attempt.

        Stops after the last page, when a token repeats or when a page cannot be fetched. Pagination
        does not continue into pages listed in ``fetched_tokens``.
        """
        seen_tokens = {None, *fetched_tokens} - {token}
        while token not in seen_tokens:
            seen_tokens.add(token)
            page = yield from self._one_page(params, token)
            next_token = page.get("nextPageToken")
            is_str_or_none = next_token is None or isinstance(next_token, str)
            token = (
                next_token
                if is_str_or_none
                else json.dumps(next_token, separators=(",", ":"))
            )

    def _one_page(self, params: Mapping[str, str], token: str | None):
        query = {**params, "key": self._api.key}
        if token is not None:
            query["pageToken"] = token
        for attempt in range(self._api.attempts):
            self._wait(
                self._api.backoff_seconds * 2 ** (attempt - 1) if attempt else 0.0
            )
            status, body = self._transport(self._url, query, self._api.timeout_seconds)
            yield token, self._api.clock(), status, body
            page = _parse_usable_page(status, body)
            if page or status in _NON_RETRYABLE_STATUSES:
                return page
        return {}

    def _wait(self, min_delay: float) -> None:
        if delay := max(min_delay, self._next_call_at - time.monotonic()):
            time.sleep(delay)
        self._next_call_at = (
            time.monotonic() + self._api.tasks / self._api.calls_per_second
        )


def _parse_usable_page(status: int | None, body: str | None) -> dict:
    """Return the parsed response body, or an empty dict if the response is unusable."""
    try:
        # Match how Spark parses the body: keep numbers as strings and reject NaN.
        json_options = {"parse_int": str, "parse_float": str, "parse_constant": int}
        page = json.loads(body, **json_options) if status == 200 and body else None
    except (ValueError, RecursionError):
        return {}
    return (
        page if isinstance(page, dict) and isinstance(page.get("items"), list) else {}
    )


def partition_requests(api: WebApi, df: DataFrame) -> DataFrame:
    """Repartition by ``ids`` so that each row goes to the task that fetches those IDs."""
    return df.repartition(api.tasks, "ids")


def _fetch(
    api: WebApi,
    wanted: DataFrame,
    resource: str,
    ids_per_call: int,
    build_params: Callable[[list[str]], Mapping[str, str]],
) -> DataFrame:
    """Fetch all remaining pages of each pending request, batching first-page requests together."""
    schema = to_arrow_schema(StructType.fromDDL(_ATTEMPT_SCHEMA))

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for is_first_page, group in groupby(
            rows, lambda row: row["page_token"] is None
        ):
            if is_first_page:
                ids = (value for row in group for value in row["ids"])
                yield from (
                    (list(chunk), None, ()) for chunk in batched(ids, ids_per_call)
                )
            else:
                yield from map(
                    itemgetter("ids", "page_token", "answered_tokens"), group
                )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(api, resource)
        attempts = (
            (ids, *attempt)
            for ids, token, fetched_tokens in iter_requests(batches)
            for attempt in client.all_pages(build_params(ids), token, fetched_tokens)
        )
        for chunk in batched(attempts, _ATTEMPTS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    sort_keys = F.col("page_token").isNotNull(), "ids", "page_token"
    return (
        partition_requests(api, wanted)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(fetch_partition, _ATTEMPT_SCHEMA)
    )


def fetch_playlist_pages(api: WebApi, wanted: DataFrame) -> DataFrame:
    """Fetch the remaining pages of each pending playlist request, returning one row per attempt.

    Each request holds the playlist ID in ``ids``, the starting ``page_token`` and the playlist's
    ``answered_tokens``. Every action on the result calls the API again, so write it to storage
    before using it.
    """
    page_size = str(api.entries_per_page)

    def build_params(ids: list[str]) -> dict[str, str]:
        return {"part": "contentDetails", "playlistId": ids[0], "maxResults": page_size}

    attempts_df = _fetch(api, wanted, "playlistItems", 1, build_params)
    return attempts_df.withColumn("playlist_id", F.col("ids")[0]).drop("ids")


def fetch_video_pages(api: WebApi, wanted: DataFrame) -> DataFrame:
    """Fetch video details like :func:`fetch_playlist_pages`, with multiple IDs per request.

    Returns one row per attempt, with the raw response body and the request's video IDs in
    ``requested_ids``.
    """

    def build_params(ids: list[str]) -> dict[str, str]:
        return {"part": "snippet,statistics", "id": ",".join(ids)}

    attempts_df = _fetch(api, wanted, "videos", api.videos_per_call, build_params)
    keyed_df = attempts_df.withColumn("requested_id", F.col("ids")[0])
    return keyed_df.withColumnRenamed("ids", "requested_ids")
