"""Price feeds. A feed returns the raw request attempts for planned chunks, which are then evaluated in Spark."""

import json
import random
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.operators.pages import HTTP_OK, MAX_ATTEMPTS, PAGE_ROWS, RETRY_STATUSES
from barlake.operators.skew import join_lookup
from barlake.schemas import CHUNK_KEY, FEED_ATTEMPTS
from barlake.scratch import materialize

# The HTTP status and body of a response. The status is None if no response was received.
FeedResponse = tuple[int | None, str | None]

# A task flushes its buffered attempts to Spark once their count or total body length reaches these limits.
_BATCH_ATTEMPTS = 1_000
_BATCH_CHARACTERS = 1024 * 1024


class Feed(Protocol):
    """Interface for fetching chunks of price data."""

    @property
    def chunks_at_once(self) -> int | None:
        """Number of chunks to fetch before landing them, or ``None`` if refetching after an interruption is free.

        If the feed's observed throughput per minute is higher, that number of chunks is requested instead.
        """

    def attempts(self, chunks: DataFrame) -> DataFrame:
        """Return the request attempts for the materialized ``chunks``. Re-reading the result must not refetch."""


@dataclass(frozen=True)
class RecordedFeed:
    """Replays a table of request attempts, such as one produced by :class:`LiveFeed`."""

    recording: DataFrame
    chunks_at_once: int | None = None

    def attempts(self, chunks: DataFrame) -> DataFrame:
        """Return the recorded request attempts for the given chunks."""
        return join_lookup(
            self.recording,
            chunks.select(*CHUNK_KEY),
            CHUNK_KEY,
            "left_semi",
            "response_id",
        )


def http_get(url: str, timeout: float) -> FeedResponse:
    """Send a GET request and return its status and body, or ``(None, None)`` on a network error."""
    try:
        with urlopen(
            Request(url, headers={"User-Agent": "barlake"}), timeout=timeout
        ) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class LiveFeed:
    """Downloads paginated chunks from the exchange in at most ``connections`` concurrent tasks.

    ``url_template`` is the URL of a ticker's bars, with ``{market}``, ``{board}`` and ``{ticker}``
    placeholders. Durations are in seconds: ``pause`` is the mean delay after a full page, and ``backoff`` is
    the initial retry delay, which doubles with each further retry.
    """

    url_template: str
    connections: int = 12
    timeout: float = 20.0
    pause: float = 0.5
    backoff: float = 2.0
    chunks_at_once: int = 1200
    get: Callable[[str, float], FeedResponse] = http_get

    def attempts(self, chunks: DataFrame) -> DataFrame:
        """Eagerly download the given chunks and checkpoint all request attempts to shared storage."""
        partitioned_chunks = chunks.select(*CHUNK_KEY, "market", "board").repartition(
            self.connections, *CHUNK_KEY
        )
        attempts_df = partitioned_chunks.mapInArrow(self._download_all, FEED_ATTEMPTS)
        return materialize(
            attempts_df.withColumn("response_id", monotonically_increasing_id())
        )

    def download(self, chunk: dict) -> Iterator[dict]:
        """Yield each request attempt for a chunk in order, paginating until a page is not full or a request fails."""
        path_params = {
            name: quote(chunk[name], safe="") for name in ("market", "board", "ticker")
        }
        query_params = {
            "from": chunk["date_from"],
            "till": chunk["date_till"],
            "interval": chunk["interval_code"],
        }
        offset = 0
        while True:
            url = f"{self.url_template.format(**path_params)}?{urlencode(query_params | {'start': offset})}"
            for status, body in self._request(url):
                yield chunk | dict(
                    fetched_at=datetime.now(),
                    start_offset=offset,
                    http_status=status,
                    body=body,
                )
            row_count = _count_page_rows(body) if status == HTTP_OK else 0
            if row_count < PAGE_ROWS:
                return
            offset += row_count
            time.sleep(self.pause * random.uniform(0.8, 1.2))

    def _request(self, url: str) -> Iterator[FeedResponse]:
        for attempt in range(MAX_ATTEMPTS):
            if attempt:
                time.sleep(self.backoff * 2 ** (attempt - 1))
            status, body = self.get(url, self.timeout)
            yield status, body
            if status is not None and status not in RETRY_STATUSES:
                return

    def _download_all(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(FEED_ATTEMPTS)
        buffer, buffered_chars = [], 0
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            for attempt in self.download(chunk):
                buffer.append(attempt)
                buffered_chars += len(attempt["body"] or "")
                if (
                    len(buffer) >= _BATCH_ATTEMPTS
                    or buffered_chars >= _BATCH_CHARACTERS
                ):
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def _count_page_rows(body: str | None) -> int:
    try:
        rows = json.loads(body)["candles"]["data"]
    except (ValueError, KeyError, TypeError):
        return 0
    return len(rows) if isinstance(rows, list) else 0
