"""Tests for planning chunks, downloading them and writing them to Bronze."""

import json
from contextlib import nullcontext
from datetime import date, datetime
from itertools import count
from types import SimpleNamespace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from barlake.operators.chunks import find_incomplete_chunks, plan_chunks
from barlake.operators.pages import get_failed_chunks
from barlake.operators.targets import create_load_request
from barlake.plans import ingest as downloads
from barlake.plans.ingest import Download, ingest
from barlake.schemas import FEED_ATTEMPTS
from barlake.sources import feed as feeds
from barlake.sources.feed import LiveFeed, RecordedFeed
from tests.support import (
    TODAY,
    attempts,
    make_df,
    add_row_numbers,
    page,
    read_tree,
    values,
    write_tree,
)

URL = "https://feed.invalid/{market}/{board}/{ticker}.json"
CHUNK = attempts("A B", (0, None, None))[0] | {"market": "shares", "board": "TQBR"}


def make_recorded_feed(spark, *chunks):
    return RecordedFeed(
        make_df(
            spark,
            add_row_numbers(row for chunk in chunks for row in chunk),
            FEED_ATTEMPTS,
        )
    )


def collect_daily_outcomes(outcomes):
    return values(
        outcomes.filter("file_path LIKE '%/1d/2023.json'"),
        "ticker",
        "outcome",
        "row_count",
        "failed",
    )


def test_plan_covers_full_periods_through_current_month(spark):
    plan = plan_chunks(create_load_request(spark, [" aaa ", "IDXALL", "AAA"], 1), TODAY)
    chunks = {chunk.file_path: chunk for chunk in plan.collect()}
    assert len(chunks) == plan.count() == 34
    assert chunks["AAA/1m/2024/02.json"].date_till == date(2024, 2, 29)
    assert chunks["AAA/1d/2024.json"].date_till == date(2024, 12, 31)
    assert "AAA/1m/2024/04.json" not in chunks
    assert {(chunk.ticker, chunk.market) for chunk in chunks.values()} == {
        ("AAA", "shares"),
        ("IDXALL", "index"),
    }


def test_load_request_rejects_string_as_ticker_list(spark):
    with pytest.raises(TypeError):
        create_load_request(spark, "AAA")


def test_ingest_writes_only_new_complete_chunks_and_is_idempotent(spark, lake):
    write_tree(lake.bronze.root, {"OLD/1d/2023.json": "anything"})
    feed = make_recorded_feed(
        spark,
        attempts(
            "NEW",
            (0, 429, None),
            (0, 200, page(500)),
            (500, 200, page(500)),
            (1000, 200, page(3)),
        ),
        attempts("OLD", (0, 200, page(2))),
        attempts("DOWN", (0, 500, None)),
        attempts("HALF", (0, 200, page(500)), (500, 403, None)),
    )
    tickers = ["new", "OLD", "DOWN", "HALF", "NONE"]
    assert collect_daily_outcomes(ingest(lake.bronze, feed, tickers, 1, TODAY)) == [
        ("DOWN", "EMPTY", 0, True),
        ("HALF", "EMPTY", 0, True),
        ("NEW", "SUCCESS", 1003, False),
        ("NONE", "EMPTY", 0, False),
        ("OLD", "SKIP", None, False),
    ]
    files = read_tree(lake.bronze.root)
    assert sorted(files) == ["NEW/1d/2023.json", "OLD/1d/2023.json"]
    assert files["OLD/1d/2023.json"] == b"anything"
    timestamps = [record["begin"] for record in json.loads(files["NEW/1d/2023.json"])]
    assert len(timestamps) == 1003 and timestamps == sorted(timestamps)

    assert ("NEW", "SKIP", None, False) in collect_daily_outcomes(
        ingest(lake.bronze, feed, tickers, 1, TODAY)
    )
    assert read_tree(lake.bronze.root) == files


def download_with_mock_responses(monkeypatch, responses):
    calls = []
    delays = []
    response_iter = iter(responses)
    monkeypatch.setattr(feeds.time, "sleep", delays.append)

    def mock_get(url, timeout):
        calls.append((url, timeout))
        return next(response_iter)

    return list(LiveFeed(URL, timeout=7, get=mock_get).download(CHUNK)), calls, delays


def test_live_feed_paginates_throttles_and_retries(monkeypatch):
    feed_attempts, calls, delays = download_with_mock_responses(
        monkeypatch, [(200, page(501)), (None, None), (503, ""), (200, page(499))]
    )
    assert [attempt["start_offset"] for attempt in feed_attempts] == [0, 501, 501, 501]
    query = "from=2023-01-01&till=2023-12-31&interval=24&start=501"
    assert calls[-1] == (f"https://feed.invalid/shares/TQBR/A%20B.json?{query}", 7)
    assert 0.4 <= delays[0] <= 0.6 and delays[1:] == [2, 4]


@pytest.mark.parametrize(
    ("answer", "tries"),
    [((500, ""), 6), ((404, ""), 1), ((200, "<html>"), 1), ((200, None), 1)],
)
def test_live_feed_stops_on_max_retries_or_non_retryable_response(
    monkeypatch, answer, tries
):
    feed_attempts, _, _ = download_with_mock_responses(monkeypatch, [answer] * 10)
    assert len(feed_attempts) == tries


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (HTTPError(URL, 429, "slow down", None, None), (429, None)),
        (URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_converts_request_errors_to_responses(monkeypatch, error, answer):
    def failing_urlopen(*_, **__):
        raise error

    monkeypatch.setattr(feeds, "urlopen", failing_urlopen)
    assert feeds.http_get(URL, 1) == answer


def test_http_get_decodes_body_and_forwards_timeout(monkeypatch):
    def mock_urlopen(request, timeout):
        assert (request.full_url, timeout) == (URL, 7)
        return nullcontext(
            SimpleNamespace(status=200, read=lambda: "é".encode() + b"\xff")
        )

    monkeypatch.setattr(feeds, "urlopen", mock_urlopen)
    assert feeds.http_get(URL, 7) == (200, "é\ufffd")


def test_failed_chunks_are_classified_by_last_response(spark):
    feed = make_recorded_feed(
        spark,
        attempts("FINE", (0, 429, None), (0, 200, page(2))),
        attempts("TIRED", *[(0, 503, None)] * 6, (0, 200, page(2))),
        attempts("DENIED", (0, 200, page(500)), (500, 403, None)),
        attempts(
            "BROKEN", (0, 200, page(500)), (500, 200, page(500)), (1000, 200, "<html>")
        ),
    )
    assert values(
        get_failed_chunks(feed.recording),
        "ticker",
        "discarded_rows",
        "http_status",
        "cause",
    ) == [
        ("BROKEN", 1000, 200, "broken_page"),
        ("DENIED", 500, 403, "refused"),
        ("TIRED", 0, None, "retries_exhausted"),
    ]


def test_chunk_written_before_period_end_reports_missing_days(spark):
    modified_times = {
        "AAA/1m/2024/02.json": datetime(2024, 2, 20, 9),
        "AAA/1m/2024/01.json": datetime(2024, 2, 1),
        "AAA/1m/2023/12.json": datetime(2023, 12, 31, 12),
        "AAA/1d/2024.json": datetime(2024, 3, 10),
        "AAA/1d/notes.json": datetime(2020, 1, 1),
    }
    incomplete_df = find_incomplete_chunks(
        make_df(
            spark, modified_times.items(), "file_path string, modified_at timestamp_ntz"
        ),
        TODAY,
    )
    assert values(incomplete_df, "file_path", "missing_days", "still_open") == [
        ("AAA/1d/2024.json", 5, True),
        ("AAA/1m/2023/12.json", 0, False),
        ("AAA/1m/2024/02.json", 9, False),
    ]


def test_tasks_fetch_missing_chunks_once_and_skip_existing_chunks(
    spark, lake, tmp_path
):
    log_path = tmp_path / "calls"
    two_row_page = page(2)
    empty_page = page(0)

    def mock_get(url, _):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        return 200, (
            two_row_page
            if parse_qs(urlsplit(url).query)["interval"] == ["24"]
            else empty_page
        )

    write_tree(lake.bronze.root, {"AAA/1m/2024/01.json": "[]"})
    outcomes = ingest(
        lake.bronze, LiveFeed(URL, connections=2, get=mock_get), ["AAA"], 0, TODAY
    )
    assert values(outcomes, "outcome") == ["EMPTY", "EMPTY", "SKIP", "SUCCESS"]
    urls = log_path.read_text().splitlines()
    assert len(urls) == len(set(urls)) == 3 and not any(
        "till=2024-01-31" in url for url in urls
    )


@pytest.mark.parametrize(("seconds", "finished"), [(1, [2, 23, 44]), (600, [2, 4, 6])])
def test_batch_size_grows_to_tenth_of_plan_only_for_fast_feed(
    spark, lake, monkeypatch, seconds, finished
):
    monkeypatch.setattr(
        downloads,
        "time",
        SimpleNamespace(monotonic=count(step=seconds).__next__),
        raising=False,
    )
    plan = plan_chunks(
        create_load_request(spark, [f"T{index:02d}" for index in range(12)], 1), TODAY
    )
    progress_updates = []
    feed = LiveFeed(URL, connections=2, chunks_at_once=2, get=lambda *_: (404, None))

    def interrupt_after_three_batches(completed, total):
        progress_updates.append((completed, total))
        if len(progress_updates) == 3:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Download(lake.bronze, plan, feed).run(interrupt_after_three_batches)
    assert progress_updates == [(completed, 204) for completed in finished]


@pytest.mark.parametrize(
    ("body", "sizes"),
    [("", [1000, 500]), (" " * 2048, [512, 512, 476])],
    ids=["short", "long"],
)
def test_task_yields_attempts_in_bounded_batches(body, sizes):
    batches = LiveFeed(URL, get=lambda *_: (200, body))._download_all(
        [pa.RecordBatch.from_pylist([CHUNK] * 1500)]
    )
    assert list(map(len, batches)) == sizes
