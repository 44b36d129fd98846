"""End-to-end loads from the feed through Bronze, Silver and Gold, each tracked as one task."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from barlake.functions.tickers import MARKET_INDEX
from barlake.operators.chunks import (
    DEFAULT_YEARS_BACK,
    DOWNLOAD_ENDS_AT,
    DOWNLOAD_STARTS_AT,
    SAVED,
    filter_open_chunks,
    plan_refetch,
    plan_chunks,
    list_stored_tickers,
)
from barlake.operators.cleaning import series_files, find_unreadable_files
from barlake.operators.tally import SeriesSizeSketch
from barlake.operators.targets import Targets, create_load_request
from barlake.plans.ingest import OUTCOMES, Download
from barlake.plans.transform import refresh_gold, refresh_silver
from barlake.sources.feed import Feed
from barlake.sources.lake import Lake

log = logging.getLogger(__name__)

PUBLISHING_STARTS_AT = 85

_OUTCOMES_REPORT = "chunk_outcomes"


class NothingToResync(LookupError):
    """Raised when the raw folder contains no tickers."""


class LoadResult(NamedTuple):
    """The result of a load. ``outcomes`` has one row per planned chunk, also saved in the ``chunk_outcomes`` report."""

    task_id: str
    outcomes: DataFrame
    published_bars: int


@dataclass(frozen=True)
class Loader:
    """Loads history up to ``as_of`` from a feed into a lake.

    Every stage is idempotent, so an interrupted load can be resumed by rerunning it. Chunks are written in
    batches. After each batch, the task's record is updated, ``on_progress`` is called with the task ID and the
    completed and total chunk counts, and the load stops if it was cancelled.
    """

    lake: Lake
    feed: Feed
    as_of: date
    loaded_at: datetime | None = None
    indexes: Collection[str] = (MARKET_INDEX,)
    on_progress: Callable[[str, int, int], None] = lambda task_id, done, total: None

    def backfill(
        self, tickers: Iterable[str], years_back: int = DEFAULT_YEARS_BACK
    ) -> LoadResult:
        """Fetch the tickers' missing history and republish them."""
        return self.serve(create_load_request(self.lake.spark, tickers, years_back))

    def serve(self, requests: DataFrame) -> LoadResult:
        """Run one :meth:`backfill` for a DataFrame of load requests. Rebuilds all tickers if none are named."""
        targets = Targets.requested(requests)
        with self.lake.tasks.track(_describe_targets(targets)) as task_id:
            outcomes = self._download(
                task_id, plan_chunks(requests, self.as_of, self.indexes), refetch=False
            )
            return LoadResult(task_id, outcomes, self._rebuild(task_id, targets))

    def download(self, requests: DataFrame) -> LoadResult:
        """Download the requests' missing chunks to Bronze only, for a lake kept up to date by a streaming job."""
        with self.lake.tasks.track(
            _describe_targets(Targets.requested(requests))
        ) as task_id:
            outcomes = self._download(
                task_id, plan_chunks(requests, self.as_of, self.indexes), refetch=False
            )
            return LoadResult(task_id, outcomes, 0)

    def reported_outcomes(self) -> DataFrame:
        """Return the completed chunks of all loads, including interrupted ones, with the task ID as ``run``."""
        return self.lake.read_report(_OUTCOMES_REPORT, OUTCOMES)

    def resync(self, years_back: int = DEFAULT_YEARS_BACK) -> LoadResult:
        """Backfill every ticker in the raw folder. Tickers that exist only in Gold are left unchanged."""
        stored_tickers = Targets.exactly(
            list_stored_tickers(self.lake.bronze.listing())
        )
        if stored_tickers.is_empty:
            raise NothingToResync(f"No ticker has raw data in {self.lake.bronze.root}")
        log.info("Resyncing %d tickers", stored_tickers.count())
        columns = {"tickers": array("ticker"), "years_back": lit(years_back)}
        return self.serve(stored_tickers.table.withColumns(columns).drop("ticker"))

    def refresh_open_chunks(self, requests: DataFrame) -> LoadResult:
        """Refetch the current month and year, and rebuild the tickers for which a file was written."""
        return self._refetch(
            "open chunks",
            filter_open_chunks(
                plan_chunks(requests, self.as_of, self.indexes), self.as_of
            ),
        )

    def repair(self) -> LoadResult:
        """Refetch the chunks whose stored file is unreadable. A backfill would always skip them."""
        unreadable_files = find_unreadable_files(self.lake.bronze.files(series_files))
        return self._refetch(
            "damaged chunks", plan_refetch(unreadable_files, self.indexes)
        )

    def _refetch(self, label: str, plan: DataFrame) -> LoadResult:
        with self.lake.tasks.track(label) as task_id:
            outcomes = self._download(task_id, plan, refetch=True)
            changed = Targets.exactly(outcomes.filter(col("outcome") == SAVED))
            return LoadResult(
                task_id,
                outcomes,
                0 if changed.is_empty else self._rebuild(task_id, changed),
            )

    def _download(self, task_id: str, plan: DataFrame, refetch: bool) -> DataFrame:
        def report_progress(done: int, total: int) -> None:
            progress = (
                DOWNLOAD_STARTS_AT
                + (DOWNLOAD_ENDS_AT - DOWNLOAD_STARTS_AT) * done // total
            )
            self.lake.tasks.advance(
                task_id, progress, f"Downloaded {done} of {total} chunks"
            )
            self.on_progress(task_id, done, total)
            self.lake.tasks.stop_if_cancelled(task_id)

        self.lake.tasks.advance(task_id, DOWNLOAD_STARTS_AT, "Downloading")
        download = Download(self.lake.bronze, plan, self.feed, refetch)
        try:
            download.run(report_progress)
        finally:
            self.lake.report(_OUTCOMES_REPORT, task_id, download.outcomes())
        return download.outcomes().drop("done_no")

    def _rebuild(self, task_id: str, targets: Targets | None) -> int:
        self.lake.tasks.advance(task_id, DOWNLOAD_ENDS_AT, "Cleaning")
        size_sketch = SeriesSizeSketch(self.lake.spark)
        written_count = refresh_silver(self.lake, targets, size_sketch)
        self.lake.tasks.advance(task_id, PUBLISHING_STARTS_AT, "Publishing")
        return refresh_gold(
            self.lake, targets, self.loaded_at, size_sketch if written_count else None
        )


def _describe_targets(targets: Targets | None) -> str:
    if targets is None:
        return "all tickers"
    return (
        f"{targets.count()} tickers"
        if targets.names is None
        else ", ".join(targets.names)
    )
