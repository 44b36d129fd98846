"""Ingestion from the feed into Bronze: plan the chunks, fetch the missing ones and write them as files."""

import logging
import math
import time
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from barlake.operators.chunks import (
    SAVED,
    chunk_outcomes,
    mark_stored,
    plan_chunks,
    summarize_outcomes,
)
from barlake.operators.ordering import with_global_row_number
from barlake.operators.pages import scan_chunks
from barlake.operators.skew import broadcast_if_small
from barlake.operators.targets import create_load_request
from barlake.schemas import CHUNK_KEY, FLAG, LONG, TEXT, schema
from barlake.scratch import (
    new_folder_path,
    parquet_writer,
    scratch_scope,
    materialize_to_parquet,
)
from barlake.settings import short_parquet_pages
from barlake.sources.bronze import Bronze, build_chunk_files
from barlake.sources.feed import Feed
from barlake.sources.folders import HadoopFileSystem, escape_glob

log = logging.getLogger(__name__)

# Target number of batches per download. A slow feed results in more.
WAVES = 10

# Minimum batch size. A smaller batch would leave some of a typical feed's connections idle.
_LEAST_WAVE = 12

# Target batch duration. Each batch costs several Spark jobs and a scan of the plan, so fast feeds get larger batches.
WAVE_SECONDS = 60

OUTCOMES = schema(
    file_path=TEXT, ticker=TEXT, outcome=TEXT, row_count=LONG, failed=FLAG, done_no=LONG
)


class Download:
    """Downloads the planned chunks missing from Bronze, or all of them with ``refetch``, in batches of bounded size.

    A failed or empty chunk leaves Bronze unchanged and does not stop the others. The files are the only
    state needed to restart, so an interruption loses at most one batch of fetches.
    """

    def __init__(
        self, bronze: Bronze, plan: DataFrame, feed: Feed, refetch: bool = False
    ) -> None:
        # Snapshot which chunks are stored before writing any file, so that a retried task sees the same state.
        marked = (
            plan.withColumn("stored", lit(False))
            if refetch
            else mark_stored(plan, bronze.listing(near=plan))
        )
        self._chunks = with_global_row_number(marked, ["file_path"], "done_no")
        self._bronze = bronze
        self._feed = feed
        self._folder = new_folder_path(bronze.spark, "outcomes")
        HadoopFileSystem(bronze.spark, self._folder).make(self._folder)
        self._total, self._done = self._chunks.count(), 0

    def run(
        self, on_progress: Callable[[int, int], None] = lambda done, total: None
    ) -> None:
        """Fetch and write all chunks. ``on_progress`` is called after each batch and may raise to abort the rest."""
        concurrency = self._feed.chunks_at_once
        max_batch_size = max(math.ceil(self._total / WAVES), _LEAST_WAVE)
        batch_size = min(max_batch_size, concurrency or max_batch_size)
        while self._done < self._total:
            fetch_end = (
                min(self._done + batch_size, self._total)
                if concurrency
                else self._total
            )
            batch = self._chunks.filter(
                col("done_no").between(self._done + 1, fetch_end)
            )
            start = time.monotonic()
            with scratch_scope(self._bronze.spark):
                files = self._fetch(batch)
                while self._done < fetch_end:
                    write_end = min(self._done + batch_size, fetch_end)
                    self._bronze.store(
                        files.filter(col("done_no").between(self._done + 1, write_end))
                    )
                    self._done = write_end
                    on_progress(self._done, self._total)
            if concurrency and concurrency < max_batch_size:
                # Stored chunks are not fetched, so exclude them from the feed's throughput.
                chunks_per_second = batch.filter(~col("stored")).count() / (
                    time.monotonic() - start
                )
                batch_size = min(
                    max_batch_size,
                    max(concurrency, int(chunks_per_second * WAVE_SECONDS)),
                )

    def outcomes(self) -> DataFrame:
        """Return one row per completed chunk, with the completion order as ``done_no``."""
        recorded = self._bronze.spark.read.schema(OUTCOMES).parquet(
            escape_glob(self._folder), recursiveFileLookup=True
        )
        return recorded.filter(col("done_no") <= self._done)

    def _fetch(self, chunks: DataFrame) -> DataFrame:
        """Fetch chunks and return files for the complete ones. Later runs would always skip a stored partial chunk."""
        attempts = self._feed.attempts(chunks.filter(~col("stored")))
        folder = f"{self._folder}/{self._done}"
        outcomes = resolve_chunk_outcomes(chunks, attempts).select(
            *OUTCOMES.names, "page_ids"
        )
        parquet_writer(outcomes).save(folder)
        recorded = chunks.sparkSession.read.schema(outcomes.schema).parquet(
            escape_glob(folder)
        )
        pages = recorded.filter(col("outcome") == SAVED).select(
            "file_path",
            "done_no",
            posexplode("page_ids").alias("page_no", "response_id"),
        )
        files = build_chunk_files(
            attempts.join(broadcast_if_small(pages), "response_id"), "done_no"
        )
        # Sorting and small Parquet pages let each batch skip the other batches' rows when reading.
        with short_parquet_pages(files.sparkSession):
            return materialize_to_parquet(files.sortWithinPartitions("done_no"))


def resolve_chunk_outcomes(chunks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each planned chunk's outcome based on its fetch attempts. ``chunks`` must have the ``stored`` flag."""
    return chunk_outcomes(chunks.join(scan_chunks(attempts), CHUNK_KEY, "left"))


def download_chunks(
    bronze: Bronze, plan: DataFrame, feed: Feed, refetch: bool = False
) -> DataFrame:
    """Run a :class:`Download` to completion and return all outcomes."""
    download = Download(bronze, plan, feed, refetch)
    download.run(
        lambda done, total: log.info("%d of %d chunks are finished", done, total)
    )
    outcomes = download.outcomes().drop("done_no")
    log.info("Download finished: %s", summarize_outcomes(outcomes).first().asDict())
    return outcomes


def ingest(
    bronze: Bronze, feed: Feed, tickers: Iterable[str], years_back: int, as_of: date
) -> DataFrame:
    """Store the tickers' missing history, from ``years_back`` years before ``as_of``; return the outcomes."""
    return download_chunks(
        bronze,
        plan_chunks(create_load_request(bronze.spark, tickers, years_back), as_of),
        feed,
    )
