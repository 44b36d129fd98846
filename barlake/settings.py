"""Performance tuning settings. These are regular Spark configs and never affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_PIECE_ROWS = "spark.barlake.minPieceRows"
BROADCAST_BYTES = "spark.barlake.broadcastBytes"
INLINE_TARGETS = "spark.barlake.inlineTargets"

_DEFAULTS = {
    # A series or key with at most this many rows is never split, since a single task processes it quickly.
    MIN_PIECE_ROWS: 50_000,
    # A join side is broadcast only if its measured size is within this threshold.
    BROADCAST_BYTES: 32 * 1024 * 1024,
    # Up to this many tickers or folders are inlined in the query plan for file pruning; larger sets use a join.
    INLINE_TARGETS: 500,
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum rows per Parquet page, and the number of rows written before the first page size check.
_SHORT_PARQUET_PAGES = {
    "parquet.page.row.count.limit": 8,
    "parquet.page.size.row.check.min": 8,
}


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of this module's settings, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def configure_for_small_files(spark: SparkSession) -> None:
    """Tune Spark for tables with many directories for the rest of the session, preserving options already set."""
    options = {
        # List paths with one task per core instead of one task per path.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": core_count(spark),
        # Use all cores even for small shuffles, because per-file overhead outweighs data size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for option, value in options.items():
        if spark.conf.get(option, None) is None:
            spark.conf.set(option, value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about 2 MB, unless a limit is already configured.

    By default Spark sends thousands of rows per batch, even if each row contains an entire file.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES, 2 * 1024 * 1024)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES)


@contextmanager
def short_parquet_pages(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Parquet pages to a few rows, unless a limit is already configured.

    Filters can only skip whole pages. A numeric column's page spans up to 20,000 rows by default, even if each row
    also contains an entire file.
    """
    unset_options = [
        option
        for option in _SHORT_PARQUET_PAGES
        if spark.conf.get(option, None) is None
    ]
    for option in unset_options:
        spark.conf.set(option, _SHORT_PARQUET_PAGES[option])
    try:
        yield
    finally:
        for option in unset_options:
            spark.conf.unset(option)
