"""Helpers for starting streaming queries and replaying a stored table as a stream."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barlake.scratch import parquet_writer
from barlake.settings import core_count
from barlake.sources.deltas import MergeOnReadTable, Transform, unchanged

REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 250


@dataclass(frozen=True)
class StreamRun:
    """Streaming query settings: the ``checkpoint`` location and the trigger interval, such as ``1 minute``.

    Without an interval, the query processes the available data and stops. Either way it resumes from its checkpoint,
    which is tied to the stream's output tables: reset both or neither.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its id.

        The last batch can be redelivered after a restart, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint)

    def fold_into(
        self,
        table: MergeOnReadTable,
        stream: DataFrame,
        transform: Transform = unchanged,
    ) -> StreamingQuery:
        """Transform each micro-batch and append it to ``table`` exactly once. The table is the only state."""
        return self.start(
            stream,
            lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
        )


def replay_as_stream(
    df: DataFrame, path: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` and return it as a file stream of about ``num_batches`` batches."""
    rows_per_batch = max(math.ceil(df.count() / num_batches), 1)
    files_per_batch = min(
        core_count(df.sparkSession), math.ceil(rows_per_batch / _MIN_ROWS_PER_FILE)
    )
    parquet_writer(df).option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).save(path)
    return replay_in_place(df.sparkSession, path, df.schema, num_batches)


def replay_in_place(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read a Parquet directory as a file stream, splitting its files across at most ``num_batches`` batches."""
    num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / num_batches))
        .parquet(path)
    )
