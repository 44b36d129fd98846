"""Keyed records updated from change streams that may contain late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.tasks import latest_patches, resolve_records
from barlake.plans.registry import Registry
from barlake.schemas import TASK_PATCHES
from barlake.sources.deltas import MergeOnReadTable
from barlake.sources.tables import empty_frame
from barlake.streaming.runner import StreamRun


def task_board_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of current task records. State per task has a fixed size, regardless of the patch count."""
    empty_state = latest_patches(empty_frame(spark, TASK_PATCHES))

    def merge_states(partial_states: DataFrame) -> DataFrame:
        return partial_states.groupBy("task_id").agg(
            *(F.max(name).alias(name) for name in empty_state.drop("task_id").columns)
        )

    return MergeOnReadTable(
        spark, path, empty_state.schema.toNullable(), merge_states, resolve_records
    )


def keep_task_board(
    patches: DataFrame, table: MergeOnReadTable, run: StreamRun
) -> StreamingQuery:
    """Start a stream that updates task status records and removes deleted tasks after each micro-batch of patches."""
    return run.fold_into(table, patches, latest_patches)


def start_saved_analyses_stream(
    saves: DataFrame,
    registry: Registry,
    run: StreamRun,
    owners: DataFrame | None = None,
) -> StreamingQuery:
    """Apply :meth:`Registry.save` to each micro-batch. Rejected rows are reported under the batch id."""
    return run.start(
        saves,
        lambda batch_df, batch_id: registry.save(batch_df, owners, f"batch-{batch_id}"),
    )
