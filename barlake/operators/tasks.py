"""Status records of load tasks, derived from a change log of patches.

An ``add`` creates or resets a record, a ``delete`` removes it, and an ``update`` sets the provided fields
if the record exists. An ordered replay would shuffle a task's whole log into one partition. Only the latest
patch of each kind is needed, which is a simple aggregation that is unaffected by row order and duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from barlake.functions.times import seconds_between
from barlake.operators.ordering import with_global_row_number
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize

ADD, UPDATE, DELETE = "add", "update", "delete"
PENDING = "PENDING"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
REVOKED = "REVOKED"

# The updatable fields, with the default values set by an add.
RECORD_DEFAULTS = {"progress": 0, "status_text": "Queued", "task_state": PENDING}

QUEUE_VIEW_LENGTH = 5


def latest_patches(patches: DataFrame) -> DataFrame:
    """Return each task's latest add, latest delete and latest update of each field."""

    def latest_patch(
        kind: str, value: Column, has_value: Column | bool = True
    ) -> Column:
        return F.max(
            when(_is_patch_kind(kind) & has_value, struct("seq", value.alias("value")))
        )

    return patches.groupBy("task_id").agg(
        latest_patch(ADD, col("task_label")).alias("added"),
        F.max(when(_is_patch_kind(DELETE), col("seq"))).alias("deleted_seq"),
        *(
            latest_patch(UPDATE, col(name), col(name).cast("string") != "").alias(name)
            for name in RECORD_DEFAULTS
        ),
    )


def resolve_records(latest: DataFrame) -> DataFrame:
    """Build records from the output of :func:`latest_patches`, excluding tasks that were deleted or never added."""
    added_seq = col("added.seq")
    fields = (
        when(col(f"{name}.seq") > added_seq, col(f"{name}.value"))
        .otherwise(default)
        .alias(name)
        for name, default in RECORD_DEFAULTS.items()
    )
    task_exists = added_seq.isNotNull() & coalesce(
        added_seq > col("deleted_seq"), lit(True)
    )
    return latest.filter(task_exists).select(
        "task_id", col("added.value").alias("task_label"), *fields
    )


def current_records(patches: DataFrame) -> DataFrame:
    """Return the record of every task that exists at the end of the log."""
    return resolve_records(latest_patches(patches))


def queue_view(records: DataFrame, limit: int = QUEUE_VIEW_LENGTH) -> DataFrame:
    """Number all records with pending tasks first, and flag the first ``limit`` as ``shown``."""
    numbered = with_global_row_number(
        records, [col("task_state") != PENDING, "task_id"], "queue_no"
    )
    is_shown = (col("queue_no") <= limit).alias("shown")
    return numbered.select(
        "task_id", "queue_no", is_shown, "task_label", *RECORD_DEFAULTS
    )


def durations(patches: DataFrame) -> DataFrame:
    """Return each task's wait time, run time and first terminal state, between its latest add and the next delete."""

    def get_patches_after_add(kind: str, tasks: DataFrame) -> DataFrame:
        matching_patches = patches.filter(_is_patch_kind(kind)).select(
            "task_id", "seq", "patched_at", "task_state"
        )
        joined = join_lookup(
            matching_patches, tasks, ["task_id"], "inner", spread_by="seq"
        )
        return joined.filter(col("seq") > col("added_seq"))

    def first_transition_to(*states: str) -> Column:
        return F.min(
            when(
                col("task_state").isin(*states),
                struct("seq", "patched_at", "task_state"),
            )
        )

    latest_adds = materialize(
        patches.filter(_is_patch_kind(ADD))
        .groupBy("task_id")
        .agg(
            F.max("seq").alias("added_seq"),
            max_by("patched_at", "seq").alias("queued_at"),
        )
    )
    next_deletes = (
        get_patches_after_add(DELETE, latest_adds)
        .groupBy("task_id")
        .agg(F.min("seq").alias("deleted_seq"))
    )
    task_bounds = materialize(latest_adds.join(next_deletes, "task_id", "left"))
    update_stats = (
        get_patches_after_add(UPDATE, task_bounds)
        .filter(coalesce(col("seq") < col("deleted_seq"), lit(True)))
        .groupBy("task_id")
        .agg(
            count_distinct("seq").alias("update_count"),
            first_transition_to(RUNNING).alias("start"),
            first_transition_to(SUCCESS, FAILURE, REVOKED).alias("finish"),
        )
    )
    started_at = col("start.patched_at")
    finished_at = col("finish.patched_at")
    return task_bounds.join(update_stats, "task_id", "left").select(
        "task_id",
        "queued_at",
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        col("finish.task_state").alias("end_state"),
        coalesce("update_count", lit(0)).alias("update_count"),
        seconds_between(col("queued_at"), started_at).alias("wait_seconds"),
        seconds_between(started_at, finished_at).alias("run_seconds"),
    )


def _is_patch_kind(kind: str) -> Column:
    return col("patch_kind") == kind
