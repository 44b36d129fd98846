"""Queries over keyed records: owners, their saved analyses and load task status."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import accounts, tasks
from barlake.plans.registry import Registry
from barlake.queries.snapshot import table
from barlake.scratch import new_folder_path

ANALYSES_BY_OWNER_SQL = """
SELECT analysis_id, username,
    row_number() OVER (PARTITION BY owner_id ORDER BY a.created_at DESC NULLS FIRST, analysis_id)::INT AS list_no,
    analysis_name, source_code
FROM saved_analyses a JOIN owners USING (owner_id)"""


def analyses_by_owner(
    spark: SparkSession, snapshot: str, username: str | None = None
) -> DataFrame:
    """List each owner's saved analyses, newest first, optionally filtered by ``username``."""
    analyses_df = table(spark, snapshot, "saved_analyses")
    owners_df = table(spark, snapshot, "owners")
    return accounts.list_analyses(analyses_df, owners_df, username)


INSERT_IF_ABSENT_SQL = """
SELECT username, owner_id, owner_role, created_at, NULL::BIGINT AS signup_id FROM owners
UNION ALL
SELECT username, (SELECT coalesce(max(owner_id), 0) FROM owners) + row_number() OVER (ORDER BY min(signup_id)),
    'user', arg_min(requested_at, signup_id), min(signup_id)
FROM signups ANTI JOIN owners USING (username) WHERE length(username) <= 50 GROUP BY username"""


def insert_if_absent(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register new signups and return all owners; ``signup_id`` identifies the signup that created a new row."""
    registry = Registry(spark, new_folder_path(spark, "registry"))
    registry.owners.append(table(spark, snapshot, "owners"))
    registry.register(table(spark, snapshot, "signups"))
    return registry.owners.read().select(
        "username", "owner_id", "owner_role", "created_at", "signup_id"
    )


KEYED_UPSERT_SQL = """
WITH changes AS (
    SELECT owner_id, analysis_name, arg_max(source_code, save_id) AS new_code,
        arg_min(saved_at, save_id) AS first_saved_at, min(save_id) AS first_save
    FROM analysis_saves JOIN owners USING (username)
    WHERE length(analysis_name) <= 100 AND source_code IS NOT NULL GROUP BY ALL)
SELECT analysis_id, owner_id, analysis_name, coalesce(new_code, source_code) AS source_code, created_at,
    false AS inserted
FROM saved_analyses LEFT JOIN changes USING (owner_id, analysis_name)
UNION ALL
SELECT (SELECT coalesce(max(analysis_id), 0) FROM saved_analyses) + row_number() OVER (ORDER BY first_save),
    owner_id, analysis_name, new_code, first_saved_at, true
FROM changes ANTI JOIN saved_analyses USING (owner_id, analysis_name)"""


def keyed_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert each save request's source code by owner and analysis name, and return all saved analyses."""
    registry = Registry(spark, new_folder_path(spark, "registry"))
    registry.analyses.append(table(spark, snapshot, "saved_analyses"))
    registry.save(
        table(spark, snapshot, "analysis_saves"), table(spark, snapshot, "owners")
    )
    return registry.saved_analyses()


_LATEST_LIFECYCLE = """
patches AS (SELECT DISTINCT * FROM task_patches),
adds AS (
    SELECT task_id, task_label, seq AS added, patched_at AS queued_at,
        (SELECT min(seq) FROM patches d WHERE d.patch_kind = 'delete' AND d.task_id = a.task_id AND d.seq > a.seq)
            AS deleted
    FROM patches a WHERE patch_kind = 'add' QUALIFY seq = max(seq) OVER (PARTITION BY task_id)),
lives AS (
    SELECT adds.*, u.* EXCLUDE (task_id, task_label)
    FROM adds LEFT JOIN patches u ON u.task_id = adds.task_id AND patch_kind = 'update' AND seq > added
        AND (seq < deleted) IS NOT FALSE)"""

LATEST_STATE_SQL = f"""
WITH {_LATEST_LIFECYCLE}
SELECT task_id, task_label, coalesce(arg_max(progress, seq), 0) AS progress,
    coalesce(arg_max(nullif(status_text, ''), seq), 'Queued') AS status_text,
    coalesce(arg_max(nullif(task_state, ''), seq), 'PENDING') AS task_state
FROM lives WHERE deleted IS NULL GROUP BY ALL"""


def latest_state(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the current status record for each load task."""
    return tasks.current_records(table(spark, snapshot, "task_patches"))


PENDING_FIRST_SQL = f"""
SELECT task_id, row_number() OVER (ORDER BY task_state <> 'PENDING', task_id) AS queue_no, queue_no <= 5 AS shown,
    * EXCLUDE (task_id)
FROM ({LATEST_STATE_SQL})"""


def pending_first(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank the task records for the queue view, with pending tasks first."""
    return tasks.queue_view(latest_state(spark, snapshot))


TASK_DURATIONS_SQL = f"""
WITH {_LATEST_LIFECYCLE}
SELECT task_id, queued_at, arg_min(patched_at, seq) FILTER (task_state = 'RUNNING') AS started_at,
    arg_min(patched_at, seq) FILTER (task_state IN ('SUCCESS', 'FAILURE', 'REVOKED')) AS finished_at,
    arg_min(task_state, seq) FILTER (task_state IN ('SUCCESS', 'FAILURE', 'REVOKED')) AS end_state,
    count(seq) AS update_count, (epoch_us(started_at) - epoch_us(queued_at)) / 1e6 AS wait_seconds,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS run_seconds
FROM lives GROUP BY task_id, queued_at"""


def task_durations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each load task's wait time, run time and first terminal state."""
    return tasks.durations(table(spark, snapshot, "task_patches"))
