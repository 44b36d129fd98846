"""Append-only log of load job status and progress."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.tasks import (
    ADD,
    DELETE,
    FAILURE,
    REVOKED,
    RUNNING,
    SUCCESS,
    UPDATE,
)
from barlake.schemas import TASK_PATCHES
from barlake.scratch import unique_name
from barlake.sources.folders import HadoopFileSystem
from barlake.sources.tables import empty_frame


class TaskCancelled(Exception):
    """Raised when the running task has been cancelled."""


class TaskLog:
    """A directory with one small JSON file per patch, which :mod:`barlake.operators.tasks` merges into task records."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._folders = HadoopFileSystem(spark, folder)
        self._last_seq = 0

    def patches(self) -> DataFrame:
        """Read all patches in the log."""
        if not self._folders.exists(self._folder):
            return empty_frame(self._spark, TASK_PATCHES)
        return self._spark.read.json(self._folder, TASK_PATCHES)

    def new_patches(self) -> DataFrame:
        """Return :meth:`patches` as a streaming DataFrame."""
        self._folders.make(self._folder)
        return self._spark.readStream.json(self._folder, TASK_PATCHES)

    def add(self, label: str) -> str:
        """Queue a task and return its id."""
        task_id = str(uuid.uuid4())
        self._append(ADD, task_id, task_label=label)
        return task_id

    def update(self, task_id: str, progress: int, status: str, state: str) -> None:
        """Update a task's progress, status text and state."""
        self._append(
            UPDATE, task_id, progress=progress, status_text=status, task_state=state
        )

    def advance(self, task_id: str, progress: int, status: str) -> None:
        """Record a running task's next stage, or raise :class:`TaskCancelled` if it has been cancelled."""
        self.stop_if_cancelled(task_id)
        self.update(task_id, progress, status, RUNNING)

    def stop_if_cancelled(self, task_id: str) -> None:
        """Raise :class:`TaskCancelled` if the task has been cancelled."""
        if self._folders.exists(self._cancellation(task_id)):
            raise TaskCancelled(f"Task {task_id} was cancelled")

    def cancel(self, task_id: str) -> None:
        """Mark a task as revoked. If it is running in any process, it stops before its next batch or stage."""
        self._folders.make(self._cancellation(task_id))
        self.update(task_id, 100, "Cancelled", REVOKED)

    def withdraw(self, task_id: str) -> None:
        """Soft-delete a task. Its patches remain in the log."""
        self._append(DELETE, task_id)

    @contextmanager
    def track(self, label: str) -> Iterator[str]:
        """Track a block as a task and record its terminal state on success, failure or cancellation."""
        task_id = self.add(label)
        try:
            yield task_id
        except (KeyboardInterrupt, TaskCancelled):
            self.update(task_id, 100, "Cancelled", REVOKED)
            raise
        except Exception as error:
            error_summary = str(error).strip().partition("\n")[0]
            self.update(
                task_id, 100, f"{type(error).__name__}: {error_summary}", FAILURE
            )
            raise
        self.update(task_id, 100, "Completed", SUCCESS)

    def _cancellation(self, task_id: str) -> str:
        return f"{self._folder}.cancelled/{uuid.UUID(task_id)}"

    def _append(self, kind: str, task_id: str, **fields: str | int) -> None:
        self._last_seq = seq = max(self._last_seq + 1, time.time_ns())
        patch = dict(
            fields,
            seq=seq,
            patched_at=datetime.now().isoformat(),
            patch_kind=kind,
            task_id=task_id,
        )
        self._folders.create_file(
            self._folder, f"{seq}-{unique_name()}.json", json.dumps(patch)
        )
