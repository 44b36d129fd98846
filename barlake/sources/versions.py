"""Atomic commits for a directory of Parquet files.

A job writes its rows to a new subdirectory, a *load*, that is not yet visible to readers. It commits by creating a
small manifest, ``versions/<n>.json``, that lists the table's directories. A job that fails or is killed at any point
therefore leaves either the old or the new version, data files are never renamed, and a job can read what it overwrites.
"""

import json
import logging
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from barlake.scratch import unique_name
from barlake.sources.folders import HadoopFileSystem

log = logging.getLogger(__name__)

LOAD = "load"

# Number of versions whose files are retained, so that in-flight readers can finish reading their snapshot.
KEPT_VERSIONS = 3

# Loads and manifests written by this process. Cleanup never deletes anything else.
_written: set[str] = set()


class TableVersion(NamedTuple):
    """A table snapshot: its ``folders``, relative to the root, and additional metadata in ``notes``."""

    number: int
    folders: list[str]
    notes: dict


class VersionLog:
    """The version history of the table at ``root``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folders = HadoopFileSystem(spark, root)
        self.root = self._folders.qualified(root)

    def current(self) -> TableVersion:
        """Return the latest version, or an empty version 0 if the table has never been written."""
        versions = self._numbers()
        return self._read(versions[-1]) if versions else TableVersion(0, [], {})

    def write(self, writer: DataFrameWriter) -> str:
        """Write a new load and return its name. It is not visible to readers until committed."""
        load = f"{LOAD}={unique_name()}"
        _written.add(f"{self.root}/{load}")
        try:
            writer.save(f"{self.root}/{load}")
        except BaseException:
            self.tidy()
            raise
        return load

    def partitions(self, folder: str) -> list[str]:
        """List the partition directories directly under ``folder``, relative to the table root."""
        return [
            f"{folder}/{name}"
            for name in self._folders.names(f"{self.root}/{folder}")
            if "=" in name
        ]

    def commit(
        self, base_version: TableVersion, load: str, folders: list[str], **notes: object
    ) -> None:
        """Commit ``folders``, which include ``load``, as the next version. Fails if ``base_version`` has a successor."""
        temp_path = f"{self.root}/{load}/_version.json"
        manifest_path = self._file(base_version.number + 1)
        try:
            self._folders.write_text(
                temp_path, json.dumps({"folders": folders, "notes": notes})
            )
            self._folders.make(f"{self.root}/versions")
            self._folders.move(temp_path, manifest_path)
            _written.add(manifest_path)
        finally:
            self.tidy()

    def tidy(self) -> None:
        """Delete this process's uncommitted loads and any of its files that expired with the latest version."""
        versions = self._numbers()
        self._remove_own(
            self._unused(
                versions[-KEPT_VERSIONS - 1 : -KEPT_VERSIONS], versions[-KEPT_VERSIONS:]
            )
        )

    def recover(self) -> list[str]:
        """Clean up after an interrupted job and return orphaned paths left by earlier processes.

        These paths are invisible to readers and safe to delete, but deletion is left to the storage administrator.
        """
        versions = self._numbers()
        unreferenced = self._unused(
            versions[:-KEPT_VERSIONS], versions[-KEPT_VERSIONS:]
        )
        orphaned_paths = [
            path
            for path in self._remove_own(unreferenced)
            if self._folders.exists(path)
        ]
        if orphaned_paths:
            log.info(
                "%d paths below %s are no longer needed", len(orphaned_paths), self.root
            )
        return orphaned_paths

    def _unused(
        self, expired_versions: list[int], retained_versions: list[int]
    ) -> Iterator[tuple[str, str]]:
        """Yield each path that no retained version references, with the load or manifest it belongs to."""
        live_folders = {
            folder
            for version in retained_versions
            for folder in self._read(version).folders
        }
        expired_folders = {
            folder
            for version in expired_versions
            for folder in self._read(version).folders
        }
        live_loads = set(map(_get_load_folder, live_folders))
        loads = (
            name
            for name in self._folders.names(self.root)
            if name.startswith(f"{LOAD}=")
        )
        superseded = (
            folder
            for folder in expired_folders - live_folders
            if _get_load_folder(folder) in live_loads
        )
        for folder in sorted([*set(loads) - live_loads, *superseded]):
            yield f"{self.root}/{folder}", f"{self.root}/{_get_load_folder(folder)}"
        for manifest_path in map(self._file, expired_versions):
            yield manifest_path, manifest_path

    def _remove_own(self, unreferenced: Iterable[tuple[str, str]]) -> list[str]:
        skipped_paths = []
        for path, origin in unreferenced:
            if origin in _written:
                self._folders.remove(path)
                _written.discard(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _numbers(self) -> list[int]:
        stems = (
            name.removesuffix(".json")
            for name in self._folders.names(f"{self.root}/versions")
        )
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def _read(self, version: int) -> TableVersion:
        return TableVersion(
            version, **json.loads(self._folders.read_text(self._file(version)))
        )

    def _file(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"


def _get_load_folder(folder: str) -> str:
    return folder.partition("/")[0]
