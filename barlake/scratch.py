"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss.

All data is written to directories that the application creates and cleans up itself, either at the end of a
:func:`scratch_scope` or on exit.
"""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barlake.sources.folders import HadoopFileSystem, escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SINGLE_PROCESS = re.compile(r"local(\[.*\])?")

# On a mounted disk, Hadoop writes a checksum file for every file, adding about 50% overhead for small files.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if configured_dir is None and not _SINGLE_PROCESS.fullmatch(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(
            configured_dir
            or _register_exit_cleanup(
                spark, f"file:{tempfile.mkdtemp(prefix='barlake-')}"
            )
        )
    return sc.getCheckpointDir()


def unique_name() -> str:
    """Generate a random name that is safe to use in paths and SQL identifiers."""
    return uuid.uuid4().hex[:12]


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{_scope.get() or _application_folder(spark, get_shared_folder(spark))}/{prefix}-{unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope new scratch data to a block, such as one micro-batch, and delete it when the block exits."""
    shared = get_shared_folder(spark)
    with HadoopFileSystem(spark, shared).temporary(f"{shared}/scope-") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return it with its lineage truncated."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Like :func:`materialize`, but for results as large as the bar tables. Parquet is columnar and far smaller.

    The result belongs to ``reader_session``, which defaults to the session of ``df``.
    """
    spark = reader_session or df.sparkSession
    path = new_folder_path(spark, "rows")
    parquet_writer(df).save(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for a new Parquet directory. Checksum files are disabled, as pages have their own checksums."""
    return df.write.format("parquet").options(**_WITHOUT_CHECKSUM_FILES)


@cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    return _register_exit_cleanup(spark, f"{shared}/scratch-{unique_name()}")


def _register_exit_cleanup(spark: SparkSession, path: str) -> str:
    fs = HadoopFileSystem(spark, path)
    fs.make(path)
    atexit.register(fs.remove, path)
    return path
