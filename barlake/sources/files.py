"""Distributed I/O for directory trees of individually named text files.

Spark's writers generate their own file names, while its readers skip empty files and certain names, and collect the
full file listing on the driver. This module therefore writes, lists and reads files in executor tasks, using PyArrow
file systems. Only in-progress temporary files are excluded from listings.
"""

import errno
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace
from pyspark.sql.types import BinaryType

from barlake.functions.paths import TEMP_FILE_PATTERN, percent_decode, unescape_path
from barlake.schemas import LONG, schema
from barlake.scratch import unique_name
from barlake.settings import core_count, small_batches, get_shuffle_task_count
from barlake.sources.folders import HadoopFileSystem

_LOCATION = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_BATCH = 10_000
_READING_BYTES = 1024 * 1024


class FileLayout(NamedTuple):
    """The header, part separator and footer of an output file."""

    opening: str = ""
    separator: str = ""
    closing: str = ""


def write_files_lazily(
    parts: DataFrame, root: str, layout: FileLayout = FileLayout()
) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes the ``text`` of consecutive ``parts`` to their ``disk_path``.

    The result has one row per file, with the other columns of its first part and a ``part_count``. Files are streamed
    rather than buffered in memory, and task retries are idempotent (see :func:`new_file`).
    """
    fs = HadoopFileSystem(parts.sparkSession, root)
    fs.make(root)
    write_partition = partial(
        _write_file_groups, root=fs.qualified(root), layout=layout
    )
    return parts.mapInArrow(
        write_partition, schema(parts.drop("text").schema, part_count=LONG)
    )


def write_files(parts: DataFrame, root: str, layout: FileLayout = FileLayout()) -> int:
    """Run :func:`write_files_lazily` eagerly and return the number of files written."""
    observation = Observation()
    files = write_files_lazily(parts.select("disk_path", "text"), root, layout).observe(
        observation, F.count("*").alias("files")
    )
    with small_batches(parts.sparkSession):
        files.write.format("noop").mode("append").save()
    return observation.get["files"]


@contextmanager
def new_file(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically: yield a stream to a hidden temporary file, then rename it over any existing file."""
    parent_dir = path.rpartition("/")[0]
    system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{unique_name()}.unfinished"
    stream = system.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
        system.move(temp_path, path)
    except Exception:
        system.delete_file(temp_path)
        raise


def partition_by_file(
    parts: DataFrame, file_key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Repartition and sort so that each file's rows are contiguous and ordered, as :func:`write_files` requires."""
    return parts.repartition(*file_key).sortWithinPartitions(*file_key, *order)


def list_files(
    spark: SparkSession, root: str, folders: DataFrame | None = None
) -> DataFrame:
    """Recursively list ``file_path``, ``disk_path`` and ``size_bytes`` under ``root``, including empty files.

    ``folders`` restricts the listing to the on-disk directories in its ``path`` column, each with a trailing slash.
    Directories are repartitioned two levels down to reduce skew, so a ticker with many files is listed by year.
    """
    top_entries = (
        _list_root_entries(spark, root)
        if folders is None
        else _folder_entries(folders, col("path"))
    )
    entries = _expand_folders(
        _repartition_by_path(
            _expand_folders(_repartition_by_path(top_entries), root, levels=2)
        ),
        root,
    )
    return entries.toDF("disk_path", "size_bytes").withColumn(
        "file_path", unescape_path(col("disk_path"))
    )


def with_file_bodies(files: DataFrame, root: str) -> DataFrame:
    """Read each file from :func:`list_files` into a ``body`` column, repartitioning by path to balance the reads."""
    qualified_root = HadoopFileSystem(files.sparkSession, root).qualified(root)

    def read_bodies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base_path = resolve_filesystem(qualified_root)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for count, path in enumerate(batch["disk_path"].to_pylist(), start=1):
                with system.open_input_file(f"{base_path}/{path}") as stream:
                    bodies.append(stream.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= _READING_BYTES or count == len(batch):
                    yield batch[count - len(bodies) : count].append_column(
                        "body", pa.array(bodies)
                    )
                    bodies, buffered_bytes = [], 0

    repartitioned = files.repartition(
        get_shuffle_task_count(files.sparkSession), "disk_path"
    )
    bodies = repartitioned.mapInArrow(
        read_bodies, schema(files.schema, body=BinaryType())
    )
    return bodies.withColumn("body", col("body").cast("string"))


def find_folders(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the on-disk ``path`` of directories whose ``/path/`` matches ``pattern``, without recursing into them."""
    entries = _expand_folders(
        _repartition_by_path(_list_root_entries(spark, root)), root, stop_at=pattern
    )
    return entries.filter(col("size_bytes").isNull()).select("path")


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``. Filters on this column prune whole files."""
    depth = _LOCATION.fullmatch(HadoopFileSystem(spark, root).qualified(root))[
        "path"
    ].count("/")
    encoded_path = regexp_replace(
        "_metadata.file_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
    )
    return unescape_path(percent_decode(encoded_path))


def resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, host, path = _LOCATION.fullmatch(qualified_path).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
    )


def _write_file_groups(
    batches: Iterable[pa.RecordBatch], root: str, layout: FileLayout
) -> Iterator[pa.RecordBatch]:
    system, base_path = resolve_filesystem(root)
    for path, chunks in groupby(
        _joined_runs(batches, layout.separator), key=itemgetter(0)
    ):
        if {"", ".", ".."}.intersection(path.split("/")):
            raise ValueError(f"{path!r} does not name a file below {root}")
        first_part, part_count = None, 0
        with new_file(system, f"{base_path}/{path}") as stream:
            for _, parts, text in chunks:
                stream.write(
                    (layout.separator if part_count else layout.opening).encode()
                )
                stream.write(text)
                first_part, part_count = first_part or parts.slice(
                    0, 1
                ), part_count + len(parts)
            stream.write(layout.closing.encode())
        yield first_part.drop_columns("text").append_column(
            "part_count", pa.array([part_count])
        )


def _joined_runs(
    batches: Iterable[pa.RecordBatch], separator: str
) -> Iterator[tuple[str, pa.RecordBatch, pa.Buffer]]:
    """Yield (path, parts, joined text) per batch and path. A file that spans batches yields consecutive chunks."""
    for batch in batches:
        paths = pc.run_end_encode(batch["disk_path"])
        texts = batch["text"]
        offsets = [0, *paths.run_ends.to_pylist()]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), pa.scalar(separator, texts.type)
        )
        for path, (start, end), text in zip(
            paths.values.to_pylist(), pairwise(offsets), joined
        ):
            yield path, batch[start:end], text.as_buffer()


def _folder_entries(rows: DataFrame, path: Column) -> DataFrame:
    """Build listing entries for directories, which have a null size and a path with a trailing slash."""
    return rows.select(path.alias("path"), lit(None).cast("long").alias("size_bytes"))


def _list_root_entries(spark: SparkSession, root: str) -> DataFrame:
    return _expand_folders(
        _folder_entries(spark.range(1, numPartitions=1), lit("")), root, levels=1
    )


def _repartition_by_path(entries: DataFrame) -> DataFrame:
    return entries.repartition(core_count(entries.sparkSession), "path")


def _expand_folders(
    entries: DataFrame, root: str, levels: int | None = None, stop_at: str | None = None
) -> DataFrame:
    """Expand directories recursively, up to ``levels`` deep or until ``stop_at`` matches. Files pass through."""
    qualified_root = HadoopFileSystem(entries.sparkSession, root).qualified(root)
    arrow_schema = pa.schema({"path": pa.string(), "size_bytes": pa.int64()})

    def walk(
        system: FileSystem, base_path: str, folder: str, depth: int
    ) -> Iterator[dict]:
        if depth == levels or (stop_at and re.search(stop_at, f"/{folder}")):
            yield {"path": folder}
            return
        try:
            children = system.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
        except OSError as error:
            # A user-supplied name may refer to a file or be too long for a directory name.
            if error.errno in (errno.ENOTDIR, errno.ENAMETOOLONG):
                return
            raise
        for entry in children:
            if re.fullmatch(TEMP_FILE_PATTERN, entry.base_name):
                continue
            if entry.type == FileType.File:
                yield {"path": f"{folder}{entry.base_name}", "size_bytes": entry.size}
            elif entry.type == FileType.Directory:
                yield from walk(
                    system, base_path, f"{folder}{entry.base_name}/", depth + 1
                )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location = resolve_filesystem(qualified_root)
        for batch in batches:
            is_folder = batch["size_bytes"].is_null()
            yield batch.filter(pc.invert(is_folder)).cast(arrow_schema)
            listing = (
                entry
                for path in batch["path"].filter(is_folder)
                for entry in walk(*location, path.as_py(), 0)
            )
            yield from (
                pa.RecordBatch.from_pylist(rows, arrow_schema)
                for rows in batched(listing, _LISTING_BATCH)
            )

    return entries.mapInArrow(expand_batches, "path string, size_bytes long")
