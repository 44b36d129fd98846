"""Bronze layer: raw JSON files, one per downloaded chunk. Listing and reading run in tasks to scale to any size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    to_json,
)

from barlake.functions.paths import (
    SERIES_DIR_PATTERN,
    escape_path,
    parse_series_path,
    top_name,
)
from barlake.operators.cleaning import is_json_file, with_series
from barlake.operators.pages import decode_pages
from barlake.operators.targets import Targets
from barlake.schemas import RECORD_COLUMNS
from barlake.settings import get_shuffle_task_count
from barlake.sources.files import (
    find_folders,
    list_files,
    with_file_bodies,
    write_files,
)


@dataclass(frozen=True)
class Bronze:
    """The raw file store under ``root``."""

    spark: SparkSession
    root: str

    def listing(self, near: DataFrame | None = None) -> DataFrame:
        """List the ``file_path`` and ``size_bytes`` of all files, of any type, without opening them.

        If ``near`` is given, only the top-level directories of its ``file_path`` values are listed.
        """
        top_level_dir = concat(escape_path(top_name("file_path")), lit("/")).alias(
            "path"
        )
        return list_files(
            self.spark,
            self.root,
            None if near is None else near.select(top_level_dir).distinct(),
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add the file contents as a ``body`` column to rows from :meth:`listing`."""
        return with_file_bodies(listing_df, self.root)

    def files(
        self, path_filter: Callable[[DataFrame], DataFrame] = with_series
    ) -> DataFrame:
        """Return ``file_path`` and ``body`` of the JSON files selected by ``path_filter``, opening only those."""
        return self.read(path_filter(self.listing().filter(is_json_file())))

    def files_of(self, targets: Targets) -> DataFrame:
        """Read the JSON files of the target tickers and add their series columns.

        A ticker's directories may be nested at any depth, such as in an archive. The search does not descend into
        other tickers' directories, so refreshing a few tickers avoids a full file listing.
        """
        series_dirs = find_folders(
            self.spark, self.root, SERIES_DIR_PATTERN
        ).withColumns(parse_series_path(col("path")))
        return self.read(
            with_series(
                list_files(
                    self.spark, self.root, targets.select(series_dirs, spread_by="path")
                )
            )
        )

    def store(self, files: DataFrame) -> int:
        """Write each row's ``body`` unchanged to its ``file_path`` and return the number of files written."""
        output_df = files.select(
            escape_path(col("file_path")).alias("disk_path"), col("body").alias("text")
        )
        return write_files(output_df, self.root)


def build_chunk_files(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate feed responses into one row per ``file_path``, with ``passthrough_cols`` and a JSON array ``body``.

    ``pages`` must have a ``page_no`` column. Records are sorted by ``begin_text``; ties keep the feed's order, and
    nothing is dropped. Pages are shuffled before decoding, while they are still compact. Each group collects a
    single chunk, so at most one month of minute bars for one ticker.
    """
    fields = (col(column).alias(field) for field, column in RECORD_COLUMNS.items())
    record_json = to_json(struct(*fields)).alias("text")
    records = sort_array(
        collect_list(
            struct(coalesce("begin_text", lit("")), "page_no", "row_no", record_json)
        )
    )
    return (
        pages.select("file_path", *passthrough_cols, "page_no", "http_status", "body")
        .repartition(get_shuffle_task_count(pages.sparkSession), "file_path")
        .transform(decode_pages)
        .groupBy("file_path", *passthrough_cols)
        .agg(concat(lit("["), array_join(records["text"], ","), lit("]")).alias("body"))
    )
