"""Line-level deduplication: remove lines that already appear in an earlier document."""

from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from barlake.llm.batches import get_unused_column_name, whole_text
from barlake.llm.line_index import HASH_COLUMNS, LineIndex
from barlake.scratch import materialize_to_parquet

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Build a line's deduplication key by trimming ASCII whitespace and lowercasing A-Z."""
    trimmed = btrim(line, lit(_ASCII_WHITESPACE))
    is_ascii = length(line) == octet_length(line)
    return when(is_ascii, lower(trimmed)).otherwise(
        translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    batches: int = 4,
    min_chars: int = 10,
    counts: bool = True,
) -> DataFrame:
    """Drop ``text`` lines whose key appears in an earlier document; ``counts`` adds ``n_lines`` and ``n_dropped``.

    Lines are split on ``\\n``, and keys shorter than ``min_chars`` code points are always kept. Documents are added to
    ``index`` in ``batches`` ascending ``doc_id`` ranges, so the smallest id among them keeps all its occurrences of a
    line. The result does not depend on the number of batches. Reuse one ``index`` across calls to deduplicate a
    corpus incrementally; calls are idempotent, so retrying after a failure is safe. Keys are compared by 128-bit hash.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id are treated as one
    document, and all are returned. Rows with a null id keep all their lines and do not affect other rows.
    """
    index = index or LineIndex(docs.sparkSession)
    lines_df = materialize_to_parquet(_hash_lines(docs, min_chars))
    first_batch = index.batch_count()
    for batch_filter in _build_id_range_filters(lines_df, batches):
        index.add(
            lines_df.filter(batch_filter)
            .groupBy(*HASH_COLUMNS)
            .agg(F.min("doc_id").alias("doc_id"))
        )
    duplicates_df = lines_df.join(
        _find_first_occurrences(index, lines_df, first_batch),
        [*HASH_COLUMNS, "doc_id"],
        "left_anti",
    )
    removals_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        collect_set("line").alias("lines")
    )
    # Materialize the removals because a later compaction deletes the runs they were computed from.
    return _remove_lines(docs, materialize_to_parquet(removals_df), counts)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), whole_text().alias("text")
    )
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    lines_df = hashed_df.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line", "content")
    )
    eligible_df = lines_df.filter(
        length(btrim("content", lit(_ASCII_WHITESPACE))) >= min_chars
    )
    keyed_df = eligible_df.withColumn("key", line_key(col("content")))
    hashes = (xxhash64(lit(column), "key").alias(column) for column in HASH_COLUMNS)
    return keyed_df.select("doc_id", "text_hash", "line", *hashes)


def _build_id_range_filters(lines_df: DataFrame, batches: int) -> list[Column]:
    """Build ``doc_id`` range filters that split the lines into ascending batches of roughly equal size."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        sorted(set(lines_df.approxQuantile("doc_id", quantiles, 0.01)))
        if quantiles
        else []
    )
    lower_bound_filters = [
        lit(True),
        *(col("doc_id") >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        gte_start & ~gte_end for gte_start, gte_end in pairwise(lower_bound_filters)
    ]


def _find_first_occurrences(
    index: LineIndex, lines_df: DataFrame, first_batch: int
) -> DataFrame:
    """Find each line's first document. Runs with older batches are filtered to these lines before any shuffle."""
    keys_df = index.bucketed(lines_df.select(*HASH_COLUMNS).distinct())
    run_dfs = (
        (
            index.read(run)
            if run.first >= first_batch
            else index.read(run).join(keys_df, HASH_COLUMNS, "left_semi")
        )
        for run in index.runs()
    )
    return reduce(DataFrame.unionByName, run_dfs)


def _remove_lines(docs: DataFrame, removals_df: DataFrame, counts: bool) -> DataFrame:
    drop_col = get_unused_column_name(docs, "drop")
    lines_col = get_unused_column_name(docs, "parts")
    join_condition = (col("doc_id") == col(drop_col)["doc_id"]) & (
        xxhash64(whole_text()) == col(drop_col)["text_hash"]
    )
    joined_df = docs.join(
        removals_df.select(struct("*").alias(drop_col)), join_condition, "left"
    )
    drop_indices = col(drop_col)["lines"]
    n_lines = array_size(lines_col)
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), drop_indices),
        lambda i: get(lines_col, i),
    )
    columns = {
        "text": when(drop_indices.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        )
    }
    if counts:
        columns |= {
            "n_lines": n_lines.cast("long"),
            "n_dropped": zeroifnull(array_size(drop_indices)).cast("long"),
        }
    return (
        joined_df.withColumn(lines_col, split(whole_text(), "\n"))
        .withColumns(columns)
        .drop(drop_col, lines_col)
    )
