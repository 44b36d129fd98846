"""Skew-aware row windows over series of any length.

A window partitioned by series sends each series to one task, and the busiest ticker's minute bars can be a
third of the table. This module splits skewed series at day boundaries into *segments* of roughly equal size.
Each segment also gets overlap rows from the adjacent days that its window frames need, is processed
independently, and then drops the overlap. Overlap is measured in bars, so results are exact across gaps.

Days are the unit because they are few (several thousand per series) and bounded in size (cleaned bars start on
whole seconds). Splitting costs a scan of the key columns; the bars themselves are still shuffled only once.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    last_day,
    lead,
    lit,
    row_number,
    when,
)

from barlake.functions.times import bar_date
from barlake.operators.skew import (
    broadcast_if_small,
    find_skewed_keys,
    join_lookup,
    count_by_key,
    find_large_keys,
)
from barlake.operators.targets import Targets
from barlake.schemas import DAILY, SERIES
from barlake.scratch import materialize
from barlake.settings import (
    INLINE_TARGETS,
    MIN_PIECE_ROWS,
    core_count,
    get_setting,
    get_shuffle_task_count,
)

SEGMENT_KEY = [*SERIES, "piece"]

Aggregate = Callable[[Column | str], Column]

# Hash partitioning gives some tasks several segments and others none. A few tasks per core balance the load.
_TASKS_PER_CORE = 4


class SeriesSegments(NamedTuple):
    """Bars assigned to segments, and whether any series was split.

    ``rows`` adds ``piece``, the segment ID in time order, and ``owned``, false on overlap rows. For split series,
    ``rows_before`` is the bar count on earlier days and ``rows_in_all`` the total; otherwise both are null.
    """

    rows: DataFrame
    is_split: bool


class SeriesStats(NamedTuple):
    """Precomputed row counts that let :func:`split_series` avoid rescanning the bars.

    ``sizes`` has the ``size`` of each series, and ``days`` the ``count`` per series and ``day`` for ``long_tickers``.
    """

    sizes: DataFrame
    days: DataFrame | None = None
    long_tickers: frozenset[str] = frozenset()

    def of(self, targets: Targets | None) -> Self:
        """Return the statistics restricted to the given targets."""
        return (
            self
            if targets is None
            else self._replace(
                sizes=targets.select(self.sizes, spread_by="bar_interval")
            )
        )


def series_window() -> WindowSpec:
    """Return a time-ordered window partitioned by series. Use only for series that are known to be short."""
    return Window.partitionBy(*SERIES).orderBy("ts")


def segment_window() -> WindowSpec:
    """Return a time-ordered window partitioned by the segments from :func:`split_series`."""
    return Window.partitionBy(*SEGMENT_KEY).orderBy("ts")


def is_segmented() -> Column:
    """Return whether a row from :func:`split_series` belongs to a series that was split into segments."""
    return col("rows_in_all").isNotNull()


def whole(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the entire partition, reusing the window's sort order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_frame(window: WindowSpec, size: int) -> WindowSpec:
    """Return a frame covering the current row and up to ``size - 1`` preceding rows."""
    return window.rowsBetween(1 - size, Window.currentRow)


def filter_by_interval(bars: DataFrame, interval: str) -> DataFrame:
    """Return the bars with the given interval."""
    return bars.filter(col("bar_interval") == interval)


def compute_series_stats(bars: DataFrame) -> SeriesStats:
    """Eagerly compute row counts for reuse by jobs that split these bars or a subset of their tickers."""
    sizes = materialize(count_by_key(bars, SERIES))
    skew = find_skewed_keys(bars, SERIES, sizes)
    if skew is None:
        return SeriesStats(sizes)
    return SeriesStats(
        sizes,
        materialize(_day_counts(bars, skew.keys)),
        frozenset(key.ticker for key in skew.keys),
    )


def split_series(
    bars: DataFrame, before: int = 0, after: int = 0, census: SeriesStats | None = None
) -> SeriesSegments:
    """Split skewed series into segments that overlap by at least ``before`` preceding and ``after`` following bars.

    A ticker's two intervals go to the same task, so output partitioned by ticker has one file per segment.
    Passing precomputed statistics as ``census`` saves scans and produces the same segments.
    """
    skew = find_skewed_keys(bars, SERIES, census.sizes if census else None)
    null_long = lit(None).cast("long")
    defaults = {
        "piece": lit(0),
        "owned": lit(True),
        "rows_before": null_long,
        "rows_in_all": null_long,
    }
    if skew is None:
        return SeriesSegments(
            bars.repartition("ticker").withColumns(defaults), is_split=False
        )
    days = _day_positions(bars, skew.keys, census).filter(
        col("rows_in_all") > skew.shares.heavy_rows
    )
    assignments = broadcast_if_small(
        materialize(
            _assign_days_to_segments(days, skew.shares.piece_rows, before, after)
        )
    )
    joined = bars.withColumn("day", bar_date()).join(
        assignments, [*SERIES, "day"], "left"
    )
    segment_cols = (
        coalesce(name, default).alias(name) for name, default in defaults.items()
    )
    num_partitions = max(
        get_shuffle_task_count(bars.sparkSession),
        _TASKS_PER_CORE * core_count(bars.sparkSession),
    )
    return SeriesSegments(
        joined.select(*bars.columns, *segment_cols).repartition(
            num_partitions, "ticker", "piece"
        ),
        is_split=True,
    )


def with_window_columns(
    bars: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
    census: SeriesStats | None = None,
) -> DataFrame:
    """Add window columns that look at most ``before`` bars back and ``after`` bars ahead in their series.

    ``transform`` receives the bars and their time-ordered window, and returns them with columns added.
    """
    transformed = transform(
        split_series(bars, before, after, census).rows, segment_window()
    )
    return transformed.filter("owned").drop(
        "piece", "owned", "rows_before", "rows_in_all"
    )


def with_running_aggregates(
    bars: DataFrame, aggregates: Mapping[str, tuple[Aggregate, Column]]
) -> DataFrame:
    """Add cumulative aggregates over each bar and all preceding bars in its series, for series of any length.

    Each aggregate must give the same result when reapplied to its partial results, as ``F.sum``, ``F.min`` and
    ``F.max`` do. Each segment of a split series gets a seed row that sorts first and aggregates the earlier segments.
    """
    segments = split_series(bars)
    df = segments.rows.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    if segments.is_split:
        preceding = (
            Window.partitionBy(*SERIES)
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        agg_exprs = (
            agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()
        )
        partial_aggs = df.filter(is_segmented()).groupBy(*SEGMENT_KEY).agg(*agg_exprs)
        seed_rows = partial_aggs.withColumns(
            {
                name: agg_fn(name).over(preceding)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
        df = df.unionByName(seed_rows, allowMissingColumns=True)
    running = df.withColumns(
        {
            name: agg_fn(name).over(cumulative_frame(segment_window()))
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return running.filter("owned").drop("piece", "owned", "rows_before", "rows_in_all")


def with_bar_numbers(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, counting from 1 at a series' oldest bar, and ``series_rows``, its number of bars."""
    window = segment_window()
    segment_offset = coalesce(
        first("rows_before").over(cumulative_frame(window)), lit(0)
    )
    return split_series(bars).rows.select(
        *bars.columns,
        (segment_offset + row_number().over(window)).alias("bar_no"),
        coalesce("rows_in_all", count("*").over(whole(window))).alias("series_rows"),
    )


def get_latest_bars(bars: DataFrame, limit: int | None) -> DataFrame:
    """Return the latest ``limit`` bars of each series, or all bars if ``limit`` is ``None``.

    Adds ``bar_no``, counting from 1 at the oldest bar returned, and ``series_rows``, the length before truncation.
    """
    if limit is None:
        return with_bar_numbers(bars)
    recent = _prune_old_days(bars, limit)
    numbered = (
        _number_short_series(recent)
        if fits_single_task(bars, limit)
        else with_bar_numbers(recent)
    )
    excess_rows = greatest(col("series_rows") - limit, lit(0))
    return numbered.filter(col("bar_no") > excess_rows).select(
        *bars.columns,
        (col("bar_no") - excess_rows).alias("bar_no"),
        (col("series_rows") + col("dropped_rows")).alias("series_rows"),
    )


def get_latest_bars_by_depth(bars: DataFrame, depths: DataFrame) -> DataFrame:
    """Return the latest ``depth`` bars of each series in ``depths``, with ``age`` (0 is latest) and ``series_rows``.

    Row counts per time bucket (a day of minute bars or a month of daily bars) determine which buckets are needed and
    how many bars are newer than each. Only those buckets are shuffled, and each is ranked independently.
    """
    bucket = when(col("bar_interval") == DAILY, last_day(bar_date())).otherwise(
        bar_date()
    )
    bucket_key = [*SERIES, "stretch"]
    bucketed = bars.withColumn("stretch", bucket)
    newest_first = Window.partitionBy(*SERIES).orderBy(desc("stretch"))
    row_count = F.sum("count")
    count_cols = {
        "newer": row_count.over(cumulative_frame(newest_first)) - col("count"),
        "series_rows": row_count.over(whole(newest_first)),
    }
    bucket_counts = (
        bucketed.groupBy(*bucket_key)
        .count()
        .join(depths, SERIES)
        .withColumns(count_cols)
    )
    required_buckets = broadcast_if_small(
        materialize(bucket_counts.filter(col("newer") < col("depth")))
    )
    age = (
        col("newer")
        + row_number().over(Window.partitionBy(*bucket_key).orderBy(desc("ts")))
        - 1
    )
    ranked = bucketed.join(required_buckets, bucket_key).withColumn("age", age)
    return ranked.filter(col("age") < col("depth")).select(
        *bars.columns, "age", "series_rows"
    )


def fits_single_task(bars: DataFrame, limit: int | None) -> bool:
    """Return whether a series truncated to ``limit`` bars is small enough for a single task."""
    return limit is not None and limit <= get_setting(bars.sparkSession, MIN_PIECE_ROWS)


def series_tails(bars: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` bars per series. Spark applies small limits in each input task before the shuffle."""
    age = row_number().over(Window.partitionBy(*SERIES).orderBy(desc("ts")))
    return bars.withColumn("age", age).filter(col("age") <= limit).drop("age")


def _number_short_series(bars: DataFrame) -> DataFrame:
    window = series_window()
    return bars.withColumns(
        {
            "bar_no": row_number().over(window).cast("long"),
            "series_rows": count("*").over(whole(window)),
        }
    )


def _day_counts(
    bars: DataFrame, long_series: list[Row], census: SeriesStats | None = None
) -> DataFrame:
    """Return the ``count`` per series and ``day`` for the long series' tickers, from ``census`` if it has them all."""
    tickers = {series.ticker for series in long_series}
    can_inline = len(long_series) <= get_setting(bars.sparkSession, INLINE_TARGETS)
    ticker_filter = col("ticker").isin(tickers) if can_inline else lit(True)
    if census and tickers <= census.long_tickers:
        return census.days.filter(ticker_filter)
    return bars.filter(ticker_filter).groupBy(*SERIES, bar_date().alias("day")).count()


def _day_positions(
    bars: DataFrame, long_series: list[Row], census: SeriesStats | None = None
) -> DataFrame:
    """Return each day's start and end row offsets and its series' total row count, for the long series' tickers."""
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    cumulative_rows = F.sum("count").over(cumulative_frame(by_day))
    return _day_counts(bars, long_series, census).select(
        *SERIES,
        "day",
        (cumulative_rows - col("count")).alias("rows_before"),
        cumulative_rows.alias("rows_through"),
        F.sum("count").over(whole(by_day)).alias("rows_in_all"),
    )


def _assign_days_to_segments(
    days: DataFrame, segment_size: int, before: int, after: int
) -> DataFrame:
    """Assign each day to its owning segment and any segments that need it as overlap, one row per assignment."""
    by_start = Window.partitionBy(*SERIES).orderBy("rows_before")
    by_end = Window.partitionBy(*SERIES).orderBy(desc("rows_through"))
    days = days.withColumn("owner", floor(col("rows_before") / segment_size))
    days = days.withColumn("pieces", array("owner"))
    for window, overlap in ((by_start, before), (by_end, after)):
        if overlap:
            # A day is needed by the days that begin fewer than `overlap` bars beyond its boundary.
            nearby_segments = collect_set("owner").over(
                window.rangeBetween(Window.currentRow, overlap - 1)
            )
            overlap_segments = coalesce(lead("near").over(window), "pieces")
            days = days.withColumn("near", nearby_segments).withColumn(
                "pieces", array_union("pieces", overlap_segments)
            )
    is_owned = (col("piece") == col("owner")).alias("owned")
    assignments = days.withColumn("piece", explode("pieces"))
    return assignments.select(
        *SERIES, "day", "piece", is_owned, "rows_before", "rows_in_all"
    )


def _prune_old_days(bars: DataFrame, limit: int) -> DataFrame:
    """Reduce the shuffle by dropping days with none of a long series' latest ``limit`` bars; add ``dropped_rows``."""
    size_threshold = max(limit, get_setting(bars.sparkSession, MIN_PIECE_ROWS))
    long_series = find_large_keys(bars, SERIES, size_threshold)
    if not long_series:
        return bars.withColumn("dropped_rows", lit(0))
    total_rows = col("rows_in_all")
    cutoffs = (
        _day_positions(bars, long_series)
        .filter(
            (total_rows > size_threshold)
            & (col("rows_through") > total_rows - max(limit, 1))
        )
        .groupBy(*SERIES)
        .agg(
            F.min("day").alias("first_day"), F.min("rows_before").alias("dropped_rows")
        )
    )
    return (
        join_lookup(bars, materialize(cutoffs), SERIES, "left", spread_by="ts")
        .filter(col("first_day").isNull() | (bar_date() >= col("first_day")))
        .select(*bars.columns, coalesce("dropped_rows", lit(0)).alias("dropped_rows"))
    )
