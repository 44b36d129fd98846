"""Collect series size estimates while bars are written, to save the next job a scan."""

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import call_function, concat_ws, count, lit

from barlake.operators.series import SeriesStats
from barlake.operators.skew import count_by_key
from barlake.schemas import SERIES
from barlake.settings import get_shuffle_task_count

# At most two series per task are skewed. Keeping twice as many candidates allows for overestimates.
_CANDIDATES_PER_TASK = 4

# With this many counters, a size is never underestimated, and is at most 1/12 of the average task input too high.
_COUNTERS_PER_TASK = 32

# Spark limits a sketch to one million counters.
_MAX_TASKS = 1_000_000 // _COUNTERS_PER_TASK

_SIZES_SCHEMA = pa.schema(
    {"ticker": pa.string(), "bar_interval": pa.string(), "size": pa.int64()}
)


class SeriesSizeSketch:
    """A top-k sketch of the largest series in one write of clean bars, sized by the number of tasks.

    The estimates only identify candidates. Exact daily counts determine whether and where a series is split.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._seen = Observation()
        self._tasks = min(get_shuffle_task_count(spark), _MAX_TASKS)

    def counting(self, bars: DataFrame) -> DataFrame:
        """Attach an observation that fills the sketch. Each task reports its series, so cluster ``bars`` first."""
        limits = (
            lit(per_task * self._tasks)
            for per_task in (_CANDIDATES_PER_TASK, _COUNTERS_PER_TASK)
        )
        top_k = call_function("approx_top_k", concat_ws("/", *SERIES), *limits)
        return bars.observe(
            self._seen, count("*").alias("rows"), top_k.alias("longest")
        )

    def census(self, other_bars: DataFrame) -> SeriesStats:
        """Return series stats for the written bars (at least one required) plus ``other_bars`` from other tickers."""
        metrics = self._seen.get
        num_buckets = _CANDIDATES_PER_TASK * self._tasks
        sizes = [
            dict(zip(SERIES, series_key.rsplit("/", 1)), size=size)
            for series_key, size in metrics["longest"]
        ]
        # Small series only affect the total, so spread their rows evenly over buckets too small to count as skewed.
        remaining_rows = metrics["rows"] - sum(series["size"] for series in sizes)
        sizes += [
            {"size": (remaining_rows + bucket) // num_buckets}
            for bucket in range(num_buckets)
        ]
        written_sizes = other_bars.sparkSession.createDataFrame(
            pa.Table.from_pylist(sizes, _SIZES_SCHEMA)
        )
        return SeriesStats(written_sizes.unionByName(count_by_key(other_bars, SERIES)))
