"""Test data builders and assertion helpers. All tickers, prices and people are synthetic test data."""

import json
import math
import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.queries import Query, equivalent_sql
from barlake.queries.snapshot import TABLES
from barlake.schemas import SILVER
from barlake.scratch import unique_name
from barlake.settings import BROADCAST_BYTES, INLINE_TARGETS, MIN_PIECE_ROWS

LARGE_SCALE_CONF = {
    MIN_PIECE_ROWS: 4,
    BROADCAST_BYTES: 0,
    INLINE_TARGETS: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

TODAY = date(2024, 3, 15)
LOAD_TIME = datetime(2024, 3, 16)
START = datetime(2023, 1, 2)
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
HEADER = ["begin", "open", "close", "high", "low", "volume", "value", "end"]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from files."""
    sc, job_group = spark.sparkContext, unique_name()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str = SILVER
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def make_bars(
    ticker: str,
    closes: Iterable[float | None],
    interval: str = "1d",
    start: datetime = START,
    **columns: object,
) -> list[dict]:
    """Build consecutive bars with the given close prices."""
    step = DAY if interval == "1d" else MINUTE
    return [
        {
            "ticker": ticker,
            "bar_interval": interval,
            "ts": start + index * step,
            "close_price": close,
            **columns,
        }
        for index, close in enumerate(closes)
    ]


def closes_from_returns(returns: Iterable[float], first: float = 100.0) -> list[float]:
    """Compound the given returns into close prices, starting from ``first``."""
    closes = [first]
    for period_return in returns:
        closes.append(closes[-1] * (1 + period_return))
    return closes


def generate_noise(count: int, seed: int, size: float = 0.01) -> list[float]:
    rng = random.Random(seed)
    return [rng.gauss(0, size) for _ in range(count)]


def make_raw_file_body(
    *closes: float, start: datetime = START, **fields: object
) -> str:
    """Build the JSON body of a raw file with one record per day."""
    records = [
        {"begin": str(start + index * DAY), "close": close, **fields}
        for index, close in enumerate(closes)
    ]
    return json.dumps(records)


def page(
    rows: int | list,
    header: Sequence[str] = HEADER,
    start: datetime = START,
    close: float = 10,
) -> str:
    """Build the JSON body of a feed page. If ``rows`` is an int, generate that many consecutive minute bars."""
    if isinstance(rows, int):
        rows = [
            [str(start + index * MINUTE), 9, close, 11, 8, 100, 1000, None]
            for index in range(rows)
        ]
    return json.dumps({"candles": {"columns": list(header), "data": rows}})


def attempts(
    ticker: str, *responses: tuple[int, int | None, str | None], year: int = 2023
) -> list[dict]:
    """Build fetch attempt records for a ticker's daily chunk from (offset, status, body) tuples. IDs are left unset."""
    chunk = {
        "ticker": ticker,
        "interval_code": 24,
        "date_from": date(year, 1, 1),
        "date_till": date(year, 12, 31),
    }
    return [
        {
            **chunk,
            "fetched_at": START,
            "start_offset": offset,
            "http_status": status,
            "body": body,
        }
        for offset, status, body in responses
    ]


def add_row_numbers(rows: Iterable[dict], column: str = "response_id") -> list[dict]:
    return [{**row, column: row_number} for row_number, row in enumerate(rows, start=1)]


def write_tree(root: str | Path, files: Mapping[str, str]) -> None:
    for path, body in files.items():
        (Path(root) / path).parent.mkdir(parents=True, exist_ok=True)
        (Path(root) / path).write_bytes(body.encode())


def read_tree(root: str | Path) -> dict[str, bytes]:
    """Return the contents of all files under ``root``, including hidden files, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def write_snapshot(
    snapshot_dir: Path, tables: Mapping[str, Iterable[dict | tuple]]
) -> str:
    """Write a Parquet snapshot with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as a sorted list of tuples, or of scalars if one column is given."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floating-point values with a tolerance."""

    def floats_last_key(row: Sequence) -> list:
        return _sort_key(sorted(row, key=lambda value: isinstance(value, float)))

    actual, expected = (
        sorted(map(tuple, rows), key=floats_last_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, snapshot: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{snapshot}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    query: Query, spark: SparkSession, snapshot: str, sql: str | None = None
) -> None:
    actual = query(spark, snapshot).toArrow()
    expected = run_sql(sql or equivalent_sql(query), snapshot)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _sort_key(row: Sequence) -> list:
    return [(value is not None, type(value).__name__, value) for value in row]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
