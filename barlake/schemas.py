"""Column names and schemas for all of the library's inputs and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAILY = "1d"
MINUTE = "1m"

SERIES = ["ticker", "bar_interval"]
BAR_KEY = [*SERIES, "ts"]
PRICES = ["open_price", "high_price", "low_price", "close_price"]
MEASURES = [*PRICES, "volume"]
INDICATORS = ["sma_20", "rsi_14"]
SERVED_COLUMNS = [*BAR_KEY, *MEASURES, *INDICATORS]
CHUNK_KEY = ["ticker", "interval_code", "date_from", "date_till"]

# Maps the field names used by the feed and the raw files to column names.
RECORD_COLUMNS = {
    "begin": "begin_text",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
    "value": "turnover",
    "end": "end_text",
}
TEXT_FIELDS = ("begin", "end")
NUMBER_FIELDS = tuple(field for field in RECORD_COLUMNS if field not in TEXT_FIELDS)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_RECORD = schema(
    **{field: TEXT if field in TEXT_FIELDS else DOUBLE for field in RECORD_COLUMNS}
)
RAW_FILES = schema(file_path=TEXT, modified_at=TIME, body=TEXT)
SILVER = schema(
    ticker=TEXT, bar_interval=TEXT, ts=TIME, **dict.fromkeys(MEASURES, DOUBLE)
)
SERVED = schema(SILVER, sma_20=DOUBLE, rsi_14=DOUBLE)
GOLD = schema(SERVED, created_at=TIME)
STAGED_LOADS = schema(
    run_id=LONG,
    ticker=TEXT,
    bar_interval=TEXT,
    ts_text=TEXT,
    **dict.fromkeys(MEASURES + INDICATORS, DOUBLE),
)
FEED_ATTEMPTS = schema(
    response_id=LONG,
    fetched_at=TIME,
    ticker=TEXT,
    interval_code=INT,
    date_from=DATE,
    date_till=DATE,
    start_offset=INT,
    http_status=INT,
    body=TEXT,
)
LOAD_REQUESTS = schema(
    request_id=LONG, requested_at=TIME, tickers=ArrayType(TEXT), years_back=INT
)
BAR_REQUESTS = schema(
    request_id=LONG, requested_at=TIME, ticker=TEXT, bar_interval=TEXT, row_limit=INT
)
OWNERS = schema(owner_id=LONG, username=TEXT, owner_role=TEXT, created_at=TIME)
SIGNUPS = schema(signup_id=LONG, requested_at=TIME, username=TEXT)
SAVED_ANALYSES = schema(
    analysis_id=LONG,
    owner_id=LONG,
    analysis_name=TEXT,
    source_code=TEXT,
    created_at=TIME,
)
ANALYSIS_SAVES = schema(
    save_id=LONG, saved_at=TIME, username=TEXT, analysis_name=TEXT, source_code=TEXT
)
TASK_PATCHES = schema(
    seq=LONG,
    patched_at=TIME,
    patch_kind=TEXT,
    task_id=TEXT,
    task_label=TEXT,
    progress=INT,
    status_text=TEXT,
    task_state=TEXT,
)
