"""SQL fragments shared by multiple queries."""

from barlake.queries.snapshot import LOADED_AT
from barlake.schemas import RECORD_COLUMNS, TEXT_FIELDS

MEASURES = "open_price, high_price, low_price, close_price, volume"
BAR_COLUMNS = f"ticker, bar_interval, ts, {MEASURES}"
SERVED_COLUMNS = f"{BAR_COLUMNS}, sma_20, rsi_14"
SERIES_WINDOW = "PARTITION BY ticker, bar_interval ORDER BY ts"
PRICE_CHANGE = (
    f"(close_price / nullif(lag(close_price) OVER ({SERIES_WINDOW}), 0) - 1) * 100"
)


def normalized(column: str) -> str:
    """Return SQL that trims and upper-cases a user-entered ticker. Blank values become null."""
    return f"nullif(upper(trim({column}, ' ' || chr(9) || chr(13) || chr(10))), '')"


def parse_timestamp(column: str) -> str:
    """Return SQL that parses a string as a timestamp, truncated to seconds. Invalid values become null."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast(left({column}, 19) AS TIMESTAMP) END"


def sma(period: int) -> str:
    """Return SQL for the simple moving average column ``sma_<period>``."""
    return f"avg(close_price) OVER ({SERIES_WINDOW} ROWS {period - 1} PRECEDING) AS sma_{period}"


def rsi(period: int) -> str:
    """Return SQL for the ``rsi_<period>`` column. Requires ``close_change`` from :func:`with_change`."""
    window = f"OVER ({SERIES_WINDOW} ROWS {period - 1} PRECEDING)"
    gains = f"sum(greatest(close_change, 0)) {window}"
    losses = f"sum(greatest(-close_change, 0)) {window}"
    return f"CASE WHEN {losses} = 0 THEN 100 ELSE 100 * {gains} / ({gains} + {losses}) END AS rsi_{period}"


def with_change(bars: str) -> str:
    """Return a subquery that adds ``close_change``, the difference from the previous close."""
    return f"(SELECT *, close_price - lag(close_price) OVER ({SERIES_WINDOW}) AS close_change FROM {bars})"


def with_indicators(bars: str) -> str:
    """Return a subquery that adds the default indicators, ``sma_20`` and ``rsi_14``."""
    return f"(SELECT * EXCLUDE (close_change), {sma(20)}, {rsi(14)} FROM {with_change(bars)})"


def published(bars: str) -> str:
    """Return a query for the Gold rows produced by publishing ``bars``."""
    return f"SELECT {SERVED_COLUMNS}, TIMESTAMP '{LOADED_AT}' AS created_at FROM {with_indicators(bars)}"


def deduplicate_bars(bars: str) -> str:
    """Return a query that keeps one row per bar key, preferring the highest volume, then the highest prices."""
    return f"""
    SELECT {BAR_COLUMNS} FROM {bars}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, bar_interval, ts
        ORDER BY volume DESC, close_price DESC, open_price DESC, high_price DESC, low_price DESC) = 1"""


def usable(records: str) -> str:
    """Return a subquery that keeps records with a ticker, a valid timestamp and a close price."""
    with_timestamp = f"(SELECT *, {parse_timestamp('begin_text')} AS ts FROM {records})"
    return f"(SELECT * FROM {with_timestamp} WHERE ticker IS NOT NULL AND ts IS NOT NULL AND close_price IS NOT NULL)"


def _parse_field(json_value: str, field: str, allow_quoted_numbers: bool) -> str:
    text = f"({json_value} ->> '$')"
    if field in TEXT_FIELDS:
        return f"{text} AS {RECORD_COLUMNS[field]}"
    is_number = f"json_type({json_value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    if allow_quoted_numbers:
        is_number += rf" OR regexp_full_match({text}, '-?\d+(\.\d+)?')"
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN ({is_number}) AND isfinite({number}) THEN {number} END AS {RECORD_COLUMNS[field]}"


def _last_cell(field: str) -> str:
    return f"cells[len(paired) + 1 - list_position(list_reverse(paired), '{field}')]"


LATEST_GOLD = f"""(
    SELECT *, count(*) OVER (PARTITION BY ticker, bar_interval) AS series_rows FROM gold_metrics
    QUALIFY row_number() OVER ({SERIES_WINDOW} DESC) <= 5000)"""

DAILY_BARS = "(SELECT * FROM silver_bars WHERE bar_interval = '1d')"
MINUTE_BARS = "(SELECT * FROM silver_bars WHERE bar_interval = '1m')"

CANDLE = """
    arg_min(open_price, ts) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, ts) AS close_price, sum(volume) AS volume"""

PATH_SERIES = """
    nullif(regexp_extract('/' || file_path, '/([A-Z0-9]{3,6})/(1[dm])/', 1), '') AS ticker,
    nullif(regexp_extract('/' || file_path, '/([A-Z0-9]{3,6})/(1[dm])/', 2), '') AS bar_interval"""

# CTEs: files (elements is null if the file cannot be parsed) and records.
RAW_RECORDS = rf"""
arrays AS (
    SELECT file_path, {PATH_SERIES},
        CASE WHEN regexp_full_match(body, '[ \t]*\[[^\r\n]*\r?\n?') THEN try(json_extract(body, '$[*]')) END AS items
    FROM bronze_files WHERE file_path LIKE '%.json'),
files AS (
    SELECT * EXCLUDE (items),
        CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
            THEN items END AS elements
    FROM arrays),
records AS (
    SELECT file_path, ticker, bar_interval,
        {", ".join(_parse_field(f"(element -> '{field}')", field, False) for field in RECORD_COLUMNS)}
    FROM (SELECT file_path, ticker, bar_interval, unnest(elements) AS element FROM files))"""

# CTE: targets.
TARGETS = f"""
targets AS (
    SELECT DISTINCT ticker FROM (SELECT {normalized("typed")} AS ticker FROM load_requests, unnest(tickers) t(typed))
    WHERE ticker IS NOT NULL)"""

# CTEs: request_chunks and plan.
PLAN = f"""
request_chunks AS (
    SELECT DISTINCT request_id,
        ticker || if(m = 0, format('/1d/{{}}.json', y), format('/1m/{{}}/{{:02d}}.json', y, m)) AS file_path,
        ticker, if(m = 0, '1d', '1m') AS bar_interval, if(m = 0, 24, 1) AS interval_code,
        y::INT AS chunk_year, nullif(m, 0)::INT AS chunk_month,
        make_date(y, greatest(m, 1), 1) AS date_from, last_day(make_date(y, if(m = 0, 12, m), 1)) AS date_till,
        if(ticker = 'IDXALL', 'index', 'shares') AS market, if(ticker = 'IDXALL', 'SNDX', 'TQBR') AS board
    FROM (SELECT request_id, years_back, {normalized("typed")} AS ticker FROM load_requests, unnest(tickers) t(typed)),
        range(1900, 2025) years(y), range(13) months(m)
    WHERE ticker IS NOT NULL AND 2024 - y <= coalesce(years_back, 3) AND (y < 2024 OR m <= 3)),
plan AS (SELECT DISTINCT * EXCLUDE (request_id) FROM request_chunks)"""

# CTEs: pages (valid responses only) and page_records.
PAGE_RECORDS = f"""
pages AS (
    SELECT * EXCLUDE (body), try(json_extract_string(body, '$.candles.columns[*]')) AS names,
        try(json_extract(body, '$.candles.data[*]')) AS page_rows
    FROM feed_pages WHERE http_status = 200 AND try(json_type(body)) = 'OBJECT'),
page_records AS (
    SELECT response_id, row_no::INT AS row_no, ticker, interval_code,
        {", ".join(_parse_field(_last_cell(field), field, True) for field in RECORD_COLUMNS)}
    FROM (
        SELECT *, json_extract(page_row, '$[*]') AS cells, names[1:len(cells)] AS paired
        FROM (
            SELECT response_id, ticker, interval_code, names, unnest(page_rows) AS page_row,
                generate_subscripts(page_rows, 1) AS row_no
            FROM pages)))"""

# CTEs: answers, steps (the paginated requests for each chunk) and scans. Requires WITH RECURSIVE.
FEED_SCANS = f"""{PAGE_RECORDS},
answers AS (
    SELECT requests.*, len(page_rows) AS received
    FROM (
        SELECT (ticker, interval_code, date_from, date_till) AS chunk, start_offset,
            min(response_id) FILTER (http_status NOT IN (429, 500, 502, 503, 504)) AS response_id
        FROM (
            SELECT * FROM feed_pages QUALIFY row_number() OVER (
                PARTITION BY ticker, interval_code, date_from, date_till, start_offset ORDER BY response_id) <= 6)
        GROUP BY ALL) requests
    LEFT JOIN pages USING (response_id)),
offsets(chunk, start_offset) AS (
    SELECT DISTINCT chunk, 0 FROM answers
    UNION ALL
    SELECT chunk, (start_offset + received)::INT FROM offsets JOIN answers USING (chunk, start_offset)
    WHERE received >= 500),
steps AS (
    SELECT offsets.chunk[1] AS ticker, offsets.chunk[2] AS interval_code, offsets.chunk[3] AS date_from,
        offsets.chunk[4] AS date_till, offsets.start_offset, response_id, received,
        answers.start_offset IS NOT NULL AND received IS NULL AS broke
    FROM offsets LEFT JOIN answers USING (chunk, start_offset)),
scans AS (
    SELECT ticker, interval_code, date_from, date_till, bool_or(broke) AS failed,
        count(*) FILTER (received > 0)::INT AS page_count, coalesce(sum(received), 0)::BIGINT AS row_count,
        max(start_offset) AS last_offset
    FROM steps GROUP BY ALL)"""

USING_CHUNK_KEY = "USING (ticker, interval_code, date_from, date_till)"

CHUNK_DATES = """
    make_date(chunk_year, coalesce(chunk_month, 1), 1) AS date_from,
    last_day(make_date(chunk_year, coalesce(chunk_month, 12), 1)) AS date_till"""

# Outcome columns for chunks left-joined to scans.
FETCH_OUTCOME = """
    if(NOT failed AND row_count > 0, 'SUCCESS', 'EMPTY') AS outcome, if(NOT failed, row_count, 0) AS row_count,
    coalesce(failed, false) AS failed"""


def landed_records(chunks: str) -> str:
    """Return a subquery for the records written by fetching ``chunks``. Requires :data:`FEED_SCANS`."""
    return f"""(
    SELECT file_path, start_offset, row_no, {", ".join(RECORD_COLUMNS.values())}
    FROM {chunks} JOIN scans {USING_CHUNK_KEY} JOIN steps {USING_CHUNK_KEY}
    JOIN (SELECT * EXCLUDE (ticker, interval_code) FROM page_records) USING (response_id)
    WHERE NOT failed)"""
