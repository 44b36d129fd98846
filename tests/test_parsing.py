"""Tests for raw file and feed page parsing against Python's JSON parser. The corrupted bodies are synthetic."""

import json
import math
import random
import re

from barlake.operators.cleaning import parse_raw_records, series_files
from barlake.operators.pages import decode_pages, scan_chunks
from barlake.schemas import FEED_ATTEMPTS, RECORD_COLUMNS, TEXT_FIELDS
from tests.support import (
    assert_rows_equal,
    attempts,
    make_df,
    add_row_numbers,
    page,
    values,
)

FILES_SCHEMA = "file_path string, body string"
NUMBER_FIELDS = [field for field in RECORD_COLUMNS if field not in TEXT_FIELDS]
NUMBER_COLUMNS = [RECORD_COLUMNS[field] for field in NUMBER_FIELDS]


def make_corrupted_bodies(body, count):
    """Yield `count` copies of `body` with a few characters randomly deleted, replaced or inserted."""
    rng = random.Random(0)
    for _ in range(count):
        text = body
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", "", *'[]{}",:\\\t\n 0-+.eN'])
                + text[offset + rng.randrange(3) :]
            )
        yield text


def try_parse_json(body, **options):
    try:
        return json.loads(body, **options)
    except ValueError:
        return None


def number(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def test_raw_file_is_parsed_iff_single_line_json_array_of_objects(spark):
    records = [
        {
            "begin": "2023-01-02",
            "open": 1.5,
            "close": "2",
            "high": math.nan,
            "note": {"a": ['"]}']},
        },
        {
            "begin": None,
            "close": 30,
            "low": -1e-7,
            "volume": [4, "x"],
            "value": {"close": True},
        },
    ]
    files = [
        (f"AAA/1d/{index}.json", body)
        for index, body in enumerate(make_corrupted_bodies(json.dumps(records), 20_000))
    ]
    expected = [
        (path, *(number(record.get(field)) for field in NUMBER_FIELDS))
        for path, body in files
        if "\n" not in body.removesuffix("\n")
        and isinstance(content := try_parse_json(body), list)
        and all(isinstance(record, dict) for record in content)
        for record in content
    ]
    parsed_df = parse_raw_records(series_files(make_df(spark, files, FILES_SCHEMA)))
    assert_rows_equal(
        parsed_df.select("file_path", *NUMBER_COLUMNS).collect(), expected
    )


def test_parses_large_file_with_escapes_and_trailing_newline(spark):
    body = (
        json.dumps(
            [{"close": 1, "note": 'é "\\'}] * 100_000
            + [{"close": 2, "note": "\n" * 100_000}]
        )
        + "\n"
    )
    assert (
        parse_raw_records(
            series_files(make_df(spark, [("AAA/1d/1.json", body)], FILES_SCHEMA))
        ).count()
        == 100_001
    )


def test_rejects_raw_file_with_trailing_text_after_array(spark):
    suffixes = [
        ',"x":1',
        ',"complete":true}junk',
        ",[]",
        ',[{"begin":"x"}]]}',
        "]}",
        '],"parts":[[{"close":2}]',
        " ",
    ]
    files = [
        (f"AAA/1d/{index}.json", '[{"close":1}]' + suffix)
        for index, suffix in enumerate(suffixes)
    ]
    assert values(
        parse_raw_records(series_files(make_df(spark, files, FILES_SCHEMA))),
        "file_path",
    ) == [files[-1][0]]


def test_page_allows_duplicate_json_keys_in_new_session(spark):
    body = '{"meta":1,"meta":2,"candles":{},"candles":{"columns":["close"],"data":[[7],[{"a":1,"a":2}]]}}'
    attempts_df = make_df(
        spark.newSession(),
        add_row_numbers(attempts("AAA", (0, 200, body))),
        FEED_ATTEMPTS,
    )
    assert values(decode_pages(attempts_df), "row_no", "close_price") == [
        (1, 7),
        (2, None),
    ]
    assert values(scan_chunks(attempts_df), "failed", "row_count") == [(False, 2)]


def parse_page_records(body):
    content = try_parse_json(body)
    candles = content.get("candles") if isinstance(content, dict) else None
    if not isinstance(candles, dict) or not isinstance(candles.get("data"), list):
        return
    for row in candles["data"]:
        header = candles.get("columns")
        record = (
            dict(zip(map(str, header), row))
            if isinstance(header, list) and isinstance(row, list)
            else {}
        )
        raw_values = (record.get(field) for field in NUMBER_FIELDS)
        yield [
            (
                float(value)
                if re.fullmatch(r"-?\d+(\.\d+)?", str(value))
                else number(value)
            )
            for value in raw_values
        ]


def test_page_is_decoded_iff_single_json_object(spark):
    body = page(
        [[1.5, "25", 3e-9, "x"], [True, None], [10, "-0.5", 7, 8, 9]],
        ["open", "close", "low", "open"],
    )
    pages = [
        (index, 200, text)
        for index, text in enumerate(make_corrupted_bodies(body, 20_000))
    ]
    expected = [
        (index, row_no, *record)
        for index, _, text in pages
        for row_no, record in enumerate(parse_page_records(text), 1)
    ]
    decoded_df = decode_pages(
        make_df(spark, pages, "response_id long, http_status int, body string")
    )
    assert_rows_equal(
        decoded_df.select("response_id", "row_no", *NUMBER_COLUMNS).collect(), expected
    )
