"""A small snapshot of edge-case rows. Its corrupt files, malformed responses and user names are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import product

from tests.support import (
    DAY,
    HEADER,
    MINUTE,
    START,
    attempts,
    generate_noise,
    add_row_numbers,
    page,
    make_raw_file_body,
    make_bars,
    closes_from_returns,
)

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_TICKERS = [
    "007",
    "A B",
    "A/B",
    "_X",
    "..",
    "ЖЩФ",
    "50%",
    'Q"T,',
    " PAD",
    "A:B*",
    "{Z}",
    "",
]
USERS = ["ann", "Ann", "ann ", "", "é" * 50, "📈" * 51, None, "new", "new", "bo"]


def silver_bars() -> list[dict]:
    rng = random.Random(1)
    market_returns = generate_noise(80, seed=2)
    minute_closes = (
        [round(close, 1) for close in closes_from_returns(generate_noise(120, seed=3))]
        + [50.0] * 90
        + closes_from_returns(generate_noise(60, seed=4), 49.0)
    )
    bars = make_bars("ZORVA", minute_closes, "1m")
    ts = DST_GAP_TIMESTAMP - 80 * DAY
    for bar in bars:
        bar["ts"] = ts = ts + rng.choice(
            [MINUTE, MINUTE / 2, 30 * MINUTE, 31 * MINUTE, 2 * DAY]
        )
    bars += make_bars(
        "GAP", [3.0, 4.0, 5.0] * 30, "1m", DST_GAP_TIMESTAMP - 45 * MINUTE
    )
    bars += make_bars(
        "ZORVA",
        closes_from_returns(generate_noise(70, seed=5)),
        start=datetime(2024, 1, 1),
    )
    bars += make_bars("IDXALL", closes_from_returns(market_returns))
    for i in range(5):
        ticker_bars = make_bars(
            f"FOL{i}",
            closes_from_returns(
                a + b
                for a, b in zip(market_returns, generate_noise(80, 10 + i, 0.004 * i))
            ),
        )
        bars += [bar for bar in ticker_bars if rng.random() > 0.1]
    bars += make_bars("FLAT", [7.0] * 50) + make_bars(
        "TWICE", [2.0**step for step in range(50)]
    )
    bars += make_bars("ZERO", [5.0, 0.0, 0.0, 6.0, 60.0, -1.0]) + make_bars(
        "ZERO", [9.0], start=START + DAY + MINUTE
    )
    for ticker in EDGE_CASE_TICKERS:
        bars += make_bars(
            ticker, [1e-7, 1e21], start=START + timedelta(microseconds=1500)
        )
    for bar in bars:
        close = bar["close_price"]
        measures = {
            "open_price": close + 0.5,
            "high_price": close + rng.choice([1, 2, -2]),
            "low_price": close - 1,
            "volume": rng.choice([10.0, 250.0, 3.5, 0.0, -4.0]),
        }
        bar.update(
            {name: value for name, value in measures.items() if rng.random() > 0.15}
        )
    rng.shuffle(bars)
    return bars


def gold_metrics() -> list[dict]:
    rng = random.Random(6)
    bars = [
        bar for bar in silver_bars() if bar["ticker"] not in ("FOL1", "FOL2")
    ] + make_bars("GONE", [None, 2.0])
    rsi = 50.0
    for bar in sorted(
        bars, key=lambda bar: (bar["ticker"], bar["bar_interval"], bar["ts"])
    ):
        if rng.random() < 0.1:
            rsi = rng.choice([None, 30.0, 70.0, 10.0, 29.9, 70.1, 95.0])
        bar.update(sma_20=rng.choice([None, 1.25]), rsi_14=rsi)
        bar["created_at"] = rng.choice([None, DST_GAP_TIMESTAMP])
        if bar["ticker"] == "FOL3" and rng.random() < 0.2:
            bar["close_price"] = None
    return bars


def bronze_files() -> list[tuple]:
    begin_values = [
        "2023-02-30",
        "2023-01-05T10:00:00.9",
        "2023-01-05 10:00",
        " 2023-01-06",
        "2023-01-07",
        None,
        5,
    ]
    close_values = ["1.5", True, None, "NaN", float("nan"), [1], {"a": 1}, 2]
    files = {
        "FOL0/1d/2023.json": make_raw_file_body(1, 2, 3, volume=10),
        "FOL0/1d/2023 (1).json": make_raw_file_body(5, 1, volume=10) + "\n",
        "FOL0/1d/_late+1.json": make_raw_file_body(9, 9, 9, 4) + "\r\n",
        "archive/FOL0/1m/2024/03.json": make_raw_file_body(8, start=DST_GAP_TIMESTAMP),
        "007/1d/2024.json": json.dumps(
            [{"begin": begin, "close": 1} for begin in begin_values] + [{}]
        ),
        "ZORVA/1m/2024/02.json": json.dumps(
            [
                {"begin": str(START + i * DAY), "close": close, "open": 3}
                for i, close in enumerate(close_values)
            ]
        ),
        "ZORVA/1m/2024/13.json": "[]",
        "BAD/1d/2016.json": make_raw_file_body(1)[1:-1],
        "BAD/1d/2017.json": make_raw_file_body(1) + make_raw_file_body(2),
        "BAD/1d/2018.json": make_raw_file_body(1, 2)[:-9],
        "BAD/1d/2019.json": f"[\n{make_raw_file_body(1)[1:-1]}\n]",
        "BAD/1d/2020.json": make_raw_file_body(1)[:-1] + ", null]",
        "BAD/1d/2021.json": make_raw_file_body(1)[:-1] + ", 3]",
        "BAD/1d/2022.json": make_raw_file_body(1).replace('"', "'"),
        "BAD/1d/2023.json": "",
        "BAD/1d/2024.json.tmp": make_raw_file_body(1),
        "low/1d/2023.json": make_raw_file_body(1),
        "ЖЩФ/1d/2023.json": make_raw_file_body(1),
        "TOOLONG/1h/50%: [a].json": make_raw_file_body(1),
        "../OUT/1d/2023.json": make_raw_file_body(6),
        "/ABS//notes": "é",
        "README": "x",
    }
    return [(path, datetime(2024, 2, 10), body) for path, body in files.items()]


def feed_pages() -> list[dict]:
    full_page = page(500)
    ragged_rows = [
        ["2023-01-03", 1, "2.5", "1e3", 1e3, True, "-7", "x", 99],
        ["2023-01-02"],
        [],
        [None, 1, 2],
        "no",
    ]
    responses = [
        *attempts(
            "FOL1",
            (0, 503, None),
            (0, 200, full_page),
            (500, 200, page(3, close=12)),
            (1000, 200, full_page),
        ),
        *attempts(
            "FOL2", (0, 200, full_page), *[(500, 500, "")] * 6, (500, 200, page(1))
        ),
        *attempts(
            "FOL3",
            (0, None, None),
            (0, 200, page(ragged_rows, [*HEADER, "close"])),
            (0, 200, full_page),
        ),
        *attempts("FOL4", (0, 200, full_page)),
        *attempts("FOL0", (0, 200, page(2, start=DST_GAP_TIMESTAMP)), year=2024),
        *attempts("007", (0, 200, page(2)), year=2024),
        *attempts("A/B", (0, 200, page(1))),
        *attempts("..", (0, 200, page(1))),
        *attempts("FLAT", (0, 404, page(1)), (0, 200, page(1))),
    ]
    bodies = [
        None,
        "",
        "[1]",
        full_page[:-5],
        page(1) + " x",
        page(1) + ",{}",
        "{}",
        '{"candles": 5}',
        page(0),
    ]
    for year, body in enumerate(bodies, start=2015):
        responses += attempts("ZERO", (0, 200, body), year=year)
    return [
        {**row, "fetched_at": DST_GAP_TIMESTAMP + (row["response_id"] - 9) * 5 * MINUTE}
        for row in add_row_numbers(responses)
    ]


def task_patches() -> list[tuple]:
    rng = random.Random(7)
    patches = [
        (
            seq,
            DST_GAP_TIMESTAMP + timedelta(seconds=rng.uniform(-4000, 4000)),
            rng.choice(["add", "delete", "other", *["update"] * 6]),
            rng.choice(["busy", f"task {rng.randrange(25)}"]),
            rng.choice([None, f"label {seq}"]),
            rng.choice([None, 0, seq]),
            rng.choice([None, "", " ", f"step {seq}"]),
            rng.choice(
                [
                    None,
                    "",
                    "PENDING",
                    "RUNNING",
                    "RUNNING",
                    "SUCCESS",
                    "FAILURE",
                    "REVOKED",
                ]
            ),
        )
        for seq in range(-20, 400)
    ]
    return rng.sample(patches + patches[::7], len(patches) + len(patches[::7]))


def staged_metrics() -> list[tuple]:
    return [
        (1, "FOL0", "1d", "2024-03-10 02:30:00.5", 1.0),
        (1, "NEW", "1m", "2024-03-10T02:30:00", 1.0, 2.0, 0.5, 1.5, 10.0),
        (2, "FOL0", "1m", "2024-01-02"),
        (3, "FLAT", "1d", "2024-01-01 00:00:00.1"),
        (3, "FLAT", "1d", "2024-01-01 00:00:00.2"),
        (3, "FOL0", "1d", "2024-01-03"),
        (4, None, "1d", "2024-01-01"),
        (4, "GAP", "1d", "2024-01-01"),
        (5, "007", "1d", "soon"),
        (6, "", "1d", "2024-01-01"),
    ]


def load_requests() -> list[tuple]:
    tickers = [
        " fol0\t",
        "FOL1",
        "fol2",
        "FOL3",
        "FOL4",
        "007",
        "a/b",
        "..",
        "жщф",
        "GONE",
        "FLAT",
        "",
        " ",
        None,
    ]
    return [
        *[(1, START, tickers, 1)] * 2,
        (2, START, ["ZERO", "zero"], 2**31 - 1),
        (3, START, ["FOL0", "zorva", "readme", "out"], None),
        (4, START, ["BAD"], -(2**31)),
        (5, START, None, 0),
        (6, START, [], 0),
    ]


def bar_requests() -> list[tuple]:
    tickers = ["zorva\n", "007", "GAP", "NONE", " ", None]
    limits = [None, 1, 0, -5, 129, 2**31 - 1]
    return [
        (i, START, *params)
        for i, params in enumerate(product(tickers, [None, "1m", "1D"], limits))
    ]


def saved_analyses() -> list[tuple]:
    timestamps = [None, START, DST_GAP_TIMESTAMP]
    return [
        *((i, 1, f"view {i % 20}", "old", timestamps[i % 3]) for i in range(30)),
        (40, None, "view 1", "old", START),
        (41, 99, "view 1", "old", START),
        (42, -3, "", "", None),
    ]


def analysis_saves() -> list[tuple]:
    names = [
        "view 1",
        "View 1",
        "",
        None,
        "📈" * 100,
        "x" * 101,
        "fresh",
        "fresh",
        "view 2",
    ]
    saves = [
        (
            i,
            START - i * DAY,
            USERS[i % len(USERS)],
            name,
            f"code {i}" if i % 7 else None,
        )
        for i, name in enumerate(names * 30)
    ]
    return saves[::-1] * 2


def make_tables() -> dict[str, list]:
    return {
        "silver_bars": silver_bars(),
        "gold_metrics": gold_metrics(),
        "bronze_files": bronze_files(),
        "feed_pages": feed_pages(),
        "task_patches": task_patches(),
        "staged_metrics": staged_metrics(),
        "load_requests": load_requests(),
        "bar_requests": bar_requests(),
        "owners": [
            (1, "ann", "admin", None),
            (5, "bo", "user", DST_GAP_TIMESTAMP),
            (-3, "Bo", "user", START),
        ],
        "signups": [(i, START - i * DAY, user) for i, user in enumerate(USERS)] * 2,
        "saved_analyses": saved_analyses(),
        "analysis_saves": analysis_saves(),
    }
