"""Physical plan tests for the optimizations that keep jobs efficient on large tables."""

import re

import pytest

from barlake.operators import pages
from barlake.operators.indicators import with_indicators
from barlake.operators.series import get_latest_bars_by_depth
from barlake.operators.targets import as_targets
from barlake.queries import catalog
from barlake.queries.snapshot import silver_bars, table
from barlake.settings import MIN_PIECE_ROWS
from tests.support import (
    configured,
    make_df,
    make_raw_file_body,
    make_bars,
    values,
    write_tree,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("piece_rows", [200, 50_000])
def test_indicators_shuffle_and_sort_bars_once(spark, snapshot, plan_of, piece_rows):
    with configured(
        spark, {MIN_PIECE_ROWS: piece_rows, "spark.sql.shuffle.partitions": 16}
    ):
        plan = plan_of(with_indicators(silver_bars(spark, snapshot)))
    assert (
        count(plan, "Exchange"),
        count(plan, "Sort"),
        count(plan, "Scan parquet"),
    ) == (1, 1, 1)
    assert count(plan, "BroadcastHashJoin") == (piece_rows == 200)


def test_page_parsing_codegen_stays_below_jit_method_size_limit(
    spark, snapshot, capsys
):
    pages.parse_page_bars(table(spark, snapshot, "feed_pages")).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000


def test_raw_files_are_pruned_by_ticker_before_reading(spark, lake, plan_of):
    write_tree(
        lake.bronze.root,
        {
            f"{ticker}/1d/2023.json": make_raw_file_body(1)
            for ticker in ("AAA", "BBB", "CCC")
        },
    )
    target_files_df = lake.bronze.files_of(as_targets(spark, ["bbb"]))
    assert values(target_files_df, "file_path") == ["BBB/1d/2023.json"]
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(lake.bronze.files_of(as_targets(spark, ["bbb"]))),
        re.MULTILINE,
    )
    assert nodes[-3:] == [
        "MapInArrow",
        "Project",
        "AdaptiveSparkPlan",
    ], "Nothing is read only to be filtered out"


def test_large_depth_does_not_affect_other_series(spark):
    bars_df = make_df(
        spark, make_bars("AAA", range(400)) + make_bars("BBB", range(400))
    )
    depths_df = make_df(
        spark,
        [("AAA", "1d", 10**9), ("BBB", "1d", 3)],
        "ticker string, bar_interval string, depth int",
    )
    latest_df = get_latest_bars_by_depth(bars_df, depths_df)
    assert values(latest_df.filter("ticker = 'BBB'"), "age", "close_price") == [
        (0, 399),
        (1, 398),
        (2, 397),
    ]
    assert len(latest_df.collect()) == 403
