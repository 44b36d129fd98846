"""Tests for per-series analysis functions and file exports."""

import json

import pandas as pd
import pytest
from pyspark.errors import PythonException

from barlake.operators.analysis import apply_per_series, change_histogram, with_features
from barlake.schemas import GOLD, SERVED_COLUMNS
from barlake.settings import MIN_PIECE_ROWS
from tests.support import assert_rows_equal, configured, make_df, make_bars, values


@pytest.fixture
def gold(spark):
    bars = make_bars(
        "007", [100, 105, 102, 104], high_price=110, low_price=99
    ) + make_bars("BBB", [1, 2], "1m")
    return make_df(spark, bars[::-1], GOLD)


def test_builtin_features_match_pandas_implementation(gold):
    def add_features(bars):
        bars["volatility"] = bars["high_price"] - bars["low_price"]
        bars["price_change"] = bars["close_price"].pct_change() * 100

    native_df = with_features(gold, limit=3).select(
        "ticker", "ts", "volatility", "price_change"
    )
    assert_rows_equal(
        apply_per_series(gold, add_features, native_df.schema, limit=3).collect(),
        native_df.collect(),
    )


def test_series_error_is_raised_with_series_key_or_captured_in_error_column(gold):
    def get_third_close(bars):
        return bars.assign(third=bars["close_price"].iloc[2]).head(1)

    schema = "ticker string, ts timestamp_ntz, third double"
    with pytest.raises(
        PythonException, match="The analysis of BBB 1m raised IndexError"
    ):
        apply_per_series(gold, get_third_close, schema).collect()
    valid_row, error_row = values(
        apply_per_series(gold, get_third_close, schema, error_column="error"),
        "ticker",
        "third",
        "error",
    )
    assert valid_row == ("007", 102, None)
    assert error_row[:2] == ("BBB", None) and "IndexError" in error_row[2]


@pytest.mark.parametrize("analyse", [with_features, change_histogram])
def test_no_limit_matches_limit_larger_than_every_series(spark, gold, analyse):
    expected = analyse(gold).collect()
    with configured(spark, {MIN_PIECE_ROWS: 1}):
        assert_rows_equal(analyse(gold, limit=None).collect(), expected)
