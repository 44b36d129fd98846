"""Tests that series splitting, distributed row numbering and join salting preserve results."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    spark_partition_id,
    when,
)

from barlake.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    with_running_total,
)
from barlake.operators.series import get_latest_bars, with_window_columns, split_series
from barlake.operators.skew import fits_broadcast, join_lookup
from barlake.settings import BROADCAST_BYTES, MIN_PIECE_ROWS
from tests.support import (
    LARGE_SCALE_CONF,
    DAY,
    START,
    configured,
    make_df,
    make_bars,
    values,
)


def make_minute_bars(ticker, counts):
    """Build minute bars for every third day, with sequential close prices starting at 0."""
    bars = []
    for day, count in enumerate(counts):
        bars += make_bars(
            ticker, range(len(bars), len(bars) + count), "1m", START + 3 * day * DAY
        )
    return bars


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    counts=st.lists(st.sampled_from([1, 1, 2, 3, 40]), min_size=6, max_size=25),
    before=st.integers(0, 30),
    after=st.integers(0, 6),
)
def test_window_frames_are_correct_across_splits(spark, counts, before, after):
    def with_frame_closes(df, window):
        return df.withColumn(
            "seen", collect_list("close_price").over(window.rowsBetween(-before, after))
        )

    with configured(spark, {MIN_PIECE_ROWS: 2}):
        result_df = with_window_columns(
            make_df(spark, make_minute_bars("HOT", counts)),
            with_frame_closes,
            before,
            after,
        )
    total = sum(counts)
    expected = [
        (i, list(range(max(i - before, 0), min(i + after + 1, total))))
        for i in range(total)
    ]
    assert values(result_df, "close_price", "seen") == expected


def test_skewed_series_is_split_evenly_with_small_overlap(spark):
    other_bars = [
        bar for i in range(40) for bar in make_minute_bars(f"T{i}", [10] * 10)
    ]
    with configured(spark, {MIN_PIECE_ROWS: 100}):
        splits = split_series(
            make_df(spark, make_minute_bars("HOT", [10] * 200) + other_bars), before=19
        )
    split_sizes = Counter(values(splits.rows, "ticker", "piece"))
    assert max(split_sizes.values()) == 120
    assert {ticker for ticker, split_id in split_sizes if split_id} == {"HOT"}


@pytest.mark.parametrize("limit", [0, 3, 45, 1000, None])
def test_latest_bars_are_numbered_from_oldest_retained_bar(spark, any_scale, limit):
    bars_df = make_df(
        spark,
        make_minute_bars("HOT", [1, 40, 2, 1, 40, 1]) + make_minute_bars("ONE", [1]),
    )
    expected = []
    for ticker, length in (("HOT", 85), ("ONE", 1)):
        retained_closes = range(0 if limit is None else max(length - limit, 0), length)
        expected += [
            (ticker, close, bar_no, length)
            for bar_no, close in enumerate(retained_closes, start=1)
        ]
    assert (
        values(
            get_latest_bars(bars_df, limit),
            "ticker",
            "close_price",
            "bar_no",
            "series_rows",
        )
        == expected
    )


@pytest.fixture
def many_slices(spark):
    with configured(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        yield spark.range(300).withColumn(
            "team", when(col("id") < 280, col("id") % 7 == 0)
        )


def test_row_numbers_and_running_totals_continue_across_partitions(many_slices):
    numbered_df = with_global_row_number(many_slices, [desc("id")], "no")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert values(numbered_df, "id", "no") == [(id_, 300 - id_) for id_ in range(300)]
    totals_df = with_running_total(many_slices, ["id"], col("id"), "total")
    assert values(totals_df, "id", "total") == [
        (id_, id_ * (id_ + 1) // 2) for id_ in range(300)
    ]


def test_group_row_number_includes_null_group(many_slices):
    group_counts = Counter()
    for _, team, row_number in values(
        with_group_row_number(many_slices, ["team"], ["id"], "no")
    ):
        group_counts[team] += 1
        assert row_number == group_counts[team]
    assert group_counts == {False: 240, True: 40, None: 20}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_slices, how):
    lookup_df = make_df(
        spark, [(False, "a"), (False, "b"), (None, "c")], "team boolean, label string"
    )
    salted_df = join_lookup(many_slices, lookup_df, ["team"], how, "id")
    assert values(salted_df) == values(many_slices.join(lookup_df, "team", how))


def test_salted_join_distributes_skewed_key_across_partitions(spark, many_slices):
    joined_df = join_lookup(
        many_slices, make_df(spark, [(False,)], "team boolean"), ["team"], "inner", "id"
    )
    partition_sizes = Counter(
        values(joined_df.select(spark_partition_id().alias("task")), "task")
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', size)",
        "binary(repeat('x', size))",
        "sequence(1, size)",
        "named_struct('a.b', array(null, repeat('x', size)))",
        "map('key', repeat('x', size))",
    ],
)
def test_broadcast_size_estimate_includes_variable_length_and_nested_values(
    spark, value
):
    def is_broadcastable(size):
        return fits_broadcast(
            make_df(spark, [(size,), (None,)], "size int").select(
                expr(value).alias("a.value")
            )
        )

    with configured(spark, {BROADCAST_BYTES: 1000}):
        assert is_broadcastable(10) and not is_broadcastable(1000)
