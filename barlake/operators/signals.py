"""Trading signals derived from the indicators of each series."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from barlake.functions.prices import percent_change, rsi_zone, position_vs_average
from barlake.functions.times import bar_date
from barlake.operators.indicators import (
    INDICATOR_WINDOW_SIZE,
    RSI_PERIOD,
    SMA_PERIOD,
    indicators_over,
    price_change,
)
from barlake.operators.series import (
    SEGMENT_KEY,
    filter_by_interval,
    with_window_columns,
    segment_window,
    series_tails,
    series_window,
    cumulative_frame,
    split_series,
)
from barlake.schemas import BAR_KEY, DAILY, INDICATORS, MINUTE, SERIES

RSI_BAND_WIDTH = 10

# Round RSI to this many decimals so that floating-point error cannot push it across a threshold.
_RSI_DECIMALS = 6


def screen(bars: DataFrame) -> DataFrame:
    """Return each series' latest bar with its indicators, price change and RSI zone, using only the series' tail."""
    window = series_window()
    tails = series_tails(bars.select(*BAR_KEY, "close_price"), INDICATOR_WINDOW_SIZE)
    enriched = tails.withColumns(
        {"price_change": price_change(window), "next_ts": lead("ts").over(window)}
    )
    zone = coalesce(rsi_zone(F.round("rsi_14", _RSI_DECIMALS)), lit("neutral"))
    latest_bars = indicators_over(enriched, window).filter(col("next_ts").isNull())
    return latest_bars.select(
        *BAR_KEY, "close_price", *INDICATORS, "price_change", zone.alias("rsi_zone")
    )


def crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars whose close crosses the moving average, relative to the last bar that closed above or below it.

    A flat period can put that bar arbitrarily far back. For split series, a second window therefore compares
    the first and last such bars of each segment across segment boundaries.
    """
    segments = split_series(bars, before=SMA_PERIOD - 1)
    window = segment_window()
    side = col("new_side")
    previous_side = col("old_side")
    classified = (
        indicators_over(segments.rows, window, rsi_periods=())
        .withColumn("new_side", position_vs_average(col("close_price"), col("sma_20")))
        .filter(col("owned") & side.isNotNull())
        .withColumns(
            {"old_side": lag(side).over(window), "next_side": lead(side).over(window)}
        )
    )
    if segments.is_split:
        is_boundary = previous_side.isNull() | col("next_side").isNull()
        filled_side = coalesce(
            previous_side,
            lag(side).over(_segment_boundary_window(is_boundary).orderBy("ts")),
        )
        classified = classified.filter(
            is_boundary | (side != previous_side)
        ).withColumn("old_side", filled_side)
    return classified.filter(side != previous_side).select(
        *BAR_KEY, side, "close_price", "sma_20"
    )


def backtest_sma_strategy(bars: DataFrame) -> DataFrame:
    """Backtest, per series, holding a long position for the next bar whenever the close is above its moving average.

    Returns are compounded percentages excluding costs: ``held_move`` over the bars held, and ``total_move``, the
    buy-and-hold benchmark, over all bars. ``entries`` counts the positions opened. Non-positive closes are not
    tradable, so those bars are excluded as bad prints, and an open position is carried across them.
    """

    def add_positions_and_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_above = position_vs_average(col("close_price"), col("sma_20")).eqNullSafe(
            "above"
        )
        signals = indicators_over(df, window, rsi_periods=()).withColumn(
            "is_above", is_above
        )
        return signals.withColumns(
            {
                "log_move": log("close_price") - log(lag("close_price").over(window)),
                "held": lag("is_above", 1, False).over(window),
                "held_before": lag("is_above", 2, False).over(window),
            }
        )

    in_position = col("held")
    log_return = col("log_move")
    return (
        with_window_columns(
            bars.filter(col("close_price") > 0),
            add_positions_and_returns,
            before=SMA_PERIOD + 1,
        )
        .groupBy(*SERIES)
        .agg(
            count("*").alias("bar_count"),
            count_if(in_position).alias("held_bars"),
            count_if(in_position & (log_return > 0)).alias("winning_bars"),
            count_if(in_position & ~col("held_before")).alias("entries"),
            (expm1(zeroifnull(F.sum(when(in_position, log_return)))) * 100).alias(
                "held_move"
            ),
            percent_change(
                max_by("close_price", "ts"), min_by("close_price", "ts")
            ).alias("total_move"),
        )
    )


def zone_episodes(gold: DataFrame) -> DataFrame:
    """Return each run of consecutive bars whose stored RSI stays overbought or stays oversold."""
    segments = split_series(gold, before=1, after=1)
    window = segment_window()
    zone = col("rsi_zone")
    fragments = (
        segments.rows.withColumn("rsi_zone", rsi_zone(col("rsi_14")))
        .withColumns(
            {
                "opens": ~zone.eqNullSafe(lag(zone).over(window)),
                "closes": ~zone.eqNullSafe(lead(zone).over(window)),
                "still_open": lead("ts").over(window).isNull(),
            }
        )
        .filter(col("owned") & zone.isNotNull())
        .withColumn("episode", count_if("opens").over(cumulative_frame(window)))
        .groupBy(*SEGMENT_KEY, "episode", zone)
        .agg(
            *_episode_aggregates("ts", "ts", lit(1), "rsi_14"),
            bool_or("opens").alias("opens"),
            bool_or("closes").alias("closes"),
        )
    )
    episodes = _merge_episode_fragments(fragments) if segments.is_split else fragments
    return episodes.select(
        *SERIES, "start_ts", "end_ts", zone, "bar_count", "extreme_rsi", "still_open"
    )


def forward_returns_by_rsi(bars: DataFrame, horizon: int = 5) -> DataFrame:
    """Summarize forward returns over the next ``horizon`` bars by interval and RSI band."""

    def add_forward_return_and_rsi(df: DataFrame, window: WindowSpec) -> DataFrame:
        forward_return = percent_change(
            lead("close_price", horizon).over(window), "close_price"
        )
        return indicators_over(
            df.withColumn("move", forward_return), window, sma_periods=()
        )

    band = floor(F.round("rsi_14", _RSI_DECIMALS) / RSI_BAND_WIDTH) * RSI_BAND_WIDTH
    return (
        with_window_columns(
            bars, add_forward_return_and_rsi, before=RSI_PERIOD, after=horizon
        )
        .filter(col("move").isNotNull())
        .groupBy(
            "bar_interval",
            least(band, lit(100 - RSI_BAND_WIDTH)).cast("int").alias("rsi_band"),
        )
        .agg(
            count("*").alias("bar_count"),
            avg("move").alias("mean_move"),
            (count_if(col("move") > 0) / count("*")).alias("up_share"),
        )
    )


def with_daily_context(bars: DataFrame) -> DataFrame:
    """Enrich each minute bar with the close and indicators of its ticker's latest daily bar from an earlier date.

    The as-of lookup runs on one row per ticker and date. Minute bars then join on both keys, so even the
    busiest ticker is distributed across partitions by date.
    """

    def add_indicators_and_day_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_day_end = ~bar_date().eqNullSafe(lead(bar_date()).over(window))
        return indicators_over(df.withColumn("ends_day", is_day_end), window)

    minute_bars = filter_by_interval(bars, MINUTE).select(
        "ticker", bar_date().alias("day"), "ts", "close_price"
    )
    daily_bar = struct(
        col("ts").alias("daily_ts"),
        col("close_price").alias("daily_close"),
        *INDICATORS,
    )
    as_of_window = cumulative_frame(
        Window.partitionBy("ticker").orderBy("day", isnotnull("daily_bar"))
    )
    daily_context = (
        with_window_columns(
            filter_by_interval(bars, DAILY),
            add_indicators_and_day_end,
            before=INDICATOR_WINDOW_SIZE - 1,
        )
        .filter("ends_day")
        .select("ticker", bar_date().alias("day"), daily_bar.alias("daily_bar"))
        .unionByName(
            minute_bars.select("ticker", "day").distinct(), allowMissingColumns=True
        )
        .withColumn("context", last("daily_bar", ignorenulls=True).over(as_of_window))
        .filter(isnull("daily_bar"))
        .select("ticker", "day", "context.*")
    )
    day_change = percent_change("close_price", "daily_close").alias("day_change")
    joined = minute_bars.join(daily_context, ["ticker", "day"], "left")
    return joined.select(
        "ticker", "ts", "daily_ts", "daily_close", *INDICATORS, day_change
    )


def _segment_boundary_window(is_boundary: Column) -> WindowSpec:
    """Return a window with one partition for a series' few boundary rows; other rows stay partitioned by segment."""
    return Window.partitionBy(*SERIES, when(~is_boundary, col("piece")))


def _episode_aggregates(
    start_col: str, end_col: str, bar_count: Column, rsi_col: str
) -> list[Column]:
    return [
        F.min(start_col).alias("start_ts"),
        F.max(end_col).alias("end_ts"),
        F.sum(bar_count).alias("bar_count"),
        when(col("rsi_zone") == "overbought", F.max(rsi_col))
        .otherwise(F.min(rsi_col))
        .alias("extreme_rsi"),
        bool_or("still_open").alias("still_open"),
    ]


def _merge_episode_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the fragments of episodes that span segment boundaries."""
    window = cumulative_frame(
        _segment_boundary_window(~(col("opens") & col("closes"))).orderBy("start_ts")
    )
    return (
        fragments.withColumn(
            "episode", F.max(when(col("opens"), col("start_ts"))).over(window)
        )
        .groupBy(*SERIES, "episode", "rsi_zone")
        .agg(
            *_episode_aggregates("start_ts", "end_ts", col("bar_count"), "extreme_rsi")
        )
    )
