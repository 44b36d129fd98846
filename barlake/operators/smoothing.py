"""Exponential moving averages (EMAs), where every value depends on the full history of its series.

No finite lookback makes a segment of a long series independent. However, the recurrence is linear:
a segment maps its initial EMA to ``decay * initial + weighted closes``. Those two coefficients per segment
are enough to propagate the initial values along a series, after which all segments run in parallel.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, min_by, row_number

from barlake.operators.series import SEGMENT_KEY, split_series, is_segmented
from barlake.operators.skew import broadcast_if_small
from barlake.schemas import BAR_KEY, DOUBLE, SERIES, schema
from barlake.scratch import materialize


def exponential_averages(
    bars: DataFrame, periods: Sequence[int] = (12, 26)
) -> DataFrame:
    """Return each bar's key and close with ``ema_N`` for each period N, seeded with the series' first close."""
    alphas = {f"ema_{period}": 2 / (period + 1) for period in periods}
    closes = bars.select(*BAR_KEY, "close_price")
    segments = split_series(closes)
    if segments.is_split:
        initial_emas = broadcast_if_small(
            materialize(_initial_averages(segments.rows, alphas))
        )
        seeded = segments.rows.join(initial_emas, SEGMENT_KEY, "left")
    else:
        seeded = segments.rows.withColumns(
            dict.fromkeys(alphas, lit(None).cast("double"))
        )

    def add_emas(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("ts")
        prices = segment["close_price"].to_numpy()
        result = segment.drop_columns(["piece", *alphas])
        for name, alpha in alphas.items():
            initial_ema = segment[name][0].as_py()
            seeded_prices = pd.Series(
                np.concatenate(
                    ([prices[0] if initial_ema is None else initial_ema], prices)
                )
            )
            emas = seeded_prices.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
            result = result.append_column(name, pa.array(emas))
        return result

    output_schema = schema(closes.schema, **dict.fromkeys(alphas, DOUBLE))
    return (
        seeded.select(*closes.columns, "piece", *alphas)
        .groupBy(*SEGMENT_KEY)
        .applyInArrow(add_emas, output_schema)
    )


def _initial_averages(bars: DataFrame, alphas: dict[str, float]) -> DataFrame:
    """Return the EMAs just before the first bar of each segment, for series with multiple segments."""
    age = row_number().over(Window.partitionBy(*SEGMENT_KEY).orderBy(desc("ts"))) - 1
    segment_stats = (
        bars.where(is_segmented())
        .withColumn("age", age)
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("bar_count"),
            min_by("close_price", "ts").alias("first_close"),
            *(
                F.sum(alpha * F.pow(1 - alpha, "age") * col("close_price")).alias(name)
                for name, alpha in alphas.items()
            ),
        )
    )

    def propagate(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("piece")
        for name, alpha in alphas.items():
            initial_emas = [series["first_close"].iat[0]]
            for bar_count, weighted_closes in zip(series["bar_count"], series[name]):
                initial_emas.append(
                    (1 - alpha) ** bar_count * initial_emas[-1] + weighted_closes
                )
            series[name] = initial_emas[:-1]
        return series[[*SEGMENT_KEY, *alphas]]

    return segment_stats.groupBy(*SERIES).applyInPandas(
        propagate, segment_stats.select(*SEGMENT_KEY, *alphas).schema
    )
