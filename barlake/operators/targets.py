"""The target tickers that a job should process."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from barlake.functions.tickers import normalize_ticker
from barlake.operators.skew import fits_broadcast, join_lookup
from barlake.scratch import materialize
from barlake.settings import INLINE_TARGETS, get_setting


@dataclass(frozen=True)
class Targets:
    """A set of exact ticker names. Jobs accept ``None`` instead to mean all tickers.

    A small set is also collected into ``names``, so that filters on it prune files; a large one stays a DataFrame.
    """

    table: DataFrame
    names: tuple[str, ...] | None

    @classmethod
    def exactly(cls, df: DataFrame) -> Targets:
        """Materialize the distinct non-null values of the ``ticker`` column as targets."""
        inline_limit = get_setting(df.sparkSession, INLINE_TARGETS)
        table = materialize(df.select("ticker").dropna().distinct())
        head = table.orderBy("ticker").take(inline_limit + 1)
        return cls(
            table,
            tuple(row.ticker for row in head) if len(head) <= inline_limit else None,
        )

    @classmethod
    def requested(cls, requests: DataFrame) -> Targets | None:
        """Return the normalized names in the ``tickers`` arrays of load requests, or ``None`` if there are none."""
        raw_tickers = requests.select(explode("tickers").alias("typed"))
        targets = cls.exactly(
            raw_tickers.select(normalize_ticker("typed").alias("ticker"))
        )
        return None if targets.is_empty else targets

    @property
    def is_empty(self) -> bool:
        """Whether the set is empty. An empty set matches no tickers, unlike ``None``, which means all."""
        return self.names == ()

    def count(self) -> int:
        """Return the number of targets."""
        return self.table.count() if self.names is None else len(self.names)

    def among(self, tickers: set[str]) -> set[str]:
        """Return the subset of ``tickers`` that are targets. A large target set is joined rather than collected."""
        if self.names is not None:
            return tickers.intersection(self.names)
        candidates = self.table.sparkSession.createDataFrame(
            pa.table({"ticker": pa.array(tickers, pa.string())})
        )
        return set(
            candidates.join(self.table, "ticker", "left_semi")
            .toArrow()["ticker"]
            .to_pylist()
        )

    def select(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Filter ``df`` to the target tickers. ``spread_by`` is the salting column and should vary within a ticker."""
        if self.names is None:
            return join_lookup(
                df, self.table, ["ticker"], "left_semi", spread_by, self._fits_broadcast
            )
        return df.filter(self._is_named)

    @cached_property
    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self.table)

    @cached_property
    def _is_named(self) -> Column:
        return col("ticker").isin(list(self.names))


Tickers = Targets | Iterable[str] | None


def create_load_request(
    spark: SparkSession, tickers: Iterable[str], years_back: int | None = None
) -> DataFrame:
    """Create a DataFrame containing a single load request."""
    if isinstance(tickers, str):
        raise TypeError("Pass a list of tickers, not one text")
    columns = {
        "tickers": pa.array([list(tickers)], pa.list_(pa.string())),
        "years_back": pa.array([years_back], pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def as_targets(spark: SparkSession, tickers: Tickers) -> Targets | None:
    """Convert a ticker list to targets. ``None`` or a list with no ticker names means all tickers."""
    if tickers is None or isinstance(tickers, Targets):
        return tickers
    return Targets.requested(create_load_request(spark, tickers))
