"""Find co-moving tickers from the exact pairwise correlation of their daily returns.

Any pair may be the most correlated, and each is measured over its own overlapping days, so no pair can be pruned
in advance. To avoid materializing a row per pair, tickers are hashed into blocks of bounded size, each written
once. A task reads two blocks (a *tile*), computes all their correlations with a few matrix products, and emits
only a few rows per ticker: its top peers, or the single edge that connects it to its group.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from barlake.operators.components import connected_components, find_component_roots
from barlake.operators.indicators import daily_returns
from barlake.operators.market import RANK_DECIMALS
from barlake.operators.series import filter_by_interval
from barlake.operators.skew import join_lookup
from barlake.schemas import DAILY
from barlake.scratch import materialize
from barlake.settings import core_count, get_shuffle_task_count
from barlake.sources.blocks import write_blocks

MIN_SHARED_RETURNS = 30

# Target average tickers and returns per block, and the number of timestamps per dense matrix.
_BLOCK_TICKERS = 1_000
_BLOCK_RETURNS = 4_000_000
_SLAB_MOMENTS = 768

# A variance computed from sums of squares is only accurate when it is at least this fraction of them.
_WELL_CONDITIONED = 1e-4


class _Block(NamedTuple):
    """Sorted tickers and their returns in COO format: ticker index (``owner``), time index (``moment``), value."""

    tickers: np.ndarray
    owner: np.ndarray
    moment: np.ndarray
    value: np.ndarray


class _Tile(NamedTuple):
    """Correlation matrix of ``tickers`` (rows) against ``peers`` (columns), with NaN where undefined."""

    tickers: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    shared: np.ndarray

    def both_ways(self) -> list["_Tile"]:
        """Return the tile and its transpose, or only the tile if it pairs a block with itself."""
        transposed = _Tile(self.peers, self.tickers, self.correlation.T, self.shared.T)
        return [self] if self.tickers is self.peers else [self, transposed]


def find_closest_peers(
    bars: DataFrame, places: int = 5, min_shared: int = MIN_SHARED_RETURNS
) -> DataFrame:
    """Return each ticker's top ``places`` peers by correlation, even if the correlation is negative."""

    def select_top_peers(tile: _Tile) -> pa.Table:
        score = np.round(tile.correlation, RANK_DECIMALS)
        row, column = _top_k_per_row(score, places)
        return pa.table(
            {
                "ticker": pa.array(tile.tickers[row], pa.string()),
                "peer": pa.array(tile.peers[column], pa.string()),
                "score": score[row, column],
                "correlation": tile.correlation[row, column],
                "shared_returns": tile.shared[row, column].astype(np.int64),
            }
        )

    output_schema = "ticker string, peer string, score double, correlation double, shared_returns long"
    rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("score"), "peer")
    )
    return (
        _reduce_tiles(bars, min_shared, select_top_peers, output_schema)
        .select("ticker", rank.alias("place"), "peer", "correlation", "shared_returns")
        .filter(col("place") <= places)
    )


def find_comovement_groups(
    bars: DataFrame, threshold: float = 0.55, min_shared: int = MIN_SHARED_RETURNS
) -> DataFrame:
    """Group tickers into connected components, linking pairs with a correlation of at least ``threshold``."""

    def build_spanning_edges(tile: _Tile) -> pa.Table:
        row, column = np.nonzero(np.round(tile.correlation, RANK_DECIMALS) >= threshold)
        names, nodes = np.unique(
            np.concatenate([tile.tickers, tile.peers]), return_inverse=True
        )
        roots = find_component_roots(
            len(names), nodes[row], nodes[len(tile.tickers) + column]
        )
        linked_rows, link_count = np.unique(row, return_counts=True)
        return pa.table(
            {
                "ticker": pa.array(tile.tickers[linked_rows], pa.string()),
                "local_root": pa.array(names[roots[nodes[linked_rows]]], pa.string()),
                "link_count": link_count.astype(np.int64),
            }
        )

    output_schema = "ticker string, local_root string, link_count long"
    edges = materialize(
        _reduce_tiles(bars, min_shared, build_spanning_edges, output_schema)
    )
    roots = connected_components(
        edges.select("ticker", "local_root")
    ).withColumnRenamed("node", "ticker")
    members = materialize(
        filter_by_interval(bars, DAILY)
        .select("ticker", col("ticker").alias("root"), lit(0).alias("link_count"))
        .unionByName(edges.drop("local_root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(F.min("root").alias("group_name"), F.sum("link_count").alias("link_count"))
    )
    group_sizes = members.groupBy("group_name").agg(count("*").alias("group_size"))
    joined = join_lookup(
        members, group_sizes, ["group_name"], "inner", spread_by="ticker"
    )
    return joined.select("ticker", "group_name", "group_size", "link_count")


def _top_k_per_row(scores: np.ndarray, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``places`` scores, ignoring NaN. Ties go to the earlier column."""
    remaining = np.where(np.isnan(scores), -np.inf, scores)
    top_indices = [np.zeros((2, 0), int)]
    for _ in range(min(places, scores.shape[1])):
        max_indices = np.stack([np.arange(len(remaining)), remaining.argmax(axis=1)])
        top_indices.append(max_indices[:, remaining[*max_indices] > -np.inf])
        remaining[*max_indices] = -np.inf
    return tuple(np.hstack(top_indices))


def _reduce_tiles(
    bars: DataFrame, min_shared: int, reducer: Callable[[_Tile], pa.Table], columns: str
) -> DataFrame:
    """Apply ``reducer`` to tiles that together cover each ordered (ticker, peer) pair exactly once."""
    spark = bars.sparkSession
    num_tickers, num_bars = (
        filter_by_interval(bars, DAILY)
        .agg(approx_count_distinct("ticker"), count("*"))
        .first()
    )
    num_blocks = max(
        math.isqrt(2 * core_count(spark)),
        math.ceil(num_tickers / _BLOCK_TICKERS),
        math.ceil(num_bars / _BLOCK_RETURNS),
    )
    bucketed = daily_returns(bars).withColumn(
        "block", pmod(xxhash64("ticker"), lit(num_blocks))
    )
    block_store = write_blocks(bucketed, "block", _build_block)
    block_names = block_store.names()

    def process_tile(
        left: dict[str, np.ndarray], right: dict[str, np.ndarray]
    ) -> list[pa.RecordBatch]:
        """Compute and reduce a tile. It is freed on return, so a task holds only one tile in memory at a time."""
        tile = _correlate(*_align_time_axes(left, right), min_shared)
        return [
            batch for view in tile.both_ways() for batch in reducer(view).to_batches()
        ]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A reused worker may still hold Arrow memory from building blocks, which NumPy cannot use.
        pa.default_memory_pool().release_unused()
        read_block = lru_cache(maxsize=2)(block_store.read)
        for tile_id in (
            tile_id for batch in batches for tile_id in batch["id"].to_pylist()
        ):
            row = (math.isqrt(8 * tile_id + 1) - 1) // 2
            column = tile_id - row * (row + 1) // 2
            yield from process_tile(
                read_block(block_names[row]), read_block(block_names[column])
            )

    num_tiles = len(block_names) * (len(block_names) + 1) // 2
    return spark.range(
        num_tiles, numPartitions=max(1, min(num_tiles, get_shuffle_task_count(spark)))
    ).mapInArrow(process_partition, columns)


def _build_block(returns: pa.Table) -> dict[str, np.ndarray]:
    """Build a block of returns, dictionary-encoding tickers and timestamps with sorted dictionaries."""
    tickers, timestamps = (returns[name].unique().sort() for name in ("ticker", "ts"))
    return {
        "tickers": np.array(json.dumps(tickers.to_pylist())),
        "times": timestamps.to_numpy(),
        "owner": pc.index_in(returns["ticker"], tickers).to_numpy(),
        "moment": pc.index_in(returns["ts"], timestamps).to_numpy(),
        "value": returns["daily_return"].to_numpy(),
    }


def _align_time_axes(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> tuple[_Block, _Block, int]:
    """Unpack two blocks onto a common time axis and return them with the length of that axis."""
    timestamps = np.union1d(left["times"], right["times"])

    def unpack(packed: dict[str, np.ndarray]) -> _Block:
        tickers = json.loads(packed["tickers"].item())
        time_indices = np.searchsorted(timestamps, packed["times"])
        return _Block(
            np.array(tickers, object),
            packed["owner"],
            time_indices[packed["moment"]],
            packed["value"],
        )

    left_block = unpack(left)
    return left_block, left_block if left is right else unpack(right), len(timestamps)


def _correlate(left: _Block, right: _Block, moments: int, min_shared: int) -> _Tile:
    """Compute the Pearson correlation of every pair over its shared timestamps, using masked sums."""
    sums = np.zeros((6, len(left.tickers), len(right.tickers)))
    for stop in range(moments, 0, -_SLAB_MOMENTS):
        _accumulate_pair_sums(sums, left, right, max(stop - _SLAB_MOMENTS, 0), stop)
    counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = sum_xx - sum_x**2 / counts
        centered_yy = sum_yy - sum_y**2 / counts
        correlation = (sum_xy - sum_x * sum_y / counts) / np.sqrt(
            centered_xx * centered_yy
        )
        has_min_shared = counts >= min_shared
        for row in np.flatnonzero(
            (has_min_shared & (centered_xx < _WELL_CONDITIONED * sum_xx)).any(axis=1)
        ):
            correlation[row] = _correlate_centered(left, row, right, moments)
        for column in np.flatnonzero(
            (has_min_shared & (centered_yy < _WELL_CONDITIONED * sum_yy)).any(axis=0)
        ):
            correlation[:, column] = _correlate_centered(right, column, left, moments)
    correlation = np.where(has_min_shared, np.clip(correlation, -1, 1), np.nan)
    if left is right:
        correlation = np.triu(correlation) + np.triu(correlation, 1).T
        np.fill_diagonal(correlation, np.nan)
    return _Tile(left.tickers, right.tickers, correlation, counts)


def _accumulate_pair_sums(
    sums: np.ndarray, left: _Block, right: _Block, start: int, stop: int
) -> None:
    """Add a time range to the six pairwise sums in place. Its dense matrices are freed before the next range."""
    (rows, x, mask_x), (columns, y, mask_y) = _to_dense_matrix(
        left, start, stop
    ), _to_dense_matrix(right, start, stop)
    (counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy), pairs = sums, np.ix_(rows, columns)
    for total, a, b in [
        (counts, mask_x, mask_y),
        (sum_x, x, mask_y),
        (sum_y, mask_x, y),
        (sum_xy, x, y),
    ]:
        total[pairs] += a @ b.T
    sum_xx[pairs] += np.square(x, out=x) @ mask_y.T
    sum_yy[pairs] += mask_x @ np.square(y, out=y).T


def _to_dense_matrix(
    block: _Block, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of tickers that traded in a time range, their dense return matrix and its validity mask."""
    in_range = (block.moment >= start) & (block.moment < stop)
    has_returns = np.bincount(block.owner[in_range], minlength=len(block.tickers)) > 0
    values, mask = np.zeros((2, has_returns.sum(), stop - start))
    indices = (
        has_returns.cumsum()[block.owner[in_range]] - 1,
        block.moment[in_range] - start,
    )
    values[indices], mask[indices] = block.value[in_range], 1
    return np.flatnonzero(has_returns), values, mask


def _correlate_centered(
    block: _Block, ticker: int, peer_block: _Block, moments: int
) -> np.ndarray:
    """Compute one ticker's correlations from centered returns, a stable fallback for (nearly) constant returns."""
    ticker_returns = np.full(moments, np.nan)
    ticker_returns[block.moment[block.owner == ticker]] = block.value[
        block.owner == ticker
    ]
    is_shared = ~np.isnan(ticker_returns[peer_block.moment])
    peer_indices = peer_block.owner[is_shared]

    def sum_by_peer(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(peer_indices, values, len(peer_block.tickers))

    def center(values: np.ndarray) -> np.ndarray:
        # Subtracting one of a pair's own values first makes constant returns exactly zero.
        offsets = np.zeros(len(peer_block.tickers))
        offsets[peer_indices] = values
        shifted = values - offsets[peer_indices]
        return shifted - (sum_by_peer(shifted) / sum_by_peer(None))[peer_indices]

    x = center(ticker_returns[peer_block.moment[is_shared]])
    y = center(peer_block.value[is_shared])
    return sum_by_peer(x * y) / np.sqrt(sum_by_peer(x * x) * sum_by_peer(y * y))
