"""Ragged arrays stored as flat values plus ``offsets``: segment ``i`` is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_count: int
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_count`` items and a total size of at most ``max_size``.

    An item larger than ``max_size`` gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        size_limited_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(size_limited_stop, start + 1), start + max_count)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly and without collisions, using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd 64-bit multipliers. Each defines a permutation of the 64-bit values."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) | np.uint64(1)
