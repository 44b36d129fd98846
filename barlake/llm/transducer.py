"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead.

Later input in a word can change earlier tokens only through a chain of merges of increasing rank, so the merge
list alone bounds how far back a change can propagate (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The transducer buffers one window of a word, emits the tokens that end at least that far
before the end of the window, and advances. Processing is vectorized across words.
"""

import codecs

import numpy as np
import pandas as pd
import pyarrow as pa

from barlake.llm.arrays import sizes_to_offsets, concat_ranges
from barlake.llm.batches import get_text_buffers

NO_TOKEN = -1


def compute_required_lookahead(merges: np.ndarray, widths: np.ndarray) -> int:
    """Return the number of symbols that must follow a token before further input can no longer change it.

    ``merges`` has one (left, right, merged) row per rule, and ``widths`` is each token's length in symbols. A merge
    across the boundary of the stable tokens moves that boundary back by the width of its left token.
    ``max_shift[token]`` is how far later rules can still move a boundary at the start of that token.
    """
    max_shift = [0] * len(widths)
    width = widths.tolist()
    for left, right, merged in merges[::-1].tolist():
        max_shift[left] = max(max_shift[left], max_shift[merged])
        max_shift[right] = max(max_shift[right], width[left] + max_shift[left])
    return max(max_shift)


class MergeTransducer:
    """Tokenizes words using a sliding window of at most ``window`` symbols per word.

    Each step advances by at least ``stride`` symbols. The result does not depend on the stride.
    """

    def __init__(self, merges: np.ndarray, widths: np.ndarray, stride: int) -> None:
        token_ranks = np.full(len(widths), -1)
        np.maximum.at(token_ranks, merges[:, 2], np.arange(len(merges)))
        if (token_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError(
                "A merge uses a token that a later merge makes, so no lookahead is known to suffice"
            )
        self.lookahead = compute_required_lookahead(merges, widths)
        self.window = self.lookahead + int(widths.max()) + stride
        self._widths = widths
        self._merged = merges[:, 2].astype(np.int32)
        self._pairs = pd.Index(
            merges[:, 0].astype(np.int64) * len(widths) + merges[:, 1]
        )

    def run(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize non-empty words, returning each token at its first symbol's position and ``NO_TOKEN`` elsewhere."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        cursor, end = offsets[:-1], offsets[1:]
        while len(cursor):
            sizes = np.minimum(end - cursor, self.window)
            positions = concat_ranges(cursor, sizes)
            merged = self._merge(symbols[positions], sizes)
            indices = np.flatnonzero(merged != NO_TOKEN)
            token_ids = merged[indices]
            token_starts = positions[indices]
            window_offsets = np.searchsorted(indices, sizes_to_offsets(sizes))
            token_ends = token_starts + self._widths[token_ids]
            stable_limit = np.where(
                cursor + sizes == end, end, cursor + sizes - self.lookahead
            )
            is_stable = token_ends <= np.repeat(stable_limit, np.diff(window_offsets))
            tokens[token_starts[is_stable]] = token_ids[is_stable]
            cursor = np.maximum.reduceat(token_ends * is_stable, window_offsets[:-1])
            cursor, end = cursor[cursor < end], end[cursor < end]
        return tokens

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Repeatedly apply each window's lowest-rank merge, dropping a window from the batch once none applies."""
        result = np.full(len(symbols), NO_TOKEN, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        no_merge_rank = len(self._merged)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            candidates = np.flatnonzero(ranks == np.repeat(min_ranks, sizes))
            is_done = ranks[candidates] == no_merge_rank
            done_idx = candidates[is_done]
            merge_idx = _select_leftmost_disjoint(candidates[~is_done])
            result[positions[done_idx]] = symbols[done_idx]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            symbols[merge_idx + 1] = symbols[merge_idx]
            ranks[merge_idx - 1] = self._ranks(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            ranks[merge_idx] = self._ranks(
                symbols[merge_idx], symbols.take(merge_idx + 2, mode="clip")
            )
            is_active = np.ones(len(symbols), bool)
            is_active[done_idx] = is_active[merge_idx + 1] = False
            sizes = np.add.reduceat(is_active, offsets[:-1], dtype=np.int32)[
                min_ranks != no_merge_rank
            ]
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            left.astype(np.int64) * len(self._widths) + right
        )
        return np.where(ranks < 0, len(self._merged), ranks).astype(np.int32)


def _select_leftmost_disjoint(pair_starts: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs from the left: in a run such as ``aaaa``, the first, the third and so on."""
    overlaps = np.diff(pair_starts, prepend=-2) == 1
    if not overlaps.any():
        return pair_starts
    run_starts = np.maximum.accumulate(np.where(overlaps, 0, pair_starts))
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


class TextDecoder:
    """Incrementally decodes tokens into text.

    The only state is an incomplete UTF-8 sequence of up to three bytes and the number of leading ``separator``
    bytes still to be skipped. Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, token_bytes: pa.Array, separator: bytes = b"") -> None:
        self._spellings = token_bytes
        self._skip = len(separator)
        self._unfinished = b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next tokens and return the completed characters. Out-of-vocabulary IDs are skipped."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        if not len(valid_ids):
            return ""
        data = (
            self._unfinished
            + get_text_buffers(self._spellings.take(valid_ids))[0][
                self._skip :
            ].tobytes()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._skip, self._unfinished = 0, data[consumed:]
        return text

    def finish(self) -> str:
        """Flush and decode any buffered bytes at the end of the input."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
