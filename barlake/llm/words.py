"""Vectorized word splitting and shingling. A word is a lowercased, whitespace-delimited sequence of characters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from barlake.llm.arrays import (
    sizes_to_offsets,
    count_per_segment,
    generate_odd_multipliers,
    sizes_to_segment_ids,
    concat_ranges,
    mix64,
)


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary`` in text order; ``counts`` has one entry per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array
    vocabulary_hashes: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, independent of the other texts in the batch."""
        return self.vocabulary_hashes[self.codes]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all ``width``-word shingles and the shingle count per text.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        padding = width - 1
        starts = sizes_to_offsets(self.counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], self.counts)] = self.hashes
        window_hashes = np.zeros(starts[-1], np.uint64)
        for offset, multiplier in enumerate(generate_odd_multipliers(width)):
            window_hashes += padded[offset : offset + len(window_hashes)] * multiplier
        counts = np.maximum(self.counts - padding, self.counts > 0)
        return mix64(window_hashes[concat_ranges(starts[:-1], counts)]), counts

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`shingles` sorted in ascending order and deduplicated within each text."""
        shingles, counts = self.shingles(width)
        offsets = sizes_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = shingles != np.roll(shingles, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return shingles[is_first_occurrence], count_per_segment(
            is_first_occurrence, offsets
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and term frequency of each text's distinct words, ordered by text."""
        pairs, counts = np.unique(
            sizes_to_segment_ids(self.counts) << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Words:
    """Lowercase texts and split them on whitespace. The texts must not be null."""
    # Arrow decodes one character past a text's trailing whitespace and does not split there if it is invalid UTF-8.
    # Append a sentinel so that the last text is followed by a valid character instead of uninitialized memory.
    padded = pa.concat_arrays([pc.utf8_lower(texts), pa.array(["."], texts.type)])
    word_lists = pc.utf8_split_whitespace(padded[:-1])
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary))
    # Drop the empty strings produced by leading or trailing whitespace.
    is_nonempty = codes != vocabulary.index("").as_py()
    return Words(
        codes[is_nonempty],
        count_per_segment(is_nonempty, word_lists.offsets.to_numpy()),
        vocabulary,
        hashes,
    )
