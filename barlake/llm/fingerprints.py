"""Weighted MinHash document fingerprints using improved consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of words weighted by term frequency. A sample selects one word and a quantized weight, using random
numbers seeded only by the word. The probability that two texts match on a sample equals their weighted Jaccard
similarity: the sum of the per-word minimum counts divided by the sum of the maximum counts.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    length,
    lit,
    regexp_extract_all,
    zip_with,
)

from barlake.llm.arrays import generate_odd_multipliers, mix64
from barlake.llm.batches import SLICE_BYTES, run_kernel, whole_text, with_struct_fields
from barlake.llm.words import split_words

NUM_SAMPLES = 128

# Each sample is stored as a 16-bit hash, so different samples collide with probability 1/65,536.
_HEX_DIGITS = 4

_DRAWS_PER_SAMPLE = 5


def with_fingerprints(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    num_samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Add hex fingerprints. ``columns`` maps text columns to output columns (default: ``{"text": "fingerprint"}``).

    A fingerprint depends only on the text's words and their counts, ignoring case and order. Null, empty and
    whitespace-only texts get an all-zero fingerprint, so they match each other and nothing else.
    """
    columns = columns or {"text": "fingerprint"}
    output_columns = list(columns.values())

    def kernel(*texts: pa.Array) -> pa.Array:
        dict_encoded = pa.concat_arrays(texts).dictionary_encode()
        fingerprints = pa.array(
            [
                row.tobytes().hex()
                for row in compute_weighted_minhash(
                    dict_encoded.dictionary, num_samples
                )
            ],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            map(
                fingerprints.take, np.split(dict_encoded.indices.to_numpy(), len(texts))
            ),
            output_columns,
        )

    schema = ", ".join(f"`{name}` string" for name in output_columns)
    struct_col = run_kernel(
        kernel,
        schema,
        *map(whole_text, columns),
        slice_bytes=SLICE_BYTES * len(output_columns),
    )
    return with_struct_fields(docs, struct_col, output_columns)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate weighted Jaccard similarity as the fraction of matching samples in two fingerprints."""
    samples = (
        regexp_extract_all(column, lit(f".{{{_HEX_DIGITS}}}"), 0)
        for column in (left, right)
    )
    num_matches = array_size(
        array_remove(zip_with(*samples, lambda x, y: x == y), False)
    )
    return num_matches * _HEX_DIGITS / length(left)


def compute_weighted_minhash(texts: pa.Array, num_samples: int) -> np.ndarray:
    """Return a signature matrix with one row of 16-bit samples per text."""
    words = split_words(texts)
    text_indices, codes, counts = words.frequencies()
    # The draws depend only on word and weight, so each distinct combination is computed once per batch.
    terms, term_indices = np.unique(counts << 32 | codes, return_inverse=True)
    hashes = words.vocabulary_hashes[terms & 0xFFFFFFFF]
    log_weights = np.log(terms >> 32, dtype=np.float32)
    nonempty_rows, starts = np.unique(text_indices, return_index=True)
    signatures = np.zeros((len(texts), num_samples), ">u2")
    term_ids = np.arange(len(terms), dtype=np.uint64)
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)
    seeds = (
        generate_odd_multipliers(2 * num_samples * _DRAWS_PER_SAMPLE)
        .astype(np.uint32)
        .reshape(num_samples, -1, 2)
    )
    for sample, multipliers in enumerate(seeds):
        u1, u2, u3, u4, shift = (
            _to_uniform(low * a + high * b) for a, b in multipliers
        )
        rate, scale = _to_gamma(u1, u2), _to_gamma(u3, u4)
        step = np.floor(log_weights / rate + shift)
        key = scale * np.exp(rate * (shift - step - 1))
        # Positive floats sort like their bit patterns, so pack the term id into the low 32 bits to recover the argmin.
        min_keys = np.minimum.reduceat(
            (key.view(np.uint32).astype(np.uint64) << 32 | term_ids).take(term_indices),
            starts,
        )
        selected_terms = min_keys & 0xFFFFFFFF
        signatures[nonempty_rows, sample] = (
            mix64(hashes[selected_terms] + step[selected_terms].astype(np.uint64)) >> 48
        )
    return signatures


def _to_uniform(random_bits: np.ndarray) -> np.ndarray:
    """Convert random bits to uniform samples in the open interval (0, 1)."""
    return ((random_bits >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23


def _to_gamma(u1: np.ndarray, u2: np.ndarray) -> np.ndarray:
    """Convert pairs of uniform samples to Gamma(2, 1) samples."""
    return -np.log(u1 * u2)
