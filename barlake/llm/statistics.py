"""Language-agnostic text quality features: character, word, repetition and line statistics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.arrays import sizes_to_offsets, count_per_segment, sizes_to_segment_ids
from barlake.llm.batches import classify_bytes, is_code_point_start, get_text_buffers
from barlake.llm.words import split_words

_SYMBOL, _LOWER, _UPPER, _DIGIT, _BLANK, _PUNCTUATION, _INNER_BYTE = range(7)

_PROSE_PUNCTUATION = list(".,;:?'\"()-")
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 15
_SHORT_LINE_LENGTH = 30


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, each with one finite value per text. Ratios with a zero denominator are 0."""
    return (
        _compute_character_stats(texts)
        | _compute_word_stats(texts)
        | _compute_line_stats(texts)
    )


def _compute_character_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_text_buffers(texts)
    kinds = classify_bytes(data, _classify_code_points)
    kinds[~is_code_point_start(data)] = _INNER_BYTE
    symbols, upper, digits, whitespace, punctuation, continuation_bytes = (
        count_per_segment(kinds == kind, offsets)
        for kind in (_SYMBOL, _UPPER, _DIGIT, _BLANK, _PUNCTUATION, _INNER_BYTE)
    )
    characters = np.diff(offsets) - continuation_bytes
    letters = characters - symbols - digits - whitespace - punctuation
    return {
        "log_characters": np.log1p(characters),
        "letter_share": _safe_ratio(letters, characters),
        "upper_share": _safe_ratio(upper, letters),
        "digit_share": _safe_ratio(digits, characters),
        "blank_share": _safe_ratio(whitespace, characters),
        "punctuation_share": _safe_ratio(punctuation, characters),
        "symbol_share": _safe_ratio(symbols, characters),
        "log_symbols": np.log1p(symbols),
    }


def _compute_word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    offsets = sizes_to_offsets(words.counts)
    text_ids = sizes_to_segment_ids(words.counts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_ids, prepend=-1) == 0
    )
    term_text_ids, _, term_frequencies = words.frequencies()
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, term_text_ids, term_frequencies)
    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(
            _safe_ratio(np.diff(sizes_to_offsets(lengths)[offsets]), words.counts)
        ),
        "short_word_share": _safe_ratio(
            count_per_segment(lengths <= _SHORT_WORD_LENGTH, offsets), words.counts
        ),
        "long_word_share": _safe_ratio(
            count_per_segment(lengths >= _LONG_WORD_LENGTH, offsets), words.counts
        ),
        "letterless_word_share": _safe_ratio(
            count_per_segment(~has_letter, offsets), words.counts
        ),
        "stutter_share": _safe_ratio(
            count_per_segment(repeats_previous, offsets), words.counts
        ),
        "commonest_word_share": _safe_ratio(max_frequencies, words.counts),
        "distinct_word_share": _safe_ratio(
            np.bincount(term_text_ids, minlength=len(texts)), words.counts
        ),
        "repeated_pair_share": _duplicate_ratio(*words.shingles(2)),
        "repeated_passage_share": _duplicate_ratio(*words.shingles(5)),
    }


def _compute_line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    offsets = line_lists.offsets.to_numpy()
    counts = np.diff(offsets)
    lengths = pc.utf8_length(lines).to_numpy()
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(list('.!?"'), lines.type)
    )
    return {
        "log_lines": np.log1p(counts),
        "log_line_length": np.log1p(
            _safe_ratio(np.diff(sizes_to_offsets(lengths)[offsets]), counts)
        ),
        "short_line_share": _safe_ratio(
            count_per_segment(lengths < _SHORT_LINE_LENGTH, offsets), counts
        ),
        "finished_line_share": _safe_ratio(
            count_per_segment(ends_sentence.to_numpy(zero_copy_only=False), offsets),
            counts,
        ),
        "repeated_line_share": _duplicate_ratio(
            lines.dictionary_encode().indices.to_numpy().astype(np.uint64), counts
        ),
    }


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    characters = points.view("U1")
    class_masks = {
        _UPPER: np.char.isupper(characters),
        _LOWER: np.char.isalpha(characters),
        _DIGIT: np.char.isdigit(characters),
        _BLANK: np.char.isspace(characters),
        _PUNCTUATION: np.isin(characters, _PROSE_PUNCTUATION),
    }
    return np.select(list(class_masks.values()), list(class_masks), _SYMBOL)


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier one, comparing the low 48 hash bits."""
    keys = np.sort(
        sizes_to_segment_ids(counts).astype(np.uint64) << 48 | hashes & (1 << 48) - 1
    )
    return _safe_ratio(
        count_per_segment(keys[1:] == keys[:-1], sizes_to_offsets(counts)), counts
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
