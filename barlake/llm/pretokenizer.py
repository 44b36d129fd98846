"""Pre-tokenization: normalize texts and split them into the words within which BPE merges are applied."""

import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers

from barlake.llm.arrays import sizes_to_offsets
from barlake.llm.batches import classify_bytes, is_code_point_start, get_text_buffers

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Tokenizer config steps: apply NFC, lowercase, and split into contractions, letter runs, single digits and symbol runs.
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_STEPS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SIGN, _SPACE, _LETTER, _DIGIT = range(4)

# Letters, digits and whitespace only occur in the first four Unicode planes. Surrogates are not valid characters.
_CLASSIFIED_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))


def build_byte_alphabet() -> str:
    """Return the printable character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    )


class ConfiguredSplitter:
    """Splits one text at a time using the tokenizer's configured normalizer and byte-level pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._bytes = {
            ord(character): byte for byte, character in enumerate(build_byte_alphabet())
        }

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as bytes, and the offsets that delimit each text's words."""
        normalized = (
            map(self._normalizer.normalize_str, texts) if self._normalizer else texts
        )
        pretokenized = [
            self._pre_tokenizer.pre_tokenize_str(text) for text in normalized
        ]
        words = [
            word.translate(self._bytes).encode("latin-1")
            for text in pretokenized
            for word, _ in text
        ]
        return pa.array(words, pa.large_binary()), sizes_to_offsets(
            [len(text) for text in pretokenized]
        )


class LowerCaseSplitter:
    """A vectorized splitter for lowercased word vocabularies that processes the bytes of many texts at once.

    Character classes and case mappings come from the tokenizers library, whose Unicode version differs from Python's.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        characters = "".join(
            chr(code_point)
            for code_points in _CLASSIFIED_CODE_POINTS
            for code_point in code_points
        )
        self._classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
        for char_class, exclude_pattern in (
            (_SPACE, r"\S+"),
            (_LETTER, r"\P{L}+"),
            (_DIGIT, r"\P{N}+"),
        ):
            members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
                characters
            )
            self._classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = (
                char_class
            )
        self._disputed = _build_case_mismatch_pattern(characters)

    @staticmethod
    def fits(config: dict) -> bool:
        """Return whether a tokenizer config specifies exactly the steps this splitter implements."""
        normalizer = config["normalizer"] or {}
        splitter = config["pre_tokenizer"] or {}
        return (
            normalizer.get("normalizers") == _LOWER_CASE_STEPS
            and splitter.get("pretokenizers") == _WORD_STEPS
        )

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words as bytes, and the offsets that delimit each text's words."""
        data, text_offsets = get_text_buffers(
            pa.array([f"{self._normalize(text)} " for text in texts], pa.large_string())
        )
        char_classes = classify_bytes(data, self._classes.take)
        is_start = (char_classes != np.roll(char_classes, 1)) | (
            (char_classes == _DIGIT) & is_code_point_start(data)
        )
        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction.encode()):
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        word_indices = np.flatnonzero(char_classes[starts] != _SPACE)
        return segments.take(word_indices), np.searchsorted(
            starts[word_indices], text_offsets
        )

    def _normalize(self, text: str) -> str:
        if text.isascii() or (
            unicodedata.is_normalized("NFC", text) and not self._disputed.search(text)
        ):
            return text.lower()
        return self._normalizer.normalize_str(text)


def _build_case_mismatch_pattern(characters: str) -> re.Pattern:
    """Build a regex matching a superset of the characters that Python and tokenizers lowercase differently."""
    # Python lowercases capital sigma based on context, and expands the dotted capital I to two characters.
    simple_chars = characters.replace("Σ", "").replace("İ", "")
    case_mappings = zip(
        simple_chars,
        simple_chars.lower(),
        normalizers.Lowercase().normalize_str(simple_chars),
        strict=True,
    )
    mismatches = "".join(
        original
        for original, py_lower, lib_lower in case_mappings
        if py_lower != lib_lower
    )
    # The regex engine checks characters outside the BMP one by one, so collapse them into a single range.
    return re.compile(
        re.sub("([^\0-\uffff]).*([^\0-\uffff])", r"\1-\2", f"[Σİ{mismatches}]")
    )
