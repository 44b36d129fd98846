"""Token counts per section or field, attributed by character offsets.

Tokenizing each part separately would miscount, because tokens can cross part boundaries. Instead, each document is
encoded once and its token spans are joined to its section spans. An allocation rule handles tokens that span several
sections or fall partly outside any section, so the counts always sum to the document total.
"""

import base64
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from barlake.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from barlake.llm.batches import (
    python_texts,
    run_kernel,
    is_code_point_start,
    whole_text,
)

# Assign a token to the section containing its first character, its last character, or most of its characters (ties go
# to the earlier section), or split it in proportion to character overlap.
AllocationRule = Literal["first", "last", "majority", "proportional"]

# A section's name, start and exclusive end in code points.
Section = tuple[str | None, int | None, int | None]

# The standard byte-level BPE pre-tokenization pattern, with possessive quantifiers to avoid backtracking.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# The pattern still backtracks over whitespace before a word, and the regex engine allows only a million steps.
# Splitting a long run before its last character puts it at the end of a chunk, which yields the same tokens.
_LONG_WHITESPACE_LENGTH = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{{{_LONG_WHITESPACE_LENGTH},}}+(?!\Z)"
)

_FIRST_SENTENCE_PATTERN = re.compile(r"[^\n]*?[.!?] +")
_LINE_PATTERN = re.compile(r"[^\n]*\n+|[^\n]+")

_COUNTS_SCHEMA = "array<struct<part: int, section: string, start: long, end: long, n_tokens: double, n_crossing: long>>"
_COUNT_FIELDS = {
    "part": pa.int32(),
    "section": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "n_tokens": pa.float64(),
    "n_crossing": pa.int64(),
}


class OffsetTokenizer:
    """A byte-level BPE tokenizer loaded from a ranks file. Encoding is lossless, so token lengths give offsets."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        self._file = Path(path).read_bytes()
        self._pattern = pattern

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets in code points. A token covering part of a character spans all of it."""
        encoding, token_lengths = self._tables
        split_points = (
            [match.end() - 1 for match in _LONG_WHITESPACE_PATTERN.finditer(text)]
            if len(text) > _LONG_WHITESPACE_LENGTH
            else []
        )
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        ids = np.concatenate(
            [encoding.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks]
        )
        byte_offsets = sizes_to_offsets(token_lengths[ids])
        char_offsets = sizes_to_offsets(
            is_code_point_start(np.frombuffer(text.encode(), np.uint8))
        )
        return char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]

    @cached_property
    def _tables(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._file.splitlines())
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        return (
            tiktoken.Encoding(
                "ranks", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
            ),
            token_lengths,
        )


def lead_and_paragraphs(text: str) -> list[Section]:
    """Split text into a ``lead`` sentence and one ``paragraph`` per remaining line, including trailing whitespace."""
    lead = _FIRST_SENTENCE_PATTERN.match(text) or _LINE_PATTERN.match(text)
    if lead is None:
        return [("lead", 0, 0)]
    return [
        ("lead", *lead.span()),
        *(
            ("paragraph", *line.span())
            for line in _LINE_PATTERN.finditer(text, lead.end())
        ),
    ]


def count_by_section(
    docs_df: DataFrame,
    tokenizer: OffsetTokenizer,
    find_sections: Callable[[str], Iterable[Section]] = lead_and_paragraphs,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Return one row per document part: ``doc_id``, ``part``, ``section``, ``start``, ``end`` and two token counts.

    ``n_tokens`` counts the tokens allocated to the part, and ``n_crossing`` those that overlap it and another part.
    Sections from ``find_sections`` are clipped to the text. Overlapping characters go to the section that starts first,
    and gaps become parts with a null ``section``. Null or empty text yields a part with zero tokens. Each row is
    counted independently, including duplicates, and other columns are dropped.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return _count_tokens_batch(
            ((text, find_sections(text)) for text in python_texts(texts)),
            tokenizer,
            rule,
        )

    return _count_tokens(docs_df, kernel, rule, whole_text())


def count_by_field(
    df: DataFrame,
    tokenizer: OffsetTokenizer,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Count tokens as in :func:`count_by_section`, joining each row's ``fields`` with ``separator`` as the document.

    Each field becomes a section of the same name, with nulls treated as empty. Separators are parts with no section.
    """

    def get_field_sections(values: Sequence[str]) -> list[Section]:
        starts = accumulate(
            (len(value) + len(separator) for value in values), initial=0
        )
        return [
            (name, start, start + len(value))
            for name, start, value in zip(fields, starts, values)
        ]

    def kernel(*columns: pa.Array) -> pa.Array:
        records = zip(*map(python_texts, columns))
        return _count_tokens_batch(
            (
                (separator.join(values), get_field_sections(values))
                for values in records
            ),
            tokenizer,
            rule,
        )

    return _count_tokens(df, kernel, rule, *map(whole_text, fields))


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each part delimited by ``boundaries``."""
    first_parts = np.searchsorted(boundaries, starts, "right") - 1
    parts_spanned = np.searchsorted(boundaries, ends, "left") - first_parts
    crossing = np.flatnonzero(parts_spanned > 1)
    tokens = crossing[sizes_to_segment_ids(parts_spanned[crossing])]
    parts = concat_ranges(first_parts[crossing], parts_spanned[crossing])
    overlap = np.minimum(ends[tokens], boundaries[parts + 1]) - np.maximum(
        starts[tokens], boundaries[parts]
    )
    if rule == "proportional":
        weights = overlap / (ends - starts)[tokens]
    else:
        sort_key = {"first": parts, "last": -parts, "majority": -overlap}[rule]
        weights = np.zeros(len(parts))
        weights[
            np.lexsort((sort_key, tokens))[
                sizes_to_offsets(parts_spanned[crossing])[:-1]
            ]
        ] = 1
    count_per_part = partial(np.bincount, minlength=len(boundaries) - 1)
    return count_per_part(first_parts[parts_spanned == 1]) + count_per_part(
        parts, weights
    ), count_per_part(parts[overlap > 0])


def _count_tokens(
    docs_df: DataFrame,
    kernel: Callable[..., pa.Array],
    rule: AllocationRule,
    *text_cols: Column,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(f"{rule!r} is none of the rules {get_args(AllocationRule)}")
    counts_df = docs_df.select(
        "doc_id", run_kernel(kernel, _COUNTS_SCHEMA, *text_cols).alias("counts")
    )
    return counts_df.select("doc_id", inline("counts"))


def _count_tokens_batch(
    docs: Iterable[tuple[str, Iterable[Section]]],
    tokenizer: OffsetTokenizer,
    rule: AllocationRule,
) -> pa.Array:
    results = []
    for text, sections in docs:
        names, boundaries = _partition_text(sections, len(text))
        n_tokens, n_crossing = allocate_tokens(
            *tokenizer.spans(text), np.array(boundaries), rule
        )
        results.append(
            list(
                zip(
                    range(len(names)),
                    names,
                    boundaries,
                    boundaries[1:],
                    n_tokens.tolist(),
                    n_crossing.tolist(),
                )
            )
        )
    return pa.array(results, pa.list_(pa.struct(_COUNT_FIELDS)))


def _partition_text(
    sections: Iterable[Section], length: int
) -> tuple[list[str | None], list[int]]:
    """Return the names and boundaries of parts that cover a text without gaps or overlaps."""
    names, boundaries = [], [0]
    valid_sections = (section for section in sections if None not in section[1:])
    for name, start, end in sorted(valid_sections, key=lambda section: section[1:]):
        if min(start, length) > boundaries[-1]:
            names.append(None)
            boundaries.append(min(start, length))
        names.append(name)
        boundaries.append(max(boundaries[-1], min(end, length)))
    if boundaries[-1] < length or not names:
        names.append(None)
        boundaries.append(length)
    return names, boundaries
