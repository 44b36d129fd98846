"""Credential detection and redaction, with all rules compiled into one deterministic finite automaton (DFA).

Each text is scanned once in reverse, so accepting states mark where matches *start*. A forward DFA for the same
rules runs only from those offsets, to find the end of each match and check that it is a valid secret.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from barlake.llm.automaton import SEPARATOR_BYTE, START_STATE, compile_patterns
from barlake.llm.batches import (
    to_list_array,
    run_kernel,
    is_code_point_start,
    get_text_buffers,
    whole_text,
)


class Rule(NamedTuple):
    """A detection rule for one kind of secret, using non-overlapping, leftmost-longest matches of ``pattern``.

    A match that does not also fully match ``valid`` is discarded, but still consumes its characters. Put length
    constraints in ``valid``, because counted repetitions in ``pattern`` multiply the states of the scanning DFA.
    """

    kind: str
    pattern: str
    valid: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)

# Values assigned to sensitive names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{8,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Credentials in standard formats: PEM (RFC 7468), JSON Web Tokens (RFC 7519), bearer tokens (RFC 6750) and URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    Rule("bearer", r"Bearer [\w.~+/=-]+", r"Bearer [\w.~+/=-]{24,}"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+~!$&*=-]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

MASK = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class Scanner:
    """A secret scanner that compiles its rules into DFA transition tables."""

    def __init__(self, rules: Sequence[Rule] = DEFAULT_RULES) -> None:
        patterns = [rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.finder = compile_patterns(patterns, backwards=True, anywhere=True)
        forward_dfa = compile_patterns(
            patterns + [rule.valid or rule.pattern for rule in rules]
        )
        self._byte_classes, self._transitions, self._accepts = (
            table.tolist() for table in forward_dfa
        )
        self._dead = forward_dfa.dead_states().tolist()

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's secrets as ``kind``, ``start`` and ``end`` in code points, sorted by start, then rule."""
        data, offsets = get_text_buffers(texts)
        rule_ids, starts, ends = (
            np.array(list(self._matches(data, offsets)), np.int64).reshape(-1, 3).T
        )
        match_offsets = np.searchsorted(starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(match_offsets))
        continuations = np.flatnonzero(~is_code_point_start(data))
        text_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, starts, ends)
        )
        columns = [
            pa.array(self.kinds, pa.string()).take(rule_ids),
            starts - text_starts,
            ends - text_starts,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["kind", "start", "end"]), match_offsets
        )

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        """Replace secrets with ``mask``, merging overlapping spans. Return null for texts without secrets."""
        data, offsets = get_text_buffers(texts)
        matches = np.array(list(self._matches(data, offsets)), np.int64).reshape(-1, 3)
        match_offsets = np.searchsorted(matches[:, 1], offsets)
        result = [None] * len(texts)
        for text_id in np.flatnonzero(np.diff(match_offsets)):
            segments, pos = [], offsets[text_id]
            for _, start, end in matches[
                match_offsets[text_id] : match_offsets[text_id + 1]
            ]:
                if start >= pos:
                    segments.append(data[pos:start])
                pos = max(pos, end)
            result[text_id] = mask.encode().join(
                [*segments, data[pos : offsets[text_id + 1]]]
            )
        return pa.array(result, pa.string())

    def _matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the rule index and the start and end byte offsets of every secret, ordered by start."""
        states = self.finder.run(np.insert(data, offsets[1:], SEPARATOR_BYTE)[::-1])
        accept_indices = np.flatnonzero((self.finder.accepts != 0).take(states))[::-1]
        positions = len(states) - 1 - accept_indices
        text_ids = (
            np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
        )
        view = memoryview(data)
        last_match_ends = [0] * len(self.kinds)
        candidates = (
            positions - text_ids,
            offsets[text_ids + 1],
            self.finder.accepts[states[accept_indices]],
        )
        for start, text_end, rule_mask in zip(
            *(column.tolist() for column in candidates)
        ):
            for rule_id, last_end in enumerate(last_match_ends):
                if rule_mask >> rule_id & 1 and start >= last_end:
                    length, is_valid = self._longest(rule_id, view[start:text_end])
                    last_match_ends[rule_id] = start + length
                    if is_valid:
                        yield rule_id, start, start + length

    def _longest(self, rule_id: int, data: memoryview) -> tuple[int, bool]:
        state, length, accept_mask = START_STATE, 0, 0
        for bytes_read, byte in enumerate(data, 1):
            state = self._transitions[state][self._byte_classes[byte]]
            if self._dead[state]:
                break
            if self._accepts[state] >> rule_id & 1:
                length = bytes_read
                accept_mask = self._accepts[state]
        return length, bool(accept_mask >> (len(self.kinds) + rule_id) & 1)


def find_secrets(
    docs_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``, in code points.

    Spans are sorted by start, then by rule order. Secrets of different kinds may overlap. Null or empty text
    yields an empty array. Each row is scanned independently, including duplicates.
    """
    return docs_df.withColumn(
        "secrets", run_kernel(Scanner(rules).spans, _SPANS_SCHEMA, whole_text())
    )


def redact_secrets(
    docs_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlaps. Nulls and texts without secrets are unchanged."""
    scanner = Scanner(rules)
    masked = run_kernel(
        lambda texts: scanner.masked(texts, mask), "string", whole_text()
    )
    return docs_df.withColumn("text", coalesce(masked, "text"))
