"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over UTF-8 bytes.

Patterns use Python syntax, without anchors, lookarounds, backreferences or lazy quantifiers. Ranges and negated
classes may contain only ASCII characters. Case folding and character categories follow ``re.ASCII``.
"""

import re
from collections.abc import Iterable, Sequence
from re import _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8, so no match can span it.
SEPARATOR_BYTE = 0xFF

START_STATE = 0

_LANE_BYTES = 250
_MAX_STATES = 50_000
_MAX_PATTERNS = 64

_ASCII = frozenset(range(128))
_CONTINUATION = range(0x80, 0xC0)
_MULTIBYTE_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION),
    (range(0xE0, 0xF0), _CONTINUATION, _CONTINUATION),
    (range(0xF0, 0xF5), _CONTINUATION, _CONTINUATION, _CONTINUATION),
)
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


class Automaton(NamedTuple):
    """A table-driven DFA.

    ``transitions[state, byte_classes[byte]]`` is the next state; ``accepts[state]`` is a bitmask of matched patterns.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes, each run speculatively from the start state. The start of each lane
        is then recomputed from the actual preceding state until the states converge, usually within a byte or two.
        """
        num_lanes = -(-len(data) // _LANE_BYTES)
        num_classes = self.transitions.shape[1]
        classes = np.resize(self.byte_classes.take(data), num_lanes * _LANE_BYTES)
        table = self.transitions.ravel()
        state = np.full(num_lanes, START_STATE, np.int32)
        states_by_step = np.empty((_LANE_BYTES, num_lanes), np.int32)
        for step, step_classes in enumerate(classes.reshape(num_lanes, _LANE_BYTES).T):
            states_by_step[step] = state = table.take(
                state * num_classes + step_classes
            )
        states = states_by_step.T.ravel()
        pending_indices = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(pending_indices):
            corrected_states = table.take(
                states[pending_indices - 1] * num_classes + classes[pending_indices]
            )
            changed = corrected_states != states[pending_indices]
            states[pending_indices] = corrected_states
            pending_indices = (
                pending_indices[changed & (pending_indices + 1 < len(data))] + 1
            )
        return states[: len(data)]

    def dead_states(self) -> np.ndarray:
        """Return a mask of the states that can never lead to a match. A minimal DFA has at most one."""
        return (self.accepts == 0) & (
            self.transitions == np.arange(len(self.accepts))[:, None]
        ).all(axis=1)


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile the patterns into a minimal DFA with one accept bit per pattern.

    With ``backwards``, the DFA matches reversed input. With ``anywhere``, a match may start at any offset.
    """
    if len(patterns) > _MAX_PATTERNS:
        raise ValueError(f"One automaton takes at most {_MAX_PATTERNS} patterns")
    nfa = _Nfa(backwards)
    accept_states = [nfa.state() for _ in patterns]
    start_state = nfa.state()
    for pattern, accept_state in zip(patterns, accept_states):
        parsed = _parser.parse(pattern)
        if not parsed.getwidth()[0]:
            raise ValueError(f"{pattern!r} matches the empty text")
        nfa.skips[start_state].append(
            nfa.sequence(parsed, accept_state, parsed.state.flags)
        )
    if anywhere:
        nfa.moves[start_state] = (frozenset(range(256)), start_state)
    return _minimize(_determinize(nfa, start_state, accept_states))


class _Nfa:
    """An NFA built by Thompson's construction in reverse order, so each fragment is given its successor state.

    ``skips`` holds the epsilon transitions and ``moves`` holds the byte transitions.
    """

    def __init__(self, backwards: bool) -> None:
        self._last_to_first = iter if backwards else reversed
        self.skips: list[list[int]] = []
        self.moves: dict[int, tuple[frozenset[int], int]] = {}

    def state(self, *epsilon_targets: int) -> int:
        self.skips.append(list(epsilon_targets))
        return len(self.skips) - 1

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)

    def sequence(self, items: Sequence, next_state: int, flags: int) -> int:
        for opcode, argument in self._last_to_first(items):
            next_state = self._item(str(opcode), argument, next_state, flags)
        return next_state

    def _item(self, opcode: str, argument, next_state: int, flags: int) -> int:
        match opcode:
            case "LITERAL":
                return self._class([("LITERAL", argument)], next_state, flags)
            case "NOT_LITERAL":
                return self._class(
                    [("NEGATE", None), ("LITERAL", argument)], next_state, flags
                )
            case "ANY":
                return self._class(
                    [
                        ("NEGATE", None),
                        *([] if flags & re.S else [("LITERAL", ord("\n"))]),
                    ],
                    next_state,
                    flags,
                )
            case "IN":
                return self._class(argument, next_state, flags)
            case "BRANCH":
                return self.state(
                    *(
                        self.sequence(branch, next_state, flags)
                        for branch in argument[1]
                    )
                )
            case "SUBPATTERN":
                _, added_flags, removed_flags, items = argument
                return self.sequence(
                    items, next_state, (flags | added_flags) & ~removed_flags
                )
            case "MAX_REPEAT":
                return self._repeat(*argument, next_state, flags)
        raise ValueError(f"An automaton cannot express {opcode}")

    def _repeat(
        self,
        min_repeats: int,
        max_repeats: int,
        items: Sequence,
        next_state: int,
        flags: int,
    ) -> int:
        start_state = self.state(next_state)
        if max_repeats == _parser.MAXREPEAT:
            self.skips[start_state].append(self.sequence(items, start_state, flags))
        else:
            for _ in range(max_repeats - min_repeats):
                start_state = self.state(
                    next_state, self.sequence(items, start_state, flags)
                )
        for _ in range(min_repeats):
            start_state = self.sequence(items, start_state, flags)
        return start_state

    def _class(self, members: Sequence, next_state: int, flags: int) -> int:
        ascii_bytes, multibyte_seqs, negated = bytearray(), [], False
        for opcode, value in members:
            match str(opcode):
                case "NEGATE":
                    negated = True
                case "CATEGORY":
                    ascii_bytes += b"".join(
                        re.findall(_CATEGORIES[str(value)], bytes(_ASCII))
                    )
                    multibyte_seqs += (
                        _MULTIBYTE_SEQUENCES if "NOT" in str(value) else ()
                    )
                case "LITERAL" if value in _ASCII:
                    ascii_bytes.append(value)
                case "LITERAL" if not negated:
                    multibyte_seqs.append([[byte] for byte in chr(value).encode()])
                case "RANGE" if value[1] in _ASCII:
                    ascii_bytes.extend(range(value[0], value[1] + 1))
                case _:
                    raise ValueError(
                        "Ranges and negated classes may name ASCII characters only"
                    )
        if flags & re.I:
            ascii_bytes += ascii_bytes.swapcase()
        if negated:
            ascii_bytes, multibyte_seqs = _ASCII.difference(ascii_bytes), (
                () if multibyte_seqs else _MULTIBYTE_SEQUENCES
            )
        return self.state(
            *(
                self._bytes(byte_sets, next_state)
                for byte_sets in ([ascii_bytes], *multibyte_seqs)
            )
        )

    def _bytes(self, byte_sets: Sequence[Iterable[int]], next_state: int) -> int:
        for byte_set in self._last_to_first(byte_sets):
            state = self.state()
            self.moves[state], next_state = (frozenset(byte_set), next_state), state
        return next_state


def _determinize(nfa: _Nfa, start_state: int, accept_states: list[int]) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = {frozenset(), *(byte_set for byte_set, _ in nfa.moves.values())}
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )
    subsets = [nfa.closure([start_state])]
    state_ids = {subsets[0]: START_STATE}
    transitions = []
    for subset in subsets:
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                f"The patterns need over {_MAX_STATES} states; use fewer counted repeats"
            )
        nfa_transitions = [nfa.moves[state] for state in subset if state in nfa.moves]
        for byte in representatives.tolist():
            next_subset = nfa.closure(
                target for byte_set, target in nfa_transitions if byte in byte_set
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            transitions.append(state_ids[next_subset])
    accept_masks = [
        sum(1 << bit for bit, state in enumerate(accept_states) if state in subset)
        for subset in subsets
    ]
    table = np.array(transitions, np.int32).reshape(len(subsets), -1)
    return Automaton(
        byte_classes.ravel().astype(np.uint8), table, np.array(accept_masks, np.uint64)
    )


def _minimize(dfa: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining state groups by accept mask and transitions until stable."""
    groups = np.unique(dfa.accepts, return_inverse=True)[1]
    num_groups = 0
    while True:
        signatures = np.column_stack([groups, groups[dfa.transitions]])
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        # Number the groups by their first state so that the start state keeps index 0.
        groups = np.argsort(np.argsort(first_states))[groups.ravel()].astype(np.int32)
        representatives = np.sort(first_states)
        if len(representatives) == num_groups:
            return Automaton(
                dfa.byte_classes,
                groups[dfa.transitions[representatives]],
                dfa.accepts[representatives],
            )
        num_groups = len(representatives)
