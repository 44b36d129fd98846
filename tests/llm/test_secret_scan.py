"""Tests for secret scanning and redaction. All credentials are synthetic test data."""

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm.automaton import START_STATE, compile_patterns
from barlake.llm.queries import read_corpus_table, secret_spans
from barlake.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    corpus,
    make_long_text,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import values

ACCESS = "AKIA" + "MADEUP12" * 2
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *"=: '\"\n.é🙂ſK@",
    *(
        "token",
        "TOKEN",
        "Secret",
        "passwd",
        "password",
        "api_key",
        "apiKey",
        " = ",
        "abcdefg",
        "x",
        "AKIA",
        "Z9" * 5,
    ),
    *(ACCESS, HEX, HEX[:16], HEX[:31], "eyJa", "Bearer ", "://"),
    *("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"),
]


def reference_regex_scan(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.fullmatch(rule.valid or rule.pattern, match[0], re.ASCII)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(texts, rules=DEFAULT_RULES):
    return [
        [tuple(span.values()) for span in spans]
        for spans in Scanner(rules).spans(pa.array(texts)).to_pylist()
    ]


def run_automaton(automaton, data):
    states = [START_STATE]
    for byte in data:
        states.append(automaton.transitions[states[-1], automaton.byte_classes[byte]])
    return states


def test_dfa_acceptance_matches_regex_fullmatch():
    patterns = [
        "a(b|é)*c?",
        "(?i:A){2,3}",
        "[^a]b+",
        r".\d?",
        r"(ab?)+|\Wc",
        r"[^\W\d]+",
    ]
    forward_dfa = compile_patterns(patterns)
    reverse_dfa = compile_patterns(patterns, backwards=True)
    for text in map(
        "".join,
        (chars for length in range(5) for chars in product("aAbcé1\n", repeat=length)),
    ):
        expected = sum(
            bool(re.fullmatch(pattern, text, re.ASCII)) << bit
            for bit, pattern in enumerate(patterns)
        )
        assert (
            forward_dfa.accepts[run_automaton(forward_dfa, text.encode())[-1]]
            == expected
        )
        assert (
            reverse_dfa.accepts[run_automaton(reverse_dfa, text.encode()[::-1])[-1]]
            == expected
        )


def test_dfa_is_minimal():
    # Four states track the matched prefix of "abb"; the fifth is the dead state.
    assert (
        len(compile_patterns(["(a|b)*abb"]).accepts)
        == len(compile_patterns(["(a*b*)*a(bb|bbb*abb)"]).accepts)
        == 5
    )


def test_vectorized_run_matches_sequential_run_when_lanes_never_converge():
    counting_dfa = compile_patterns(["(a{7}|b)+"])
    data = b"b" + b"a" * 1500
    assert (
        counting_dfa.run(np.frombuffer(data, np.uint8)).tolist()
        == run_automaton(counting_dfa, data)[1:]
    )


@pytest.mark.parametrize(
    "pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "a*", "[ä-ö]", "[^ä]"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_spans_match_hand_computed_values():
    assert scan_texts(
        [
            f"é🙂 token = '{HEX}'",
            "token=token = abcdefghij",
            "PassWord:1234567 secret==1234567",
            f"{ACCESS[:15]} AKIA{ACCESS} {HEX[:31]}",
            HEX[:16],
            HEX[:16],
        ]
    ) == [
        [("assign", 3, 44), ("hex", 12, 44)],
        [],
        [("assign", 17, 32)],
        [("access", 16, 40)],
        [],
        [],
    ]


def test_spans_match_reference_regex_scan():
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(4000)]
    texts += [
        "eyJa.eyJb.c",
        "db://someone:madeup@host",
        f"token{' ' * 2000}= {HEX * 50}",
    ]
    actual = scan_texts(texts)
    assert actual == [reference_regex_scan(text, DEFAULT_RULES) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


def test_handles_edge_case_rows_and_scans_full_text(spark):
    docs = with_conflicting_columns(
        corpus(spark, [*make_edge_case_rows(), (6, f"{make_long_text()} {ACCESS}")])
    )
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in values(find_secrets(docs), "doc_id", "secrets")
    ]
    start = len(make_long_text()) + 1
    assert actual == [
        *((doc_id, []) for doc_id in (None, 1, 2, 3, 4, 4, 5)),
        (6, [("access", start, start + 20)]),
    ]
    assert find_secrets(corpus(spark, [])).collect() == []


def test_redaction_masks_only_secrets(spark):
    rows = [
        (1, f'é token = "{HEX}" and {ACCESS}.'),
        (2, "A token of thanks."),
        (3, None),
        (4, ""),
        (5, HEX),
    ]
    assert values(redact_secrets(corpus(spark, rows))) == [
        (1, 'é [REDACTED]" and [REDACTED].'),
        *rows[1:4],
        (5, "[REDACTED]"),
    ]


def test_query_matches_reference_regex_scan(spark, snapshot):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in values(
        read_corpus_table(spark, snapshot, "documents"), "doc_id", "text"
    ):
        base_spans = reference_regex_scan(text, BASE_RULES)
        counts = (
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in BASE_RULES
        )
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(reference_regex_scan(text, DEFAULT_RULES)),
            )
        )
    assert any(row[-1] for row in expected)
    assert values(secret_spans(spark, snapshot)) == expected
