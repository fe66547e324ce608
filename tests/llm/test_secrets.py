"""The automaton against Python's regular expressions. Every credential here is made up for the test."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCS, documents, read_ids_and_texts, sha256
from tests.support import assert_same_rows, physical_plan, rows
from voltscout.llm import automaton, jobs, secrets
from voltscout.llm.texts import TextBlock

GENERIC_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCD1234",
    "0123abcd",
    "é",
    "😀",
    "x",
]


def reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in GENERIC_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return secrets.SecretScanner(secrets.RULES)


def test_generic_rules_match_python_regex(scanner):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 9 + [4, 6, 1, 1, 1], k=rng.randrange(200)))
        for _ in range(500)
    ]
    texts += [
        "token=token = abcdefgh",
        "token=abcde",
        "f" * 23,
        "f" * 24,
        "AKIA" + "A" * 15,
        "token=" + "Zz" * 9000,
    ]
    actual = scanner(TextBlock([text.encode() for text in texts]))
    assert actual == [reference_scan(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(GENERIC_PATTERNS)


@settings(max_examples=150, deadline=None)
@given(
    st.sampled_from(
        [
            "(a|ab)(c|bcd)",
            "a{2,3}b?",
            "(?i:ab)+c",
            "[^a]d*",
            "(ab|c){2,}",
            "b(a{,2}c)*",
            "a.c",
            "ab{0}c",
        ]
    ),
    st.text("abcdAB", max_size=14),
)
def test_scanner_returns_leftmost_longest_matches(pattern, text):
    expected, last_end = [], 0
    for start in range(len(text)):
        ends = [
            end
            for end in range(start + 1, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        if ends and start >= last_end:
            expected.append(("kind", start, last_end := max(ends)))
    assert secrets.SecretScanner([secrets.SecretRule("kind", pattern)])(
        TextBlock([text.encode()])
    ) == [expected]


def test_dfa_is_minimal():
    assert len(automaton.compile_patterns(["(a|b)*abb"]).moves) == 4
    assert len(automaton.compile_patterns(["abb|abb|a(bb)"]).moves) == 4


def test_vectorized_run_matches_sequential_run(scanner):
    raw = b"x token=" + b"Zz0" * 700 + b" 0123abcd" * 99
    dfa = scanner.combined
    state = 0
    expected_states = []
    for byte in raw:
        expected_states.append(state := dfa.moves[state, dfa.classes[byte]])
    assert np.array_equal(dfa.run(raw), expected_states)


@pytest.mark.parametrize(
    "pattern", ["^a", r"a\b", "a+?", "(?=a)a", r"(a)\1", "a*", "é"]
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        automaton.compile_patterns([pattern])


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("vendor_token", "ghp_" + "Zy" * 18),
        ("jwt", "eyJ" + "Zy" * 9 + ".eyJ" + "Zy" * 9 + ".Zy"),
        ("url_password", "://me:madeup@"),
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\nZyZy\nZy==\n-----END RSA PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_secret_formats(scanner, kind, secret):
    assert scanner(TextBlock([f"é {secret} é".encode()])) == [
        [(kind, 2, 2 + len(secret))]
    ]


def test_handles_edge_cases_without_matching_across_documents(spark):
    data = [
        *EDGE_CASE_DOCS,
        (1, "token ="),
        (2, "abcdefgh"),
        (3, "é" * 2_000_000 + " secret: abcdefgh"),
    ]
    secrets_df = secrets.find_secrets(documents(spark, data, 1))
    assert_same_rows(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in rows(secrets_df)],
        [(doc_id, reference_scan(text)) for doc_id, text in data],
    )


def test_scans_invalid_utf8(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'FFC3') || ' token=abcdefgh' AS text")
    assert rows(secrets.redact_secrets(docs)) == [(1, "\ufffd\ufffd [REDACTED]")]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark, [*EDGE_CASE_DOCS, (1, f'é token = "{"ab" * 20}" and AKIA{"Z" * 16}.')]
    )
    redacted_df = secrets.redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_DOCS, (1, 'é [REDACTED]" and [REDACTED].')],
    )


def test_job_counts_and_hashes_generic_spans(spark, corpus_dir, empty_corpus_dir):
    expected = []
    for doc_id, text in read_ids_and_texts(corpus_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_scan(text)
        )
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in GENERIC_PATTERNS),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert_same_rows(jobs.secret_scan(spark, corpus_dir), expected)
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                physical_plan(jobs.secret_scan(spark, corpus_dir)),
            )
        )
        == 1
    )
    assert jobs.secret_scan(spark, empty_corpus_dir).collect() == []
