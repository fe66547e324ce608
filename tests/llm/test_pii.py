"""Tests for PII formats against reference regexes and for the tagger on held-out text. All PII is synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_DOCS, documents, read_ids_and_texts, sha256
from tests.support import assert_same_rows, create_df, rows
from voltscout.llm import crf, jobs, pii
from voltscout.llm.pii_examples import generate_synthetic_examples
from voltscout.llm.texts import TextBlock

FRAGMENTS = [
    "4111 1111 1111 1111",
    "1",
    "25",
    "256",
    "007",
    ".",
    ".",
    "@",
    "a",
    "_",
    "+",
    " ",
    "-",
    "(",
    "é",
    "1.2.3",
]


def passes_luhn_check(digits):
    return (
        sum(
            int("0246813579"[int(d)] if index % 2 else d)
            for index, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 16 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 8 <= len(digits) <= 15),
}


def reference_scan(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def extract_entities(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger(TextBlock([text.encode()]))[0]
    ]


def without_skip_edges(tagger):
    return replace(
        tagger, weights=tagger.weights._replace(skip=0 * tagger.weights.skip)
    )


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return pii.bootstrap_tagger(
        spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen_prose(data_dir):
    return [
        text
        for doc_id, text in read_ids_and_texts(data_dir)
        if doc_id >= 700 and not re.search("[0-9]", text)
    ]


def test_pii_formats_match_reference_regexes():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(3000)] + [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    actual = [
        [span for pii_format in pii.PII_FORMATS for span in pii_format.spans(text)]
        for text in texts
    ]
    assert actual == [reference_scan(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(PATTERNS)


@pytest.mark.parametrize(
    ("skips", "fixed", "error"),
    [([], [], 1e-5), ([(0, 5)], [3], 1e-5), ([(0, 5), (1, 6)], [], 0.03)],
)
def test_message_passing_marginals_match_exact_enumeration(skips, fixed, error):
    rng = np.random.default_rng(0)
    tokens = np.arange(7)
    weights = crf.Weights(
        rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), 1.5 * (np.eye(3) - 1)
    )
    exact = np.zeros((3, 7))
    for labels in map(np.array, product(range(3), repeat=7)):
        score = (
            weights.features[tokens, labels].sum()
            + weights.chain[labels[:-1], labels[1:]].sum()
        )
        score += sum(weights.skip[labels[left], labels[right]] for left, right in skips)
        exact[labels, tokens] += np.exp(score) * (not labels[fixed].any())
    graph = crf.Graph(
        tokens[None], np.isin(tokens, fixed), np.array(skips, int).reshape(-1, 2).T
    )
    assert (
        np.abs(
            crf.compute_marginals(graph, weights, rounds=20) - exact / exact.sum(axis=0)
        ).max()
        < error
    )


def test_held_out_precision_recall_and_skip_edge_gain(tagger, unseen_prose):
    examples = generate_synthetic_examples(
        [text[:400] for text in unseen_prose], 300, seed=99
    )
    ground_truth = {
        (index, *span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    texts = TextBlock([text.encode() for text, _ in examples])
    predicted, chain_only_predicted = (
        {(index, *span) for index, spans in enumerate(model(texts)) for span in spans}
        for model in (tagger, without_skip_edges(tagger))
    )
    assert len(predicted & ground_truth) > 0.97 * len(predicted)
    assert len(predicted & ground_truth) > 0.9 * len(ground_truth)
    assert len(predicted & ground_truth) - len(
        chain_only_predicted & ground_truth
    ) > 0.15 * len(ground_truth)


def test_low_false_positive_rate_on_clean_text(tagger, unseen_prose):
    assert (
        np.mean(
            [
                bool(spans)
                for spans in tagger(TextBlock([text.encode() for text in unseen_prose]))
            ]
        )
        < 0.01
    )


def test_labels_propagate_to_distant_similar_mentions_within_document(tagger):
    greeting = "Dear Mr. Okonkwo, thank you. "
    body = "it rained. " * 500 + "In the end we told OKONKWO about Lisbon."
    assert extract_entities(tagger, greeting + body) == [
        ("person", "Okonkwo"),
        ("person", "OKONKWO"),
    ]
    assert extract_entities(without_skip_edges(tagger), greeting + body) == [
        ("person", "Okonkwo")
    ]
    assert tagger(TextBlock([greeting.encode(), body.encode()])) == [
        [("person", 9, 16)],
        [],
    ]


def test_redaction_handles_edge_case_and_very_long_rows(spark, tagger):
    long_prefix = "a" * 500_000 + " " + "1" * 500_000 + " word" * 100_000 + " "
    pii_text = "My name is Zoé Quill. Call +1 202 555 0100."
    docs = documents(
        spark, [*EDGE_CASE_DOCS, (1, long_prefix + "me@example.org"), (2, pii_text)]
    )
    redacted_df = pii.redact_personal_data(docs, tagger, "?")
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*EDGE_CASE_DOCS, (1, long_prefix + "?"), (2, "My name is ?. Call ?.")],
    )


def test_tagger_learns_entity_types_from_annotations(spark):
    examples = [
        (f"badge B{n} opens door D{n}", [("badge", 6, 10)]) for n in range(100, 400)
    ] + [(None, None)]
    annotated_df = create_df(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        examples,
    )
    assert extract_entities(
        pii.train_tagger(annotated_df), "badge B777 opens door D555"
    ) == [("badge", "B777")]


def test_personal_data_job_digests_fixed_format_matches(
    spark, corpus_dir, empty_corpus_dir
):
    expected = []
    for doc_id, text in read_ids_and_texts(corpus_dir):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_scan(text)
        )
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(kind) for kind in PATTERNS),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    actual = rows(jobs.personal_data(spark, corpus_dir))
    fixed_format_rows = [
        (
            *row[:-1],
            ",".join(s for s in row[-1].split(",") if s.split(":")[0] in PATTERNS),
        )
        for row in actual
    ]
    assert_same_rows(fixed_format_rows, expected)
    assert rows(jobs.personal_data(spark, empty_corpus_dir)) == []
