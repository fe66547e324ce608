"""Tests for benchmark decontamination against a brute-force edit distance reference. All items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    read_ids_and_texts,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows
from voltscout.llm import cgk, decontamination, jobs
from voltscout.llm.texts import TextBlock

QUESTION = "Welche Straße führt über den Fluss, und wer hat sie gebaut?"


def reference_edit_distances(pattern, text, match_substring=True):
    offsets = np.arange(len(text) + 1)
    row = offsets * (not match_substring)
    text = np.array(text)
    for symbol in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != symbol))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def create_items_df(spark, data):
    return create_df(spark, "item_id bigint, text string", data)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 2), max_size=90),
)
def test_best_match_has_minimum_edit_distance(pattern, text):
    distance, start, end = cgk.find_best_match(pattern, text)
    assert (
        distance
        == reference_edit_distances(pattern, text).min()
        == reference_edit_distances(pattern, text[start:end], False)[-1]
    )


def test_embedding_maps_shifted_input_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    original, unrelated = rng.integers(1, 2**32, (2, 61), dtype=np.uint32)
    embeddings = cgk.CGKEmbedding.draw(60, 200, rng).embed(
        np.array([original[:60], original[1:], unrelated[:60]])
    )
    shifted_distance, unrelated_distance = (
        np.median((embeddings[..., 0] != embeddings[..., window]).mean(axis=0))
        for window in (1, 2)
    )
    assert shifted_distance < 0.15 and unrelated_distance == 1


@pytest.mark.parametrize("words", [5, 9, 14, 23, 40, 64, 300])
def test_recall_at_max_allowed_edits(words):
    rng = random.Random(words)
    items = [generate_text(rng, words) for _ in range(150)]
    texts = [
        f"{generate_text(rng, n % 30)} {apply_random_edits(rng, item, words // 5)} {generate_text(rng, n % 9)}"
        for n, item in enumerate(items)
    ]
    table = pa.table(
        {"item_id": range(len(items)), "text": [item.encode() for item in items]}
    )
    matches_by_doc = decontamination.BenchmarkIndex(
        table, decontamination.DEFAULT_MATCH_CONFIG
    ).search(TextBlock([text.encode() for text in texts]))
    assert (
        np.mean(
            [
                index in [match[0] for match in matches]
                for index, matches in enumerate(matches_by_doc)
            ]
        )
        >= 0.98
    )
    for text, matches in zip(texts, matches_by_doc):
        for item_id, _, edits, start, end in matches:
            assert (
                words // 5
                >= edits
                == reference_edit_distances(
                    items[item_id].split(), text[start:end].split(), False
                )[-1]
            )


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 100])
def test_handles_edge_case_rows_and_reformatted_items(spark, index_bytes):
    rng = random.Random(0)
    other_item = generate_text(rng, 30)
    long_prefix = generate_text(rng, 400_000) + " "
    reformatted = "WELCHE STRASSE\nFÜHRT “ÜBER” DEN FLUSS\u00a0UND WER—HAT SIE GEBAUT"
    contaminated = [
        (1, f"é😀! {reformatted}!"),
        (1, f"é😀! {reformatted}!"),
        (None, long_prefix + other_item),
    ]
    clean = [
        *EDGE_CASE_DOCS,
        (2, QUESTION[:30]),
        (3, QUESTION[30:]),
        (4, apply_random_edits(rng, other_item, 20)),
        (5, "Yes"),
    ]
    docs = documents(spark, contaminated + clean, 1)
    items_df = create_items_df(
        spark,
        [
            (7, QUESTION),
            (7, QUESTION),
            (None, other_item),
            (8, None),
            (9, ""),
            (10, "Yes"),
        ],
    )
    assert_same_rows(
        decontamination.find_contamination(docs, items_df, index_bytes=index_bytes),
        [
            *[(1, 7, 11, 0, 4, 4 + len(reformatted))] * 2,
            (None, None, 30, 0, len(long_prefix), len(long_prefix + other_item)),
        ],
    )
    decontaminated_df = decontamination.decontaminate(
        docs, items_df, index_bytes=index_bytes
    )
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean)


def test_empty_benchmark_keeps_all_documents(spark):
    decontaminated_df = decontamination.decontaminate(
        documents(spark, EDGE_CASE_DOCS), create_items_df(spark, [])
    )
    assert_same_rows(decontaminated_df.select("doc_id", "text"), EDGE_CASE_DOCS)


def test_benchmark_leaks_job_matches_brute_force(spark, corpus_dir, empty_corpus_dir):
    def hash_words(records):
        return [
            (key, list(map(hash, re.findall(r"[^\W_]+", (text or "").casefold()))))
            for key, text in records
        ]

    items = hash_words(read_ids_and_texts(corpus_dir, "benchmark"))
    expected = []
    for doc_id, text in hash_words(read_ids_and_texts(corpus_dir)):
        distances = (
            (item_id, len(item), int(reference_edit_distances(item, text).min()))
            for item_id, item in items
            if item
        )
        expected += [
            (doc_id, item_id, edits)
            for item_id, size, edits in distances
            if edits <= size // 5
        ]
    assert expected
    assert_same_rows(
        jobs.benchmark_leaks(spark, corpus_dir).select("doc_id", "item_id", "edits"),
        expected,
    )
    assert rows(jobs.benchmark_leaks(spark, empty_corpus_dir)) == []
