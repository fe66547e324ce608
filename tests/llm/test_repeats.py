"""Tests for substring deduplication against a brute-force index of all minimum-length substrings."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    read_ids_and_texts,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, rows
from voltscout.llm import jobs, repeats
from voltscout.llm.prefix_free import PrefixFreeParser
from voltscout.llm.texts import TextBlock

TINY_SIZES = repeats.PartitionSizes(
    block_bytes=2000, shard_bytes=5000, lot_phrases=50, hot_count=8
)


def reference_remove_repeats(data, min_length):
    ranked_texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in data
    ]
    first_seen_rank = {}
    for rank, raw in sorted(ranked_texts):
        for start in range(len(raw) - min_length + 1):
            first_seen_rank.setdefault(raw[start : start + min_length], rank)
    for (doc_id, _), (rank, raw) in zip(data, ranked_texts):
        removed_mask = np.zeros(len(raw), bool)
        for start in range(len(raw) - min_length + 1):
            if first_seen_rank[raw[start : start + min_length]] < rank:
                removed_mask[start : start + min_length] = True
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(raw), int(removed_mask.sum()), list(
            zip(span_bounds[::2], span_bounds[1::2])
        ), retained_bytes


def run_remove_repeats(docs, min_length, sizes):
    result = rows(repeats.remove_repeats(docs, min_length, sizes))
    return [
        (*id_and_counts, list(map(tuple, removed_spans)), bytes(retained_bytes))
        for *id_and_counts, removed_spans, retained_bytes in result
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=90), min_size=1, max_size=4),
    st.sampled_from([5, 6, 12, 21, 50]),
)
def test_prefix_free_parse_sorts_all_suffixes(strings, depth):
    block = TextBlock(
        [text.encode() for text in [*strings, strings[0][3:] + "b" * depth]]
    )
    parser = PrefixFreeParser(depth)
    phrases = parser.parse(block)
    order = parser.suffix_order(parser.contexts(block, phrases))
    actual = [
        block.raw[start : start + depth]
        for start in phrases.triggers[order.contexts] - order.leads
    ]
    assert actual == sorted(
        text[offset : offset + depth]
        for text in block.each
        for offset in range(len(text) - depth + 1)
    )
    assert order.fresh.tolist() == [
        previous != current for previous, current in zip([None, *actual], actual)
    ]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [(50, repeats.DEFAULT_SIZES), (50, TINY_SIZES), (9, TINY_SIZES), (200, TINY_SIZES)],
)
def test_removal_matches_reference_across_partition_sizes(spark, length, sizes):
    rng = random.Random(length)
    original = generate_text(rng, 300)
    shared_line = generate_text(rng, 20)
    texts = [apply_random_edits(rng, original, rng.randrange(9)) for _ in range(12)]
    texts += [
        f"{generate_text(rng, 30)} {shared_line} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    texts += ["a" * size for size in (49, 50, 51, 700)] + [
        "é" * 40,
        "ũ" + "é" * 40,
        "\x00" * 60,
        "\x00" * 55 + "z",
    ]
    texts += [
        f"<{original[9:58]}>",
        f"<{original[100:150]}>",
        generate_text(rng, 20) * 3,
    ]
    rng.shuffle(texts)
    data = [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (None, original),
        (None, "n" * 60),
        (None, "n" * 60),
        (-1, shared_line),
        (-1, shared_line),
    ]
    assert_same_rows(
        run_remove_repeats(documents(spark, data), length, sizes),
        reference_remove_repeats(data, length),
    )


def test_handles_long_single_character_runs(spark):
    docs = documents(spark, [(1, "a" * 60), (2, "b" + "a" * 3_000_000 + "c")])
    expected = [
        (1, 60, 0, [], b"a" * 60),
        (2, 3_000_002, 3_000_000, [(1, 3_000_001)], b"bc"),
    ]
    assert_same_rows(run_remove_repeats(docs, 50, repeats.DEFAULT_SIZES), expected)


def test_job_hashes_retained_text(spark, corpus_dir, empty_corpus_dir):
    reference_rows = reference_remove_repeats(read_ids_and_texts(corpus_dir), 50)
    expected = [
        (*id_and_counts, len(removed_spans), sha256(retained_bytes))
        for *id_and_counts, removed_spans, retained_bytes in reference_rows
    ]
    assert_same_rows(jobs.repeated_passages(spark, corpus_dir), expected)
    assert jobs.repeated_passages(spark, empty_corpus_dir).collect() == []
