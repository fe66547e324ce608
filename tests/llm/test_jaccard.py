"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    read_ids_and_texts,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows
from voltscout.llm import jaccard, jobs, shingles
from voltscout.llm.jaccard import SimilarityConfig, JoinTuning

TINY_TUNING = JoinTuning(counter_bits=16, tile_shingles=1000, tile_texts=8)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(shingle_sets, similarity):
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(str(similarity.threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            yield left, right


def reference_components(data, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in data]
    components = [{row} for row in range(len(data))]
    for left, right in reference_similar_pairs(shingle_sets, similarity):
        for row in (merged := components[left] | components[right]):
            components[row] = merged
    component_ids = [
        min(
            (data[row][0] for row in component if data[row][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(doc_shingles), component_id)
        for (doc_id, _), doc_shingles, component_id in zip(
            data, shingle_sets, component_ids
        )
    ]


def generate_near_duplicates(seed):
    """Generate clusters straddling the threshold (with and without their original), an edit chain and shared boilerplate."""
    rng = random.Random(seed)
    first, second, chain_text, boilerplate = (
        generate_text(rng, num_words) for num_words in (120, 200, 100, 60)
    )
    texts = [first] * 30 + [
        apply_random_edits(rng, first, rng.randrange(5)) for _ in range(60)
    ]
    texts += [apply_random_edits(rng, second, rng.randint(1, 6)) for _ in range(60)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(30)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(40))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randrange(12), vocabulary=4) for _ in range(60)]
    texts += [first.upper().replace(" ", "\n"), "É b", "é B", "é\tb"]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCS, (None, first), (903, second)]


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (SimilarityConfig(3, 0.9), TINY_TUNING),
        (SimilarityConfig(5, 0.8), JoinTuning()),
        (SimilarityConfig(1, 0.5), TINY_TUNING),
    ],
)
def test_components_match_brute_force_regardless_of_tuning(spark, similarity, tuning):
    data = generate_near_duplicates(similarity.shingle_words)
    docs = documents(spark, data)
    expected = reference_components(data, similarity)
    join_result = jaccard.jaccard_join(docs, similarity, tuning)
    assert_same_rows(join_result.members().drop("copy_of"), expected)

    pairs = reference_similar_pairs(
        [shingle_set(text, similarity.shingle_words) for _, text in data], similarity
    )
    degrees = Counter(row for pair in pairs for row in pair)
    assert_same_rows(
        join_result.link_counts(),
        [(doc_id, degrees[row]) for row, (doc_id, _) in enumerate(data)],
    )

    deduplicated_df = join_result.survivors()
    assert deduplicated_df.columns == docs.columns
    blank_ids = [(doc_id,) for doc_id, size, _ in expected if not size]
    # Two texts share ID 903, and each may be the representative of its own component.
    representative_ids = [
        (component_id,)
        for component_id in {
            component_id
            for _, size, component_id in expected
            if size and component_id != 903
        }
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        blank_ids + representative_ids + [(903,) for row in expected if row[2] == 903],
    )

    shingle_sets = {
        doc_id: shingle_set(text, similarity.shingle_words) for doc_id, text in data
    }
    for left, right, score in rows(join_result.links()):
        assert score == pytest.approx(
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right])
        )
        assert score >= similarity.threshold


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"a{i}" for i in range(400)]
    long_text = generate_text(random.Random(0), 300_000)
    texts = [words[:102], words[:92], words[200:302], words[200:291]]
    texts = [
        *map(" ".join, texts),
        long_text,
        long_text + " more",
        long_text[: len(long_text) * 3 // 4],
    ]
    members_df = jaccard.jaccard_join(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 0.9), TINY_TUNING
    ).members()
    assert [row.component_id for row in members_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    ids_by_text = {
        "least tied": [1, 1, 2],
        "later tied": [3, 4, 4],
        "only nulls": [None, None],
        "nulls last": [None, None, 5],
    }
    data = [
        (doc_id, text, f"source {index}")
        for text, doc_ids in ids_by_text.items()
        for index, doc_id in enumerate(doc_ids)
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, source string", data
    ).repartition(3)
    assert_same_rows(
        jaccard.jaccard_join(docs, tuning=TINY_TUNING).survivors(),
        [data[row] for row in (0, 3, 6, 10)],
    )


def test_extra_prefix_orderings_keep_similar_pairs_and_prune_dissimilar_ones():
    def passes_prefix_filter(overlap, num_orderings):
        tokens = rng.integers(2**50, size=200 - overlap, dtype=np.uint64)
        pair = np.sort(tokens[:100]), np.sort(tokens[-100:])
        return all(
            np.isin(
                *(shingles.prefix(hashes, prefix_length, ordering) for hashes in pair)
            ).any()
            for ordering in range(num_orderings)
        )

    rng = np.random.default_rng(0)
    prefix_length = SimilarityConfig(3, 0.9).prefix_lengths(100)
    assert all(passes_prefix_filter(95, 3) for _ in range(200))
    # The orderings are independent, so their false positive rates multiply.
    single_rate, combined_rate = (
        np.mean([passes_prefix_filter(10, num_orderings) for _ in range(2000)])
        for num_orderings in (1, 3)
    )
    assert single_rate < 0.7 and combined_rate == pytest.approx(
        single_rate**3, abs=0.04
    )


def test_near_duplicates_job_matches_brute_force(spark, corpus_dir, empty_corpus_dir):
    expected = reference_components(
        read_ids_and_texts(corpus_dir), SimilarityConfig(3, 0.9)
    )
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir).drop("copy_of"), expected)
    assert jobs.near_duplicates(spark, empty_corpus_dir).collect() == []
