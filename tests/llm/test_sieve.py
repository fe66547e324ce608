"""Tests that joins prefiltered with a Bloom filter match regular joins."""

import pytest

from tests.llm.support import EDGE_CASE_DOCS, documents, read_ids_and_texts
from tests.support import assert_same_rows, rows
from voltscout.llm import jaccard, quality, sieve
from voltscout.operators.groups import null_safe_join


@pytest.mark.parametrize(
    ("how", "words"), [("inner", 1000), ("left", 1000), ("left", 40), ("left", 1)]
)
def test_prefiltered_join_matches_regular_join(
    spark, monkeypatch, without_auto_broadcast, how, words
):
    monkeypatch.setattr(sieve, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    large_df = spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 20 WHEN 1 THEN id END AS key", "id AS body"
    )
    lookup_df = spark.range(0, 6000, 10).selectExpr(
        "int(nullif(id, 0)) AS key", "id AS mark"
    )
    assert_same_rows(
        sieve.prefiltered_join(large_df, lookup_df, ["key"], how),
        rows(null_safe_join(large_df, lookup_df, ["key"], how)),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(110_000), spark.range(10_000), ["id"], words=2_500
    )
    assert unmatched_df.filter("id < 10000").isEmpty()
    assert 10_000 <= candidates_df.count() == 110_000 - unmatched_df.count() < 11_000


def test_filter_results_are_unchanged_above_broadcast_threshold(
    spark, small_dir, monkeypatch
):
    def run_filters():
        return (
            quality.filter_documents(
                docs, quality.evaluate_rules(quality.compute_metrics(docs))
            ),
            jaccard.jaccard_join(docs).survivors(),
        )

    docs = documents(spark, [*read_ids_and_texts(small_dir), *EDGE_CASE_DOCS])
    expected = list(map(rows, run_filters()))
    monkeypatch.setattr(sieve, "BROADCAST_ROWS", 0)
    for result_df, expected_rows in zip(run_filters(), expected):
        assert result_df.dtypes == docs.dtypes
        assert_same_rows(result_df, expected_rows)
