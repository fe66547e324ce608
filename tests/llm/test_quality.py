"""Measurements, policies and ablations. The junk and the abuse here are made up for the test."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_matches_reference_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, rows, read_table_rows
from voltscout.llm import jobs, jobs_sql, quality
from voltscout.sources.outputs import Output

CLEAN_TEXT = generate_text(random.Random(0), 100)
LOW_QUALITY_TEXTS = {
    "too_short": "only five words are here",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "### "),
    "repeated_lines": CLEAN_TEXT + "\nhome page" * 3,
    "shouting": CLEAN_TEXT.upper(),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "odd_word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "mostly_digits": " ".join(map(str, range(1000, 1050))),
    "abusive": f"Idiot! {CLEAN_TEXT} “moron”",
}


@pytest.fixture(scope="module")
def docs(spark):
    multi_failure_text = CLEAN_TEXT.upper().replace(" ", "### ")
    return documents(
        spark,
        [
            *enumerate(LOW_QUALITY_TEXTS.values()),
            (50, multi_failure_text),
            (0, CLEAN_TEXT),
            *[(None, CLEAN_TEXT)] * 2,
            *EDGE_CASE_DOCS,
        ],
    )


@pytest.fixture(scope="module")
def ledger(spark, docs):
    return quality.write_ledger(docs, Output.at(spark, None))


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f g h x a b c d e f g h",
        "é#\u00a0<\n \né#\u00a0<\n \né#\u00a0< ",
        "a " * 8,
        "a " * 9,
    ]
    texts += ["ab " * 10**6, None]
    metrics_df = quality.compute_metrics(documents(spark, enumerate(texts), 1)).orderBy(
        "doc_id"
    )
    assert rows(
        metrics_df.select(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        )
    ) == [
        (17, 17, 0, 0, 16),
        (3, 12, 6, 1, 0),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (10**6, 2 * 10**6, 0, 0, 10**6),
        (0, 0, 0, 0, 0),
    ]


def test_each_rule_sets_its_own_bit(ledger):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in quality.RULES]
    failed_df = ledger.filter("doc_id < 50 AND failures > 0").select(
        "doc_id", "failures"
    )
    assert_same_rows(failed_df, [(rule.bit, 1 << rule.bit) for rule in quality.RULES])


def test_filter_documents_applies_policy_to_ledger(docs, ledger):
    filtered_df = quality.filter_documents(docs, ledger)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(0, CLEAN_TEXT), (None, CLEAN_TEXT), (None, CLEAN_TEXT)],
    )
    assert quality.filter_documents(docs, ledger, quality.FORM_POLICY).count() == 4
    assert quality.filter_documents(docs, ledger, quality.BASE_POLICY).count() == 11


def test_ablation_matches_run_with_rule_toggled(ledger):
    def passing_word_counts(mask):
        return [row.n_words for row in entries if not row.failures & mask]

    entries = ledger.collect()
    policy = quality.FORM_POLICY
    ablations = {
        row.rule: row for row in quality.compute_ablations(ledger, policy).collect()
    }
    for rule in quality.RULES:
        before = passing_word_counts(policy.mask)
        after = passing_word_counts(policy.mask ^ 1 << rule.bit)
        failed_count = len(entries) - len(passing_word_counts(1 << rule.bit))
        deltas = abs(len(after) - len(before)), abs(sum(after) - sum(before))
        assert tuple(ablations[rule.name]) == (
            rule.name,
            rule.name != "abusive",
            failed_count,
            *deltas,
        )


def test_new_rule_is_evaluated_from_stored_metrics(ledger):
    length_rule = quality.QualityRule(20, "long", "n_words >= 200")
    assert_same_rows(
        quality.evaluate_rules(ledger, [length_rule])
        .filter("failures > 0")
        .select("doc_id"),
        [(1,), (5,)],
    )
    with pytest.raises(ValueError, match="bit of its own"):
        quality.evaluate_rules(ledger, [length_rule, length_rule])


def test_job_matches_reference_sql(spark, corpus_dir, empty_corpus_dir):
    for input_dir in (corpus_dir, empty_corpus_dir):
        assert_matches_reference_sql(
            jobs.quality_verdicts(spark, input_dir),
            input_dir,
            "documents",
            jobs_sql.QUALITY_VERDICTS,
        )


def test_verdicts_agree_with_labels(spark, data_dir):
    kept_by_doc_id = dict(
        rows(jobs.quality_verdicts(spark, data_dir).select("doc_id", "kept"))
    )
    labels = read_table_rows(data_dir, "labels")
    clean_kept = [
        kept_by_doc_id[row["doc_id"]]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    low_quality_kept = [
        kept_by_doc_id[row["doc_id"]] for row in labels if not row["quality"]
    ]
    assert sum(clean_kept) > 0.95 * len(clean_kept) and sum(
        low_quality_kept
    ) < 0.05 * len(low_quality_kept)
