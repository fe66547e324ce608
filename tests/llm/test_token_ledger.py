"""Tests that incrementally maintained token totals match a full recomputation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    read_ids_and_texts,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows, create_df, rows
from voltscout.llm import jobs
from voltscout.llm.token_ledger import TokenLedger, count_tokens, negate_entries
from voltscout.sources.outputs import Output, VersionedOutput

ENTRIES_SCHEMA = "doc_id bigint, source string, lang string, tokenizer string, n_docs bigint, n_bytes bigint, n_tokens bigint"
FIRST = (1, "web", "en", "v1", 1, 10, 3)
SECOND = (2, "web", "en", "v1", 1, None, 4)


def reference_totals(entries):
    totals = defaultdict(lambda: np.zeros(3, int))
    for entry in entries:
        totals[entry[1:4]] += entry[4:]
    return [(*group_key, *sums.tolist()) for group_key, sums in totals.items()]


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(Output.at(spark, tmp_path))


def test_counts_match_reference_tokenizer(spark, encoder, ledger):
    data = [*EDGE_CASE_DOCS, (1, generate_text(random.Random(0), 100_000))]
    docs = documents(spark, data).selectExpr(
        "*", "string(doc_id) AS source", "'en' AS lang"
    )
    ledger.add(count_tokens(docs, encoder), 0)
    expected = [
        (
            doc_id,
            doc_id and str(doc_id),
            "en",
            encoder.version,
            1,
            len((text or "").encode()),
            len(token_ids),
        )
        for (doc_id, text), token_ids in zip(
            data, reference_token_ids(text for _, text in data)
        )
    ]
    assert_same_rows(ledger.totals(), reference_totals(expected))


@pytest.mark.parametrize(("compact_after", "compacted"), [(32, []), (2, [1, 3])])
def test_totals_reflect_upserts_and_deletes(spark, tmp_path, compact_after, compacted):
    output = Output.at(spark, tmp_path)
    ledger = TokenLedger(output, compact_after)
    rng, entries_by_key, expected_by_batch = random.Random(0), {}, []
    for batch_id in range(5):
        keys = [
            (rng.choice([None, *range(25)]), rng.choice(["v1", "v2"]))
            for _ in range(30)
        ]
        entries_by_key |= {key: [] for key in keys}
        if batch_id % 3 == 2:
            ledger.delete(
                create_df(spark, "doc_id bigint, tokenizer string", keys), batch_id
            )
        else:
            for doc_id, version in keys:
                group_key = (
                    rng.choice(["web", "books", None]),
                    rng.choice(["en", "pt"]),
                    version,
                )
                entries_by_key[doc_id, version].append(
                    (doc_id, *group_key, 1, rng.randrange(99), rng.randrange(30))
                )
            ledger.revise(
                create_df(
                    spark,
                    ENTRIES_SCHEMA,
                    [entry for key in set(keys) for entry in entries_by_key[key]],
                ),
                batch_id,
            )
        expected_by_batch.append(
            reference_totals(
                entry for entries in entries_by_key.values() for entry in entries
            )
        )
    for batch_id, expected in enumerate(expected_by_batch):
        assert_same_rows(ledger.totals(batch_id), expected)
    assert output.versions("holdings").numbers() == compacted
    for batch_id in compacted:
        assert_same_rows(
            reference_totals(rows(output.versions("holdings").read(batch_id))),
            expected_by_batch[batch_id],
        )


def test_batches_are_idempotent_and_empty_groups_are_dropped(spark, ledger):
    assert ledger.totals().collect() == []
    entries_df = create_df(spark, ENTRIES_SCHEMA, [FIRST, SECOND])
    for _ in range(2):
        ledger.add(entries_df, 0)
        ledger.revise(create_df(spark, ENTRIES_SCHEMA, []), 5)
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 10, 7)])
    with pytest.raises(ValueError, match="older"):
        ledger.add(entries_df, 3)
    ledger.add(negate_entries(entries_df), 6)
    assert ledger.totals().collect() == []


def test_recovers_from_crash_between_journal_and_totals_writes(
    spark, ledger, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedOutput, "write", simulate_crash)
        ledger.add(create_df(spark, ENTRIES_SCHEMA, [FIRST]), 0)
    restarted_ledger = TokenLedger(Output.at(spark, tmp_path))
    restarted_ledger.add(create_df(spark, ENTRIES_SCHEMA, [SECOND]), 1)
    assert_same_rows(restarted_ledger.totals(), [("web", "en", "v1", 2, 10, 7)])


def test_job_commits_only_changed_documents(
    spark, small_dir, corpus_dir, empty_corpus_dir, tmp_path
):
    input_dirs = (corpus_dir, small_dir, empty_corpus_dir)
    doc_counts = [
        sum(
            row.n_docs
            for row in jobs.token_totals(spark, input_dir, str(tmp_path)).collect()
        )
        for input_dir in input_dirs
    ]
    assert doc_counts == [
        len(read_ids_and_texts(input_dir)) for input_dir in input_dirs
    ]
    assert {
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/journal/batch=000001").collect()
    } == {*dict(EDGE_CASE_DOCS)}
