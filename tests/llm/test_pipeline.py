"""The stages in a row. The planted documents and the credential in one are made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    apply_random_edits,
    reference_token_ids,
    generate_text,
    create_extended_dataset,
)
from tests.support import rows
from voltscout.sources.outputs import Output


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    rng = random.Random(0)
    clean_text, benchmark_item, secret_prefix = (
        generate_text(rng, num_words) for num_words in (300, 30, 50)
    )
    injected_texts = {
        1000: clean_text,
        1001: clean_text,
        1002: apply_random_edits(rng, clean_text, 2),
        1003: generate_text(rng, 99).upper(),
        1004: f"{generate_text(rng, 99)} {apply_random_edits(rng, benchmark_item, 2)}",
        1005: f"{secret_prefix} password=madeupvalue",
    }
    extra_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    dataset_dir = create_extended_dataset(
        tmp_path,
        corpus_dir,
        documents=extra_docs + extra_docs[:1],
        benchmark=[{"text": benchmark_item}],
    )
    sequences = corpus_pipeline.run(spark, dataset_dir, str(tmp_path / "out")).collect()

    stage_dfs = [
        Output.at(spark, tmp_path / "out").versions(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{dataset_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    remaining_ids = [
        sorted(row.doc_id - 1000 for row in df.filter("doc_id >= 1000").collect())
        for df in stage_dfs
    ]
    assert remaining_ids == [[0, 0, 1, 2, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    redacted_text = f"{secret_prefix} [REDACTED]"
    assert rows(stage_dfs[-1].filter("doc_id = 1005").select("text", "n_chars")) == [
        (redacted_text, len(redacted_text))
    ]

    texts = dict(rows(stage_dfs[-1].select("doc_id", "text")))
    tokens_by_doc = {}
    for sequence in sorted(sequences):
        token_ids = np.frombuffer(sequence.ids, "<u4")
        for piece in sequence.pieces:
            tokens_by_doc.setdefault(piece.doc_id, []).extend(
                token_ids[piece.offset :][: piece.length]
            )
    assert tokens_by_doc == {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(texts, reference_token_ids(texts.values()))
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark, corpus_dir):
    docs = documents(spark, EDGE_CASE_DOCS).selectExpr("*", "bigint(NULL) AS n_chars")
    *filtered_dfs, packed_df = (
        stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert [len(df.collect()) for df in filtered_dfs] == [0, 8, 9, 9]
    assert len(packed_df.first().pieces) == 9


def test_interrupted_run_resumes_after_last_published_stage(
    spark, small_dir, tmp_path, monkeypatch
):
    def make_filter_stage(limit):
        return lambda _spark, docs, _sf_dir: docs.filter(f"doc_id < {limit}")

    def failing_stage(*_):
        raise InterruptedError

    def run_pipeline(first_stage, second_stage, resume):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return (
            corpus_pipeline.run(spark, small_dir, str(tmp_path), resume)
            .selectExpr("max(doc_id)")
            .first()[0]
        )

    assert run_pipeline(make_filter_stage(5), make_filter_stage(99), resume=True) == 4
    with pytest.raises(InterruptedError):
        run_pipeline(make_filter_stage(9), failing_stage, resume=False)
    assert (
        run_pipeline(failing_stage, make_filter_stage(99), resume=True)
        == run_pipeline(failing_stage, failing_stage, resume=True)
        == 8
    )
    assert run_pipeline(make_filter_stage(3), make_filter_stage(99), resume=False) == 2


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
