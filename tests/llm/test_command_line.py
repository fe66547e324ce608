"""Tests for the corpus job CLI."""

from tests.llm.support import read_ids_and_texts, reference_token_ids
from voltscout.llm.__main__ import main
from voltscout.sources.outputs import Output


def test_lists_only_jobs_that_take_a_data_directory(capsys):
    main(["list"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "secret_scan" in job_names and "chat_digests" not in job_names


def test_run_applies_settings_and_publishes_result(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("voltscout.cli.build_session", lambda: spark)
    main(
        [
            "run",
            "packed_pieces",
            small_dir,
            "--output",
            str(tmp_path),
            "--set",
            "length=64",
        ]
    )
    pieces_df = Output.at(spark, tmp_path).versions("result").read()
    total_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(
            text for _, text in read_ids_and_texts(small_dir)
        )
    )
    assert tuple(
        pieces_df.selectExpr("max(offset + length)", "sum(length)").first()
    ) == (64, total_tokens)
