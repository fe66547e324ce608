"""Tests that multi-pass jobs return the same rows when shuffle files are lost after every checkpoint."""

import pytest

from tests.support import assert_same_rows, rows
from voltscout.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.near_duplicates, jobs.packed_pieces]
)
def test_job_recovers_from_lost_shuffle_files(spark, small_dir, monkeypatch, job):
    expected = rows(job(spark, small_dir))
    dataframe_cls = type(spark.range(0))
    spark_env = spark.sparkContext._jsc.sc().env()
    reliable_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_drop_shuffle_outputs(df):
        checkpointed_df = reliable_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", checkpoint_and_drop_shuffle_outputs
    )
    assert_same_rows(job(spark, small_dir), expected)
