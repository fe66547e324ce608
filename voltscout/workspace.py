"""Checkpointing, caching and session helpers that let a job survive the loss of any executor."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import literals

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Approximate size of the Arrow batches that send long text to Python workers. Rows are never split.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="voltscout-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and return the result, skipping known checkpoints.

    Checkpointing truncates the lineage, so Spark can delete upstream shuffle files immediately.
    """
    if rows not in _checkpoints:
        get_shared_dir(rows.sparkSession)
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            # The cleanup setting is read at DataFrame creation, so create a new one with select("*").
            rows = rows.select("*").checkpoint()
        _checkpoints.add(rows)
    return rows


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def set_default_conf(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from SQL literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    structs = ", ".join(f"struct({literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
