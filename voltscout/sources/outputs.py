"""Atomic writes for job outputs.

Data is written to a hidden staging directory and then renamed into place. Nothing is overwritten or
deleted, so a job that fails midway leaves all previous outputs readable.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltscout.sources import filesystem
from voltscout.workspace import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _NumberedDirectories:
    spark: SparkSession
    folder: str
    prefix: ClassVar[str]

    def numbers(self) -> list[int]:
        """Return the numbers of the committed directories in ascending order."""
        names = filesystem.child_names(self.spark, self.folder)
        suffixes = (
            name.removeprefix(self.prefix)
            for name in names
            if name.startswith(self.prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def path(self, number: int) -> str:
        """Return the directory path for the given number, whether or not it exists."""
        return f"{self.folder}/{self.prefix}{number:06d}"

    def has(self, number: int) -> bool:
        """Return whether the directory with the given number has been committed."""
        return filesystem.exists(self.spark, self.path(number))

    @contextmanager
    def _staged(self, number: int) -> Iterator[str]:
        staging_path = f"{self.folder}/_staging-{uuid.uuid4().hex}"
        yield staging_path
        filesystem.rename(self.spark, staging_path, self.path(number))
        log.info("Published %s", self.path(number))

    def _write_once(self, df: DataFrame, number: int) -> DataFrame:
        if not self.has(number):
            with self._staged(number) as staging_path:
                df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(self.path(number))


class VersionedOutput(_NumberedDirectories):
    """An output with a new version per run (``v000000``, ``v000001``, ...). The highest version is current."""

    prefix = "v"

    def latest(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return max(self.numbers(), default=-1)

    def current_path(self) -> str:
        """Return the directory of the current version."""
        latest_version = self.latest()
        if latest_version < 0:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.path(latest_version)

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging directory for any file format, and commit it as a new version if the block succeeds."""
        with self._staged(
            self.latest() + 1 if version is None else version
        ) as staging_path:
            yield staging_path

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as Parquet and read it back. Idempotent for a given ``version``."""
        return self._write_once(df, self.latest() + 1 if version is None else version)

    def read(
        self, version: int | None = None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet version, by default the current one, which is empty if none exists and ``schema`` is given."""
        if schema and version is None and not self.numbers():
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            self.current_path() if version is None else self.path(version)
        )


class BatchTable(_NumberedDirectories):
    """An append-only Parquet table with one partition per micro-batch."""

    prefix = "batch="

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back. Idempotent for a given ``batch_id``."""
        return self._write_once(df, batch_id)

    def read(self, schema_if_empty: str | None = None) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        if schema_if_empty and not self.numbers():
            return self.spark.createDataFrame([], f"{schema_if_empty}, batch int")
        return self.spark.read.parquet(self.folder)


@dataclass(frozen=True)
class Output:
    """The root directory for a job's outputs."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Output:
        """Create a job output at ``folder``, defaulting to a new path in the session's shared scratch directory."""
        return cls(spark, str(folder) if folder else new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> VersionedOutput:
        """Return the named output as a versioned output, which each run supersedes."""
        return VersionedOutput(self.spark, self.path(name))

    def batches(self, name: str) -> BatchTable:
        """Return the named output as a table that a stream appends to."""
        return BatchTable(self.spark, self.path(name))
