"""Versioned station table that merges updates by rewriting only the buckets affected by each batch."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltscout.operators import changes
from voltscout.operators.groups import (
    FILTER_WORDS,
    BLOOM_KEYS_PER_WORD,
    BLOOM_MATCH_COLUMN,
    broadcast_if_small,
    split_by_bloom_filter,
    union_by_name,
)
from voltscout.sources import filesystem
from voltscout.sources.outputs import Output
from voltscout.workspace import checkpoint, setting

BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 8
# Files below this size are compacted once a bucket's file count exceeds its bytes / this size by over ``SPARE_FILES``.
SMALL_FILE_BYTES = 2**20
SPARE_FILES = 8

# Each task sorts its whole input, including Bloom filter matches, so keep splits small enough to sort in memory.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLIT_SIZE = "8m"
# Buckets are rewritten frequently, so store them compactly. The Parquet v2 writer delta-encodes the sorted ids.
_FILE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_MANIFEST = "_manifest.json"


class StationStore:
    """The merged station table, hash-bucketed by ``id`` with each file sorted by ``id``.

    Version ``n`` includes all batches before batch ``n``. Its directory contains the changed buckets and a
    manifest, which records the version that last wrote each bucket and the files that ``difference`` reads.
    """

    def __init__(self, output: Output):
        self.spark = output.spark
        self.versions = output.versions("stations")
        self.invalid = output.batches("invalid_updates")

    def create(self, stations: DataFrame, buckets: int | None = None) -> None:
        """Write the initial snapshot unless it exists. The default bucket count is derived from the row count."""
        if self.versions.latest() < 0:
            entries_df = changes.to_initial_entries(stations)
            buckets = buckets or max(
                MIN_BUCKETS, math.ceil(stations.count() / BUCKET_ROWS)
            )
            self._publish(
                entries_df,
                0,
                {
                    "buckets": buckets,
                    "schema": entries_df.schema.jsonValue(),
                    "written_in": {},
                },
            )

    def merge(
        self, updates_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge one batch of the change feed and quarantine its invalid updates. Idempotent for a given ``batch_id``.

        Returns the entries of the updated stations before and after the merge.
        A single pass over the affected buckets separates the candidate rows, which match a Bloom filter of the
        updated ids, and copies the rest without a shuffle. Only the candidates are read again.
        """
        self.invalid.append(changes.invalid_updates(updates_df), batch_id)
        manifest = self._manifest(batch_id)
        updated_ids_df = checkpoint(
            changes.filter_valid_updates(updates_df).select("id").distinct()
        )
        id_counts_by_bucket = dict(
            updated_ids_df.groupBy(_bucket_expr(manifest)).count().collect()
        )
        stored_df = self._read_for_copy(
            manifest, (f"bucket={bucket}" for bucket in id_counts_by_bucket)
        )
        num_bloom_words = min(
            sum(id_counts_by_bucket.values()) // BLOOM_KEYS_PER_WORD + 1, FILTER_WORDS
        )
        is_new_batch = not self.versions.has(batch_id + 1)
        bloom_split_dir = f"_sifted/{uuid.uuid4().hex}"
        candidates_df, _ = split_by_bloom_filter(
            stored_df,
            updated_ids_df,
            ["id"],
            num_bloom_words,
            partial(self._save, manifest, bloom_split_dir) if is_new_batch else None,
        )
        join_keys_df = broadcast_if_small(updated_ids_df, BUCKET_ROWS)
        before_df = candidates_df.join(join_keys_df, "id", "left_semi")
        after_df = changes.get_latest_entries(union_by_name([before_df, updates_df]))
        if is_new_batch:
            self._publish(
                union_by_name(
                    [candidates_df.join(join_keys_df, "id", "left_anti"), after_df]
                ),
                batch_id + 1,
                manifest,
                bloom_split_dir,
            )
        return before_df, after_df

    def difference(self, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
        """Return the entries removed and added by a merged batch, read from the files that the merge wrote.

        Bloom filter false positives appear in both. Returns None if the version's manifest does not list these files.
        """
        manifest = self._manifest(batch_id + 1)
        if "sifted" not in manifest:
            return None
        added_paths = [
            f"{self.versions.path(batch_id + 1)}/{name}" for name in manifest["added"]
        ]
        return self._read(manifest, self._side(manifest["sifted"], "true")).drop(
            "bucket"
        ), self._read(manifest, added_paths)

    def stations(self) -> DataFrame:
        """Return the active stations, read directly from the latest version's buckets."""
        manifest = self._manifest(self.versions.latest())
        return changes.get_active_stations(
            self._read(manifest, self._paths(manifest, manifest["written_in"]).values())
        )

    def _manifest(self, version: int) -> dict:
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.versions.path(version)}/{_MANIFEST}"
            )
        )

    def _paths(self, manifest: dict, bucket_dirs: Iterable[str]) -> dict[str, str]:
        version_by_bucket = manifest["written_in"]
        return {
            name: f"{self.versions.path(version_by_bucket[name])}/{name}"
            for name in bucket_dirs
            if name in version_by_bucket
        }

    def _read(self, manifest: dict, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *paths
        )

    def _read_for_copy(self, manifest: dict, bucket_dirs: Iterable[str]) -> DataFrame:
        """Read the given buckets, shuffling only the small files that need compaction."""
        paths = self._paths(manifest, bucket_dirs)
        stored_df = self._read(manifest, paths.values())
        buckets_to_compact = [
            bucket_dir for bucket_dir, path in paths.items() if self._is_crowded(path)
        ]
        if not buckets_to_compact:
            return stored_df
        bucket_dir_col = F.expr("split_part(_metadata.file_path, '/', -2)")
        needs_compaction = bucket_dir_col.isin(buckets_to_compact) & (
            F.col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        return union_by_name(
            [
                stored_df.filter(~needs_compaction),
                _rebalance_by_bucket(stored_df.filter(needs_compaction), manifest).drop(
                    "bucket"
                ),
            ]
        )

    def _is_crowded(self, bucket_path: str) -> bool:
        file_count, total_bytes = filesystem.get_file_count_and_bytes(
            self.spark, bucket_path
        )
        return (file_count - SPARE_FILES) * SMALL_FILE_BYTES > total_bytes

    def _save(self, manifest: dict, sifted: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to the ``sifted`` directory, partitioned by Bloom filter match and bucket, and read them back."""
        path = f"{self.versions.folder}/{sifted}"
        bucket_col = _bucket_expr(manifest)
        # Add the bucket column after sorting to keep the sorted rows narrow.
        _write_partitioned(
            rows.sortWithinPartitions(BLOOM_MATCH_COLUMN, bucket_col, "id").select(
                "*", bucket_col
            ),
            path,
            BLOOM_MATCH_COLUMN,
            "bucket",
        )
        return self.spark.read.schema(rows.schema).parquet(path).drop("bucket")

    def _side(self, sifted: str, match_value: str) -> list[str]:
        """Return the partition path that ``_save`` wrote for ``match_value``, or an empty list if it had no rows."""
        path = f"{self.versions.folder}/{sifted}/{BLOOM_MATCH_COLUMN}={match_value}"
        return [path] if filesystem.exists(self.spark, path) else []

    def _files(self, folder: str) -> set[str]:
        """List the files in a bucketed directory as relative ``bucket=n/name`` paths."""
        list_dir = partial(filesystem.child_names, self.spark)
        bucket_dirs = (name for name in list_dir(folder) if name.startswith("bucket="))
        return {
            f"{bucket_dir}/{name}"
            for bucket_dir in bucket_dirs
            for name in list_dir(f"{folder}/{bucket_dir}")
        }

    def _publish(
        self,
        entries_df: DataFrame,
        version: int,
        manifest: dict,
        sifted: str | None = None,
    ) -> None:
        """Publish ``entries_df``, shuffled into buckets, plus the rows in ``sifted`` that did not match the Bloom filter."""
        with self.versions.publish(version) as staging_path:
            if sifted and (unmatched_paths := self._side(sifted, "false")):
                filesystem.rename(self.spark, unmatched_paths[0], staging_path)
            copied_files = self._files(staging_path)
            _write_partitioned(
                _rebalance_by_bucket(entries_df, manifest).sortWithinPartitions(
                    "bucket", "id"
                ),
                staging_path,
                "bucket",
            )
            all_files = self._files(staging_path)
            version_by_bucket = manifest["written_in"] | {
                name.partition("/")[0]: version for name in sorted(all_files)
            }
            manifest = manifest | {
                "written_in": version_by_bucket,
                "sifted": sifted,
                "added": sorted(all_files - copied_files),
            }
            filesystem.write_text(
                self.spark, f"{staging_path}/{_MANIFEST}", json.dumps(manifest)
            )


def _rebalance_by_bucket(entries_df: DataFrame, manifest: dict) -> DataFrame:
    """Add the ``bucket`` column and rebalance on it, so a bucket skewed by a hot id is split across tasks."""
    return entries_df.select("*", _bucket_expr(manifest)).hint("rebalance", "bucket")


def _write_partitioned(sorted_df: DataFrame, path: str, *folders_by: str) -> None:
    with setting(sorted_df.sparkSession, _SPLIT_SETTING, _SPLIT_SIZE):
        sorted_df.write.options(**_FILE_OPTIONS).partitionBy(*folders_by).parquet(
            path, mode="append"
        )


def _bucket_expr(manifest: dict) -> Column:
    """Return the hash bucket of ``id``. Stations with a null id can never be updated, so they get their own bucket."""
    return F.expr(
        f"IF(id IS NULL, -1, pmod(xxhash64(id), {manifest['buckets']:d})) AS bucket"
    )
