"""Helpers for reading tables as streams and running streaming queries over the available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltscout.functions.sql import named_columns
from voltscout.operators.changes import STATION_VALUE_COLUMNS
from voltscout.operators.cleaning import MONTHS
from voltscout.operators.groups import Keys
from voltscout.sources import filesystem
from voltscout.sources.outputs import Output, VersionedOutput
from voltscout.sources.tables import Tables
from voltscout.workspace import cached

TARGET_BATCH_COUNT = 3
MAX_BATCH_BYTES = 8 * 2**30

_CHUNK_ROWS = 1_000_000


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


# Schemas of the tables that can be read as streams.
SCHEMAS = {
    "station_updates": "update_id bigint, id bigint, change_kind string, changed_at timestamp_ntz, "
    f"published_at timestamp_ntz, {_string_columns_ddl(*STATION_VALUE_COLUMNS)}",
    "sales_sheets": f"sheet_id bigint, town_id bigint, {_string_columns_ddl('fabricante', 'ano', *MONTHS, 'total')}",
    "landed_files": "file_id bigint, delivery_id bigint, file_path string, landed_at timestamp_ntz, file_text string",
    "grid_snapshots": "snapshot_id bigint, run_id bigint, grid_id bigint, captured_at timestamp_ntz, "
    "scroll_top bigint, html string",
}


def read_table_stream(
    tables: Tables,
    name: str,
    output: Output,
    batches: int = TARGET_BATCH_COUNT,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet table as a stream. Each micro-batch has one file, or several totaling at most ``batch_bytes``.

    A small backlog is still split into about ``batches`` micro-batches; pass 1 for a long-running stream.
    A directory is streamed in place, even if empty, so files that arrive later are picked up. The file source
    can neither monitor nor split a single file, so the first run writes a multi-file copy to ``output``.
    """
    spark, path = output.spark, tables.path(name)
    if filesystem.is_file(spark, path):
        path = _split_table_once(
            tables.raw(name),
            filesystem.get_modification_time(spark, path),
            output.versions("feed"),
            batches,
        )
    target_batch_bytes = (
        math.ceil(filesystem.get_total_bytes(spark, path) / batches)
        if batches > 1
        else 0
    )
    max_bytes_per_trigger = min(target_batch_bytes or batch_bytes, batch_bytes)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )


def _split_table_once(
    df: DataFrame,
    modified_at: int,
    feed_output: VersionedOutput,
    target_file_count: int,
) -> str:
    if feed_output.latest() < 0:
        with feed_output.publish(modified_at) as staging_path:
            df.write.option(
                "maxRecordsPerFile",
                min(math.ceil(df.count() / target_file_count), _CHUNK_ROWS),
            ).parquet(staging_path)
    elif feed_output.latest() != modified_at:
        raise ValueError(
            "The feed's file changed after the stream began; to add data, make the feed a folder"
        )
    return feed_output.path(modified_at)


def foreach_batch(
    stream_df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID, checkpointing to ``output``."""
    return stream_df.writeStream.option(
        "checkpointLocation", output.path("progress")
    ).foreachBatch(process_batch)


def foreach_deduplicated_batch(
    stream_df: DataFrame,
    group_keys: Keys,
    output: Output,
    process_batch: Callable[[DataFrame, int], None],
    **aggregations: str,
) -> DataStreamWriter:
    """Like ``foreach_batch``, but pass one row per key not seen in an earlier batch, with its ``aggregations``.

    Unlike ``dropDuplicates``, a stateful aggregation combines map-side before the shuffle, so hot keys do not
    cause skew. There is no watermark, because a duplicate may arrive arbitrarily late.
    """
    # In a stream, current_timestamp() is the batch timestamp, which stays the same when the batch is replayed.
    timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS _seen_at")
    aggregated_df = timestamped_df.groupBy(*group_keys).agg(
        *named_columns(_is_new="min(_seen_at) = max(_seen_at)", **aggregations)
    )

    def process_new_keys(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("_is_new").drop("_is_new")) as new_keys_df:
            # Spark commits state only if the batch is fully consumed, so force that even when a replay skips its writes.
            new_keys_df.count()
            process_batch(new_keys_df, batch_id)

    return foreach_batch(aggregated_df, output, process_new_keys).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until all currently available data is processed."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def add_to_totals(
    totals: VersionedOutput,
    increments_df: DataFrame,
    group_keys: Keys,
    version: int,
    keep: str = "true",
) -> DataFrame:
    """Publish ``version`` as the previous totals plus ``increments_df``, so a replayed batch is not double-counted.

    Only totals that satisfy the SQL predicate ``keep`` are retained.
    """
    if version > 0:
        increments_df = increments_df.unionByName(
            totals.read(version - 1, increments_df.schema)
        )
    sum_exprs = {
        name: f"sum({name})" for name in increments_df.columns if name not in group_keys
    }
    return totals.write(
        increments_df.groupBy(*group_keys)
        .agg(*named_columns(**sum_exprs))
        .filter(keep),
        version,
    )
