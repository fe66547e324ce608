"""Streaming jobs that parse incoming files and snapshots into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltscout.operators import scrapes
from voltscout.sources import landed
from voltscout.sources.layouts import LAYOUTS
from voltscout.sources.outputs import Output
from voltscout.streaming.feeds import foreach_batch, foreach_deduplicated_batch
from voltscout.workspace import cached

RECORDS_SCHEMA = "run_id bigint, " + ", ".join(
    f"{name} string" for name in scrapes.RECORD_COLUMNS
)
LOAD_LOG_SCHEMA = "file_id bigint, kind string, outcome string, records bigint"


def ingest_grid_rows(snapshots: DataFrame, output: Output) -> DataStreamWriter:
    """Deduplicate grid rows within each run and append them to ``records``.

    Late snapshots are never dropped. The deduplication state stores each row's hash and cell values,
    not its markup.
    """
    records_df = scrapes.extract_records(snapshots).drop("snapshot_id")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.batches("records").append(batch_df.drop("row_key"), batch_id)

    return foreach_deduplicated_batch(
        records_df, records_df.columns, output, append_batch
    )


def load_files(files: DataFrame, output: Output) -> DataStreamWriter:
    """Append records to ``fleet``, ``sales`` and ``stations``, and rejected files to ``quarantine``.

    ``load_log`` is written last, so any file it lists has already been written to its target table.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(landed.parse_files(batch_df)) as parsed_df:
            for layout in LAYOUTS:
                output.batches(layout.kind).append(
                    landed.records(parsed_df, layout), batch_id
                )
            rejected_df = landed.rejected(
                parsed_df, ["delivery_id", "landed_at", "file_text"]
            )
            output.batches("quarantine").append(rejected_df, batch_id)
            output.batches("load_log").append(landed.load_log(parsed_df), batch_id)

    return foreach_batch(files, output, load_batch)
