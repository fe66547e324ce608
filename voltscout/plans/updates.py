"""Jobs that update tables incrementally and derive history from the station change feed.

Streaming queries stop after processing all available data. When rerun with the same ``output_dir``,
they resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import changes, cleaning
from voltscout.sources.outputs import Output
from voltscout.sources.station_store import StationStore
from voltscout.sources.tables import Tables
from voltscout.streaming import ingest, sales, stations
from voltscout.streaming.feeds import run_available_now, read_table_stream


def station_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``station_history``, an SCD Type 2 table of cleaned station versions and their validity intervals."""
    tables = Tables(spark, data_dir)
    versions_df = changes.versions(tables.stations, tables.raw("station_updates"))
    history_df = cleaning.clean_stations(
        versions_df, tables.aliases, keep=["update_id", "valid_from", "valid_to"]
    )
    return Output.at(spark, output_dir).versions("station_history").write(history_df)


def state_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Brazilian state ranking as of the end of each month."""
    tables = Tables(spark, data_dir)
    return changes.rank_states_by_month(
        tables.stations, tables.raw("station_updates"), tables.aliases
    )


def stations_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the station table, apply its change feed and return the updated table."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    run_available_now(
        stations.apply_updates(
            read_table_stream(tables, "station_updates", output),
            tables.stations,
            output,
        )
    )
    return StationStore(output).stations()


def stream_state_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the state ranking from the station change feed and return the latest ranking."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    updates_df = read_table_stream(tables, "station_updates", output)
    run_available_now(
        stations.rank_states(updates_df, tables.stations, tables.aliases, output)
    )
    return stations.read_latest_ranking(output, tables.aliases)


def stream_station_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count station changes per day, dropping duplicate events and counting late events separately."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    run_available_now(
        stations.count_activity(
            read_table_stream(tables, "station_updates", output), output
        )
    )
    return output.versions("daily").read(schema=stations.DAILY_SCHEMA)


def stream_state_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate yearly units by state and manufacturer from the sales sheet stream."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    run_available_now(
        sales.aggregate_sales_by_state(
            read_table_stream(tables, "sales_sheets", output), tables.towns, output
        )
    )
    return output.versions("state_sales").read(schema=sales.TOTALS_SCHEMA)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each landed CSV file once, quarantine invalid files and return the load log."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    run_available_now(
        ingest.load_files(read_table_stream(tables, "landed_files", output), output)
    )
    return output.batches("load_log").read(ingest.LOAD_LOG_SCHEMA).drop("batch")


def stream_grid_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract fleet records from the snapshot stream and return all records written so far."""
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    run_available_now(
        ingest.ingest_grid_rows(
            read_table_stream(tables, "grid_snapshots", output), output
        )
    )
    return output.batches("records").read(ingest.RECORDS_SCHEMA).drop("batch")
