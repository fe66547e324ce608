"""Jobs that process the scraper's HTML snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import named_columns
from voltscout.operators import scrapes
from voltscout.sources import exports, html_grid
from voltscout.sources.layouts import FLEET
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables
from voltscout.workspace import checkpoint


def html_grid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML markup of each grid row in each snapshot."""
    grid_rows_df = html_grid.extract_grid_rows(
        Tables(spark, data_dir).snapshots, ["run_id", "snapshot_id"]
    )
    return grid_rows_df.filter("markup IS NOT NULL").drop("cells")


def snapshot_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate grid rows per scrape run and count their occurrences across overlapping snapshots."""
    agg_exprs = named_columns(sightings="count(DISTINCT snapshot_id, position)")
    return html_grid_rows(spark, data_dir).groupBy("run_id", "markup").agg(*agg_exprs)


def html_grid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw fleet records from each snapshot, without deduplicating across snapshots."""
    return scrapes.extract_records(Tables(spark, data_dir).snapshots).drop("row_key")


def fleet_grid_harvest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each scrape run's raw fleet records and write them to ``harvest`` as CSV, partitioned by run."""
    records_df = checkpoint(scrapes.harvest(Tables(spark, data_dir).snapshots))
    with Output.at(spark, output_dir).versions("harvest").publish() as version_dir:
        exports.write_csv_per_group(
            records_df.toDF("run_id", *FLEET.required), version_dir, ["run_id"]
        )
    return records_df


def scrape_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scrape run reached the end of its grid, with counts of rows seen, deduplicated and kept."""
    return scrapes.audit_runs(Tables(spark, data_dir).snapshots)


def scrape_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models added, removed or changed between consecutive complete scrapes of a listing."""
    return scrapes.diff_consecutive_runs(Tables(spark, data_dir).snapshots)


def fleet_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scraped record for each model into the ``fleet`` table, creating it on the first run."""
    tables = Tables(spark, data_dir)
    fleet_output = Output.at(spark, output_dir).versions("fleet")
    existing_df = (
        fleet_output.read()
        if fleet_output.latest() >= 0
        else fleet_output.write(tables.fleet)
    )
    return fleet_output.write(scrapes.upsert_into_fleet(existing_df, tables.snapshots))
