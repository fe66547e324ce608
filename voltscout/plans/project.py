"""Jobs that read the fleet, sales and station CSV files from a project directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.text import base_name
from voltscout.operators.changes import STATION_VALUE_COLUMNS
from voltscout.operators.report import REPORT_SCHEMA, Provenance, Report
from voltscout.operators.states import build_default_aliases
from voltscout.sources import csv_files, exports, text_files
from voltscout.sources.layouts import FLEET, LAYOUTS, SALES, STATIONS, Layout
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables


def publish_report(
    spark: SparkSession,
    project_dir: str,
    output_dir: str | None = None,
    download_dir: str | None = None,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Publish the ``report`` as JSON and a multipart ``bundle`` of its source files, and return the report."""
    paths = _find_inputs(spark, project_dir, download_dir)
    output = Output.at(spark, output_dir)
    input_dfs = (
        csv_files.read_input(spark, path, layout) for layout, path in paths.items()
    )
    source_info = download_dir or project_dir, {
        layout.kind: path for layout, path in paths.items()
    }
    report_df = Report(*input_dfs, build_default_aliases(spark)).document(
        *source_info, provenance or Provenance()
    )
    dataset = output.versions("report")
    with dataset.publish() as version_dir:
        exports.write_json(report_df, version_dir)

    parts_df = text_files.read_binary_parts(spark, list(paths.values()))
    contents_df = parts_df.selectExpr(
        f"{base_name('file')} AS file_name", "file AS file_path", "part", "content"
    )
    exports.publish_bundle(contents_df, output.versions("bundle"))
    return exports.read_json(spark, dataset.current_path(), REPORT_SCHEMA)


def import_project(
    spark: SparkSession,
    project_dir: str,
    data_dir: str,
    download_dir: str | None = None,
) -> None:
    """Write the three inputs and the state alias lookup as raw Parquet tables in a new data directory."""
    paths = _find_inputs(spark, project_dir, download_dir)
    tables = Tables(spark, data_dir)
    for layout in (FLEET, SALES):
        csv_files.read_input(spark, paths[layout], layout).write.parquet(
            tables.path(layout.table)
        )
    stations_df = csv_files.read_input(
        spark, paths[STATIONS], STATIONS, optional=STATION_VALUE_COLUMNS
    )
    # IDs are stored as BIGINT, so hash any ID that cannot be cast.
    numeric_id_expr = (
        "IF(id IS NULL, NULL, coalesce(try_cast(id AS BIGINT), xxhash64(id))) AS id"
    )
    stations_df.selectExpr(numeric_id_expr, *STATION_VALUE_COLUMNS).write.parquet(
        tables.path(STATIONS.table)
    )
    build_default_aliases(spark).coalesce(1).write.parquet(tables.path("state_aliases"))


def _find_inputs(
    spark: SparkSession, project_dir: str, download_dir: str | None
) -> dict[Layout, str]:
    return {
        layout: csv_files.find_input(spark, layout.file_name, project_dir, download_dir)
        for layout in LAYOUTS
    }
