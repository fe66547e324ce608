"""Jobs that ingest landed CSV files and export full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import deliveries
from voltscout.operators.groups import spread
from voltscout.plans import ranking
from voltscout.sources import exports, landed
from voltscout.sources.layouts import FLEET, SALES, STATIONS, Layout
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables
from voltscout.workspace import checkpoint


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the records of all landed fleet files and write ``rejected_fleet_files``."""
    return _scan_records(spark, data_dir, output_dir, FLEET)


def csv_scan_pruned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the six required columns of all landed station files and write ``rejected_stations_files``."""
    return _scan_records(spark, data_dir, output_dir, STATIONS)


def sales_file_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the dated rows of all landed sales files, whose month columns may vary; write ``rejected_sales_files``."""
    return _scan_records(spark, data_dir, output_dir, SALES)


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalized column names of each landed fleet and sales file."""
    parsed_df = landed.parse_files(
        landed.filter_files_by_layout(
            Tables(spark, data_dir).landed_files, [FLEET, SALES]
        )
    )
    return parsed_df.selectExpr(
        "file_id", "posexplode(arrays_zip(raw_header, header))"
    ).selectExpr(
        "file_id",
        "pos + 1 AS position",
        "col.raw_header AS raw_name",
        "col.header AS name",
    )


def source_fallback_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the input files of each delivery and write ``missing_inputs`` with the locations searched."""
    inputs_df = checkpoint(
        deliveries.select_inputs(Tables(spark, data_dir).landed_files)
    )
    Output.at(spark, output_dir).versions("missing_inputs").write(
        deliveries.missing_inputs(inputs_df)
    )
    return inputs_df


def delivery_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each delivery's KPIs from its raw files; a failed delivery does not block the others.

    Publishes ``deliveries`` with ``reports`` and ``failures`` JSON directories. Results are upserted by
    ``delivery_id``: a reprocessed delivery replaces its previous result, and all others are retained.
    """
    tables = Tables(spark, data_dir)
    dataset = Output.at(spark, output_dir).versions("deliveries")
    results_df = merged_df = checkpoint(
        deliveries.report_deliveries(tables.landed_files, tables.aliases)
    )
    if dataset.latest() >= 0:
        previous_df = exports.read_json(
            spark, f"{dataset.current_path()}/*", results_df.schema
        )
        merged_df = results_df.unionByName(
            previous_df.join(results_df, "delivery_id", "left_anti")
        )
    failures_df = merged_df.filter("outcome <> 'ok'").select(
        "delivery_id", "outcome", "source_files", "problems"
    )
    with dataset.publish() as version_dir:
        exports.write_json(
            merged_df.filter("outcome = 'ok'").drop("problems"),
            f"{version_dir}/reports",
        )
        exports.write_json(failures_df, f"{version_dir}/failures")
    return results_df.drop("source_files", "problems")


def source_audit_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a ``bundle`` of exact, compressed copies of all consumed files, and return its manifest."""
    files_df = Tables(spark, data_dir).landed_files
    contents_df = deliveries.get_consumed_files(
        files_df, checkpoint(deliveries.select_inputs(files_df))
    ).selectExpr(
        "delivery_id",
        "file_name",
        "file_id",
        "file_path",
        "binary(file_text) AS content",
    )
    return exports.publish_bundle(
        contents_df, Output.at(spark, output_dir).versions("bundle")
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw fleet as ``fleet_csv`` in the input layout and read it back; skip the write if it is empty."""
    fleet_df = (
        Tables(spark, data_dir)
        .raw("vehicle_fleet")
        .select(*(name.lower() for name in FLEET.required))
    )
    if fleet_df.isEmpty():
        return fleet_df
    dataset = Output.at(spark, output_dir).versions("fleet_csv")
    with dataset.publish() as version_dir:
        exports.write_csv(fleet_df.toDF(*FLEET.required), version_dir)
    return exports.read_csv(spark, dataset.current_path(), fleet_df.schema)


def csv_sink_semicolon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full cleaned fleet as the semicolon-delimited ``fleet_sheet`` and read it back."""
    fleet_df = Tables(spark, data_dir).fleet
    dataset = Output.at(spark, output_dir).versions("fleet_sheet")
    with dataset.publish() as version_dir:
        exports.write_csv(
            fleet_df.toDF(*exports.MODEL_HEADER), version_dir, separator=";"
        )
    return exports.read_csv(
        spark, dataset.current_path(), fleet_df.schema, separator=";"
    )


def json_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the scores of all states to ``state_scores`` as JSON and read them back."""
    scores_df = ranking.state_score(spark, data_dir)
    dataset = Output.at(spark, output_dir).versions("state_scores")
    with dataset.publish() as version_dir:
        exports.write_json(scores_df, version_dir)
    return exports.read_json(spark, dataset.current_path(), scores_df.schema)


def _scan_records(
    spark: SparkSession, data_dir: str, output_dir: str | None, layout: Layout
) -> DataFrame:
    parsed_df = landed.parse_and_materialize(
        spread(
            landed.filter_files_by_layout(
                Tables(spark, data_dir).landed_files, [layout]
            )
        )
    )
    Output.at(spark, output_dir).versions(f"rejected_{layout.kind}_files").write(
        landed.rejected(parsed_df)
    )
    return landed.records(parsed_df, layout)
