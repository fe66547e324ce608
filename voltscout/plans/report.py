"""Jobs that assemble, publish and export the report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import market, report, scoring
from voltscout.operators.report import REPORT_SCHEMA, Provenance, Report
from voltscout.plans import ranking
from voltscout.sources import exports
from voltscout.sources.layouts import LAYOUTS
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables

# Default report timestamp for the display-formatted fleet.
ISSUED_AT = datetime(2026, 8, 3, 14, 5, 9, tzinfo=timezone.utc)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 fleet, sales and charging network KPIs as a single row."""
    return _build_report(Tables(spark, data_dir)).kpis()


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered data points for the five dashboard charts."""
    return _build_report(Tables(spark, data_dir)).chart_series()


def report_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the executive summary, five insights and four recommendations from the report metrics."""
    return _build_report(Tables(spark, data_dir)).narrative()


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    generated_at: datetime | None = None,
    dataset_slug: str | None = None,
    dataset_url: str | None = None,
    download_url: str | None = None,
) -> DataFrame:
    """Build the full report as one nested row. ``origin`` defaults to ``data_dir`` and ``generated_at`` to now."""
    tables = Tables(spark, data_dir)
    paths = {layout.kind: tables.path(layout.table) for layout in LAYOUTS}
    provenance = Provenance(
        origin, generated_at, dataset_slug, dataset_url, download_url
    )
    return _build_report(tables).document(data_dir, paths, provenance)


def report_json_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: str | None = None,
    generated_at: datetime | None = None,
    dataset_slug: str | None = None,
    dataset_url: str | None = None,
    download_url: str | None = None,
) -> DataFrame:
    """Publish the ``report`` output as JSON and read it back as the dashboard would."""
    report_df = analysis_report(
        spark, data_dir, origin, generated_at, dataset_slug, dataset_url, download_url
    )
    return _publish_report(report_df, Output.at(spark, output_dir), "report")


def dashboard_models_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = 12,
    report_path: str | None = None,
) -> DataFrame:
    """Export the report's top models to ``top_models`` as semicolon-delimited CSV and read them back.

    If ``report_path`` is not given, the report's model table is published first.
    """
    if not 1 <= limit <= market.TOP_MODELS:
        raise ValueError(
            f"The export holds 1 to {market.TOP_MODELS} models, not {limit}"
        )
    output = Output.at(spark, output_dir)
    if report_path:
        report_df = _read_report(spark, report_path)
    else:
        report_df = _publish_report_table(
            report.build_model_table(Tables(spark, data_dir).fleet),
            output,
            "report_models",
        )
    models_df = report_df.selectExpr(f"inline(slice(tables.top_models, 1, {limit:d}))")

    export = output.versions("top_models")
    with export.publish() as version_dir:
        exports.write_csv(
            models_df.toDF(*exports.MODEL_HEADER), version_dir, separator=";"
        )
    # The single report row produces one file, which is read by one task, so row order is preserved.
    exported_df = exports.read_csv(
        spark, export.current_path(), models_df.schema, separator=";"
    )
    return exported_df.selectExpr("int(monotonically_increasing_id()) + 1 AS rank", "*")


def dashboard_states_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_fast_rate: float = 40.0,
    report_path: str | None = None,
) -> DataFrame:
    """Export the ranked states that meet ``min_fast_rate`` to ``top_states`` as a JSON array and read them back.

    If ``report_path`` is not given, the report's state table is published first.
    """
    output = Output.at(spark, output_dir)
    if report_path:
        report_df = _read_report(spark, report_path)
    else:
        report_df = _publish_report_table(
            report.build_state_table(ranking.top_states(spark, data_dir)),
            output,
            "report_states",
        )
    ranked_df = report_df.selectExpr("posexplode(tables.top_states)").selectExpr(
        "pos + 1 AS rank", "col.*"
    )
    filtered_df = scoring.filter_by_fast_rate(ranked_df, min_fast_rate)

    export = output.versions("top_states")
    with export.publish() as version_dir:
        exports.write_json_array(filtered_df, version_dir, "rank")
    exported_df = exports.read_json(
        spark, export.current_path(), filtered_df.drop("rank").schema, indented=True
    )
    return exported_df.join(ranked_df.select("rank", "estado"), "estado").select(
        *ranked_df.columns
    )


def format_locale(
    spark: SparkSession, data_dir: str, generated_at: datetime = ISSUED_AT
) -> DataFrame:
    """Return the full fleet with numbers and the report timestamp formatted for the Brazilian locale."""
    return market.format_for_display(Tables(spark, data_dir).fleet, generated_at)


def _build_report(tables: Tables) -> Report:
    return Report(*(tables.raw(layout.table) for layout in LAYOUTS), tables.aliases)


def _read_report(spark: SparkSession, path: str) -> DataFrame:
    return exports.read_json(spark, path, REPORT_SCHEMA, indented=True)


def _publish_report(report_df: DataFrame, output: Output, name: str) -> DataFrame:
    versioned_output = output.versions(name)
    with versioned_output.publish() as version_dir:
        exports.write_json(report_df, version_dir)
    return _read_report(output.spark, versioned_output.current_path())


def _publish_report_table(table_df: DataFrame, output: Output, name: str) -> DataFrame:
    return _publish_report(table_df.selectExpr("struct(*) AS tables"), output, name)
