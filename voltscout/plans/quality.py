"""Jobs that profile and validate the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import literal, named_columns
from voltscout.operators import quality, sales
from voltscout.operators.cleaning import MONTHS
from voltscout.operators.groups import union_by_name
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables

# String columns expected to contain numeric values, by table.
NUMERIC_COLUMNS = {
    "vehicle_fleet": ("quantidade",),
    "sales_sheets": ("ano", *MONTHS, "total"),
    "charging_stations": ("latitude", "longitude", "power_kw"),
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the report's three input tables: row counts, column types and non-missing value counts."""
    tables = Tables(spark, data_dir)
    table_names = ("vehicle_fleet", "national_sales", "charging_stations")
    return _union_with_table_name(
        {name: quality.profile_columns(tables.raw(name)) for name in table_names}
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, missing and invalid values in each of the ``NUMERIC_COLUMNS``."""
    tables = Tables(spark, data_dir)
    return _union_with_table_name(
        {
            name: quality.profile_numeric_columns(tables.raw(name), columns)
            for name, columns in NUMERIC_COLUMNS.items()
        }
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct manufacturers and models in the fleet."""
    return quality.get_distinct_values(
        Tables(spark, data_dir).raw("vehicle_fleet"), ["fabricante", "modelo"]
    )


def preview_rows(
    spark: SparkSession, data_dir: str, table: str = "vehicle_fleet", n: int = 5
) -> DataFrame:
    """Preview the first ``n`` rows of a raw table."""
    return quality.preview(Tables(spark, data_dir).raw(table), n)


def sales_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows, missing or mismatched totals, and duplicate or skipped years per sales sheet."""
    return sales.check_sheets(Tables(spark, data_dir).raw("sales_sheets"))


def station_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw stations to ``checked``, partitioned by ``verdict``, and count rows per set of violations."""
    tables = Tables(spark, data_dir)
    dataset = Output.at(spark, output_dir).versions("checked")
    checked_df = quality.with_rule_violations(tables.stations, tables.aliases)
    verdict_expr = f"IF(reasons = {literal(quality.NO_VIOLATIONS)}, 'accepted', 'quarantine') AS verdict"
    with dataset.publish() as version_dir:
        checked_df.selectExpr("*", verdict_expr).write.partitionBy("verdict").parquet(
            version_dir
        )
    published_df = spark.read.schema(checked_df.schema).parquet(dataset.current_path())
    return published_df.groupBy("reasons").agg(*named_columns(n_rows="count(*)"))


def _union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in dfs_by_table.items()
    )
