"""Jobs that analyze the sales sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscout.operators import market, prediction, quality, sales, sketches
from voltscout.operators.groups import with_running_window, union_by_name, top_k
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables
from voltscout.workspace import checkpoint

_SHEET = ["sheet_id"]


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per sheet and year, rounded to integers."""
    return sales.get_yearly_units(Tables(spark, data_dir).outlet_sales, _SHEET)


def drop_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly outlet totals, excluding the latest year because it is incomplete."""
    return sales.filter_complete_years(
        Tables(spark, data_dir).outlet_sales.select(*_SHEET, "year", "total")
    )


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's yearly sales with growth relative to the previous row."""
    return sales.compute_yearly_growth(Tables(spark, data_dir).outlet_sales, _SHEET)


def sales_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sheet's compound annual growth rate (CAGR) between its first and last yearly totals."""
    return sales.compute_compound_growth(Tables(spark, data_dir).outlet_sales, _SHEET)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by town and calendar month across all years."""
    return sales.compute_month_totals(Tables(spark, data_dir).outlet_sales, ["town_id"])


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's peak calendar month, for capacity planning."""
    return sales.find_peak_months(Tables(spark, data_dir).raw("sales_sheets"), _SHEET)


def monthly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly sales time series per town, with rolling 12-month and cumulative sums."""
    return sales.build_monthly_series(
        Tables(spark, data_dir).outlet_sales.filter("town_id IS NOT NULL"), ["town_id"]
    )


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's monthly seasonal index from complete years only."""
    manufacturer_sales_df = Tables(spark, data_dir).outlet_sales.filter(
        "manufacturer IS NOT NULL"
    )
    return sales.seasonal_index(manufacturer_sales_df, ["manufacturer"])


def manufacturer_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's yearly market share, rank and year-over-year change in share."""
    return sales.compute_manufacturer_shares(Tables(spark, data_dir).outlet_sales)


def year_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's year-to-date sales with the same months of the previous year."""
    return sales.compute_year_to_date(Tables(spark, data_dir).outlet_sales)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of outlet totals for each year."""
    return sketches.estimate_yearly_quantiles(Tables(spark, data_dir).outlet_sales)


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's monthly sales forecast for the current year, alongside reported actuals."""
    return prediction.forecast_sales(Tables(spark, data_dir).outlet_sales)


def sales_trends_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` manufacturers and models by units, and national sales for complete years.

    Also writes a preview and a column profile of both inputs, and the fleet's distinct manufacturer and model names.
    """
    tables = Tables(spark, data_dir)
    output = Output.at(spark, output_dir)
    for table_name in ("vehicle_fleet", "national_sales"):
        raw_df = tables.raw(table_name)
        output.versions(f"{table_name}_preview").write(quality.preview(raw_df))
        output.versions(f"{table_name}_profile").write(quality.profile_columns(raw_df))

    unpivoted_df = tables.fleet.unpivot(
        "quantity", ["manufacturer", "model"], "section", "label"
    )
    totals_df = checkpoint(market.sum_units_by(unpivoted_df, "section", "label"))
    output.versions("distinct_names").write(totals_df.drop("units"))
    top_sellers_df = top_k(
        totals_df.filter("label IS NOT NULL"),
        k,
        [F.desc("units"), "label"],
        ["section"],
    )
    yearly_df = with_running_window(
        sales.filter_complete_years(tables.national_sales), ["year", "total"]
    ).selectExpr("'year' AS section", "rank", "string(year) AS label", "total AS units")
    return union_by_name(
        [market.with_scaled_units(top_sellers_df, ["section"]), yearly_df]
    ).selectExpr("section", "int(rank) AS position", "label", "units", "scaled")
