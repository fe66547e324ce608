"""Growth and seasonality metrics computed from cleaned sales rows with one column per month.

Months are aggregated in wide format and only then unpivoted, so a shuffle moves one row where the
long format would move twelve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.numeric import (
    round_half_even,
    percent_change,
    percent_of,
    row_sum,
    round_two_decimals,
)
from voltscout.functions.sql import identifier, literals, named_columns
from voltscout.operators.cleaning import MONTHS, YEAR, parse_sales_numbers
from voltscout.operators.groups import (
    Keys,
    first_row_per_group,
    with_running_window,
    with_group_aggregates,
)
from voltscout.workspace import checkpoint


def aggregate_by_month(
    sales: DataFrame, by: Keys, agg_func: str = "sum", months: Sequence[str] = MONTHS
) -> DataFrame:
    """Return one row per group with ``month_units``, an array of one aggregate per month column."""
    month_aggs = ", ".join(f"{agg_func}({identifier(month)})" for month in months)
    return sales.groupBy(*by).agg(
        *named_columns(
            month_units=f"CAST(array({month_aggs}) AS ARRAY<DOUBLE>)", n_rows="count(*)"
        )
    )


def explode_months(wide_df: DataFrame, id_columns: Keys) -> DataFrame:
    """Explode ``month_units`` into rows of 1-based ``month_idx`` and ``units``."""
    return wide_df.selectExpr(
        *id_columns, "posexplode(month_units) AS (place, units)"
    ).selectExpr(*id_columns, "place + 1 AS month_idx", "units")


def get_yearly_units(sales: DataFrame, by: Keys = ()) -> DataFrame:
    """Return each row's year and rounded ``units``. Duplicate years are not merged and gaps are not filled."""
    return sales.selectExpr(*by, "year", f"{round_half_even('total')} AS units")


def filter_complete_years(sales: DataFrame, by: Keys = ()) -> DataFrame:
    """Drop the rows of the latest year, which is still being reported."""
    return (
        with_group_aggregates(sales, by, last_year="max(year)")
        .filter("year < last_year")
        .drop("last_year")
    )


def compute_yearly_growth(sales: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the yearly series with the percentage ``growth`` over the previous row.

    Growth is null for the first row and when the previous value is 0.
    """
    series = with_running_window(
        get_yearly_units(sales, by), ["year", "units"], by, previous={"before": "units"}
    )
    growth = round_two_decimals(percent_change("units", "before"))
    return series.selectExpr(
        *by, "int(rank) AS position", "year", "units", f"{growth} AS growth"
    )


def compute_compound_growth(sales: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute the compound growth rate (CAGR) from the first to the last yearly total, in percent.

    Each row counts as one period. The rate is 0 with fewer than two rows or a non-positive start,
    and null where it would require the root of a negative number.
    """
    endpoint_aggs = named_columns(
        periods="count(*)", first="min((year, units))", last="max((year, units))"
    )
    rate = round_two_decimals(
        "(pow(last.units / first.units, 1 / (periods - 1)) - 1) * 100"
    )
    return (
        get_yearly_units(sales, by)
        .groupBy(*by)
        .agg(*endpoint_aggs)
        .selectExpr(
            *by,
            "periods",
            "first.year AS first_year",
            "last.year AS last_year",
            "first.units AS first_units",
            "last.units AS last_units",
            f"IF(periods < 2 OR first.units <= 0, 0D, nanvl({rate}, NULL)) AS cagr",
        )
    )


def compute_month_totals(
    sales: DataFrame, by: Keys = (), months: Sequence[str] = MONTHS
) -> DataFrame:
    """Return each month's rounded total ``units`` across all years, or 0 if all its values are null."""
    return explode_months(aggregate_by_month(sales, by, months=months), by).selectExpr(
        *by,
        "month_idx",
        f"string(element_at(array({literals(months)}), month_idx)) AS month",
        f"{round_half_even('coalesce(units, 0D)')} AS units",
    )


def best_month(month_totals: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the top month in the output of ``compute_month_totals``, breaking ties by earliest month."""
    return first_row_per_group(month_totals, [F.desc("units"), "month_idx"], by)


def find_peak_months(raw_sales: DataFrame, by: Keys) -> DataFrame:
    """Return the peak month of each group of raw rows, including groups with no valid year."""
    parsed = parse_sales_numbers(raw_sales, [*by, f"{YEAR} IS NOT NULL AS dated"])
    month_sums = (
        round_half_even(f"coalesce(sum(IF(dated, {month}, NULL)), 0D)")
        for month in MONTHS
    )
    return (
        parsed.groupBy(*by)
        .agg(*named_columns(sums=f"array({', '.join(month_sums)})"))
        .selectExpr(
            *by,
            "int(array_position(sums, array_max(sums))) AS month_idx",
            "array_max(sums) AS units",
        )
        .selectExpr(
            *by,
            "month_idx",
            f"element_at(array({literals(MONTHS)}), month_idx) AS month",
            "units",
        )
    )


def build_monthly_series(sales: DataFrame, by: Keys) -> DataFrame:
    """Return units per reported month, with rolling 12-month and cumulative sums.

    Rows are pre-aggregated, so the window has one row per calendar month however many sheets a group has.
    """
    reported = explode_months(
        aggregate_by_month(sales, [*by, "year"]), [*by, "year"]
    ).filter("units IS NOT NULL")
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY year * 12L + month_idx"
    return reported.selectExpr(
        "*",
        f"sum(units) OVER ({window_spec} RANGE 11 PRECEDING) AS rolling_units",
        f"sum(units) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS cumulative_units",
    )


def seasonal_index(sales: DataFrame, by: Keys) -> DataFrame:
    """Compute the mean ratio of each month to its year's monthly average, over complete years with sales."""
    complete_years = sales.selectExpr(
        "*", f"explode(array({' + '.join(MONTHS)})) AS sold"
    ).filter("sold > 0")
    ratios = complete_years.selectExpr(
        *by, *(f"{month} / (sold / 12) AS {month}" for month in MONTHS)
    )
    return explode_months(
        aggregate_by_month(ratios, by, "avg"), [*by, "n_rows"]
    ).selectExpr(*by, "month_idx", "units AS seasonal_index", "n_rows")


def compute_manufacturer_shares(sales: DataFrame) -> DataFrame:
    """Compute each manufacturer's yearly share, rank and share change from the previous calendar year."""
    totals = checkpoint(
        sales.groupBy("year", "manufacturer").agg(*named_columns(units="sum(total)"))
    )
    shares = (
        with_group_aggregates(totals, ["year"], all_units="sum(units)")
        .filter("manufacturer IS NOT NULL")
        .selectExpr(
            "year",
            "manufacturer",
            "units",
            f"{percent_of('units', 'all_units')} AS share",
        )
    )
    prior_year_window = "PARTITION BY manufacturer ORDER BY bigint(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return with_running_window(
        shares, [F.desc("units"), "manufacturer"], ["year"]
    ).selectExpr(
        *shares.columns,
        "int(rank) AS rank",
        f"share - max(share) OVER ({prior_year_window}) AS share_change",
    )


def compute_year_to_date(sales: DataFrame) -> DataFrame:
    """Compare each town's year-to-date sales with the same period of the previous year.

    The period ends at the latest month reported anywhere in the data.
    """
    last_month = "array_max(transform(month_units, (units, place) -> IF(units IS NULL, NULL, place + 1)))"
    yearly = aggregate_by_month(sales, ["town_id", "year"]).selectExpr(
        "*", f"{last_month} AS month"
    )
    ytd_sales = (
        with_group_aggregates(
            checkpoint(yearly),
            latest="max((year, month)) FILTER (WHERE month IS NOT NULL)",
        )
        .filter("town_id IS NOT NULL AND bigint(latest.year) - year IN (0, 1)")
        .selectExpr(
            "town_id",
            "year = latest.year AS is_latest",
            "latest.year AS year",
            "latest.month AS through_month",
            f"aggregate(slice(month_units, 1, latest.month), 0D, (a, b) -> {row_sum('ab')}) AS sold",
        )
    )
    return (
        ytd_sales.groupBy("town_id", "year", "through_month")
        .agg(
            *named_columns(
                units="sum(IF(is_latest, sold, 0D))",
                previous_units="sum(IF(is_latest, 0D, sold))",
            )
        )
        .selectExpr("*", f"{percent_change('units', 'previous_units')} AS growth")
    )


def check_sheets(raw_sales: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Count, per raw sheet, the rows and years that would distort its growth metrics."""
    year_aggs = named_columns(
        n_rows="count(*)",
        backfilled="count_if(year IS NOT NULL AND stated_total IS NULL)",
        mismatched=f"count_if(year IS NOT NULL AND abs(stated_total - month_sum) > {tolerance:f})",
    )
    sheet_aggs = named_columns(
        n_rows="sum(n_rows)",
        dropped_rows="sum(IF(year IS NULL, n_rows, 0))",
        backfilled_rows="sum(backfilled)",
        mismatched_rows="sum(mismatched)",
        repeated_years="count_if(year IS NOT NULL AND n_rows > 1)",
        skipped_years="coalesce(1L + max(year) - min(year) - count(year), 0)",
    )
    parsed = parse_sales_numbers(raw_sales, ["sheet_id", f"{YEAR} AS year"])
    return (
        parsed.groupBy("sheet_id", "year")
        .agg(*year_aggs)
        .groupBy("sheet_id")
        .agg(*sheet_aggs)
    )
