"""Jobs that clean entire raw tables or individual columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions import cells
from voltscout.functions.sql import named_columns
from voltscout.operators import cleaning, states
from voltscout.sources.tables import Tables


def prepare_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet with typed model, manufacturer, quantity and market share columns."""
    return Tables(spark, data_dir).fleet


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet sales rows that have a valid year, with numeric months and a non-null total."""
    return Tables(spark, data_dir).outlet_sales


def prepare_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worldwide station list with typed columns and canonical state names."""
    tables = Tables(spark, data_dir)
    return cleaning.clean_stations(tables.stations, tables.aliases)


def filter_country(
    spark: SparkSession, data_dir: str, country: str = cleaning.BRAZIL
) -> DataFrame:
    """Return the cleaned stations of one country, pushing the country filter down to the scan."""
    tables = Tables(spark, data_dir)
    return cleaning.clean_stations(
        cleaning.filter_by_country(tables.stations, country), tables.aliases
    )


def drop_invalid_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw sales rows without a valid year, such as footers and notes, and add a numeric year."""
    return cleaning.filter_dated_rows(Tables(spark, data_dir).raw("sales_sheets"))


def backfill_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated sales row's stated total, month sum and final total, which falls back to the month sum."""
    dated_sales = drop_invalid_years(spark, data_dir)
    return cleaning.parse_sales_numbers(dated_sales, ["sheet_id", "year"]).selectExpr(
        "sheet_id",
        "year",
        "stated_total",
        "month_sum",
        "total",
        "stated_total IS NULL AS backfilled",
    )


def parse_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw market share in the fleet with its parsed percentage."""
    value_counts = _count_spellings(
        Tables(spark, data_dir).raw("vehicle_fleet"), "marketshare"
    )
    return value_counts.selectExpr(
        "*", f"{cells.parse_percentage('marketshare')} AS market_share"
    )


def parse_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw fast-charge flag, whether it counts as fast and whether it parses as a boolean."""
    return _count_spellings(Tables(spark, data_dir).stations, "is_fast_dc").selectExpr(
        "*",
        f"{cleaning.IS_FAST} AS is_fast",
        f"{cells.parse_boolean('is_fast_dc')} IS NOT NULL AS readable",
    )


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw country and city pair in the station list with its cleaned values."""
    return _count_spellings(
        Tables(spark, data_dir).stations, "country_code", "city"
    ).selectExpr(
        "*",
        f"{cleaning.COUNTRY} AS clean_country_code",
        f"{cleaning.CITY} AS clean_city",
    )


def normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct state spelling with its canonical name and the rule that matched it."""
    tables = Tables(spark, data_dir)
    return states.count_state_spellings(tables.stations, tables.aliases).selectExpr(
        "state_province AS raw_state", "state", "matched_by", "n_rows"
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state spellings missing from the alias lookup, with their title-case fallback names."""
    return (
        normalize_states(spark, data_dir)
        .filter("matched_by = 'title'")
        .drop("matched_by")
    )


def state_alias_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Suggest the closest state name for each Brazilian state spelling missing from the alias lookup."""
    tables = Tables(spark, data_dir)
    return states.suggest_aliases(tables.brazilian_stations, tables.aliases, max_edits)


def text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct city spelling with its accent-free match key and that key's most frequent spelling."""
    return states.count_city_spellings(Tables(spark, data_dir).stations)


def _count_spellings(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(*named_columns(n_rows="count(*)"))
