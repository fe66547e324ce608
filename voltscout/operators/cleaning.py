"""Clean raw string columns into typed fleet, sales and station records. Only distinct spellings are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscout.functions.cells import (
    isin_ignore_case,
    is_true,
    number,
    parse_percentage,
    null_if_missing,
    parse_year,
)
from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.numeric import row_sum
from voltscout.functions.sql import identifier, literal
from voltscout.functions.text import strip_whitespace
from voltscout.operators.groups import Keys
from voltscout.operators.states import resolve_states

BRAZIL = "BR"
UNKNOWN_CITY = "Nao informada"

# The month columns of a sales sheet, in calendar order.
MONTHS = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

# Station columns required by the ranking.
STATION_COLUMNS = (
    "id",
    "city",
    "country_code",
    "state_province",
    "power_kw",
    "is_fast_dc",
)

YEAR = parse_year("ano")
CITY = f"coalesce({strip_whitespace(null_if_missing('city'))}, {literal(UNKNOWN_CITY)})"
COUNTRY = f"upper({null_if_missing('country_code')})"
POWER = f"coalesce({number('power_kw')}, 0D)"
IS_FAST = is_true("is_fast_dc")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(columns: Sequence[str], required_columns: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    missing_columns = [name for name in required_columns if name not in columns]
    if missing_columns:
        raise MissingColumnsError(
            f"Missing required columns: {', '.join(missing_columns)}"
        )


def clean_fleet(raw_df: DataFrame, keep: Keys = ()) -> DataFrame:
    """Return typed fleet rows. Unparseable quantities become 0 and unparseable market shares become null."""
    return raw_df.selectExpr(
        *keep,
        f"{null_if_missing('modelo')} AS model",
        f"{null_if_missing('fabricante')} AS manufacturer",
        f"coalesce({number('quantidade')}, 0D) AS quantity",
        f"{parse_percentage('marketshare')} AS market_share",
    )


def filter_dated_rows(raw_df: DataFrame) -> DataFrame:
    """Add the parsed ``year`` and drop sales rows without one, such as footers and notes."""
    return raw_df.selectExpr("*", f"{YEAR} AS year").filter("year IS NOT NULL")


def get_month_columns(raw_df: DataFrame) -> list[str]:
    """Return the month columns of a single sales sheet: every column except the year and the total."""
    return [name for name in raw_df.columns if name not in ("ano", "total")]


def parse_sales_numbers(
    raw_df: DataFrame, keep: Keys = (), months: Sequence[str] = MONTHS
) -> DataFrame:
    """Parse the months and ``stated_total`` as numbers, and add ``month_sum`` and the effective ``total``."""
    month_columns = [identifier(month) for month in months]
    parsed_df = raw_df.selectExpr(
        *keep,
        *(f"{number(month)} AS {month}" for month in month_columns),
        f"{number('total')} AS stated_total",
    )
    summed_df = parsed_df.selectExpr("*", f"{row_sum(month_columns)} AS month_sum")
    return summed_df.selectExpr("*", "coalesce(stated_total, month_sum) AS total")


def clean_sales(
    raw_df: DataFrame, keep: Keys = (), months: Sequence[str] = MONTHS
) -> DataFrame:
    """Return dated rows with numeric months and a ``total`` that falls back to the sum of the months."""
    return parse_sales_numbers(filter_dated_rows(raw_df), [*keep, "year"], months).drop(
        "stated_total", "month_sum"
    )


def clean_sheets(raw_df: DataFrame) -> DataFrame:
    """Clean sales from multiple outlets, keeping each row's sheet, town and manufacturer."""
    return clean_sales(
        raw_df,
        ["sheet_id", "town_id", f"{null_if_missing('fabricante')} AS manufacturer"],
    )


def clean_stations(
    raw_df: DataFrame, aliases_df: DataFrame, keep: Keys = ()
) -> DataFrame:
    """Return typed station rows with a canonical state, a default city and 0 for unknown power."""
    require_columns(raw_df.columns, STATION_COLUMNS)
    return resolve_states(raw_df, aliases_df).selectExpr(
        "id",
        *keep,
        f"{CITY} AS city",
        f"{COUNTRY} AS country_code",
        "state",
        f"{POWER} AS power_kw",
        f"{IS_FAST} AS is_fast_dc",
    )


def filter_by_country(raw_df: DataFrame, country: str = BRAZIL) -> DataFrame:
    """Filter raw stations by country code, ignoring case."""
    return raw_df.filter(isin_ignore_case("country_code", [country]))


def with_position(raw_df: DataFrame) -> DataFrame:
    """Parse the ``latitude`` and ``longitude`` of raw stations as numbers."""
    position_expr = (
        f"struct({number('latitude')} AS latitude, {number('longitude')} AS longitude)"
    )
    # The generator blocks predicate pushdown, so filters reuse the parsed values instead of reparsing per condition.
    return raw_df.selectExpr(
        "* EXCEPT (latitude, longitude)", f"inline(array({position_expr}))"
    )


def filter_located_stations(raw_df: DataFrame) -> DataFrame:
    """Parse coordinates using ``with_position`` and keep the stations where they are valid."""
    return with_position(raw_df).filter(has_valid_coordinates())
