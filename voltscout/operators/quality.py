"""Data profiling and quality checks that expose issues the lenient cleaning would hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.cells import parse_boolean, number, null_if_missing
from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.sql import identifier, literal, named_columns
from voltscout.functions.text import match_key
from voltscout.operators.groups import skew_safe_join
from voltscout.operators.states import IS_KNOWN_STATE, resolve_states

NO_VIOLATIONS = "ok"

_COUNTRY_CODE_PATTERN = literal(r"\A[A-Za-z]{2}\z")

# Maps each violation name to the condition that a valid station row must satisfy.
STATION_RULES = {
    "no_id": "id IS NOT NULL",
    "repeated_id": "id_rows IS NULL",
    "bad_country": f"{null_if_missing('country_code')} RLIKE {_COUNTRY_CODE_PATTERN}",
    "no_state": IS_KNOWN_STATE,
    "no_city": "nameless IS NULL",
    "bad_position": has_valid_coordinates("north", "east"),
    "bad_power": f"{number('power_kw')} > 0",
    "bad_flag": f"{parse_boolean('is_fast_dc')} IS NOT NULL",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the position, data type and non-missing count of every column, computed in a single pass."""
    profile_exprs = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        value_sql = (
            null_if_missing(identifier(name))
            if data_type == "string"
            else identifier(name)
        )
        profile_exprs.append(
            f"struct({literal(name)} AS column_name, {position} AS position, "
            f"{literal(data_type)} AS data_type, count(*) AS n_rows, count({value_sql}) AS non_null)"
        )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, numeric and invalid values in each string column, and compute its min, max and mean."""
    parsed_df = df.selectExpr(
        *(
            f"{null_if_missing(identifier(name))} AS text_{i}"
            for i, name in enumerate(columns)
        ),
        *(f"{number(identifier(name))} AS value_{i}" for i, name in enumerate(columns)),
    )
    profile_exprs = (
        f"struct({literal(name)} AS column_name, count(*) - count(text_{i}) AS missing_cells, "
        f"count(value_{i}) AS number_cells, count(text_{i}) - count(value_{i}) AS invalid_cells, "
        f"min(value_{i}) AS min_value, max(value_{i}) AS max_value, avg(value_{i}) AS mean_value)"
        for i, name in enumerate(columns)
    )
    return parsed_df.selectExpr(
        f"array({', '.join(profile_exprs)}) AS columns"
    ).selectExpr("inline(columns)")


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of the given string columns, with missing values collapsed to one null per column."""
    normalized_df = df.selectExpr(
        *(
            f"{null_if_missing(identifier(name))} AS {identifier(name)}"
            for name in columns
        )
    )
    return normalized_df.unpivot([], None, "column_name", "value").distinct()


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, since a DataFrame has no inherent row order."""
    return df.orderBy(
        *(F.asc_nulls_last(identifier(name)) for name in df.columns)
    ).limit(n)


def with_rule_violations(raw_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column to the raw stations: a comma-separated list of rule violations, or ``ok``."""
    duplicate_ids_df = (
        raw_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*named_columns(id_rows="count(*)"))
        .filter("id_rows > 1")
    )
    cities_df = (
        raw_df.select("city")
        .distinct()
        .selectExpr("city", f"{match_key(null_if_missing('city'))} AS city_key")
    )
    blank_cities_df = cities_df.filter("coalesce(city_key, '') = ''").selectExpr(
        "city", "true AS nameless"
    )
    joined_df = skew_safe_join(
        skew_safe_join(
            resolve_states(raw_df, aliases_df), duplicate_ids_df, ["id"], "left"
        ),
        blank_cities_df,
        ["city"],
        "left",
    )
    joined_df = joined_df.selectExpr(
        "*", f"{number('latitude')} AS north", f"{number('longitude')} AS east"
    )
    violations_sql = ", ".join(
        f"IF({rule}, NULL, {literal(violation)})"
        for violation, rule in STATION_RULES.items()
    )
    return joined_df.selectExpr(
        "*", f"concat_ws(',', {violations_sql}) AS faults"
    ).selectExpr(
        *map(identifier, raw_df.columns),
        f"IF(faults = '', {literal(NO_VIOLATIONS)}, faults) AS reasons",
    )
