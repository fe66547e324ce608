"""Lenient parsers for raw spreadsheet values. Malformed input never raises an error."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from voltscout.functions.sql import literal, literals
from voltscout.functions.text import strip_whitespace

# Missing-value markers used by spreadsheet exports and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Accepted boolean strings, matched case-insensitively.
TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")

_NUMBER_PATTERN = literal(r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z")


def null_if_missing(column: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return f"IF({column} IN ({literals(missing_tokens)}), NULL, {column})"


def number(column: str) -> str:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1d``, ``NaN`` and ``inf``."""
    # Modulo infinity preserves finite values and turns overflow into NaN, so the string is cast only once.
    return f"IF({column} RLIKE {_NUMBER_PATTERN}, nanvl(try_cast({column} AS DOUBLE) % double('inf'), NULL), NULL)"


def parse_year(column: str) -> str:
    """Parse a year by truncating to an integer: ``2016.0`` becomes 2016 and ``total`` becomes null."""
    return f"try_cast({number(column)} AS INT)"


def parse_percentage(column: str) -> str:
    """Parse a number with an optional decimal comma and percent sign: ``10,5%`` becomes 10.5."""
    return number(f"replace(replace({strip_whitespace(column)}, '%', ''), ',', '.')")


def parse_boolean(column: str) -> str:
    """Parse a boolean string, returning null for unrecognised values."""
    return (
        f"CASE WHEN {isin_ignore_case(column, TRUE_VALUES)} THEN true "
        f"WHEN {isin_ignore_case(column, FALSE_VALUES)} THEN false END"
    )


def is_true(column: str) -> str:
    """Check whether the value is in ``TRUE_VALUES``, ignoring case. Null evaluates to false."""
    return f"coalesce({isin_ignore_case(column, TRUE_VALUES)}, false)"


def parse_plug_types(column: str) -> str:
    """Split a semicolon-delimited list into distinct upper-case names, defaulting to ``['UNKNOWN']``."""
    plug_types = f"transform(split({null_if_missing(column)}, ';'), piece -> upper({strip_whitespace('piece')}))"
    return f"coalesce(nullif(array_distinct(array_remove({plug_types}, '')), array()), array('UNKNOWN'))"


def isin_ignore_case(column: str, values: Sequence[str]) -> str:
    """Check whether the column matches one of a few short strings, ignoring case.

    Enumerating the case variants avoids wrapping the column in a function, which allows Parquet predicate pushdown.
    """
    case_variants = {
        "".join(chars)
        for value in values
        for chars in product(*zip(value.lower(), value.upper()))
    }
    return f"{column} IN ({literals(sorted(case_variants))})"
