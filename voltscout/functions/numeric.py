"""Shared rounding and safe arithmetic expressions that keep published figures consistent."""

from __future__ import annotations

from collections.abc import Iterable


def truncate_to_bigint(value: str) -> str:
    """Truncate to a ``bigint``, returning null on overflow."""
    return f"try_cast({value} AS BIGINT)"


def round_half_even(value: str) -> str:
    """Round to the nearest integer, with ties to even."""
    return truncate_to_bigint(f"rint({value})")


def round_two_decimals(value: str) -> str:
    """Round to two decimal places. Adding zero normalises negative zero."""
    return f"(rint(({value}) * 100) / 100 + 0D)"


def percent_of(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0 or either is null."""
    return f"coalesce(try_divide({part}, {total}) * 100, 0D)"


def percent_change(current: str, previous: str) -> str:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or 0."""
    return f"(try_divide(double({current}) - {previous}, {previous}) * 100)"


def row_sum(columns: Iterable[str]) -> str:
    """Sum across columns, treating nulls as zero."""
    return (
        "("
        + " + ".join(["0D", *(f"coalesce({column}, 0D)" for column in columns)])
        + ")"
    )
