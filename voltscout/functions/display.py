"""Number and timestamp formatting for the Brazilian (pt-BR) locale."""

from __future__ import annotations

from datetime import datetime, timezone

from voltscout.functions.sql import literal


def format_brazilian_number(value: str, places: int = 0) -> str:
    """Format a number with dot thousands separators and a decimal comma, rounding half away from zero: ``1.234,3``."""
    return (
        f"translate(format_number(round({value}, {places:d}), {places:d}), ',.', '.,')"
    )


def format_brazilian_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a day-first SQL string literal in UTC: ``03/08/2026, 14:05:09``."""
    return literal(to_utc(timestamp).strftime("%d/%m/%Y, %H:%M:%S"))


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )
