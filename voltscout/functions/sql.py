"""Helpers for escaping Python values and quoting column names in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | float | None) -> str:
    """Render ``value`` as a SQL literal. Floats are cast to double because a bare ``0.5`` parses as a decimal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(int(value))


def literals(values: Iterable[str | float | None]) -> str:
    """Render comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or accents."""
    return "`" + name.replace("`", "``") + "`"


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, as in ``grouped.agg(*named_columns(units="sum(quantity)"))``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]
