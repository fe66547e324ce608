"""Exact order statistics computed from frequency tables.

``percentile``, ``median`` and ranking windows all collect a group's values in a single task. These
functions instead take rows of a ``value`` and its frequency ``n``, and work from cumulative counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscout.functions.sql import literal, named_columns
from voltscout.operators.groups import (
    Keys,
    join_group_values,
    with_running_window,
    null_safe_join,
    with_group_aggregates,
)
from voltscout.workspace import checkpoint


def describe(frequencies: DataFrame, by: Keys) -> DataFrame:
    """Compute each group's ``n_rows``, ``mean``, sample ``std``, ``min``, ``p25``, ``median``, ``p75`` and ``max``."""

    def quantile_expr(q: float) -> str:
        position = f"({literal(q)} * (n_rows - 1))"
        lower, upper = (
            f"min(value) FILTER (WHERE so_far > {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    value_counts = _aggregate_value_counts(frequencies, by)
    totals = value_counts.groupBy(*by).agg(
        *named_columns(n_rows="sum(n)", mean="sum(value * n) / sum(n)")
    )
    summary_aggs = named_columns(
        std="sqrt(try_divide(sum(n * pow(value - mean, 2)), n_rows - 1))",
        min="min(value)",
        p25=quantile_expr(0.25),
        median=quantile_expr(0.5),
        p75=quantile_expr(0.75),
        max="max(value)",
    )
    cumulative_counts = with_running_window(
        value_counts, ["value"], by, running={"so_far": "n"}
    )
    return (
        join_group_values(cumulative_counts, totals, by)
        .groupBy(*by, "n_rows", "mean")
        .agg(*summary_aggs)
    )


def compute_correlations(frequencies: DataFrame, by: Keys) -> DataFrame:
    """Compute each group's ``n_rows`` and the ``pearson`` and ``spearman`` correlations of ``x`` and ``y``.

    Both are null if either column is constant.
    """
    pairs = checkpoint(
        frequencies.groupBy(*by, "x", "y").agg(*named_columns(n="sum(n)"))
    )
    by_axis = [*by, "axis"]
    value_counts = _aggregate_value_counts(
        pairs.unpivot([*by, "n"], ["x", "y"], "axis", "value"), by_axis
    )
    cumulative_counts = with_running_window(
        value_counts, ["value"], by_axis, running={"so_far": "n"}
    )
    for axis in "xy":
        # Tied values get their average rank.
        ranks = cumulative_counts.filter(f"axis = '{axis}'").selectExpr(
            *by, "value", "so_far - (n - 1) / 2"
        )
        pairs = null_safe_join(
            pairs, ranks.toDF(*by, axis, f"{axis}_rank"), [*by, axis]
        )

    def pearson_expr(a: str, b: str) -> str:
        s_aa, s_ab, s_bb = (
            f"sum(n * ({p} - {p}_mean) * ({q} - {q}_mean))"
            for p, q in [(a, a), (a, b), (b, b)]
        )
        has_variance = "min(x) < max(x) AND min(y) < max(y)"
        return f"IF({has_variance}, greatest(-1D, least(1D, try_divide({s_ab}, sqrt({s_aa}) * sqrt({s_bb})))), NULL)"

    mean_aggs = {
        f"{name}_mean": f"sum(n * {name}) / sum(n)"
        for name in ("x", "y", "x_rank", "y_rank")
    }
    correlation_aggs = named_columns(
        n_rows="sum(n)",
        pearson=pearson_expr("x", "y"),
        spearman=pearson_expr("x_rank", "y_rank"),
    )
    return (
        with_group_aggregates(checkpoint(pairs), by, **mean_aggs)
        .groupBy(*by)
        .agg(*correlation_aggs)
    )


def _aggregate_value_counts(frequencies: DataFrame, by: Keys) -> DataFrame:
    return checkpoint(frequencies.groupBy(*by, "value").agg(*named_columns(n="sum(n)")))
