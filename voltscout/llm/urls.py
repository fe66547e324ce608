"""URL allowlists and blocklists, matched in Spark SQL by an equi-join on short hash prefixes.

A rule consists of a host and a path prefix, and its expression is their concatenation. Each URL is
expanded into the expressions that could match it, which avoids comparing it with every rule.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators.groups import skew_safe_join
from voltscout.workspace import checkpoint

VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_DIGEST_SQL = "unhex(sha2(expression, 256))"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Classify each row's ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path; a null rule path matches every path. The longest rule takes
    precedence, then the longer host, then "block". If no rule matches, ``rule`` is null and the verdict is
    ``default``. Rules without a host or a known verdict are ignored. Duplicate rows and null ids are
    classified like any other row, extra columns are dropped, and empty input gives an empty result.
    """
    parsed_urls = pages.selectExpr(
        "page_id",
        f"""{_ascii_lower(f"regexp_extract(coalesce(url, ''), {_HOST_PATH_PATTERN}, 1)")} AS host""",
        f"regexp_extract(coalesce(url, ''), {_HOST_PATH_PATTERN}, 2) AS path",
    )
    compiled_rules = checkpoint(_compile_rules(rules))
    prefix_expr = f"substring(digest, 1, {prefix_bytes:d}) AS prefix"
    probes = (
        _build_lookup_expressions(parsed_urls, compiled_rules)
        .selectExpr("host", "path", f"{_DIGEST_SQL} AS digest")
        .selectExpr("*", prefix_expr)
    )
    rule_index = compiled_rules.selectExpr(
        prefix_expr, "digest AS rule_digest", "precedence"
    )
    matches = skew_safe_join(probes, rule_index, ["prefix"]).filter(
        "digest = rule_digest"
    )
    best_matches = matches.groupBy("host", "path").agg(
        *named_columns(winner="max(precedence)")
    )
    verdict_expr = f"coalesce(winner.verdict, {literal(default)}) AS verdict"
    classified = skew_safe_join(parsed_urls, best_matches, ["host", "path"], "left")
    return classified.selectExpr(
        "page_id", "host", "path", "winner.expression AS rule", verdict_expr
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule expression with its digest, host label count, path length and precedence sort key."""
    normalised = rules.selectExpr(
        f"{_ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    valid_rules = normalised.filter(
        f"host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ({literals(VERDICTS)})"
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        *named_columns(verdict="max(verdict)")
    )
    return deduplicated.selectExpr("*", "host || path AS expression").selectExpr(
        f"{_DIGEST_SQL} AS digest",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        "struct(length(expression) AS length, length(host) AS host_length, expression, verdict) AS precedence",
    )


def _build_lookup_expressions(
    parsed_urls: DataFrame, compiled_rules: DataFrame
) -> DataFrame:
    """Expand each URL into host suffix and path prefix combinations, using only lengths that occur in the rules."""
    # Safe to collect: both lists are bounded by the length of the longest rule, not by the number of rules.
    label_counts, path_lengths = compiled_rules.selectExpr(
        "collect_set(labels)", "collect_set(path_length)"
    ).first()
    label_counts, path_lengths = (
        f"CAST(array({literals(values)}) AS ARRAY<INT>)"
        for values in (label_counts, path_lengths)
    )
    suffixes = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    prefixes = (
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    return (
        parsed_urls.selectExpr("host", "path", f"explode({suffixes}) AS suffix")
        .selectExpr("*", f"explode({prefixes}) AS start")
        .selectExpr("host", "path", "suffix || start AS expression")
    )
