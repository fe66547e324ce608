"""Unicode-aware text cleaning."""

from __future__ import annotations

from voltscout.functions.sql import literal

_WHITESPACE_CHARS = literal(
    "".join(filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))))
)
_NON_ALPHANUMERIC_PATTERN = literal(r"[^\p{L}\p{N}]+")
_LETTER_SPLIT_PATTERN = literal(r"\p{L}+|\P{L}+")
_LEADING_LETTER_PATTERN = literal(r"\A\p{L}")

# Spark SQL has no Unicode normalisation function, but Spark bundles ICU, whose static methods are callable from SQL.
_NORMALIZER_CLASS = literal("com.ibm.icu.text.Normalizer")


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace. Unlike ``trim``, this also removes tabs and non-breaking spaces."""
    return f"btrim({text}, {_WHITESPACE_CHARS})"


def match_key(text: str) -> str:
    """Build a join key from the lower-case letters and digits of the NFKD form: ``São-Paulo 1`` gives ``saopaulo1``.

    Spark cannot push filters past ``java_method`` and does not allow it in aggregates or join
    conditions, so filter first and project the key into its own column.
    """
    decomposed = f"java_method({_NORMALIZER_CLASS}, 'decompose', {text}, true)"
    normalized = f"IF(octet_length({text}) > length({text}), {decomposed}, {text})"
    return f"regexp_replace(lower({normalized}), {_NON_ALPHANUMERIC_PATTERN}, '')"


def title_case(text: str) -> str:
    """Capitalise every run of letters: ``d'oeste 3a`` gives ``D'Oeste 3A``."""
    tokens = f"regexp_extract_all({text}, {_LETTER_SPLIT_PATTERN}, 0)"
    return f"array_join(transform({tokens}, run -> IF(run RLIKE {_LEADING_LETTER_PATTERN}, initcap(run), run)), '')"


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return f"substring_index({path}, '/', -1)"
