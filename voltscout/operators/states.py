"""Normalize free-text spellings of states and cities to canonical names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscout.functions.cells import null_if_missing
from voltscout.functions.sql import literal, literals, named_columns
from voltscout.functions.text import match_key, strip_whitespace, title_case
from voltscout.operators.groups import (
    first_row_per_group,
    skew_safe_join,
    with_group_aggregates,
)
from voltscout.workspace import checkpoint, create_literal_df

UNKNOWN_STATE = "Nao informado"
IS_KNOWN_STATE = f"state <> {literal(UNKNOWN_STATE)}"

# Match keys that indicate a missing state.
PLACEHOLDER_KEYS = ("", "na", "nan", "none", "null", "naoinformado", "notinformed")

# Brazil's 27 federative units by postal code, without accents.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapa",
    "BA": "Bahia",
    "CE": "Ceara",
    "DF": "Distrito Federal",
    "ES": "Espirito Santo",
    "GO": "Goias",
    "MA": "Maranhao",
    "MG": "Minas Gerais",
    "MS": "Mato Grosso do Sul",
    "MT": "Mato Grosso",
    "PA": "Para",
    "PB": "Paraiba",
    "PE": "Pernambuco",
    "PI": "Piaui",
    "PR": "Parana",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondonia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "Sao Paulo",
    "TO": "Tocantins",
}

# Match keys of other spellings that occur in station lists.
OTHER_ALIASES = {
    "metropolitanregionofportoalegre": "Rio Grande do Sul",
    "toodejaneiro": "Rio de Janeiro",
    "naoinformado": UNKNOWN_STATE,
    "notinformed": UNKNOWN_STATE,
}


def build_default_aliases(spark: SparkSession) -> DataFrame:
    """Build the default ``alias_key`` to ``state_name`` lookup table, used when the input provides none."""
    alias_to_name = {
        spelling.lower().replace(" ", ""): name
        for code, name in STATE_NAMES.items()
        for spelling in (code, name)
    }
    return create_literal_df(
        spark,
        (alias_to_name | OTHER_ALIASES).items(),
        "alias_key string, state_name string",
    )


def with_state(
    df: DataFrame, aliases: DataFrame, aliases_apply: str = "true"
) -> DataFrame:
    """Add the canonical ``state`` for ``state_province``, its ``state_key`` and the ``matched_by`` rule.

    Placeholders map to the unknown state, known spellings are looked up in ``aliases`` on rows where
    ``aliases_apply`` is true, and anything else is title-cased. This is expensive per row, so use it
    on aggregated data; use ``resolve_states`` for full station lists.
    """
    keyed = df.selectExpr(
        "*",
        f"coalesce({match_key(null_if_missing('state_province'))}, '') AS state_key",
    )
    lookup = aliases.selectExpr("alias_key AS _alias", "state_name AS _name")
    is_placeholder = f"state_key IN ({literals(PLACEHOLDER_KEYS)})"
    resolved_name = f"coalesce(_name, {title_case(strip_whitespace('state_province'))})"
    return keyed.join(
        lookup, F.expr(f"state_key = _alias AND ({aliases_apply})"), "left"
    ).selectExpr(
        "* EXCEPT (_alias, _name)",
        f"IF({is_placeholder}, {literal(UNKNOWN_STATE)}, {resolved_name}) AS state",
        f"CASE WHEN {is_placeholder} THEN 'unknown' WHEN _name IS NULL THEN 'title' ELSE 'alias' END AS matched_by",
    )


def resolve_states(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``state`` and ``matched_by`` by resolving each distinct spelling once, preserving predicate pushdown."""
    spellings = with_state(stations.select("state_province").distinct(), aliases).drop(
        "state_key"
    )
    return skew_safe_join(stations, spellings, ["state_province"], "left")


def count_state_spellings(stations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each distinct ``state_province`` with its row count and resolved state."""
    return with_state(
        stations.groupBy("state_province").agg(*named_columns(n_rows="count(*)")),
        aliases,
    )


def suggest_aliases(
    stations: DataFrame, aliases: DataFrame, max_edits: int = 3
) -> DataFrame:
    """For each unmatched key, suggest the closest state name within ``max_edits`` edits, if any."""
    unmatched = (
        count_state_spellings(stations, aliases)
        .filter("matched_by = 'title'")
        .groupBy("state_key")
        .agg(*named_columns(n_rows="sum(n_rows)"))
    )
    # An edit changes the length by at most one, so only names of a similar length are compared.
    length_range = (
        f"sequence(length(name_key) - {max_edits:d}, length(name_key) + {max_edits:d})"
    )
    state_names = (
        aliases.selectExpr("state_name AS state")
        .filter(IS_KNOWN_STATE)
        .distinct()
        .selectExpr("state", f"{match_key('state')} AS name_key")
        .selectExpr("*", f"explode({length_range}) AS key_length")
    )
    edit_distance = f"levenshtein(state_key, name_key, {max_edits:d})"
    fuzzy_matches = unmatched.join(
        state_names,
        F.expr(f"length(state_key) = key_length AND {edit_distance} >= 0"),
        "left",
    )
    candidates = fuzzy_matches.selectExpr(
        "state_key", "n_rows", "state AS suggested_state", f"{edit_distance} AS edits"
    )
    return first_row_per_group(candidates, ["edits", "suggested_state"], ["state_key"])


def count_city_spellings(stations: DataFrame) -> DataFrame:
    """Return each city spelling with its row count, match key and the most frequent spelling for that key."""
    spellings = (
        stations.filter(f"{null_if_missing('city')} IS NOT NULL")
        .groupBy("city")
        .agg(*named_columns(n_rows="count(*)"))
        .selectExpr("city", f"{match_key('city')} AS match_key", "n_rows")
    )
    return with_group_aggregates(
        checkpoint(spellings),
        ["match_key"],
        usual_spelling="min_by(city, (-n_rows, city))",
    )
