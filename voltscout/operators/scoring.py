"""The attractiveness score: where new charging stations are most likely to pay off.

Stations are first reduced to additive tallies per raw spelling of state and city. That step is a
plain partial aggregation, so a city with a third of all rows costs one row per task, and all text
matching happens on the tallies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.cells import null_if_missing
from voltscout.functions.numeric import round_two_decimals
from voltscout.functions.sql import literal, named_columns
from voltscout.functions.text import match_key
from voltscout.operators.cleaning import (
    BRAZIL,
    CITY,
    COUNTRY,
    IS_FAST,
    POWER,
    STATION_COLUMNS,
    require_columns,
)
from voltscout.operators.groups import (
    Keys,
    Order,
    with_running_window,
    top_k,
    with_group_aggregates,
)
from voltscout.operators.states import IS_KNOWN_STATE, with_state
from voltscout.workspace import checkpoint

TOP_STATES = 20

PARTIAL_AGGREGATES = {
    "n_rows": "count(*)",
    "stations": "count(id)",
    "fast_rows": f"count_if({IS_FAST})",
    "power_sum": f"sum({POWER})",
}
# All that the score knows about a single station, besides its place.
STATION_ATTRIBUTES = {"has_id": "id IS NOT NULL", "kw": POWER, "is_fast": IS_FAST}
METRIC_AGGREGATES = {
    "n_rows": "sum(n_rows)",
    "stations": "sum(stations)",
    "avg_power_kw": "sum(power_sum) / sum(n_rows)",
    "fast_dc_rate": "sum(fast_rows) / sum(n_rows) * 100",
}


class ScoreWeights(NamedTuple):
    """The points that each part of the score can earn; they should add up to 100."""

    stations: float = 55.0
    fast_rate: float = 25.0
    power: float = 20.0


DEFAULT_WEIGHTS = ScoreWeights()


def aggregate_by_location(
    raw: DataFrame, aliases: DataFrame, by: Keys = (), aliases_apply: str = "true"
) -> DataFrame:
    """Additive tallies of raw stations per canonical ``state`` and raw ``city``."""
    require_columns(raw.columns, STATION_COLUMNS)
    tallies = raw.groupBy(*by, "state_province", "city").agg(
        *named_columns(**PARTIAL_AGGREGATES)
    )
    return with_state(tallies, aliases, aliases_apply)


def aggregate_station_profiles(kinds: DataFrame) -> DataFrame:
    """Tallies from ``n_rows`` stations that share their ``TRAITS``."""
    return kinds.selectExpr(
        "*",
        "IF(has_id, n_rows, 0) AS stations",
        "IF(is_fast, n_rows, 0) AS fast_rows",
        "kw * n_rows AS power_sum",
    )


def with_city_key(tallies: DataFrame) -> DataFrame:
    """The tallies that name a city, with its match key as ``city_key``."""
    return tallies.selectExpr(
        "*", f"{match_key(null_if_missing('city'))} AS city_key"
    ).filter("city_key <> ''")


def compute_state_metrics(tallies: DataFrame, by: Keys = ()) -> DataFrame:
    """Rows, stations, distinct cities, mean power and the percentage of fast chargers per state."""
    return tallies.groupBy(*by, "state").agg(
        *named_columns(**METRIC_AGGREGATES, cities=f"count(DISTINCT {CITY})")
    )


def normalize_metrics(metrics: DataFrame, by: Keys = ()) -> DataFrame:
    """The places that compete, each with its stations and power relative to the best of its group.

    The unknown state competes only where it is alone, and is then its own yardstick.
    """
    with_best = with_group_aggregates(
        checkpoint(metrics),
        by,
        most_stations=f"max(stations) FILTER (WHERE {IS_KNOWN_STATE})",
        most_power=f"max(avg_power_kw) FILTER (WHERE {IS_KNOWN_STATE})",
    )
    return with_best.filter(f"{IS_KNOWN_STATE} OR most_stations IS NULL").selectExpr(
        "* EXCEPT (most_stations, most_power)",
        "stations / greatest(coalesce(most_stations, stations), 1) AS relative_stations",
        "avg_power_kw / greatest(coalesce(most_power, avg_power_kw), 1) AS relative_power",
    )


def score(
    metrics: DataFrame, by: Keys = (), weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the unrounded ``score`` to the places that compete."""
    return normalize_metrics(metrics, by).selectExpr(
        "*", f"{weighted_score(*map(literal, weights))} AS score"
    )


def score_station_profiles(kinds: DataFrame, by: Keys = ()) -> DataFrame:
    """The scores of the states, from rows of ``n_rows`` stations that share their state and ``TRAITS``."""
    return score(
        aggregate_station_profiles(kinds)
        .groupBy(*by, "state")
        .agg(*named_columns(**METRIC_AGGREGATES)),
        by,
    )


def weighted_score(stations: str, fast_rate: str, power: str) -> str:
    """The score of a row of ``contenders`` under three weights."""
    return f"{stations} * relative_stations + {fast_rate} * fast_dc_rate / 100 + {power} * relative_power"


def order_by_score_desc(name: str = "state") -> Order:
    """Descending score. Scores equal to nine decimals tie, so summation order cannot swap two places."""
    return [F.expr("round(score, 9)").desc(), name]


def ranking(
    metrics: DataFrame,
    by: Keys = (),
    limit: int = TOP_STATES,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """The best states as published: ranked on the exact score, then rounded to two places."""
    return top_k(
        score(metrics, by, weights), limit, order_by_score_desc(), by
    ).selectExpr(
        *by,
        "rank",
        "state",
        "stations",
        "cities",
        f"{round_two_decimals('avg_power_kw')} AS avg_power_kw",
        f"{round_two_decimals('fast_dc_rate')} AS fast_dc_rate",
        f"{round_two_decimals('score')} AS attractiveness_score",
    )


def filter_by_fast_rate(ranked: DataFrame, at_least: float = 0.0) -> DataFrame:
    """The ranked states whose published fast-charge rate reaches a threshold; ranks do not change."""
    if not 0 <= at_least <= 100:
        raise ValueError(
            f"The fast-charge threshold must be from 0 to 100, not {at_least}"
        )
    return ranked.filter(f"fast_dc_rate >= {literal(at_least)}")


def rank_countries(
    raw: DataFrame, aliases: DataFrame, limit: int = TOP_STATES
) -> DataFrame:
    """The best states of every country. The lookup is Brazilian, so elsewhere ``MA`` is not Maranhao."""
    stations = raw.withColumn("country_code", F.expr(COUNTRY)).filter(
        "country_code IS NOT NULL"
    )
    by = ["country_code"]
    tallies = aggregate_by_location(
        stations, aliases, by, aliases_apply=f"country_code = {literal(BRAZIL)}"
    )
    return top_k(
        score(compute_state_metrics(tallies, by), by), limit, order_by_score_desc(), by
    ).select(
        "country_code",
        "state",
        "rank",
        "stations",
        "cities",
        "avg_power_kw",
        "fast_dc_rate",
        "score",
    )


def rank_cities(tallies: DataFrame) -> DataFrame:
    """Every named city of a known state, scored and ranked against the others of that state."""
    metrics = (
        with_city_key(tallies.filter(IS_KNOWN_STATE))
        .groupBy("state", "city_key")
        .agg(*named_columns(**METRIC_AGGREGATES))
    )
    return with_running_window(
        score(metrics, ["state"]), order_by_score_desc("city_key"), ["state"]
    ).selectExpr(
        "state",
        "city_key",
        "int(rank) AS rank",
        "stations",
        "avg_power_kw",
        "fast_dc_rate",
        "score",
    )
