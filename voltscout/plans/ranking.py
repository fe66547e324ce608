"""Jobs that rank locations by their attractiveness for new charging stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import literal
from voltscout.operators import report, robustness, scoring
from voltscout.sources.tables import Tables

_METRICS = ["state", "stations", "cities", "avg_power_kw", "fast_dc_rate"]


def top_states(
    spark: SparkSession, data_dir: str, limit: int = scoring.TOP_STATES
) -> DataFrame:
    """Return the top Brazilian states for new charging stations, ordered by descending score."""
    return scoring.ranking(state_metrics(spark, data_dir), limit=limit)


def state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station and city counts, mean power and fast-charge rate per Brazilian state, including unknown."""
    return scoring.compute_state_metrics(
        Tables(spark, data_dir).brazilian_tallies
    ).select(*_METRICS)


def known_states_or_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized state metrics, excluding the unknown state unless it is the only one."""
    return scoring.normalize_metrics(state_metrics(spark, data_dir))


def state_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics and unrounded score for each Brazilian state."""
    return scoring.score(state_metrics(spark, data_dir)).select(*_METRICS, "score")


def recommended_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked state as the recommended location for new stations."""
    return report.recommended_state(top_states(spark, data_dir, limit=1))


def state_detail(
    spark: SparkSession, data_dir: str, state: str = "Parana"
) -> DataFrame:
    """Return the published ranking row whose state name exactly matches ``state``."""
    return top_states(spark, data_dir).filter(f"state = {literal(state)}")


def filter_min_fast_rate(
    spark: SparkSession, data_dir: str, min_fast_rate: float = 40.0
) -> DataFrame:
    """Return the ranked states with a fast-charge rate of at least ``min_fast_rate``."""
    return scoring.filter_by_fast_rate(top_states(spark, data_dir), min_fast_rate)


def world_state_ranking(
    spark: SparkSession, data_dir: str, limit: int = scoring.TOP_STATES
) -> DataFrame:
    """Return the top-ranked states or provinces in each country."""
    tables = Tables(spark, data_dir)
    return scoring.rank_countries(tables.stations, tables.aliases, limit)


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank Brazilian cities within each state."""
    return scoring.rank_cities(Tables(spark, data_dir).brazilian_tallies)


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each state's rank to the score weights."""
    return robustness.compute_weight_sensitivity(state_metrics(spark, data_dir))


def state_score_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Estimate a confidence interval for each state's score by bootstrapping the stations."""
    tables = Tables(spark, data_dir)
    return robustness.bootstrap_score_intervals(
        tables.brazilian_stations, tables.aliases, resamples, seed
    )
