"""Detect and repair errors in the station data, and measure the effect of the repairs on the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.sql import literal, named_columns
from voltscout.operators import scoring
from voltscout.operators.areas import SITE_MERGE_KM
from voltscout.operators.cleaning import with_position
from voltscout.operators.coverage import with_nearest_town
from voltscout.operators.groups import (
    first_row_per_group,
    with_running_window,
    skew_safe_join,
    outer_join_aggregates,
    union_by_name,
)
from voltscout.operators.linking import with_component
from voltscout.operators.proximity import POINT, POSITION_COLUMNS
from voltscout.operators.states import resolve_states
from voltscout.workspace import checkpoint

# Common coordinate entry errors, most likely first, mapped to the corrected latitude and longitude expressions.
COORDINATE_FIXES = {
    "swapped": ("longitude", "latitude"),
    "latitude_sign": ("-latitude", "longitude"),
    "longitude_sign": ("latitude", "-longitude"),
    "both_signs": ("-latitude", "-longitude"),
}


def find_misplaced_stations(
    raw_df: DataFrame,
    towns_df: DataFrame,
    remote_km: float = 300.0,
    fix_km: float = 50.0,
) -> DataFrame:
    """Return stations with valid coordinates but no town within ``remote_km``, with the likely entry error in ``slip``.

    An error and its corrected position are only reported if that position is within ``fix_km`` of a town.
    """
    stations_df = checkpoint(
        with_position(raw_df)
        .filter(has_valid_coordinates())
        .select("id", *POSITION_COLUMNS)
    )
    remote_df = checkpoint(
        with_nearest_town(stations_df, towns_df, remote_km)
        .filter("town IS NULL")
        .select(*stations_df.columns)
    )
    candidates_sql = ", ".join(
        f"struct({priority} AS preference, {literal(error_type)} AS slip, {latitude_sql} AS latitude, {longitude_sql} AS longitude)"
        for priority, (error_type, (latitude_sql, longitude_sql)) in enumerate(
            COORDINATE_FIXES.items()
        )
    )
    candidates_df = (
        remote_df.select(*POSITION_COLUMNS)
        .distinct()
        .selectExpr("struct(*) AS listed", f"inline(array({candidates_sql}))")
    )
    matched_df = with_nearest_town(candidates_df, towns_df, fix_km).filter(
        "town IS NOT NULL"
    )
    fixes_df = first_row_per_group(matched_df, ["preference"], ["listed"]).selectExpr(
        "listed.*",
        "slip",
        "latitude AS fixed_latitude",
        "longitude AS fixed_longitude",
        "town.town_id",
    )
    return skew_safe_join(remote_df, fixes_df, POSITION_COLUMNS, "left")


def compare_repaired_ranking(
    raw_df: DataFrame,
    aliases_df: DataFrame,
    towns_df: DataFrame,
    state_km: float = 50.0,
) -> DataFrame:
    """Compare each state's rank, station count and score before and after state imputation and deduplication.

    A state that is missing or not in the lookup is imputed from the nearest town within ``state_km``.
    Listings of the same physical site are deduplicated, preferring those with an id, then the highest power.
    """
    stations_df = checkpoint(
        with_position(resolve_states(raw_df, aliases_df)).select(
            "state",
            "matched_by",
            *POSITION_COLUMNS,
            *named_columns(**scoring.STATION_ATTRIBUTES),
        )
    )
    unmatched_df = with_nearest_town(
        stations_df.filter("matched_by <> 'alias'"), towns_df, state_km
    )
    imputed_df = unmatched_df.withColumn(
        "state", F.coalesce("town.state_name", "state")
    ).select(*stations_df.columns)
    combined_df = union_by_name(
        [stations_df.filter("matched_by = 'alias'"), imputed_df]
    )

    located_df = checkpoint(
        combined_df.filter(has_valid_coordinates()).selectExpr("*", POINT)
    )
    dedup_order = [F.desc("has_id"), F.desc("kw"), F.desc("is_fast"), "state"]
    deduplicated_df = first_row_per_group(
        with_component(located_df, SITE_MERGE_KM), dedup_order, ["component"]
    )
    repaired_df = union_by_name(
        [deduplicated_df, combined_df.filter(f"NOT {has_valid_coordinates()}")]
    )
    return outer_join_aggregates(
        [
            _compute_labelled_ranking(stations_df, "listed"),
            _compute_labelled_ranking(repaired_df, "repaired"),
        ],
        ["state"],
    )


def _compute_labelled_ranking(stations_df: DataFrame, prefix: str) -> DataFrame:
    scores_df = scoring.score_station_profiles(
        stations_df.selectExpr("*", "1 AS n_rows")
    )
    return with_running_window(scores_df, scoring.order_by_score_desc()).selectExpr(
        "state",
        f"int(rank) AS {prefix}_rank",
        f"stations AS {prefix}_stations",
        f"score AS {prefix}_score",
    )
