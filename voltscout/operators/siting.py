"""Greedy maximum coverage: select new station sites that reach the most people with no station nearby."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from voltscout.functions.geo import chord_distance, arc_to_chord_km
from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators.coverage import DESERT_KM, compute_town_distances
from voltscout.operators.proximity import aggregate_by_position, sum_within_radius
from voltscout.workspace import checkpoint, create_literal_df

_PICKS_SCHEMA = (
    "pick int, town_id bigint, state string, new_towns bigint, new_population bigint"
)


def select_new_station_sites(
    towns: DataFrame,
    raw_stations: DataFrame,
    picks: int = 10,
    radius_km: float = DESERT_KM,
    shortlist: int = 200,
) -> DataFrame:
    """Greedily select uncovered towns, each maximizing the newly covered population within ``radius_km``.

    A town's marginal gain can only decrease as others are selected. One radius search therefore
    ranks all towns, and sites are selected from the top ``shortlist`` as long as the best candidate
    beats the last computed gain of the best excluded town; only then is the search repeated. The
    result is identical to that of the standard greedy algorithm.
    """
    positions = _find_uncovered_positions(towns, raw_stations, radius_km)
    uncovered, sites = positions, []
    while len(sites) < picks:
        gains = sum_within_radius(
            positions.select("town_id", "state", "point"), uncovered, radius_km
        )
        ranked = gains.orderBy(F.desc("total"), "town_id").take(shortlist + 1)
        if not ranked:
            break
        candidates, excluded = ranked[:shortlist], ranked[shortlist:]
        coverage = _with_covering_candidates(uncovered, candidates, radius_km)
        # Safe to collect: n circles split a sphere into at most n * n + 1 regions, regardless of the town count.
        regions = (
            coverage.groupBy("reached_by")
            .agg(*named_columns(towns="sum(n_towns)", people="sum(value)"))
            .collect()
        )

        selected = _select_greedy_picks(
            candidates, excluded, regions, picks - len(sites)
        )
        sites += [
            (candidates[index].town_id, candidates[index].state, *gain)
            for index, gain in selected.items()
        ]
        if len(sites) < picks:
            uncovered = checkpoint(
                coverage.filter(
                    f"NOT arrays_overlap(reached_by, array({literals(selected)}))"
                )
            )
    return create_literal_df(
        towns.sparkSession,
        [(pick, *row) for pick, row in enumerate(sites, 1)],
        _PICKS_SCHEMA,
    )


def _find_uncovered_positions(
    towns: DataFrame, raw_stations: DataFrame, radius_km: float
) -> DataFrame:
    """Return the positions of towns with no station within ``radius_km``, with their population as ``value``."""
    return aggregate_by_position(
        compute_town_distances(
            towns, raw_stations, radius_km, nearest_km="true"
        ).filter("nearest_km IS NULL"),
        town_id="min(town_id)",
        state="min_by(state, town_id)",
        n_towns="count(*)",
        value="sum(greatest(population, 0))",
    )


def _with_covering_candidates(
    positions: DataFrame, candidates: list[Row], radius_km: float
) -> DataFrame:
    """Add ``reached_by``, the indices of the ``candidates`` within ``radius_km`` of each position."""
    points = ", ".join(
        f"struct({literal(x)} AS x, {literal(y)} AS y, {literal(z)} AS z, {index} AS index)"
        for index, (x, y, z) in enumerate(candidate.point for candidate in candidates)
    )
    within_radius = f"{chord_distance('point', 'candidate')} <= {literal(arc_to_chord_km(radius_km))}"
    return positions.withColumn(
        "reached_by",
        F.expr(f"filter(array({points}), candidate -> {within_radius}).index"),
    )


def _select_greedy_picks(
    candidates: list[Row], excluded: list[Row], regions: list[Row], max_picks: int
) -> dict[int, tuple[int, int]]:
    """Map the index of each guaranteed next greedy pick to its newly covered town count and population."""
    selected = {}
    while len(selected) < max_picks:
        gains = Counter()
        for region in regions:
            gains.update(dict.fromkeys(region.reached_by, region.people))
        neg_gain, town_id, best_index = min(
            (-gains[index], town.town_id, index)
            for index, town in enumerate(candidates)
        )
        if neg_gain == 0 or any(
            (-town.total, town.town_id) < (neg_gain, town_id) for town in excluded
        ):
            break
        selected[best_index] = (
            sum(region.towns for region in regions if best_index in region.reached_by),
            gains[best_index],
        )
        regions = [region for region in regions if best_index not in region.reached_by]
    return selected
