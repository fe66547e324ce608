"""Geospatial coverage jobs based on distances between Brazilian stations and towns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import areas, coverage, highways, repairs, siting
from voltscout.operators.areas import SITE_MERGE_KM
from voltscout.operators.coverage import DESERT_KM
from voltscout.sources.tables import Tables


def charging_deserts(
    spark: SparkSession, data_dir: str, desert_km: float = DESERT_KM
) -> DataFrame:
    """Compute each town's distance to the nearest station and fast charger, and flag charging deserts."""
    tables = Tables(spark, data_dir)
    return coverage.find_charging_deserts(
        tables.towns, tables.brazilian_stations, desert_km
    )


def population_coverage(
    spark: SparkSession, data_dir: str, radii_km: Sequence[float] = (5, 10, 25, 50)
) -> DataFrame:
    """Compute the share of each state's population within each radius of a station and of a fast charger."""
    tables = Tables(spark, data_dir)
    return coverage.compute_population_coverage(
        tables.towns, tables.brazilian_stations, radii_km
    )


def new_station_siting(
    spark: SparkSession, data_dir: str, picks: int = 10, reach_km: float = DESERT_KM
) -> DataFrame:
    """Select the towns in charging deserts where new stations would add the most population coverage."""
    tables = Tables(spark, data_dir)
    return siting.select_new_station_sites(
        tables.towns, tables.brazilian_stations, picks, reach_km
    )


def state_from_coordinates(
    spark: SparkSession, data_dir: str, max_km: float = 50.0
) -> DataFrame:
    """Impute missing station states from the nearest town."""
    tables = Tables(spark, data_dir)
    return coverage.impute_states(
        tables.brazilian_stations, tables.aliases, tables.towns, max_km
    )


def station_sites(
    spark: SparkSession, data_dir: str, max_km: float = SITE_MERGE_KM
) -> DataFrame:
    """Merge listings within ``max_km`` of each other into physical sites to reveal duplicates."""
    return areas.merge_into_sites(Tables(spark, data_dir).brazilian_stations, max_km)


def misplaced_stations(
    spark: SparkSession, data_dir: str, remote_km: float = 300.0
) -> DataFrame:
    """Find stations far from every town and suggest a coordinate swap or sign flip to correct them."""
    tables = Tables(spark, data_dir)
    return repairs.find_misplaced_stations(
        tables.brazilian_stations, tables.towns, remote_km
    )


def repaired_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the state ranking before and after imputing missing states and deduplicating listings."""
    tables = Tables(spark, data_dir)
    return repairs.compare_repaired_ranking(
        tables.brazilian_stations, tables.aliases, tables.towns
    )


def charging_corridors(
    spark: SparkSession, data_dir: str, hop_km: float = 50.0
) -> DataFrame:
    """Find the connected components of fast chargers linked by hops of at most ``hop_km``."""
    tables = Tables(spark, data_dir)
    return areas.find_corridors(tables.brazilian_stations, tables.aliases, hop_km)


def metro_density_clusters(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0, min_rows: int = 20
) -> DataFrame:
    """Find metropolitan charging areas by density-based clustering, with no preset cluster count or shape."""
    return areas.find_dense_areas(
        Tables(spark, data_dir).brazilian_stations, radius_km, min_rows
    )


def highway_charging_gaps(
    spark: SparkSession, data_dir: str, reach_km: float = 2.0
) -> DataFrame:
    """Compute each road's length, fast charger count and longest gap without a fast charger."""
    tables = Tables(spark, data_dir)
    return highways.compute_charging_gaps(
        tables.raw("roads"), tables.brazilian_stations, reach_km
    )
