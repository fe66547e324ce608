"""Jobs that summarize the charging network and compare it with demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import demand, network, prediction, sketches
from voltscout.sources.tables import Tables


def station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all Brazilian station rows, regardless of ID or state."""
    return Tables(spark, data_dir).brazilian_stations.selectExpr(
        "count(*) AS br_station_count"
    )


def station_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up station counts, fast charger counts and mean power at world, country, state and city level."""
    tables = Tables(spark, data_dir)
    return network.rollup_stations(tables.stations, tables.aliases)


def station_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of Brazilian stations and the cumulative share in rank order."""
    tables = Tables(spark, data_dir)
    return network.compute_state_shares(tables.brazilian_stations, tables.aliases)


def power_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of charging power, grouped by country and fast charger flag."""
    return network.power_statistics(Tables(spark, data_dir).stations)


def connector_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and operational stations by Brazilian state and connector type."""
    tables = Tables(spark, data_dir)
    return network.compute_connector_mix(tables.brazilian_stations, tables.aliases)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and city counts per country and worldwide."""
    return sketches.estimate_distinct_counts(Tables(spark, data_dir).stations)


def station_map_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Sample Brazilian stations for plotting, stratified by state and with sampling weights."""
    tables = Tables(spark, data_dir)
    return network.sample_stations_by_state(
        tables.brazilian_stations, tables.aliases, size, seed
    )


def fast_dc_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of being a fast charger, to impute missing or invalid flags."""
    return prediction.classify_fast_chargers(Tables(spark, data_dir).stations)


def cars_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national number of vehicles per station and per fast charger."""
    tables = Tables(spark, data_dir)
    return network.cars_per_station(tables.fleet, tables.brazilian_stations)


def town_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle sales with station counts for each town."""
    return _load_town_supply_demand(spark, data_dir).select(
        "town_id",
        "city",
        "state",
        "stations",
        "fast_stations",
        "units_sold",
        "units_per_station",
    )


def sales_infrastructure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales with station counts across towns, per state and nationwide."""
    return demand.correlate_sales_and_stations(
        _load_town_supply_demand(spark, data_dir)
    )


def first_mover_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the states with many towns but few stations per town."""
    return demand.flag_first_mover_states(_load_town_supply_demand(spark, data_dir))


def station_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each town's expected station count and shortfall."""
    return prediction.expected_stations(_load_town_supply_demand(spark, data_dir))


def demand_heat_map(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate sales and stations by grid cell, with units sold per station in each cell's neighbourhood."""
    tables = Tables(spark, data_dir)
    return demand.build_heat_map(
        tables.towns, tables.brazilian_stations, tables.outlet_sales, cells_per_degree
    )


def _load_town_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return demand.join_supply_and_demand(
        tables.towns, tables.brazilian_tallies, tables.outlet_sales
    )
