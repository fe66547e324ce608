"""Compare vehicle sales with charging supply. Both sides are aggregated to one row per town before the join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.sql import literal, named_columns
from voltscout.functions.text import match_key
from voltscout.operators import statistics
from voltscout.operators.cleaning import POWER, filter_located_stations
from voltscout.operators.groups import (
    join_group_values,
    outer_join_aggregates,
    union_by_name,
)
from voltscout.operators.scoring import with_city_key
from voltscout.workspace import checkpoint, create_literal_df


def with_units_sold(towns_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add each town's ``units_sold`` over all years, or 0 if it has no sales."""
    town_sales_df = sales_df.groupBy("town_id").agg(*named_columns(sold="sum(total)"))
    return towns_df.join(town_sales_df, "town_id", "left").selectExpr(
        "* EXCEPT (sold)", "coalesce(sold, 0D) AS units_sold"
    )


def join_supply_and_demand(
    towns_df: DataFrame, location_counts_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Return every town with its ``stations``, ``fast_stations`` and ``units_sold``.

    Stations are joined to towns on state and city match key. If towns share a key, the lowest ``town_id`` is used.
    """
    join_keys = ["state", "city_key"]
    towns_df = towns_df.withColumnRenamed("state_name", "state")
    town_lookup_df = (
        towns_df.selectExpr("town_id", "state", f"{match_key('city')} AS city_key")
        .groupBy(*join_keys)
        .agg(*named_columns(town_id="min(town_id)"))
    )
    counts_df = (
        with_city_key(location_counts_df)
        .groupBy(*join_keys)
        .agg(*named_columns(listed="sum(n_rows)", fast="sum(fast_rows)"))
    )
    supply_df = counts_df.join(town_lookup_df, join_keys).drop(*join_keys)
    return with_units_sold(
        towns_df.join(supply_df, "town_id", "left"), sales_df
    ).selectExpr(
        *towns_df.columns,
        "coalesce(listed, 0) AS stations",
        "coalesce(fast, 0) AS fast_stations",
        "units_sold",
        "units_sold / listed AS units_per_station",
    )


def correlate_sales_and_stations(towns_df: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of ``units_sold`` and ``stations``, per state and overall."""
    # Emit each town twice: once for its state and once with a null state for the country-level rollup.
    observations_df = towns_df.selectExpr(
        "explode(array(state, NULL)) AS state",
        "units_sold AS x",
        "double(stations) AS y",
        "1 AS n",
    )
    country_df = create_literal_df(towns_df.sparkSession, [[None]], "state string")
    return outer_join_aggregates(
        [statistics.compute_correlations(observations_df, ["state"]), country_df],
        ["state"],
    ).selectExpr(
        "IF(state IS NULL, 'country', 'state') AS scope",
        "state",
        "coalesce(n_rows, 0) AS n_towns",
        "pearson",
        "spearman",
    )


def flag_first_mover_states(towns_df: DataFrame) -> DataFrame:
    """Flag states with at least the median number of towns and at most the median stations per town."""
    states_df = checkpoint(
        towns_df.groupBy("state").agg(
            *named_columns(
                n_towns="count(*)",
                unserved_towns="count_if(stations = 0)",
                stations="sum(stations)",
                unserved_units="sum(IF(stations = 0, units_sold, 0D))",
                stations_per_town="sum(stations) / count(*)",
            )
        )
    )
    metrics_df = states_df.selectExpr(
        "explode(map('towns', n_towns, 'supply', stations_per_town))", "1 AS n"
    )
    median_exprs = {
        f"usual_{name}": f"max(median) FILTER (WHERE key = '{name}')"
        for name in ("towns", "supply")
    }
    medians_df = statistics.describe(metrics_df, ["key"]).agg(
        *named_columns(**median_exprs)
    )
    return join_group_values(states_df, medians_df).selectExpr(
        *states_df.columns,
        "n_towns >= usual_towns AND stations_per_town <= usual_supply AS first_mover",
    )


def build_heat_map(
    towns_df: DataFrame,
    raw_df: DataFrame,
    sales_df: DataFrame,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Aggregate sales and stations per grid cell, with sales per station over each cell's 3x3 neighbourhood."""
    cell_exprs = [
        f"int(floor({literal(cells_per_degree)} * {coordinate})) AS {name}"
        for name, coordinate in [("cell_y", "latitude"), ("cell_x", "longitude")]
    ]
    demand_df = with_units_sold(
        towns_df.filter(has_valid_coordinates()), sales_df
    ).selectExpr(*cell_exprs, "units_sold AS units")
    supply_df = filter_located_stations(raw_df).selectExpr(
        *cell_exprs, "1 AS listed", f"{POWER} AS power"
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("units", "listed", "power")
    }
    cells_df = (
        union_by_name([demand_df, supply_df])
        .groupBy("cell_y", "cell_x")
        .agg(*named_columns(**sum_exprs))
    )

    # Explode each cell's sums to itself and its eight neighbours to avoid a self-join.
    neighbours_df = cells_df.selectExpr(
        "*", "explode(sequence(0, 8)) AS step"
    ).selectExpr(
        "int(cell_y + step DIV 3 - 1) AS cell_y",
        "cell_x + step % 3 - 1 AS cell_x",
        "step = 4 AS own",
        *sum_exprs,
    )
    agg_columns = named_columns(
        units_sold="sum(units) FILTER (WHERE own)",
        stations="sum(listed) FILTER (WHERE own)",
        power_kw="sum(power) FILTER (WHERE own)",
        near_units="sum(units)",
        near_stations="sum(listed)",
    )
    return (
        neighbours_df.groupBy("cell_y", "cell_x")
        .agg(*agg_columns)
        .filter("stations IS NOT NULL")
        .selectExpr("*", "try_divide(near_units, near_stations) AS pressure")
    )
