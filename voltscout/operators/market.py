"""Vehicle market size, rankings and concentration, computed from cleaned fleet rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltscout.functions.display import (
    format_brazilian_number,
    format_brazilian_timestamp,
)
from voltscout.functions.numeric import (
    percent_of,
    truncate_to_bigint,
    round_two_decimals,
)
from voltscout.functions.sql import literal, named_columns
from voltscout.functions.text import match_key, strip_whitespace
from voltscout.operators.groups import (
    Keys,
    with_running_window,
    skew_safe_join,
    outer_join_aggregates,
    top_k,
    with_group_aggregates,
)
from voltscout.workspace import checkpoint

# Placeholder shown in the report instead of a name when there is no data.
NO_DATA = "Sem dados"
TOP_MODELS = 50


def sum_units_by(fleet: DataFrame, *keys: str) -> DataFrame:
    """Sum ``quantity`` by ``keys`` as ``units``. Null keys form their own group, so totals are preserved."""
    return fleet.groupBy(*keys).agg(*named_columns(units="sum(quantity)"))


def get_best_sellers(fleet: DataFrame, column: str, k: int, by: Keys = ()) -> DataFrame:
    """Return the top ``k`` values of ``column``, ranked by ``units``."""
    unit_totals = sum_units_by(fleet.filter(f"{column} IS NOT NULL"), *by, column)
    return top_k(unit_totals, k, [F.desc("units"), column], by).select(
        *by, "rank", column, "units"
    )


def with_scaled_units(ranking: DataFrame, by: Keys = ()) -> DataFrame:
    """Add ``scaled``: ``units`` min-max scaled to [0, 1] within each group, or 0 if all values are equal."""
    window = Window.partitionBy(*by)
    min_units = F.min("units").over(window)
    max_units = F.max("units").over(window)
    return ranking.withColumn(
        "scaled",
        F.coalesce(
            F.try_divide(F.col("units") - min_units, max_units - min_units), F.lit(0.0)
        ),
    )


def get_largest_rows(fleet: DataFrame, k: int = TOP_MODELS, by: Keys = ()) -> DataFrame:
    """Return the top ``k`` rows by quantity, without aggregating by model, as listed in the report."""
    rounded = fleet.withColumn(
        "market_share", F.expr(round_two_decimals("coalesce(market_share, 0D)"))
    )
    order = [
        F.desc("quantity"),
        F.asc_nulls_last("model"),
        F.asc_nulls_last("manufacturer"),
        "market_share",
    ]
    return top_k(rounded, k, order, by).selectExpr(
        *by,
        "rank",
        "model",
        "manufacturer",
        f"{truncate_to_bigint('quantity')} AS units",
        "market_share",
    )


def compute_manufacturer_kpis(fleet: DataFrame, k: int = 5, by: Keys = ()) -> DataFrame:
    """Compute total units, the manufacturer count, the top manufacturer and its share, and the top-``k`` share."""
    unit_totals = checkpoint(sum_units_by(fleet, *by, "manufacturer"))
    top_manufacturers = top_k(
        unit_totals.filter("manufacturer IS NOT NULL"),
        k,
        [F.desc("units"), "manufacturer"],
        by,
    )
    total_aggs = named_columns(
        total_units=truncate_to_bigint("coalesce(sum(units), 0D)"),
        total_manufacturers="count(manufacturer)",
    )
    leader_aggs = named_columns(
        leader="min_by(manufacturer, rank)",
        leader_units=truncate_to_bigint("max(units)"),
        top_units="sum(units)",
    )
    return outer_join_aggregates(
        [
            unit_totals.groupBy(*by).agg(*total_aggs),
            top_manufacturers.groupBy(*by).agg(*leader_aggs),
        ],
        by,
    ).selectExpr(
        *by,
        "total_units",
        "total_manufacturers",
        f"coalesce(leader, {literal(NO_DATA)}) AS top_manufacturer",
        "coalesce(leader_units, 0) AS top_manufacturer_units",
        f"{round_two_decimals(percent_of('leader_units', 'total_units'))} AS top_manufacturer_share",
        f"{round_two_decimals(percent_of('top_units', 'total_units'))} AS top_{k:d}_share",
    )


def top_model(fleet: DataFrame, by: Keys = (), **extra_aggs: str) -> DataFrame:
    """Return the model and units of the row with the highest quantity, plus ``extra_aggs``. The model may be null."""
    top_model_sql = "min_by(model, (-quantity, model IS NULL, model))"
    return fleet.groupBy(*by).agg(
        *named_columns(
            **extra_aggs,
            top_model=f"IF(count(*) = 0, {literal(NO_DATA)}, {top_model_sql})",
            top_model_units=truncate_to_bigint("coalesce(max(quantity), 0D)"),
        )
    )


def aggregate_by_model(fleet: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute the total ``quantity`` and the maximum (``largest``) per manufacturer and model in a single pass."""
    aggs = named_columns(quantity="sum(quantity)", largest="max(quantity)")
    return checkpoint(fleet.groupBy(*by, "manufacturer", "model").agg(*aggs))


def summary(models: DataFrame, by: Keys = ()) -> DataFrame:
    """Return one row per group with totals, concentration and top model, given the output of ``aggregate_by_model``."""
    per_model = models.groupBy(*by, "model").agg(
        *named_columns(quantity="max(largest)")
    )
    aggregates = [
        compute_manufacturer_kpis(models, by=by),
        top_model(per_model, by, total_models="count(model)"),
    ]
    leading_columns = ", ".join([*by, "total_units", "total_models"])
    return outer_join_aggregates(aggregates, by).selectExpr(
        *by, "total_units", "total_models", f"* EXCEPT ({leading_columns})"
    )


def rank_manufacturers(fleet: DataFrame) -> DataFrame:
    """Rank all manufacturers by units, with their share and cumulative share of the whole fleet."""
    unit_totals = fleet.groupBy("manufacturer").agg(
        *named_columns(units="sum(quantity)", models="count(DISTINCT model)")
    )
    known_manufacturers = with_group_aggregates(
        checkpoint(unit_totals), all_units="sum(units)"
    ).filter("manufacturer IS NOT NULL")
    ranked = with_running_window(
        known_manufacturers,
        [F.desc("units"), "manufacturer"],
        running={"units_so_far": "units"},
    )
    return ranked.selectExpr(
        "int(rank) AS rank",
        "manufacturer",
        f"{truncate_to_bigint('units')} AS units",
        "models",
        f"{percent_of('units', 'all_units')} AS share",
        f"{percent_of('units_so_far', 'all_units')} AS cumulative_share",
    )


def get_top_models_per_manufacturer(fleet: DataFrame, k: int = 10) -> DataFrame:
    """Return each manufacturer's ``k`` best-selling models and their share of its units."""
    model_totals = checkpoint(
        sum_units_by(fleet.filter("manufacturer IS NOT NULL"), "manufacturer", "model")
    )
    top_models = top_k(
        model_totals.filter("model IS NOT NULL"),
        k,
        [F.desc("units"), "model"],
        ["manufacturer"],
    )
    manufacturer_totals = model_totals.groupBy("manufacturer").agg(
        *named_columns(all_units="sum(units)")
    )
    return top_models.join(manufacturer_totals, "manufacturer").selectExpr(
        "manufacturer",
        "rank",
        "model",
        "units",
        f"{percent_of('units', 'all_units')} AS share",
    )


def merge_model_spellings(fleet: DataFrame) -> DataFrame:
    """Merge spelling variants into one row per model, using the best-selling spelling and manufacturer as canonical."""
    model_totals = checkpoint(
        fleet.groupBy("model", "manufacturer").agg(
            *named_columns(units="sum(quantity)", n_rows="count(*)")
        )
    )
    keyed = checkpoint(_with_model_key(model_totals))
    canonical_models = (
        keyed.groupBy("model_key", "model")
        .agg(*named_columns(sold="sum(units)", n_rows="sum(n_rows)"))
        .groupBy("model_key")
        .agg(
            *named_columns(model="min_by(model, (-sold, model))"),
            *named_columns(
                units="sum(sold)", n_rows="sum(n_rows)", spellings="count(*)"
            ),
        )
    )
    canonical_manufacturers = (
        keyed.filter("manufacturer IS NOT NULL")
        .groupBy("model_key", "manufacturer")
        .agg(*named_columns(sold="sum(units)"))
        .groupBy("model_key")
        .agg(*named_columns(manufacturer="min_by(manufacturer, (-sold, manufacturer))"))
    )
    return canonical_models.join(canonical_manufacturers, "model_key", "left").select(
        "model_key", "model", "manufacturer", "units", "n_rows", "spellings"
    )


def _with_model_key(model_totals: DataFrame) -> DataFrame:
    """Add ``model_key``, the match key of the model name with its longest manufacturer prefix removed.

    A manufacturer prefix must end at a space, so each model's few candidate prefixes are looked up with
    an equi-join, which avoids a cross join with all manufacturers.
    """
    manufacturers = checkpoint(
        model_totals.selectExpr(
            f"upper({strip_whitespace('manufacturer')}) AS phrase", "true AS known"
        ).distinct()
    )
    space_positions = "filter(sequence(1, least(length(name), longest + 1)), i -> substr(name, i, 1) = ' ')"
    prefixes = (
        model_totals.filter("model IS NOT NULL")
        .withColumn(
            "longest",
            manufacturers.selectExpr("coalesce(max(length(phrase)), 0)").scalar(),
        )
        .selectExpr("*", f"upper({strip_whitespace('model')}) AS name")
        .selectExpr("*", f"explode_outer({space_positions}) AS space")
        .selectExpr("*", "left(name, space - 1) AS phrase")
    )
    return (
        skew_safe_join(prefixes, manufacturers, ["phrase"], "left")
        .groupBy(*model_totals.columns, "name")
        .agg(*named_columns(cut="coalesce(max(space) FILTER (WHERE known), 0)"))
        .selectExpr(
            *model_totals.columns, f"{match_key('substr(name, cut + 1)')} AS model_key"
        )
        .filter("model_key <> ''")
    )


def format_for_display(fleet: DataFrame, generated_at: datetime) -> DataFrame:
    """Format the fleet's numbers and the report timestamp as strings in the Brazilian locale."""
    return fleet.selectExpr(
        "model",
        "manufacturer",
        f"{format_brazilian_number('quantity - quantity % 1')} AS quantity_text",
        f"{format_brazilian_number('coalesce(market_share, 0D)', places=1)} AS share_text",
        f"{format_brazilian_timestamp(generated_at)} AS generated_text",
    )
