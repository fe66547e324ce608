"""Jobs that compute market metrics from the vehicle fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import market, sketches
from voltscout.operators.report import CHART_MANUFACTURERS
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market size and concentration in a single row."""
    return market.summary(market.aggregate_by_model(Tables(spark, data_dir).fleet))


def fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fleet size and the distinct model and manufacturer counts."""
    return market_summary(spark, data_dir).select(
        "total_units", "total_models", "total_manufacturers"
    )


def leader_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top manufacturer with its units and its percentage of the fleet."""
    kpis_df = market.compute_manufacturer_kpis(Tables(spark, data_dir).fleet, k=1)
    return kpis_df.select(
        "top_manufacturer", "top_manufacturer_units", "top_manufacturer_share"
    )


def top_k_concentration(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute the percentage of the fleet held by the top ``k`` manufacturers."""
    return market.compute_manufacturer_kpis(Tables(spark, data_dir).fleet, k).select(
        f"top_{k}_share"
    )


def manufacturer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all manufacturers by units, with their individual and cumulative shares."""
    return market.rank_manufacturers(Tables(spark, data_dir).fleet)


def top_manufacturers(
    spark: SparkSession, data_dir: str, k: int = CHART_MANUFACTURERS
) -> DataFrame:
    """Return the top ``k`` manufacturers by units."""
    return market.get_best_sellers(Tables(spark, data_dir).fleet, "manufacturer", k)


def minmax_scale(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` manufacturers with units min-max scaled to [0, 1] for a chart's colour scale."""
    return market.with_scaled_units(top_manufacturers(spark, data_dir, k))


def top_models_grouped(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` model names by units, summed across manufacturers."""
    return market.get_best_sellers(Tables(spark, data_dir).fleet, "model", k)


def top_model_rows(
    spark: SparkSession, data_dir: str, k: int = market.TOP_MODELS
) -> DataFrame:
    """Return the top ``k`` unaggregated fleet rows by units, for the report's model table."""
    return market.get_largest_rows(Tables(spark, data_dir).fleet, k)


def top_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model and units of the single fleet row with the most units."""
    return market.top_model(Tables(spark, data_dir).fleet)


def top_models_per_manufacturer(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each manufacturer's top ``k`` models, to show how much it depends on a few of them."""
    return market.get_top_models_per_manufacturer(Tables(spark, data_dir).fleet, k)


def fleet_correction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``corrected_fleet``, merging each model's spelling variants into one row with one manufacturer."""
    corrected_df = market.merge_model_spellings(Tables(spark, data_dir).fleet)
    return Output.at(spark, output_dir).versions("corrected_fleet").write(corrected_df)


def approx_heavy_models(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the heavy-hitter models in the fleet without tracking a total for every model name."""
    return sketches.find_heavy_hitter_models(Tables(spark, data_dir).fleet, min_share)
