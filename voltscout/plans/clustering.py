"""Jobs that cluster stations by location and power."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import clusters, regions
from voltscout.operators.cleaning import BRAZIL
from voltscout.operators.clusters import (
    DEFAULT_NUM_CLUSTERS,
    DEFAULT_CENTROIDS,
    MAX_CLUSTERS,
    Centroid,
)
from voltscout.operators.groups import spread
from voltscout.operators.kmeans import SEED
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables
from voltscout.workspace import checkpoint


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Brazilian stations with the numeric coordinates and power required for clustering."""
    return clusters.select_complete_features(Tables(spark, data_dir).stations).drop(
        "country_code"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add z-scores of coordinates and power to the Brazilian stations with complete features."""
    return clusters.standardize(complete_features(spark, data_dir))


def kmeans_fit(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return the centroids, cluster sizes and inertias from the best of ten k-means initializations."""
    return _fit_model(_prepare_features(Tables(spark, data_dir)), k, seed)


def cluster_centers(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return the fitted centroids in degrees and kilowatts, as candidate locations for new stations."""
    return kmeans_fit(spark, data_dir, k, seed).select(
        "cluster", *clusters.CENTROID_COLUMNS
    )


def station_clustering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run the full clustering pipeline and write ``centres``, ``clustered_stations`` and ``map_points``."""
    features_df = _prepare_features(Tables(spark, data_dir))
    output = Output.at(spark, output_dir)
    model_df = output.versions("centres").write(_fit_model(features_df, k, seed))
    centroids = clusters.collect_centroids(model_df)
    labelled_df = output.versions("clustered_stations").write(
        clusters.assign(features_df, centroids)
    )
    output.versions("map_points").write(
        clusters.build_map_layer(labelled_df, centroids)
    )
    return model_df


def kmeans_elbow(
    spark: SparkSession, data_dir: str, max_k: int = MAX_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Compute the inertia for each number of clusters up to ``max_k``."""
    return clusters.compute_elbow_curve(
        _fit_k_sweep(Tables(spark, data_dir), max_k, seed)
    ).drop("country_code")


def cluster_count_choice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_k: int = MAX_CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Write ``elbow_curve`` and return the model whose ``k`` is at the knee of the curve."""
    models_df = checkpoint(_fit_k_sweep(Tables(spark, data_dir), max_k, seed))
    elbow_df = (
        Output.at(spark, output_dir)
        .versions("elbow_curve")
        .write(clusters.compute_elbow_curve(models_df))
    )
    return models_df.join(clusters.find_knee(elbow_df), ["country_code", "k"]).drop(
        "country_code"
    )


def country_clustering(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit one k-means model per country, standardizing the features within each country."""
    return clusters.fit(
        _prepare_features(Tables(spark, data_dir), country=None), [k], seed=seed
    ).drop("k")


def cluster_assign(
    spark: SparkSession, data_dir: str, centres: Sequence[Centroid] = DEFAULT_CENTROIDS
) -> DataFrame:
    """Assign each Brazilian station with complete features to the nearest of the given centroids."""
    return clusters.assign(complete_features(spark, data_dir), centres)


def cluster_points(
    spark: SparkSession, data_dir: str, centres: Sequence[Centroid] = DEFAULT_CENTROIDS
) -> DataFrame:
    """Build a map layer of the given centroids and the stations assigned to them."""
    return clusters.build_map_layer(cluster_assign(spark, data_dir, centres), centres)


def kmeans_refine(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[Centroid] = DEFAULT_CENTROIDS,
    steps: int = 20,
) -> DataFrame:
    """Refit the given centroids to the current stations, preserving the cluster IDs."""
    return clusters.refine_centroids(complete_features(spark, data_dir), centres, steps)


def priority_regions(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Rank the regions around the fitted centroids for investment by vehicles sold per station."""
    tables = Tables(spark, data_dir)
    model_df = checkpoint(_fit_model(_prepare_features(tables), k, seed))
    return regions.rank_priority_regions(
        model_df, tables.brazilian_stations, tables.towns, tables.outlet_sales
    )


def cluster_archetypes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Classify each fitted cluster as metropolitan, highway or emerging, with a recommended strategy."""
    tables = Tables(spark, data_dir)
    features_df = _prepare_features(tables)
    return regions.assign_archetypes(
        checkpoint(_fit_model(features_df, k, seed)),
        features_df,
        tables.towns,
        tables.outlet_sales,
    )


def _prepare_features(tables: Tables, country: str | None = BRAZIL) -> DataFrame:
    """Parse and checkpoint the features so that repeated passes do not recompute them."""
    return checkpoint(
        clusters.select_complete_features(spread(tables.stations), country)
    )


def _fit_model(features: DataFrame, k: int, seed: int) -> DataFrame:
    return clusters.fit(features, [k], seed=seed).drop("country_code", "k")


def _fit_k_sweep(tables: Tables, max_k: int, seed: int) -> DataFrame:
    return clusters.fit(_prepare_features(tables), range(1, max_k + 1), seed=seed)
