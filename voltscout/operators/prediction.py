"""Predictive models. Each is trained on Spark aggregates and then applied row by row."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from voltscout.functions.cells import parse_boolean, number, parse_plug_types
from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators.cleaning import COUNTRY, MONTHS
from voltscout.operators.groups import skew_safe_join, spread, with_group_aggregates
from voltscout.operators.sales import aggregate_by_month
from voltscout.workspace import checkpoint

NUM_FOLDS = 5
FAST_CHARGER_KW = 50

_LOG_POPULATION = "ln(1 + greatest(population, 0D))"
_LOG_SALES = "ln(1 + greatest(units_sold, 0D))"

# Town model terms and their ridge penalties. Only the intercept, log population and log sales are unpenalized.
_TOWN_TERMS = {
    "1D": 0.0,
    _LOG_POPULATION: 0.0,
    _LOG_SALES: 0.0,
    "double(population IS NULL)": 0.1,
    "double(units_sold <= 0)": 1.0,
    f"pow({_LOG_POPULATION}, 2) / 10": 1.0,
    f"pow({_LOG_SALES}, 2) / 10": 1.0,
    f"IF({has_valid_coordinates()}, latitude / 10, 0D)": 10.0,
    f"IF({has_valid_coordinates()}, longitude / 10, 0D)": 10.0,
    f"double({has_valid_coordinates()})": 10.0,
}


def forecast_sales(sales_df: DataFrame, decay: float = 0.2) -> DataFrame:
    """Forecast monthly sales in the latest year for each sheet that was active the year before.

    A forecast is the sheet's level times the market's growth and seasonality. Monthly sales of a
    single outlet are mostly noise, so only the level is estimated per sheet. All three components
    are fitted on earlier years only, with each year weighted ``decay`` times the following one.
    """
    yearly_df = with_group_aggregates(
        checkpoint(aggregate_by_month(sales_df, ["sheet_id", "year"], "avg")),
        latest="max(year)",
    )
    yearly_df = yearly_df.selectExpr("*", "bigint(latest) - year AS age")
    growth, seasonality = _estimate_growth_and_seasonality(
        yearly_df.filter("age > 0"), decay
    )
    seasonality_sql = f"array({literals(seasonality)})"

    def discounted_sum_sql(term: str, discount: float) -> str:
        monthly_terms = f"zip_with(month_units, {seasonality_sql}, (units, usual) -> coalesce({term}, 0D))"
        return f"sum(pow({literal(discount)}, age) * aggregate({monthly_terms}, 0D, (a, b) -> a + b)) FILTER (WHERE age > 0)"

    # The ratio of the two discount factors equals the growth factor, and neither may exceed the decay.
    actual_units_sql = discounted_sum_sql("units", decay * min(growth, 1.0))
    expected_units_sql = discounted_sum_sql(
        "IF(units IS NULL, NULL, usual)", decay / max(growth, 1.0)
    )
    agg_exprs = named_columns(
        active="bool_or(age = 1)",
        reported="max(month_units) FILTER (WHERE age = 0)",
        level=f"greatest(try_divide({actual_units_sql}, {expected_units_sql}), 0D)",
    )
    return (
        yearly_df.groupBy("sheet_id", "latest")
        .agg(*agg_exprs)
        .filter("active")
        .selectExpr("*", f"posexplode({seasonality_sql}) AS (place, usual)")
        .selectExpr(
            "sheet_id",
            "latest AS year",
            "place + 1 AS month_idx",
            "reported[place] AS actual",
            "level * usual AS forecast",
        )
    )


def _estimate_growth_and_seasonality(
    history_df: DataFrame, decay: float
) -> tuple[float, list[float]]:
    """Return the like-for-like year-over-year growth factor and the weighted mean units for each month."""
    year_window = "OVER (PARTITION BY sheet_id ORDER BY year)"
    both_years_filter = "FILTER (WHERE units + earlier IS NOT NULL)"
    agg_exprs = named_columns(
        usual="try_divide(sum(weight * units), sum(weight) FILTER (WHERE units IS NOT NULL))",
        after=f"sum(weight * units) {both_years_filter}",
        before=f"sum(weight * earlier) {both_years_filter}",
    )
    monthly_rows = (
        history_df.selectExpr(
            "*",
            f"IF(lag(age) {year_window} = age + 1, lag(month_units) {year_window}, NULL) AS year_before",
        )
        .selectExpr(
            f"pow({literal(decay)}, age) AS weight",
            "year_before",
            "posexplode(month_units) AS (place, units)",
        )
        .selectExpr("*", "year_before[place] AS earlier")
        .groupBy("place")
        .agg(*agg_exprs)
        .collect()
    )
    current_total, previous_total = (
        sum(row[name] or 0.0 for row in monthly_rows) for name in ("after", "before")
    )
    monthly_means = {
        row.place: max(row.usual, 0.0) for row in monthly_rows if row.usual is not None
    }
    fallback_mean = (
        sum(monthly_means.values()) / len(monthly_means) if monthly_means else 1.0
    )
    growth = (
        current_total / previous_total
        if current_total > 0 and previous_total > 0
        else 1.0
    )
    return growth, [
        monthly_means.get(month_idx, fallback_mean) for month_idx in range(len(MONTHS))
    ]


def expected_stations(towns_df: DataFrame, state_prior: int = 50) -> DataFrame:
    """Predict each town's station count from its population, sales and location, and compute the shortfall.

    The model is a ridge regression of ``ln(1 + stations)`` plus the mean residual of the town's
    state, shrunk as if the state had ``state_prior`` more towns with zero residual. All predictions
    are out-of-fold. A single pass computes the Gram matrix of each fold, and each of the five
    models is solved from the sum of the other four matrices.
    """
    feature_cols = [f"term_{i}" for i in range(len(_TOWN_TERMS))]
    features_df = checkpoint(
        towns_df.selectExpr(
            "town_id",
            f"int(pmod(town_id, {NUM_FOLDS})) AS fold",
            "state",
            "stations",
            "ln(1 + stations) AS target",
            *(f"{term} AS {name}" for term, name in zip(_TOWN_TERMS, feature_cols)),
        )
    )
    prediction_exprs = (
        " + ".join(
            f"{literal(weight)} * {feature}"
            for weight, feature in zip(weights, feature_cols)
        )
        for weights in _fit_out_of_fold_weights(features_df, feature_cols)
    )
    fitted_df = features_df.selectExpr(
        "*", f"array({', '.join(prediction_exprs)}) AS fitted"
    )
    state_effect_exprs = (
        f"coalesce(sum(target - fitted[{fold}]) FILTER (WHERE fold <> {fold}), 0D) "
        f"/ greatest(count_if(fold <> {fold}) + {state_prior:d}, 1)"
        for fold in range(NUM_FOLDS)
    )
    state_effects_df = fitted_df.groupBy("state").agg(
        *named_columns(effect=f"array({', '.join(state_effect_exprs)})")
    )
    expected_sql = "greatest(expm1(fitted[fold] + effect[fold]), 0D)"
    return skew_safe_join(fitted_df, state_effects_df, ["state"]).selectExpr(
        "town_id",
        "fold",
        "stations",
        f"{expected_sql} AS expected_stations",
        f"{expected_sql} - stations AS shortfall",
    )


def _fit_out_of_fold_weights(
    features_df: DataFrame, feature_cols: list[str]
) -> list[np.ndarray]:
    columns = [*feature_cols, "target"]
    cross_products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    upper_indices = np.triu_indices(len(columns))
    fold_grams = np.zeros((NUM_FOLDS, len(columns), len(columns)))
    for fold, sums in (
        features_df.groupBy("fold")
        .agg(*named_columns(sums=f"array({cross_products_sql})"))
        .collect()
    ):
        fold_grams[fold][upper_indices] = fold_grams[fold].T[upper_indices] = sums
    ridge_penalty = np.diag(list(_TOWN_TERMS.values()))
    training_grams = (
        np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    )
    return [
        np.linalg.lstsq(gram[:-1, :-1] + ridge_penalty, gram[:-1, -1], rcond=1e-10)[0]
        for gram in training_grams
    ]


def classify_fast_chargers(raw_df: DataFrame) -> DataFrame:
    """Predict the probability that each station is a fast charger using logistic regression.

    Rows with a parseable flag are labelled, and those whose id is a multiple of five form the test set.
    The features are categorical (power band, plug types, country), so the training rows are aggregated
    to counts per combination and the optimiser never rescans the stations.
    """
    feature_cols = ["high_power", "wide_band", "narrow_band", "plugs", "country"]
    stations_df = (
        spread(
            raw_df.select("id", "is_fast_dc", "power_kw", "connectors", "country_code")
        )
        .selectExpr(
            "*",
            f"{parse_boolean('is_fast_dc')} AS label",
            f"{number('power_kw')} AS kw",
        )
        .selectExpr(
            "id",
            f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN id % {NUM_FOLDS} = 0 THEN 'test' ELSE 'train' END AS split",
            "label",
            f"coalesce(kw >= {FAST_CHARGER_KW}, false) AS high_power",
            "coalesce(string(floor(log2(kw))), '') AS wide_band",
            "coalesce(string(floor(log2(kw) * 16)), '') AS narrow_band",
            f"array_join(sort_array({parse_plug_types('connectors')}), ';') AS plugs",
            f"coalesce({COUNTRY}, '') AS country",
        )
    )
    train_df = checkpoint(
        stations_df.filter("split = 'train'")
        .groupBy(*feature_cols, *named_columns(fast="double(label)"))
        .count()
    )
    if train_df.isEmpty():
        scored_df = stations_df.selectExpr("*", "double(high_power) AS probability")
    else:
        stages = [
            FeatureHasher(
                inputCols=feature_cols, outputCol="features", numFeatures=2**13
            ),
            LogisticRegression(
                labelCol="fast",
                weightCol="count",
                family="binomial",
                regParam=1e-3,
                maxIter=20,
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        scored_df = model.transform(stations_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.selectExpr(
        "id", "split", "label", "probability", "probability >= 0.5 AS predicted"
    )
