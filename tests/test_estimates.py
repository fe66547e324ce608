"""Tests for sketches, map sampling and predictive models, compared with exact results and simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.brute_force import number
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    create_raw_stations_df,
    rows,
    read_table_rows,
)
from voltscout.operators import network, prediction, sketches
from voltscout.plans import market, sales
from voltscout.plans import network as jobs
from voltscout.plans.views_sql import VIEWS
from voltscout.sources.tables import Tables

TOWNS_SCHEMA = (
    "town_id bigint, state string, latitude double, longitude double, "
    "population bigint, units_sold double, stations bigint"
)


def query_exact_results(data_dir, query):
    return connect_duckdb(data_dir).sql(f"{VIEWS} {query}").fetchall()


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_sql = "count(*), count(DISTINCT id), count(DISTINCT city_name) FROM stations GROUP BY ROLLUP (country)"
    scope_sql = "['country', 'world'][grouping(country) + 1], country"
    expected = {
        row[:2]: row[2:]
        for row in query_exact_results(data_dir, f"SELECT {scope_sql}, {counts_sql}")
    }
    actual = {
        row[:2]: row[2:] for row in rows(jobs.approx_distinct_counts(spark, data_dir))
    }
    assert set(actual) == set(expected)
    for scope, (n_rows, *distinct_counts) in expected.items():
        assert actual[scope] == (
            n_rows,
            *(pytest.approx(n, rel=0.05, abs=2) for n in distinct_counts),
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, rough_dir):
    totals_by_year = dict(
        query_exact_results(
            rough_dir, "SELECT year, list(total ORDER BY total) FROM sales GROUP BY 1"
        )
    )
    actual = rows(sales.approx_sales_quantiles(spark, rough_dir))
    assert {row[:2] for row in actual} == {
        (year, len(values)) for year, values in totals_by_year.items()
    }
    for year, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, total in enumerate(totals_by_year[year], 1)
                if total == estimate
            ]
            assert any(abs(rank - q * n) <= 0.005 * n + 1 for rank in ranks)


def test_approx_heavy_models_finds_all_heavy_hitters(spark, rough_dir):
    valid_fleet_sql = "fleet WHERE model IS NOT NULL AND quantity > 0"
    units_by_model = dict(
        query_exact_results(
            rough_dir, f"SELECT model, sum(quantity) FROM {valid_fleet_sql} GROUP BY 1"
        )
    )
    total_units = sum(units_by_model.values())
    actual = rows(market.approx_heavy_models(spark, rough_dir))
    assert {
        model
        for model in units_by_model
        if units_by_model[model] >= 0.005 * total_units
    } <= {row[0] for row in actual}
    for model, estimate, total in actual:
        assert units_by_model[model] >= 0.004 * total_units
        assert (estimate, total) == (
            pytest.approx(units_by_model[model], abs=0.001 * total_units),
            pytest.approx(total_units),
        )


def test_heavy_hitter_spread_over_many_rows_is_found_with_few_counters(spark):
    model_expr = "IF(id % 10 = 0, 'steady', string(id)) AS model"
    fleet_df = spark.range(60_000, numPartitions=2).selectExpr(
        model_expr, "1D AS quantity"
    )
    [heavy_hitter] = sketches.find_heavy_hitter_models(
        fleet_df, min_share=0.1, counters=50
    ).collect()
    assert (heavy_hitter.model, heavy_hitter.total_units) == ("steady", 60_000)
    assert 6000 - 60_000 / 50 <= heavy_hitter.units <= 6000


def test_map_sample_is_stratified_weighted_and_independent_of_row_order(
    spark, rough_dir
):
    stations_by_state = defaultdict(list)
    sample_by_state = defaultdict(list)
    for state, *station in query_exact_results(
        rough_dir, "SELECT state, id, latitude, longitude FROM located"
    ):
        stations_by_state[state].append(tuple(station))
    sample = rows(jobs.station_map_sample(spark, rough_dir))
    for state, *station, weight in sample:
        sample_by_state[state].append(tuple(station))
        assert weight == pytest.approx(max(len(stations_by_state[state]) / 200, 1))
    for state, stations in stations_by_state.items():
        assert len(sample_by_state[state]) == min(len(stations), 200) and Counter(
            sample_by_state[state]
        ) <= Counter(stations)
        all_lats, sampled_lats = (
            np.sort([station[1] for station in group])
            for group in (stations, sample_by_state[state])
        )
        empirical_cdfs = [
            lats.searchsorted(all_lats) / len(lats) for lats in (all_lats, sampled_lats)
        ]
        np.testing.assert_allclose(*empirical_cdfs, atol=0.2)

    tables = Tables(spark, rough_dir)
    assert_same_rows(
        network.sample_stations_by_state(
            tables.brazilian_stations.orderBy("longitude"), tables.aliases
        ),
        sample,
    )


def test_duplicate_and_distinct_rows_are_sampled_at_same_rate(spark, aliases):
    station = {"state_province": "AC", "latitude": -9, "longitude": -70}
    raw_df = create_raw_stations_df(
        spark, *[station] * 1000, *(station | {"id": i} for i in range(3000))
    )
    assert network.sample_stations_by_state(raw_df, aliases, size=400).where(
        "id IS NULL"
    ).count() == pytest.approx(100, abs=30)


def test_classifier_outperforms_power_threshold_baseline_on_test_split(
    spark, rough_dir
):
    label_lookup = {
        "true": True,
        "1": True,
        "yes": True,
        "false": False,
        "0": False,
        "no": False,
    }
    expected, baseline_correct = [], []
    for row in read_table_rows(rough_dir, "charging_stations"):
        label = label_lookup.get((row["is_fast_dc"] or "").lower())
        split = (
            "unlabelled"
            if label is None
            else "train" if row["id"] is None or row["id"] % 5 else "test"
        )
        expected.append((row["id"], split, label))
        if split == "test":
            baseline_correct.append(((number(row["power_kw"]) or 0) >= 50) == label)
    predictions = jobs.fast_dc_classifier(spark, rough_dir).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in predictions
    )
    assert len(baseline_correct) >= 1000
    assert np.mean(
        [row.predicted == row.label for row in predictions if row.split == "test"]
    ) > np.mean(baseline_correct)


@pytest.mark.parametrize("flags", [[], ["no"], ["yes"], ["yes", "no"]])
def test_classifier_handles_few_labels_without_leaking_test_labels(spark, flags):
    def predict_probabilities(test_label):
        training_rows = (
            {"id": 1, "is_fast_dc": flag, "power_kw": 7 * len(flag)} for flag in flags
        )
        raw_df = create_raw_stations_df(
            spark,
            *training_rows,
            {"id": 5, "is_fast_dc": test_label, "power_kw": -1},
            {"country_code": None},
        )
        return rows(
            prediction.classify_fast_chargers(raw_df).select("id", "probability")
        )

    predictions = predict_probabilities("yes")
    assert all(0 <= probability <= 1 for _, probability in predictions)
    assert_same_rows(predict_probabilities("no"), predictions)


def test_demand_model_is_no_worse_than_ols_baseline(spark, rough_dir):
    population_df = Tables(spark, rough_dir).towns.select("town_id", "population")
    inputs_df = jobs.town_supply_demand(spark, rough_dir).join(population_df, "town_id")
    towns = (
        jobs.station_demand_model(spark, rough_dir)
        .join(inputs_df, ["town_id", "stations"])
        .toPandas()
    )
    assert len(towns) == population_df.count()
    assert (towns.fold == towns.town_id % 5).all() and (
        towns.expected_stations >= 0
    ).all()
    np.testing.assert_allclose(
        towns.shortfall, towns.expected_stations - towns.stations
    )

    features = (
        np.log1p(towns[["population", "units_sold"]].fillna(0).clip(lower=0))
        .assign(one=1.0)
        .to_numpy()
    )
    target = np.log1p(towns.stations.to_numpy())
    baseline = np.zeros(len(towns))
    for fold in range(5):
        test_mask = (towns.fold == fold).to_numpy()
        baseline[test_mask] = (
            features[test_mask]
            @ np.linalg.lstsq(features[~test_mask], target[~test_mask])[0]
        )
    assert np.mean((np.log1p(towns.expected_stations) - target) ** 2) <= np.mean(
        (baseline.clip(0) - target) ** 2
    )


def test_demand_predictions_are_out_of_fold(spark):
    def predict_stations(data):
        predictions_df = prediction.expected_stations(
            create_df(spark, TOWNS_SCHEMA, data)
        )
        return dict(rows(predictions_df.select("town_id", "expected_stations")))

    other_towns = [
        (town_id, "Acre", None, None, 1000 * town_id, -1.0, town_id)
        for town_id in (1, 2, 3, 4, 6)
    ]
    low, high = (
        predict_stations(
            [*other_towns, (-5, "Acre", None, None, 3000, 0.0, n_stations)]
        )
        for n_stations in (0, 900)
    )
    assert low[-5] == pytest.approx(high[-5]) and low[1] != pytest.approx(high[1])
    assert predict_stations(
        [(5, "Acre", None, None, None, 0.0, 9), (10, "Acre", None, None, 7, 0.0, 9)]
    ) == {5: 0, 10: 0}
