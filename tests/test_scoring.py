"""Tests for the attractiveness score on small known cases, and for its bootstrap confidence intervals."""

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, create_raw_stations_df, rows
from voltscout.operators import robustness, scoring
from voltscout.plans import cleaning, ranking

METRICS_SCHEMA = "state string, stations bigint, cities bigint, avg_power_kw double, fast_dc_rate double"


def ranked(raw_df, aliases):
    return scoring.ranking(
        scoring.compute_state_metrics(scoring.aggregate_by_location(raw_df, aliases))
    )


def test_known_metrics_produce_expected_scores(spark):
    scores = {
        ("Sao Paulo", 78, 42, 94.12, 71.79): 92.95,
        ("Rio Grande do Sul", 54, 33, 46.9, 55.56): 61.93,
        ("Ceara", 57, 29, 36.3, 15.79): 51.85,
        ("Tocantins", 6, 5, 43.33, 16.67): 17.61,
    }
    expected = [
        (rank, *metrics, score)
        for rank, (metrics, score) in enumerate(scores.items(), 1)
    ]
    assert_same_rows(
        scoring.ranking(create_df(spark, METRICS_SCHEMA, scores)), expected
    )


def test_unknown_state_is_ranked_only_when_no_known_state_exists(spark, aliases):
    unknown = {"id": 1, "power_kw": "x"}
    assert rows(ranked(create_raw_stations_df(spark, unknown), aliases)) == [
        (1, "Nao informado", 1, 1, 0.0, 0.0, 55.0)
    ]
    with_acre_df = create_raw_stations_df(
        spark, unknown, unknown, {"state_province": "AC", "power_kw": 0.5}
    )
    assert rows(ranked(with_acre_df, aliases)) == [(1, "Acre", 0, 1, 0.5, 0.0, 10.0)]


def test_nearly_equal_scores_tie_and_sort_by_state_name(spark):
    metrics_df = create_df(
        spark,
        METRICS_SCHEMA,
        [
            ("b", 1, 1, 0.1 + 0.2, 0.0),
            ("a", 1, 1, 0.3, 0.0),
            ("B", 1, 1, 0.3 - 1e-13, 0.0),
        ],
    )
    assert dict(rows(scoring.ranking(metrics_df).select("rank", "state"))) == {
        1: "B",
        2: "a",
        3: "b",
    }


def test_score_weights_are_configurable(spark):
    metrics_df = create_df(
        spark, METRICS_SCHEMA, [("large", 9, 1, 7.0, 0.0), ("fast", 1, 1, 50.0, 100.0)]
    )
    assert scoring.ranking(metrics_df, limit=1).first().state == "large"
    assert (
        scoring.ranking(metrics_df, limit=1, weights=scoring.ScoreWeights(10, 80, 10))
        .first()
        .state
        == "fast"
    )


def test_fast_rate_filter_applies_after_top_n_limit(spark):
    metrics_df = create_df(
        spark,
        METRICS_SCHEMA,
        [
            *((f"s{i}", 100 + i, 1, 7.0, 0.0) for i in range(20)),
            ("tiny", 1, 1, 7.0, 90.0),
        ],
    )
    assert scoring.filter_by_fast_rate(scoring.ranking(metrics_df), 40).isEmpty()
    with pytest.raises(ValueError, match="from 0 to 100"):
        scoring.filter_by_fast_rate(metrics_df, 101)


def test_intervals_match_numpy_bootstrap(spark, rough_dir):
    actual = (
        ranking.state_score_intervals(spark, rough_dir)
        .toPandas()
        .set_index("state")
        .sort_index()
    )
    exact_df = ranking.state_score(spark, rough_dir).select(
        "state", "stations", "score"
    )
    assert_same_rows(exact_df, actual[["stations", "score"]].itertuples())
    assert (actual.score_low <= actual.score_high).all()
    assert actual.win_share.sum() == pytest.approx(1)

    stations = (
        cleaning.filter_country(spark, rough_dir)
        .where("state <> 'Nao informado'")
        .toPandas()
    )
    codes = actual.index.get_indexer(stations.state)
    rng = np.random.default_rng(0)
    scores = []
    values = np.array(
        [
            np.ones(len(stations)),
            stations.id.notna(),
            stations.is_fast_dc,
            stations.power_kw,
        ]
    )
    for _ in range(1500):
        sample_idx = rng.integers(len(stations), size=len(stations))
        n, ids, fast, power = (
            np.bincount(codes[sample_idx], column[sample_idx], len(actual))
            for column in values
        )
        n[n == 0] = np.nan
        scores.append(
            55 * ids / ids.max() + 25 * fast / n + 20 * power / n / np.nanmax(power / n)
        )
    low, high = np.nanpercentile(scores, [5, 95], axis=0)
    is_close = (abs(actual.score_low - low) <= (high - low) / 2) & (
        abs(actual.score_high - high) <= (high - low) / 2
    )
    assert is_close[actual.stations >= 100].all()
    expected_win_share = np.bincount(
        np.nanargmax(scores, axis=1), minlength=len(actual)
    ) / len(scores)
    assert abs(actual.win_share - expected_win_share).max() <= 0.15


def test_states_with_identical_stations_have_similar_win_share(spark, aliases):
    stations = (
        {"id": i, "state_province": state, "power_kw": i}
        for i in range(60)
        for state in ("AC", "BA")
    )
    raw_df = create_raw_stations_df(spark, *stations)
    result_df = robustness.bootstrap_score_intervals(raw_df, aliases)
    assert [row.win_share for row in result_df.collect()] == pytest.approx(
        [0.5, 0.5], abs=0.15
    )
    assert_same_rows(
        robustness.bootstrap_score_intervals(raw_df.repartition(3), aliases),
        rows(result_df),
    )
