"""Tests for sales growth, seasonality and forecasting."""

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, rows
from voltscout.operators import prediction, sales
from voltscout.operators.cleaning import MONTHS
from voltscout.plans.sales import sales_trends_study
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables

SHEETS_SCHEMA = "sheet_id bigint, year int, " + ", ".join(
    f"{month} double" for month in MONTHS
)


def create_yearly_totals_df(spark, totals, years=None):
    return create_df(
        spark,
        "year int, total double",
        zip(years or range(2012, 2100), map(float, totals)),
    )


def collect_growth_rates(yearly_df):
    return [
        growth
        for _, growth in sorted(
            rows(sales.compute_yearly_growth(yearly_df).select("position", "growth"))
        )
    ]


def test_growth_rates_for_brazilian_market_since_2012(spark):
    yearly_df = create_yearly_totals_df(
        spark,
        [
            117,
            491,
            855,
            846,
            1091,
            3296,
            3970,
            11858,
            19745,
            34990,
            49245,
            93927,
            177358,
            126087,
        ],
    )
    expected = [
        None,
        319.66,
        74.13,
        -1.05,
        28.96,
        202.11,
        20.45,
        198.69,
        66.51,
        77.21,
        40.74,
        90.73,
        88.83,
        -28.91,
    ]
    assert collect_growth_rates(yearly_df) == expected
    assert sales.compute_compound_growth(yearly_df).first().cagr == 71.11


@pytest.mark.parametrize(
    ("totals", "years", "expected_growths", "expected_cagr"),
    [
        ([0, 10, 20], None, [None, None, 100.0], 0.0),
        ([100, 400], [2020, 2024], [None, 300.0], 300.0),
        ([3.5, 2.5], [2020, 2020], [None, 100.0], 100.0),
        ([10, -10], None, [None, -200.0], -200.0),
        ([10, 5, -10], None, [None, -50.0, -300.0], None),
        ([10], None, [None], 0.0),
    ],
)
def test_growth_rate_edge_cases(spark, totals, years, expected_growths, expected_cagr):
    yearly_df = create_yearly_totals_df(spark, totals, years)
    assert collect_growth_rates(yearly_df) == expected_growths
    assert sales.compute_compound_growth(yearly_df).first().cagr == expected_cagr


def test_best_month_breaks_ties_by_earliest_month_after_rounding(spark):
    wide_df = create_df(
        spark, "a double, b double, c double", [(None, 1.5, 2.4), (None, None, 0.1)]
    )
    assert rows(
        sales.best_month(sales.compute_month_totals(wide_df, months=wide_df.columns))
    ) == [(2, "b", 2)]


def test_trends_study_writes_previews_profiles_and_distinct_names(
    spark, small_dir, tmp_path
):
    sales_trends_study(spark, small_dir, str(tmp_path))
    output = Output.at(spark, tmp_path)
    expected_counts = dict(
        vehicle_fleet_preview=5,
        national_sales_preview=5,
        vehicle_fleet_profile=4,
        national_sales_profile=14,
    )
    assert {
        name: output.versions(name).read().count() for name in expected_counts
    } == expected_counts
    fleet = Tables(spark, small_dir).fleet.collect()
    expected_names = {
        (column, row[column]) for row in fleet for column in ("manufacturer", "model")
    }
    assert_same_rows(output.versions("distinct_names").read(), expected_names)


def test_forecast_outperforms_seasonal_naive_baseline(spark, rough_dir):
    sales_df = Tables(spark, rough_dir).outlet_sales
    forecast = (
        prediction.forecast_sales(sales_df)
        .toPandas()
        .set_index(["sheet_id", "month_idx"])
        .sort_index()
    )
    means = sales_df.toPandas().groupby(["year", "sheet_id"])[list(MONTHS)].mean()
    latest_year = means.index.max()[0]
    baseline = means.loc[latest_year - 1]
    assert list(forecast.index) == [
        (sheet, month) for sheet in baseline.index for month in range(1, 13)
    ]
    assert (
        (forecast.year == latest_year).all()
        and (forecast.forecast >= 0).all()
        and np.isfinite(forecast.forecast).all()
    )
    np.testing.assert_allclose(
        forecast.actual,
        means.loc[latest_year].reindex(baseline.index).to_numpy().ravel(),
    )

    naive_error = abs(forecast.actual - baseline.to_numpy().ravel())
    assert naive_error.count() >= 1000
    assert (
        abs(forecast.actual - forecast.forecast)[naive_error.notna()].sum()
        <= 0.9 * naive_error.sum()
    )


def test_forecast_captures_trend_and_seasonality_without_target_leakage(spark):
    history = [
        (1, year, *(month * 2.0 ** (year - 2023) for month in range(1, 13)))
        for year in (2023, 2024, 2025)
    ]
    edge_cases = [
        (2, 2025, *[None] * 12),
        (3, 2025, *[-1.0] * 12),
        (4, 2020, *[9.0] * 12),
    ]

    def run_forecast(data, january_actual):
        sales_df = create_df(
            spark, SHEETS_SCHEMA, [*data, (1, 2026, january_actual, *[None] * 11)]
        )
        return prediction.forecast_sales(sales_df).select(
            "sheet_id", "month_idx", "forecast"
        )

    assert_same_rows(
        run_forecast(history, 1.0), [(1, month, month * 8.0) for month in range(1, 13)]
    )
    with_edge_cases = rows(run_forecast(history + edge_cases, 1.0))
    assert {(sheet, value) for sheet, _, value in with_edge_cases if sheet != 1} == {
        (2, 0.0),
        (3, 0.0),
    }
    assert_same_rows(run_forecast(history + edge_cases, 5000.0), with_edge_cases)


def test_forecast_uses_full_history(spark):
    def forecast_january(units_2021):
        units_by_year = {year: 10.0 for year in (-(2**31), *range(2019, 2027))} | {
            2021: units_2021
        }
        sales_df = create_df(
            spark,
            SHEETS_SCHEMA,
            [(1, year, *[units] * 12) for year, units in units_by_year.items()],
        )
        return prediction.forecast_sales(sales_df).first().forecast

    assert forecast_january(10.0) == pytest.approx(10.0)
    assert forecast_january(500.0) != pytest.approx(10.0, rel=0.01)
