"""Tests that check job output against hand-calculated results for a small market dataset."""

import math
from datetime import datetime

import pytest

from tests.support import assert_same_rows, rows, append_table_rows, read_table_rows
from voltscout.operators.cleaning import MONTHS
from voltscout.plans import files, ranking, scrapes
from voltscout.plans.catalog import discover_jobs
from voltscout.sources.layouts import FLEET, SALES, STATIONS
from voltscout.sources.outputs import Output


def table(names, *data):
    return [dict(zip(names.split(), row, strict=True)) for row in data]


def make_sales_sheet(sheet_id, town_id, manufacturer, year, monthly_units):
    month_columns = {month: str(units) for month, units in zip(MONTHS, monthly_units)}
    return {
        "sheet_id": sheet_id,
        "town_id": town_id,
        "fabricante": manufacturer,
        "ano": str(year),
        **month_columns,
    }


MARKET_TABLES = {
    "vehicle_fleet": table(
        "modelo fabricante quantidade",
        *[("a", "X", "30"), ("a", "X", "20.5"), ("b", "X", "9.5"), (None, "X", "40")],
        *[("c", "Y", "50"), ("d", "Z", "20"), ("e", None, "30")],
    ),
    "sales_sheets": [
        make_sales_sheet(1, 1, "X", 2024, [13, *[1] * 11]),
        make_sales_sheet(1, 1, "X", 2025, [15, 6]),
        make_sales_sheet(2, 2, "Y", 2024, [8]),
        make_sales_sheet(2, 2, "Y", 2025, [49]),
    ],
    "towns": table(
        "town_id city state_name latitude longitude",
        *[(1, "Rio Branco", "Acre", -10.1, -67.9), (2, "Xapuri", "Acre", -10.3, -67.9)],
        (3, "Salvador", "Bahia", -13.0, -38.5),
    ),
    "charging_stations": table(
        "id city country_code state_province latitude longitude power_kw is_fast_dc",
        (1, "Rio Branco", "BR", "AC", "-10.1", "-67.9", "10", "no"),
        (2, "RIO  BRANCO", "br", "acre", "-10.2", "-67.8", "30", "no"),
        (3, "Xapuri", "BR", "AC", None, None, "80", "yes"),
        (4, None, "BR", "Baia", None, None, "20", "no"),
        (5, "Boston", "US", "MA", None, None, None, "yes"),
    ),
}
EXPECTED_RESULTS = {
    "manufacturer_totals": [
        (1, "X", 100, 2, 50.0, 50.0),
        (2, "Y", 50, 1, 25.0, 75.0),
        (3, "Z", 20, 1, 10.0, 85.0),
    ],
    "top_models_per_manufacturer": [
        *[("X", 1, "a", 50.5, 50.5), ("X", 2, "b", 9.5, 9.5)],
        *[("Y", 1, "c", 50.0, 100.0), ("Z", 1, "d", 20.0, 100.0)],
    ],
    "minmax_scale": [(1, "X", 100.0, 1.0), (2, "Y", 50.0, 0.375), (3, "Z", 20.0, 0.0)],
    "drop_last_year": [(1, 2024, 24), (2, 2024, 8)],
    "monthly_sales_series": [
        *[
            (1, 2024, month, 13.0 if month == 1 else 1.0, 12.0 + month, 12.0 + month)
            for month in range(1, 13)
        ],
        *[(1, 2025, 1, 15.0, 26.0, 39.0), (1, 2025, 2, 6.0, 31.0, 45.0)],
        *[(2, 2024, 1, 8.0, 8.0, 8.0), (2, 2025, 1, 49.0, 49.0, 57.0)],
    ],
    "seasonal_index": [
        ("X", month, 6.5 if month == 1 else 0.5, 1) for month in range(1, 13)
    ],
    "manufacturer_share_by_year": [
        *[(2024, "X", 24.0, 75.0, 1, None), (2024, "Y", 8.0, 25.0, 2, None)],
        *[(2025, "X", 21.0, 30.0, 2, -45.0), (2025, "Y", 49.0, 70.0, 1, 45.0)],
    ],
    "year_to_date_growth": [
        (1, 2025, 2, 21.0, 14.0, 50.0),
        (2, 2025, 2, 49.0, 8.0, 512.5),
    ],
    "world_state_ranking": [
        ("BR", "Acre", 1, 3, 3, 40.0, 100 / 3, 55 + 25 / 3 + 20),
        ("BR", "Baia", 2, 1, 1, 20.0, 0.0, 55 / 3 + 10),
        ("US", "Ma", 1, 1, 1, 0.0, 100.0, 80.0),
    ],
    "city_ranking": [
        ("Acre", "xapuri", 1, 1, 80.0, 100.0, 72.5),
        ("Acre", "riobranco", 2, 2, 20.0, 0.0, 60.0),
    ],
    "power_statistics": [
        ("BR", False, 3, 20.0, 10.0, 10.0, 15.0, 20.0, 25.0, 30.0),
        ("BR", True, 1, 80.0, None, *[80.0] * 5),
    ],
    # The towns sold 45, 57 and 0 vehicles and have 2, 1 and 0 stations.
    "sales_infrastructure_correlation": [
        *[("state", "Acre", 2, -1.0, -1.0), ("state", "Bahia", 1, None, None)],
        ("country", None, 3, 45 / math.sqrt(2 * (11**2 + 23**2 + 34**2)), 0.5),
    ],
    "first_mover_states": [
        ("Acre", 2, 0, 3, 0.0, 1.5, False),
        ("Bahia", 1, 1, 0, 0.0, 0.0, False),
    ],
    "demand_heat_map": [
        (-41, -272, 45.0, 2, 40.0, 102.0, 2, 51.0),
        (-42, -272, 57.0, 0, 0.0, 102.0, 2, 51.0),
        (-52, -154, 0.0, 0, 0.0, 0.0, 0, None),
    ],
    "state_alias_suggestions": [("baia", 1, "Bahia", 1)],
}


@pytest.fixture(scope="module")
def market_dir(small_dir, tmp_path_factory):
    aliases = read_table_rows(small_dir, "state_aliases")
    return append_table_rows(
        tmp_path_factory.mktemp("market"),
        small_dir,
        state_aliases=aliases,
        **MARKET_TABLES,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_result(spark, market_dir, name):
    assert_same_rows(discover_jobs()[name](spark, market_dir), EXPECTED_RESULTS[name])


def test_state_ranks_first_under_favourable_weights(spark, small_dir, tmp_path):
    stations = table(
        "id country_code state_province is_fast_dc",
        *[(1, "BR", "a", "no")] * 2,
        (2, "BR", "b", "yes"),
    )
    data_dir = append_table_rows(
        tmp_path, small_dir, charging_stations=stations, state_aliases=[]
    )
    # A scores a and B scores a / 2 + b, so A wins or ties if a >= 2b: 21 + 18 + ... + 3 = 84 of 231 weight triples.
    expected = [("A", 1, 1, 2, 2 - 84 / 231, 84), ("B", 2, 1, 2, 1 + 84 / 231, 147)]
    assert_same_rows(ranking.score_weight_sensitivity(spark, data_dir), expected)


def test_missing_input_is_recorded_with_searched_paths(spark, small_dir, tmp_path):
    paths = [
        FLEET.file_name,
        f"download/x/{SALES.file_name}",
        f"other/{STATIONS.file_name}",
    ]
    landed_rows = [
        (file_id, 7, path, datetime(2026, 1, 1)) for file_id, path in enumerate(paths)
    ]
    data_dir = append_table_rows(
        tmp_path,
        small_dir,
        landed_files=table("file_id delivery_id file_path landed_at", *landed_rows),
    )
    files.source_fallback_scan(spark, data_dir, str(tmp_path))
    searched_paths = [
        prefix + STATIONS.file_name for prefix in ("download/**/", "docs/", "")
    ]
    assert rows(Output.at(spark, tmp_path).versions("missing_inputs").read()) == [
        (7, STATIONS.file_name, searched_paths)
    ]


def test_sightings_sum_to_rows_seen_with_duplicate_snapshots(spark, rough_dir):
    sightings_df = (
        scrapes.snapshot_union_distinct(spark, rough_dir)
        .groupBy("run_id")
        .sum("sightings")
    )
    audit_df = scrapes.scrape_run_audit(spark, rough_dir).filter("rows_seen > 0")
    assert_same_rows(sightings_df, rows(audit_df.select("run_id", "rows_seen")))
