"""Tests for row-level cleaning and validation edge cases."""

import pytest

from tests.brute_force import present
from tests.support import (
    assert_same_rows,
    create_df,
    create_raw_stations_df,
    rows,
    read_table_rows,
)
from voltscout.operators import cleaning, market, quality, states
from voltscout.plans.quality import station_quarantine, table_profile
from voltscout.sources.outputs import Output

FLEET_SCHEMA = "model string, manufacturer string, quantity double"


def test_built_in_aliases_match_lookup_table(aliases, small_dir):
    assert_same_rows(
        aliases, [row.values() for row in read_table_rows(small_dir, "state_aliases")]
    )


def test_states_resolve_by_placeholder_alias_or_title_case(spark, aliases):
    expected = {
        "SP": "Sao Paulo",
        "sao paulo": "Sao Paulo",
        " São-Paulo\t": "Sao Paulo",
        "toodejaneiro": "Rio de Janeiro",
        "novo estado": "Novo Estado",
        " foo-bar d'oeste 3a": "Foo-Bar D'Oeste 3A",
        **dict.fromkeys(
            [None, "", "N/A", "---", "1.#IND", "Not informed"], "Nao informado"
        ),
    }
    raw_df = create_df(spark, "state_province string", [(raw,) for raw in expected])
    normalized_df = states.with_state(raw_df, aliases)
    assert dict(rows(normalized_df.select("state_province", "state"))) == expected
    renormalized_df = states.with_state(
        normalized_df.selectExpr("state AS state_province"), aliases
    )
    assert renormalized_df.filter("state <> state_province").isEmpty()


def test_clean_stations_fills_defaults_and_preserves_significant_whitespace(
    spark, aliases
):
    raw_df = create_raw_stations_df(
        spark,
        {
            "id": 1,
            "city": "  ",
            "country_code": "us",
            "state_province": "MA",
            "power_kw": "-3",
            "is_fast_dc": "YES",
        },
        {"city": "NA", "country_code": "br ", "power_kw": "22 kW", "is_fast_dc": "y"},
        {"id": 1, "city": "\xa0Natal ", "country_code": "NA"},
    )
    expected = [
        (1, "", "US", "Maranhao", -3.0, True),
        (None, "Nao informada", "BR ", "Nao informado", 0.0, False),
        (1, "Natal", None, "Nao informado", 0.0, False),
    ]
    assert_same_rows(cleaning.clean_stations(raw_df, aliases), expected)


def test_clean_stations_reports_missing_columns(spark, aliases):
    with pytest.raises(cleaning.MissingColumnsError, match="city, power_kw"):
        cleaning.clean_stations(
            create_raw_stations_df(spark).drop("power_kw", "city"), aliases
        )


def test_clean_sales_prefers_reported_total_and_falls_back_to_monthly_sum(spark):
    data = [
        ("2021", "1", None, None),
        ("2022.9", "1", "x", "9"),
        ("2023", None, None, "#REF!"),
        ("total", "5", "5", "10"),
    ]
    raw_df = create_df(
        spark, "ano string, `jan.` string, `março` string, total string", data
    )
    expected = [(2021, 1.0, None, 1.0), (2022, 1.0, None, 9.0), (2023, None, None, 0.0)]
    assert_same_rows(
        cleaning.clean_sales(raw_df, months=cleaning.get_month_columns(raw_df)),
        expected,
    )


def test_strips_longest_manufacturer_prefix_from_model_once(spark):
    data = [
        ("Volta Sul Águia", "Volta", 1.0),
        (" volta aguia", None, 5.0),
        ("AGUIA", "volta sul ", 2.0),
        ("Volta Volta X", None, 1.0),
        ("Volta -", "Volta", 9.0),
        (" ", "Volta", 9.0),
    ]
    expected = [
        ("aguia", " volta aguia", "volta sul ", 8.0, 3, 3),
        ("voltax", "Volta Volta X", None, 1.0, 1, 1),
    ]
    assert_same_rows(
        market.merge_model_spellings(create_df(spark, FLEET_SCHEMA, data)), expected
    )


def test_rule_violations_are_listed_in_order(spark, aliases):
    valid_station = dict(
        id=2,
        city="Natal",
        state_province="RN",
        latitude=-5,
        longitude=-35,
        power_kw=7,
        is_fast_dc="no",
    )
    raw_df = create_raw_stations_df(
        spark,
        valid_station | {"id": 1},
        valid_station,
        valid_station | {"latitude": 95},
        {"country_code": "BR\n"},
    )
    all_violations = (
        "no_id,bad_country,no_state,no_city,bad_position,bad_power,bad_flag"
    )
    expected = ["ok", "repeated_id", "repeated_id,bad_position", all_violations]
    assert_same_rows(
        quality.with_rule_violations(raw_df, aliases).select("reasons"), zip(expected)
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, small_dir, tmp_path
):
    station_quarantine(spark, small_dir, str(tmp_path))
    checked_path = Output.at(spark, tmp_path).versions("checked").current_path()
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{checked_path}/verdict={verdict}")
        for verdict in ("accepted", "quarantine")
    )
    assert quarantined_df.filter("reasons = 'ok'").isEmpty()
    input_rows = [
        row.values() for row in read_table_rows(small_dir, "charging_stations")
    ]
    assert_same_rows(
        accepted_df.unionByName(quarantined_df).drop("reasons"), input_rows
    )


@pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
def test_profile_counts_non_missing_values(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for table in ("vehicle_fleet", "national_sales", "charging_stations"):
        data = read_table_rows(input_dir, table)
        for position, (column, dtype) in enumerate(
            spark.read.parquet(f"{input_dir}/{table}.parquet").dtypes, 1
        ):
            non_missing_count = sum(present(row[column]) is not None for row in data)
            expected.append(
                (table, column, position, dtype, len(data), non_missing_count)
            )
    assert_same_rows(table_profile(spark, input_dir), expected)
