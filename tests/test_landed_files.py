"""Tests for parsing landed CSV files against the standard library's reader, and for per-delivery reports."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    rows,
    append_table_rows,
    read_table_rows,
    create_string_table,
)
from voltscout.operators.cleaning import MONTHS
from voltscout.plans import files, files_sql, report_sql, updates
from voltscout.sources import landed
from voltscout.sources.layouts import FLEET, LAYOUTS, SALES, STATIONS

HEADER = "Modelo,Fabricante,Quantidade,MarketShare"
CSV_FRAGMENTS = ["a", " ", ",", '"', '""', "\n", "\r\n"]
LAYOUTS_BY_FILE_NAME = {layout.file_name: layout for layout in LAYOUTS}


def open_test_files(spark, layout, texts):
    data = [(i, f"docs/{layout.file_name}", text) for i, text in enumerate(texts)]
    return landed.parse_files(
        create_df(spark, "file_id bigint, file_path string, file_text string", data)
    )


def get_file_layout(file):
    return LAYOUTS_BY_FILE_NAME.get(file["file_path"].rpartition("/")[2])


def expected_records(text, layout):
    return (brute_force.sales_records if layout == SALES else brute_force.text_records)(
        text, layout
    )


def test_parses_quotes_line_endings_and_short_records(spark):
    text = f'\N{BOM}\r\n{HEADER},Modelo\r\n"x ""q"", y\r\nz",a"b,"NA", 1 ,other\r\n\n""\n5 " wheel,B'
    expected = [
        (0, 1, 'x "q", y\r\nz', 'a"b', None, " 1 "),
        (0, 2, None, None, None, None),
        (0, 3, '5 " wheel', "B", None, None),
    ]
    assert_same_rows(
        landed.records(open_test_files(spark, FLEET, [text]), FLEET), expected
    )


def test_rejected_files_include_rejection_reason(spark):
    # These malformed files are synthetic.
    reasons_by_text = {
        "": "no header",
        "\N{BOM}\n\r\n": "no header",
        f'{HEADER}\na,"b""\n': "unclosed quote",
        f"{HEADER}\na,b,c,d,": "record longer than the header",
        "modelo,Fabricante,Quantidade": "missing columns: Modelo, MarketShare",
    }
    parsed_df = open_test_files(spark, FLEET, [*reasons_by_text, HEADER])
    assert_same_rows(
        landed.rejected(parsed_df).select("file_id", "reason"),
        enumerate(reasons_by_text.values()),
    )
    assert landed.records(parsed_df, FLEET).isEmpty()


def test_long_fields_and_records_are_not_truncated(spark):
    name = 'x"\n,' * 100_000
    extra_fields = ",_" * 20_000
    text = f'{HEADER}{extra_fields}\n"{name.replace('"', '""')}",b,1,2{extra_fields}'
    assert rows(landed.records(open_test_files(spark, FLEET, [text]), FLEET)) == [
        (0, 1, name, "b", "1", "2")
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=12),
        min_size=150,
        max_size=150,
    )
)
def test_parsing_random_text_matches_stdlib_reader(spark, bodies):
    texts = [f"{HEADER}\n{''.join(body)}" for body in bodies]
    expected = [
        (i, *record)
        for i, text in enumerate(texts)
        for record in brute_force.text_records(text, FLEET)
    ]
    assert_same_rows(
        landed.records(open_test_files(spark, FLEET, texts), FLEET), expected
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        (files.csv_scan, FLEET),
        (files.csv_scan_pruned, STATIONS),
        (files.sales_file_scan, SALES),
    ],
)
def test_scans_match_stdlib_reader(spark, rough_dir, tmp_path, job, layout):
    texts = {
        f["file_id"]: f["file_text"]
        for f in read_table_rows(rough_dir, "landed_files")
        if get_file_layout(f) == layout
    }
    expected = [
        (file_id, *record)
        for file_id, text in texts.items()
        for record in expected_records(text, layout)
    ]
    assert_same_rows(job(spark, rough_dir, str(tmp_path)), expected)
    outcomes = {
        file_id: brute_force.read_csv(text, layout)[0]
        for file_id, text in texts.items()
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/*/v*").select("file_id", "outcome")
    assert_same_rows(
        rejected_df, [item for item in outcomes.items() if item[1] != "loaded"]
    )


def test_load_log_and_tables_match_stdlib_reader(spark, rough_dir, tmp_path):
    expected = []
    for file in read_table_rows(rough_dir, "landed_files"):
        layout, text = get_file_layout(file), file["file_text"]
        entry = layout and (
            layout.kind,
            brute_force.read_csv(text, layout)[0],
            len(expected_records(text, layout)),
        )
        expected.append((file["file_id"], *(entry or ("other", "ignored", 0))))
    assert_same_rows(
        updates.stream_file_ingest(spark, rough_dir, str(tmp_path)), expected
    )

    for layout in LAYOUTS:
        counts_df = (
            spark.read.parquet(f"{tmp_path}/{layout.kind}").groupBy("file_id").count()
        )
        assert_same_rows(
            counts_df,
            [
                (file_id, n)
                for file_id, kind, _, n in expected
                if kind == layout.kind and n
            ],
        )
    texts = {
        file["file_id"]: file["file_text"]
        for file in read_table_rows(rough_dir, "landed_files")
    }
    quarantined = [
        (row[0], texts[row[0]])
        for row in expected
        if row[2] not in ("loaded", "ignored")
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("file_id", "file_text"),
        quarantined,
    )


def test_header_names_are_stripped(spark, data_dir):
    names = files.trim_headers(spark, data_dir).collect()
    assert all(row.name == row.raw_name.strip() for row in names)
    assert any(row.name != row.raw_name for row in names)


def query_report_metrics(connection, texts):
    """Return the expected KPIs for one delivery, using the single-report reference query."""
    for layout in (FLEET, STATIONS):
        records = [
            record[1:] for record in brute_force.text_records(texts[layout], layout)
        ]
        connection.register(
            layout.table,
            create_string_table([name.lower() for name in layout.required], records),
        )
    sales_records = brute_force.sales_records(texts[SALES], SALES)
    totals = [
        (str(year), str(total), *[None] * 12)
        for _, year, _, _, total, _ in sales_records
    ]
    connection.register(
        SALES.table, create_string_table(["ano", "total", *MONTHS], totals)
    )
    [kpis] = connection.sql(report_sql.KPI_SUMMARY).to_arrow_table().to_pylist()

    header = brute_force.read_csv(texts[SALES], SALES)[1]
    names = [header[index] for index in brute_force.month_places(header)]
    months = [
        (name, round(sum(record[3][i] or 0 for record in sales_records)))
        for i, name in enumerate(names)
    ]
    kpis["best_month"], kpis["best_month_units"] = max(
        months, key=lambda month: month[1], default=("N/A", 0)
    )
    return kpis.values()


def test_each_delivery_report_uses_its_own_files(spark, rough_dir):
    connection = connect_duckdb(rough_dir)
    inputs = defaultdict(dict)
    texts = {
        file["file_id"]: file["file_text"]
        for file in read_table_rows(rough_dir, "landed_files")
    }
    for delivery_id, name, _, file_id, _ in connection.sql(
        files_sql.SOURCE_FALLBACK_SCAN
    ).fetchall():
        inputs[delivery_id][LAYOUTS_BY_FILE_NAME[name]] = texts.get(file_id)
    expected = []
    for delivery_id, texts_by_layout in inputs.items():
        if None in texts_by_layout.values():
            expected.append((delivery_id, "missing_file", *[None] * 13))
        elif any(
            brute_force.read_csv(text, layout)[0] != "loaded"
            for layout, text in texts_by_layout.items()
        ):
            expected.append((delivery_id, "bad_file", *[None] * 13))
        else:
            expected.append(
                (delivery_id, "ok", *query_report_metrics(connection, texts_by_layout))
            )
    assert {row[1] for row in expected} == {"ok", "missing_file", "bad_file"}
    assert_same_rows(files.delivery_reports(spark, rough_dir), expected)


def test_rerun_overwrites_only_reprocessed_deliveries(spark, small_dir, tmp_path):
    def build_delivery(delivery_id, layouts):
        common = {"delivery_id": delivery_id, "landed_at": datetime(2026, 1, 1)}
        return [
            common
            | {
                "file_id": 10 * delivery_id + i,
                "file_path": layout.file_name,
                "file_text": ",".join(layout.required),
            }
            for i, layout in enumerate(layouts)
        ]

    def read_output(version, subdir):
        paths = (tmp_path / "out").glob(f"deliveries/v{version:06d}/{subdir}/*.json")
        return {
            row["delivery_id"]: row
            for path in paths
            for row in map(json.loads, path.read_text().splitlines())
        }

    initial_files = (
        build_delivery(1, LAYOUTS)
        + build_delivery(2, [FLEET, SALES])
        + build_delivery(3, [FLEET])
    )
    initial_dir = append_table_rows(
        tmp_path / "first", small_dir, landed_files=initial_files, state_aliases=[]
    )
    files.delivery_reports(spark, initial_dir, f"{tmp_path}/out")
    [problem] = read_output(0, "failures")[2]["problems"]
    assert problem["reason"] == "not found in download/**/{0}, docs/{0}, {0}".format(
        STATIONS.file_name
    )
    ok_report = read_output(0, "reports")[1]
    assert (
        ok_report["top_model"],
        ok_report["best_month"],
        len(ok_report["source_files"]),
    ) == ("Sem dados", "N/A", 3)

    rerun_dir = append_table_rows(
        tmp_path / "second",
        small_dir,
        landed_files=build_delivery(2, LAYOUTS),
        state_aliases=[],
    )
    files.delivery_reports(spark, rerun_dir, f"{tmp_path}/out")
    assert (set(read_output(1, "reports")), read_output(1, "reports")[1]) == (
        {1, 2},
        ok_report,
    )
    assert read_output(1, "failures") == {3: read_output(0, "failures")[3]}
