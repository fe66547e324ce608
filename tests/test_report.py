"""Tests for the CSV-to-JSON report pipeline, its exports, and the CLI."""

import hashlib
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, rows, append_table_rows
from voltscout import cli
from voltscout.operators.cleaning import MissingColumnsError
from voltscout.plans import project, ranking, report
from voltscout.sources import csv_files
from voltscout.sources.layouts import FLEET, SALES, STATIONS
from voltscout.sources.outputs import Output

FILES = {
    FLEET: (
        "\N{BOM} Modelo ,Fabricante,Quantidade,MarketShare\n"
        'A,BrandX,100,"10,0"\nB,BrandY,200,"20,0"\nC,BrandX,300,"30,0"\n'
    ),
    SALES: "ano,janeiro,fevereiro,Total\r\n2024,30,30,60\r\n2023,10,20,30\r\n",
    STATIONS: (
        "is_fast_dc,id,city,note,country_code,state_province,power_kw\n"
        'True,1,Sao Paulo,"open ""24 h"",\nalways",BR,SP,100\nfalse,2,Campinas,,BR,Sao Paulo,50\n'
        "1,3,Rio,,BR,RJ,150\ntrue,4,Boston,,US,MA,200\n"
    ),
}


def create_project_folder(folder: Path, files=FILES) -> str:
    (folder / "docs").mkdir(parents=True)
    for layout, text in files.items():
        (folder / "docs" / layout.file_name).write_bytes(text.encode())
    return str(folder)


def get_single_file(folder: Path, pattern: str) -> Path:
    [path] = folder.glob(pattern)
    return path


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("published")
    project.publish_report(spark, create_project_folder(folder), str(folder))
    return folder


def test_published_report_contains_expected_metrics(published):
    document = json.loads(get_single_file(published, "report/v*/*.json").read_text())
    assert document["meta"]["dataset_origin"] == str(published)
    assert (
        document["meta"]["source_files"]["carros_eletricos"]
        == f"{published}/docs/{FLEET.file_name}"
    )
    expected_kpis = [
        600,
        3,
        2,
        "BrandX",
        400,
        66.67,
        "C",
        300,
        100.0,
        "fevereiro",
        50,
        3,
        "Sao Paulo",
    ]
    assert list(document["kpis"].values()) == expected_kpis
    assert document["charts"] == {
        "manufacturer_share": {"labels": ["BrandX", "BrandY"], "values": [400, 200]},
        "yearly_sales": {"labels": ["2023", "2024"], "values": [30, 60]},
        "yoy_growth": {"labels": ["2023", "2024"], "values": [None, 100.0]},
        "monthly_sales": {"labels": ["janeiro", "fevereiro"], "values": [40, 50]},
        "state_stations": {
            "labels": ["Sao Paulo", "Rio de Janeiro"],
            "values": [2, 1],
            "fast_dc_rate": [50.0, 100.0],
        },
    }
    expected_top_model = {
        "modelo": "C",
        "fabricante": "BrandX",
        "quantidade": 300,
        "market_share": 30.0,
    }
    assert document["tables"]["top_models"][0] == expected_top_model
    states = [tuple(state.values()) for state in document["tables"]["top_states"]]
    assert states == [
        ("Sao Paulo", 2, 2, 75.0, 50.0, 77.5),
        ("Rio de Janeiro", 1, 1, 150.0, 100.0, 72.5),
    ]
    assert (len(document["insights"]), len(document["recommendations"])) == (5, 4)
    assert "Sao Paulo" in document["executive_summary"]
    assert (
        "hold 100.0% of" in document["insights"][2]
        and "from 30 to 60 vehicles" in document["insights"][3]
    )


def test_bundle_manifest_checksums_match_input_files(spark, published):
    manifest_df = spark.read.parquet(
        f"{Output.at(spark, published).versions('bundle').current_path()}/manifest"
    )
    expected = [
        (layout.file_name, hashlib.sha256(text.encode()).hexdigest())
        for layout, text in FILES.items()
    ]
    assert_same_rows(manifest_df.select("file_name", "sha256"), expected)


def test_exports_accept_pretty_printed_json_report(spark, published, tmp_path):
    report_path = tmp_path / "analysis.json"
    report_path.write_text(
        json.dumps(
            json.loads(get_single_file(published, "report/v*/*.json").read_text()),
            indent=2,
        )
    )
    report.dashboard_models_export(
        spark, "unused", str(tmp_path), limit=2, report_path=str(report_path)
    )
    expected = "Modelo;Fabricante;Quantidade;Market Share (%)\nC;BrandX;300;30.0\nB;BrandY;200;20.0\n"
    assert get_single_file(tmp_path, "top_models/v*/*.csv").read_text() == expected

    states_df = report.dashboard_states_export(
        spark, "unused", str(tmp_path), 50.01, str(report_path)
    )
    assert rows(states_df) == [(2, "Rio de Janeiro", 1, 1, 150.0, 100.0, 72.5)]
    [exported_record] = json.loads(
        get_single_file(tmp_path, "top_states/v*/part-*").read_text()
    )
    assert list(exported_record) == states_df.columns[1:]


def test_model_export_preserves_special_characters(spark, small_dir, tmp_path):
    names = [
        "a;b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "ends\r",
        " padded\t",
        "a\u00e7\u00e3o",
        "#1",
        "back\\",
        '"',
        None,
    ]
    fleet_rows = [
        {"modelo": name, "fabricante": name, "quantidade": str(99 - i)}
        for i, name in enumerate(names)
    ]
    exported_df = report.dashboard_models_export(
        spark, append_table_rows(tmp_path, small_dir, vehicle_fleet=fleet_rows)
    )
    assert_same_rows(
        exported_df, [(i + 1, name, name, 99 - i, 0.0) for i, name in enumerate(names)]
    )


def test_empty_fleet_exports_header_only(spark, empty_dir, tmp_path):
    report.dashboard_models_export(spark, empty_dir, str(tmp_path))
    assert (
        get_single_file(tmp_path, "top_models/v*/*.csv").read_text()
        == "Modelo;Fabricante;Quantidade;Market Share (%)\n"
    )


@pytest.mark.parametrize(
    ("sales_header", "best_month"), [("ano,maio,junho", "maio"), ("ano,TOTAL", "N/A")]
)
def test_header_only_files_produce_default_values(
    spark, tmp_path, sales_header, best_month
):
    headers = {layout: text.splitlines()[0] for layout, text in FILES.items()} | {
        SALES: sales_header
    }
    document = project.publish_report(
        spark, create_project_folder(tmp_path, headers)
    ).first()
    assert list(document.kpis) == [
        0,
        0,
        0,
        "Sem dados",
        0,
        0.0,
        "Sem dados",
        0,
        0.0,
        best_month,
        0,
        0,
        "Sem dados",
    ]
    assert (document.tables.top_states, document.charts.yearly_sales.labels) == ([], [])
    assert all(document.insights)


def test_json_roundtrip_preserves_report_schema_and_data(spark, small_dir):
    metadata = {
        "origin": "mirror",
        "generated_at": datetime(2026, 1, 2, tzinfo=UTC),
        "dataset_slug": "team/stations",
    }
    metadata |= {
        "dataset_url": "https://example.org/data",
        "download_url": "https://example.org/data.zip",
    }
    original_df, loaded_df = (
        job(spark, small_dir, **metadata)
        for job in (report.analysis_report, report.report_json_roundtrip)
    )
    assert original_df.dtypes == loaded_df.dtypes
    assert original_df.collect() == loaded_df.collect()
    expected_meta = (
        "2026-01-02T00:00:00+00:00",
        "team/stations",
        "mirror",
        metadata["dataset_url"],
        metadata["download_url"],
    )
    assert loaded_df.first().meta[:5] == expected_meta


def test_report_uses_current_timestamp_and_includes_all_years(
    spark, small_dir, tmp_path
):
    sales_rows = [{"ano": str(year), "total": "1"} for year in range(12_000)]
    input_dir = append_table_rows(
        tmp_path,
        small_dir,
        national_sales=sales_rows,
        vehicle_fleet=[],
        charging_stations=[],
        state_aliases=[],
    )
    started_at = datetime.now(UTC)
    document = report.analysis_report(spark, input_dir).first()
    assert (
        started_at
        <= datetime.fromisoformat(document.meta.generated_at)
        <= datetime.now(UTC)
    )
    assert document.charts.yearly_sales.labels == [row["ano"] for row in sales_rows]


def test_narrative_includes_kpi_values(spark, data_dir):
    texts = {
        (row.section, row.position): row.text
        for row in report.report_narrative(spark, data_dir).collect()
    }
    kpis = report.kpi_summary(spark, data_dir).first()
    expected_substrings = {
        ("summary", 1): [kpis.recommended_state],
        ("insight", 1): [
            f"{kpis.total_units:,}",
            f" {kpis.total_models} ",
            f" {kpis.total_manufacturers} ",
        ],
        ("insight", 2): [
            kpis.top_manufacturer,
            f"{kpis.top_manufacturer_share}%",
            f"{kpis.top_manufacturer_units:,}",
        ],
        ("insight", 4): [f"{kpis.growth_cagr}%"],
        ("insight", 5): [f" {kpis.br_station_count} ", kpis.recommended_state],
        ("recommendation", 1): [kpis.recommended_state],
    }
    assert len(texts) == 10
    assert [
        value
        for key, values in expected_substrings.items()
        for value in values
        if value not in texts[key]
    ] == []


def test_find_input_searches_downloads_then_docs_then_project_root(spark, tmp_path):
    def find_input_path():
        return csv_files.find_input(
            spark, "x.csv", str(tmp_path), str(tmp_path / "my downloads")
        )

    with pytest.raises(
        FileNotFoundError, match=r"downloads/\*\*/x.csv, .*/docs/x.csv, .*/x.csv"
    ):
        find_input_path()
    for relative_path in (
        "x.csv",
        "docs/x.csv",
        "my downloads/b/x.csv",
        "my downloads/a/deep/x.csv",
    ):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_text(relative_path)
        assert spark.read.text(find_input_path()).first().value == relative_path


def test_total_column_requires_exact_header_match(spark, tmp_path):
    (tmp_path / "s.csv").write_text(
        'ano,total, mar\u00e7o ,Total,MAR\u00c7O\n2020,9,1,NA,"x ""q"", y"\n'
    )
    raw_df = csv_files.read_input(spark, str(tmp_path / "s.csv"), SALES)
    assert raw_df.first().asDict() == {
        "ano": "2020",
        "mar\u00e7o": "1",
        "MAR\u00c7O.4": 'x "q", y',
        "total": None,
    }


def test_malformed_csv_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "s.csv").write_text("ano,maio\n2020,1,2\n")
    with pytest.raises(MissingColumnsError, match="Modelo"):
        csv_files.read_input(spark, str(tmp_path / "s.csv"), FLEET)
    with pytest.raises(Exception, match="longer than its header"):
        csv_files.read_input(spark, str(tmp_path / "s.csv"), SALES).collect()


def test_cli_imports_project_and_runs_job(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    cli.main(["import", create_project_folder(tmp_path), input_dir])
    cli.main(
        [
            "run",
            "state_detail",
            input_dir,
            "--set",
            "state=Rio de Janeiro",
            "--output",
            output_dir,
        ]
    )
    assert "72.5" in capsys.readouterr().out
    assert_same_rows(
        Output.at(spark, output_dir).versions("result").read(),
        rows(ranking.top_states(spark, input_dir))[1:],
    )


def test_cli_lists_jobs_and_rejects_unknown_parameters(capsys):
    cli.main(["list"])
    assert "top_states" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["run", "top_states", "anywhere", "--set", "colour=red"])
    assert "it has: limit" in capsys.readouterr().err
