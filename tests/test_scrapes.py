"""Tests for the scrape jobs against a reference implementation built on the standard library's HTML parser."""

import csv
import pickle
import subprocess
import sys
import tracemalloc
from collections import defaultdict
from datetime import datetime
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests import brute_force
from tests.brute_force import number, parse_percentage, present
from tests.support import (
    assert_same_rows,
    create_df,
    rows,
    append_table_rows,
    read_table_rows,
)
from voltscout.plans import scrapes, updates
from voltscout.sources import exports, html_grid
from voltscout.sources.html_grid import parse_rows
from voltscout.workspace import BATCH_BYTES, BATCH_SETTING

ROW = '<div role="row" class="row">'
CELL = '<div class="pivotTableCellWrap">'


@pytest.mark.parametrize(
    ("html", "cells"),
    [
        (f"{ROW}{CELL}A &amp; <b> B </b></div>{CELL}</div></div>", [["A &B", ""]]),
        (
            f"{ROW}<div><div>{CELL}&nbsp;1 <!-- </div> --> 2<br> 3</div></div></div></div>",
            [["123"]],
        ),
        (
            f"<DIV CLASS='odd  row' title=\"a > b\" Role=row >{CELL}&lt;div&gt;</DIV ></div>",
            [["<div>"]],
        ),
        (
            f'<div role="row" class="header-row">{CELL}x</div></div><div class="row">{CELL}y</div></div>',
            [],
        ),
        (
            f'{ROW}<div class="pivotTableCellWrapper">x</div><span class="pivotTableCellWrap">y</span></div>',
            [[]],
        ),
        (
            f"{ROW}{CELL}a{CELL}b</div>c</div>{ROW}{CELL}d</div></div></div>",
            [["abc", "b", "d"], ["d"]],
        ),
        (
            f"<script>'{ROW}'</script></div><p title='{ROW}'>{ROW}{CELL}cut off",
            [["cut off"]],
        ),
    ],
)
def test_parses_markup_edge_cases(html, cells):
    assert [row_cells for _, row_cells in parse_rows(html)] == cells
    assert [row_cells for _, row_cells in brute_force.parse_grid_rows(html)] == cells


@pytest.fixture(scope="module")
def runs(rough_dir):
    """Return each run's deduplicated snapshots, ordered by capture time, with their parsed rows."""
    by_run = defaultdict(list)
    snapshots = {
        row["snapshot_id"]: row for row in read_table_rows(rough_dir, "grid_snapshots")
    }.values()
    for snapshot in sorted(
        snapshots, key=lambda row: (row["captured_at"], row["snapshot_id"])
    ):
        by_run[snapshot["run_id"]].append(
            snapshot | {"rows": brute_force.parse_grid_rows(snapshot["html"])}
        )
    return by_run


def distinct_rows(snapshots):
    return dict(row for snapshot in snapshots for row in snapshot["rows"])


def records(snapshots):
    return [
        tuple(cells[:4])
        for cells in distinct_rows(snapshots).values()
        if len(cells) >= 4
    ]


def finished(snapshots):
    return (
        len(snapshots) > 1
        and snapshots[-1]["scroll_top"] == snapshots[-2]["scroll_top"]
    )


def harvest(runs):
    return [
        (run_id, *record)
        for run_id, snapshots in runs.items()
        for record in records(snapshots)
    ]


def sort_runs_by_capture_time(runs):
    return sorted(runs, key=lambda run_id: (runs[run_id][0]["captured_at"], run_id))


def test_scraped_records_are_returned_and_written_partitioned_by_run(
    spark, rough_dir, runs, tmp_path
):
    assert_same_rows(
        scrapes.fleet_grid_harvest(spark, rough_dir, str(tmp_path)), harvest(runs)
    )
    written_rows = []
    for partition_dir in tmp_path.glob("harvest/v*/run_id=*"):
        [path] = partition_dir.glob("*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert header == ["Modelo", "Fabricante", "Quantidade", "MarketShare"] and lines
        written_rows += [
            (int(partition_dir.name.partition("=")[2]), *line) for line in lines
        ]
    assert_same_rows(written_rows, harvest(runs))


def test_large_run_is_split_into_multiple_files(spark, tmp_path):
    df = create_df(
        spark, "run int, name string", [(int(i < 5), f"model {i}") for i in range(200)]
    )
    exports.write_csv_per_group(df, f"{tmp_path}/out", ["run"], file_rows=20)
    assert (
        len(list(tmp_path.glob("out/run=0/*.csv")))
        > 1
        == len(list(tmp_path.glob("out/run=1/*.csv")))
    )
    assert_same_rows(
        exports.read_csv(spark, f"{tmp_path}/out", df.schema).select("run", "name"),
        rows(df),
    )


def test_streaming_extraction_matches_reference(spark, rough_dir, runs):
    assert_same_rows(updates.stream_grid_harvest(spark, rough_dir), harvest(runs))


def test_individual_extraction_steps_match_reference(spark, rough_dir, runs):
    rows_by_snapshot = {
        snapshot["snapshot_id"]: snapshot["rows"]
        for snapshots in runs.values()
        for snapshot in snapshots
    }
    expected_rows = [
        (row["run_id"], row["snapshot_id"], position, cells)
        for row in read_table_rows(rough_dir, "grid_snapshots")
        for position, (_, cells) in enumerate(rows_by_snapshot[row["snapshot_id"]], 1)
    ]
    html_rows = rows(scrapes.html_grid_rows(spark, rough_dir))
    assert_same_rows(
        [(*row[:3], brute_force.parse_grid_rows(row[3])[0][1]) for row in html_rows],
        expected_rows,
    )
    expected_records = [
        (run_id, snapshot_id, *cells[:4])
        for run_id, snapshot_id, _, cells in expected_rows
        if len(cells) >= 4
    ]
    assert_same_rows(scrapes.html_grid_records(spark, rough_dir), expected_records)
    counts_df = (
        scrapes.snapshot_union_distinct(spark, rough_dir).groupBy("run_id").count()
    )
    assert_same_rows(
        counts_df,
        [
            (run_id, len(distinct_rows(s)))
            for run_id, s in runs.items()
            if distinct_rows(s)
        ],
    )


def test_audit_reports_snapshot_and_row_counts_per_run(spark, rough_dir, runs):
    expected = []
    for run_id, snapshots in runs.items():
        row_counts = [len(snapshot["rows"]) for snapshot in snapshots]
        run_metadata = (
            min(snapshot["grid_id"] for snapshot in snapshots),
            snapshots[0]["captured_at"],
        )
        counts = (
            len(row_counts),
            row_counts.count(0),
            sum(row_counts),
            len(distinct_rows(snapshots)),
            len(records(snapshots)),
        )
        expected.append((run_id, *run_metadata, *counts, finished(snapshots)))
    assert_same_rows(scrapes.scrape_run_audit(spark, rough_dir), expected)


def test_change_detection_compares_consecutive_complete_runs(spark, rough_dir, runs):
    runs_by_grid, expected = defaultdict(list), []
    for run_id in sort_runs_by_capture_time(runs):
        quantities = dict(
            sorted(
                (record[:2], number(record[2]) or 0.0)
                for record in records(runs[run_id])
            )
        )
        if quantities and finished(runs[run_id]):
            runs_by_grid[min(snapshot["grid_id"] for snapshot in runs[run_id])].append(
                (run_id, quantities)
            )
    for grid_id, complete_runs in runs_by_grid.items():
        for (previous_run_id, old), (run_id, new) in pairwise(complete_runs):
            for key in {key for key, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if key not in old
                    else "changed" if key in new else "removed"
                )
                expected.append(
                    (
                        grid_id,
                        run_id,
                        previous_run_id,
                        *key,
                        change_type,
                        old.get(key),
                        new.get(key),
                    )
                )
    assert {row[5] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(scrapes.scrape_run_changes(spark, rough_dir), expected)


def test_upsert_keeps_latest_record_and_is_idempotent(spark, rough_dir, runs, tmp_path):
    def clean_record(model, manufacturer, quantity, share):
        return (
            present(model),
            present(manufacturer),
            number(quantity) or 0.0,
            parse_percentage(share),
        )

    existing_rows, latest_by_key = [
        clean_record(*row.values())
        for row in read_table_rows(rough_dir, "vehicle_fleet")
    ], {}
    for run_id in sort_runs_by_capture_time(runs):
        scraped_rows = [clean_record(*record) for record in records(runs[run_id])]
        scraped_rows.sort(key=lambda row: (row[2], row[3] is not None, row[3]))
        latest_by_key |= {
            row[:2]: (row, run_id) for row in scraped_rows if None not in row[:2]
        }
    existing_keys = {row[:2] for row in existing_rows}
    expected = [
        (*row, "updated" if key in existing_keys else "inserted", run_id)
        for key, (row, run_id) in latest_by_key.items()
    ]
    expected += [
        (*row, "kept", None) for row in existing_rows if row[:2] not in latest_by_key
    ]

    assert_same_rows(scrapes.fleet_upsert(spark, rough_dir, str(tmp_path)), expected)
    rerun_df = scrapes.fleet_upsert(spark, rough_dir, str(tmp_path)).drop(
        "origin", "run_id"
    )
    assert_same_rows(rerun_df, [row[:4] for row in expected])


def test_large_batch_is_fully_parsed_with_bounded_memory():
    html = f"{ROW}{CELL}{'x' * 500}</div></div>" * 10
    batch = pa.record_batch({"snapshot_id": range(501), "html": [html] * 500 + [None]})
    row_counts = [0] * 501
    tracemalloc.start()
    try:
        for chunk in html_grid.parse_in_portions(20_000, iter([batch])):
            for snapshot_id in chunk["snapshot_id"].to_pylist():
                row_counts[snapshot_id] += 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert row_counts == [10] * 500 + [1] and peak_bytes < batch.nbytes / 4


def test_new_worker_parses_snapshots_without_importing_pandas():
    batch = pa.record_batch(
        {"snapshot_id": [1, 2], "html": [f"{ROW}{CELL}x</div></div>" * 2, None]}
    )
    worker_script = (
        "import pickle, sys; parse, batch = pickle.load(sys.stdin.buffer); "
        "print(sum(map(len, parse(1, [batch]))), 'pandas' in sys.modules)"
    )
    task = cloudpickle.dumps((html_grid.parse_in_portions, batch))
    assert subprocess.check_output(
        [sys.executable, "-c", worker_script], input=task, timeout=60
    ).split() == [b"3", b"False"]


@pytest.mark.parametrize("portion_chars", [1, 300, 10**6])
def test_parsing_preserves_multibyte_characters_empty_cells_and_nulls(portion_chars):
    full_row, empty_row = (
        f"{ROW}{CELL}Híbrido &#x1F697;</div>{CELL}</div>{CELL}比亚迪</div></div>",
        f"{ROW}</div>",
    )
    batch = pa.record_batch(
        {
            "run_id": [1, 2, None, 4, 5] * 3,
            "html": [None, full_row + empty_row, full_row, "", empty_row] * 3,
        }
    )
    parsed = pa.Table.from_batches(
        html_grid.parse_in_portions(portion_chars, [batch[:0], batch[:4], batch[4:]])
    )
    parsed.validate(full=True)
    cells = ["Híbrido \U0001f697", "", "比亚迪"]
    nulls = (None, None, None)
    expected = [
        (1, *nulls),
        (2, 1, full_row, cells),
        (2, 2, empty_row, []),
        (None, 1, full_row, cells),
    ]
    expected += [(4, *nulls), (5, 1, empty_row, [])]
    assert [tuple(row.values()) for row in parsed.to_pylist()] == expected * 3


def test_upsert_result_is_independent_of_chunk_size(spark, small_dir, monkeypatch):
    expected = rows(scrapes.fleet_upsert(spark, small_dir))
    monkeypatch.setattr(html_grid, "PORTION_CHARS", 1)
    assert_same_rows(scrapes.fleet_upsert(spark, small_dir), expected)


def test_stream_preserves_records_across_chunk_boundaries(
    spark, rough_dir, runs, monkeypatch
):
    monkeypatch.setattr(html_grid, "PORTION_CHARS", 10_000)
    assert_same_rows(updates.stream_grid_harvest(spark, rough_dir), harvest(runs))


@pytest.fixture
def long_snapshots(spark, monkeypatch):
    """Yield synthetic snapshots that fill two batches per core, with the parser patched to reject oversized batches."""
    padding = 2**18
    original_parse = html_grid.parse_in_portions

    def parse_with_size_check(portion_chars, batches):
        for batch in batches:
            if batch.nbytes > BATCH_BYTES + 2 * padding:
                raise ValueError(f"A batch of {batch.nbytes} bytes reached the parser")
            yield from original_parse(portion_chars, [batch])

    def build_snapshot(snapshot_id):
        cells = "".join(
            f"{CELL}{text}</div>"
            for text in (f"M{snapshot_id}", "MAKER", snapshot_id, "1")
        )
        html = f"<!--{'x' * padding}-->{ROW}{cells}</div>"
        return {
            "snapshot_id": snapshot_id,
            "run_id": 1,
            "captured_at": datetime(2026, 1, 1),
            "html": html,
        }

    monkeypatch.setattr(html_grid, "parse_in_portions", parse_with_size_check)
    spark.conf.unset(BATCH_SETTING)
    yield [
        build_snapshot(i)
        for i in range(
            2 * BATCH_BYTES // padding * spark.sparkContext.defaultParallelism
        )
    ]
    spark.conf.unset(BATCH_SETTING)


def test_upsert_limits_batch_size_for_large_snapshots(
    spark, small_dir, tmp_path, long_snapshots
):
    fleet = [{"modelo": "OLD", "fabricante": "MAKER", "quantidade": "7"}]
    input_dir = append_table_rows(
        tmp_path, small_dir, grid_snapshots=long_snapshots, vehicle_fleet=fleet
    )
    merged_df = scrapes.fleet_upsert(spark, input_dir).select(
        "model", "quantity", "origin"
    )
    inserted = [(f"M{i}", float(i), "inserted") for i in range(len(long_snapshots))]
    assert_same_rows(merged_df, [("OLD", 7.0, "kept"), *inserted])


def test_stream_limits_batch_size_for_large_snapshots(
    spark, small_dir, tmp_path, long_snapshots
):
    for snapshots in (long_snapshots[1:], long_snapshots[:2]):
        input_dir = append_table_rows(tmp_path, small_dir, grid_snapshots=snapshots)
    expected = [(1, f"M{i}", "MAKER", str(i), "1") for i in range(len(long_snapshots))]
    assert_same_rows(updates.stream_grid_harvest(spark, input_dir), expected)


def test_tag_classification_is_cached_across_snapshots(monkeypatch):
    original_roles, calls = html_grid._roles, []
    monkeypatch.setattr(
        html_grid,
        "_roles",
        lambda attributes: calls.append(attributes) or original_roles(attributes),
    )
    batch = pa.record_batch(
        {
            "run_id": [1, 1, None] * 20,
            "html": [f"{ROW}{CELL}x</div></div>", None, ""] * 20,
        }
    )
    parsed = pa.Table.from_batches(html_grid.parse_in_portions(100, [batch]))
    assert parsed["cells"].to_pylist() == [["x"], None, None] * 20 and len(calls) == 2


def test_plain_text_cell_is_a_single_regex_match():
    assert len(html_grid._TAG.findall(f"{CELL}A &amp; B</div>" * 4)) == 4


@pytest.mark.parametrize(
    ("markup", "cells"),
    [
        (f"{ROW}only text</div>", []),
        ('<div role="row" class="row pivotTableCellWrap">not its own cell</div>', []),
        (
            f"{ROW}{CELL} a <div> b </div> c </div><div>d</div>{CELL}&nbsp;</div></div>",
            ["abc", ""],
        ),
        (
            f"{ROW}{CELL}&am<div></div>p;</div>{CELL}1 < 2</div ></DIV>",
            ["&amp;", "1 < 2"],
        ),
        (
            f"{ROW}{CELL}a</d\N{LATIN SMALL LETTER DOTLESS I}v>b</divider>c</div></div>",
            ["abc"],
        ),
    ],
)
def test_parses_plain_text_div_edge_cases(markup, cells):
    # The malformed markup is synthetic.
    assert parse_rows(f"{CELL}outside</div>{markup}{markup}") == [(markup, cells)] * 2
