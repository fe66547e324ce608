"""Tests for streaming jobs and their persisted outputs under late data, restarts and failures."""

import json
import os
import re
import shutil
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    create_raw_stations_df,
    rows,
    count_rows_read,
    append_table_rows,
    read_table_rows,
)
from voltscout.operators import scrapes
from voltscout.plans import updates, updates_sql
from voltscout.sources import filesystem, station_store
from voltscout.sources.outputs import Output
from voltscout.sources.station_store import StationStore
from voltscout.sources.tables import Tables
from voltscout.streaming import ingest
from voltscout.streaming.feeds import (
    run_available_now,
    foreach_batch,
    read_table_stream,
)

NOON = datetime(2026, 3, 31, 12)

SOURCE_TABLE_BY_JOB = {
    updates.stations_upsert: "station_updates",
    updates.stream_state_ranking: "station_updates",
    updates.stream_station_activity: "station_updates",
    updates.stream_state_sales: "sales_sheets",
    updates.stream_file_ingest: "landed_files",
    updates.stream_grid_harvest: "grid_snapshots",
}


def update(
    update_id, station_id, change_kind, hour_offset, delay=timedelta(0), **columns
):
    changed_at = NOON + timedelta(hours=hour_offset)
    timestamps = {"changed_at": changed_at, "published_at": changed_at + delay}
    return {
        "update_id": update_id,
        "id": station_id,
        "change_kind": change_kind,
        **timestamps,
        **columns,
    }


def create_dataset_without_table(excluded_table, target_dir, small_dir):
    return append_table_rows(
        target_dir,
        small_dir,
        **{
            name: read_table_rows(small_dir, name)
            for name in TABLES
            if name != excluded_table
        },
    )


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_restart_replays_last_batch_idempotently_and_ingests_older_data(
    spark, small_dir, tmp_path, job
):
    source_table = SOURCE_TABLE_BY_JOB[job]
    output_dir = tmp_path / "output"
    source_rows = read_table_rows(small_dir, source_table)
    data_dir = create_dataset_without_table(source_table, tmp_path, small_dir)
    append_table_rows(
        tmp_path, small_dir, **{source_table: source_rows[len(source_rows) // 2 :]}
    )
    job(spark, data_dir, str(output_dir))
    # Simulate a crash after the batch was written but before it was committed to the checkpoint.
    for name in ("0", ".0.crc"):
        (output_dir / "progress" / "commits" / name).unlink()
    append_table_rows(
        tmp_path, small_dir, **{source_table: source_rows[: len(source_rows) // 2]}
    )
    assert_same_rows(job(spark, data_dir, str(output_dir)), rows(job(spark, small_dir)))


@pytest.mark.parametrize(
    "failing_write", ["counts/v000002", "stations/v000002", "ranking/v000001"]
)
def test_ranking_resumes_after_mid_batch_failure(
    spark, small_dir, tmp_path, monkeypatch, failing_write
):
    original_rename = filesystem.rename

    def fail_once(session, source, target):
        if target.endswith(failing_write):
            monkeypatch.undo()
            raise OSError("storage failure made up for the test")
        original_rename(session, source, target)

    monkeypatch.setattr(filesystem, "rename", fail_once)
    with pytest.raises(StreamingQueryException, match="storage failure"):
        updates.stream_state_ranking(spark, small_dir, str(tmp_path))
    resumed_df = updates.stream_state_ranking(spark, small_dir, str(tmp_path))
    assert_matches_sql(resumed_df, small_dir, updates_sql.STREAM_STATE_RANKING)
    assert Output.at(spark, tmp_path).versions("ranking").numbers() == [0, 1, 2]


@pytest.mark.parametrize("buckets", [1, 20])
def test_late_updates_do_not_overwrite_newer_upserts_or_deletes(
    spark, small_dir, tmp_path, buckets
):
    store = StationStore(Output.at(spark, tmp_path))
    store.create(
        create_raw_stations_df(
            spark, {"id": 1}, {"id": 1}, {"id": 2}, {"id": 3, "city": "Kept"}, {}, {}
        ),
        buckets,
    )
    batches = [
        [
            update(1, 1, "upsert", 5, city="New"),
            update(2, 2, "delete", 5),
            update(3, 3, "UPSERT", 5),
        ],
        [
            update(4, 1, "upsert", 1, city="Old"),
            update(5, 2, "upsert", 1),
            update(6, None, "delete", 9),
        ],
        [
            update(8, 4, "upsert", 2, city="Tie"),
            update(7, 4, "delete", 2),
            update(4, 1, "upsert", 1, city="Old"),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        updates_df = Tables(
            spark,
            append_table_rows(
                tmp_path / str(batch_id), small_dir, station_updates=batch
            ),
        ).raw("station_updates")
        store.merge(updates_df, batch_id)
        store.merge(updates_df, batch_id)
    expected = [
        (1, "New", 1),
        (3, "Kept", None),
        (4, "Tie", 8),
        (None, None, None),
        (None, None, None),
    ]
    assert_same_rows(store.stations().select("id", "city", "update_id"), expected)
    assert_same_rows(store.invalid.read().select("update_id"), [(3,), (6,)])


def test_merge_reads_and_rewrites_only_affected_buckets(spark, small_dir, tmp_path):
    store = StationStore(Output.at(spark, tmp_path / "out"))
    stations_df = Tables(spark, small_dir).stations
    store.create(stations_df, buckets=16)
    update_row = update(
        1, stations_df.filter("id IS NOT NULL").first().id, "upsert", 0, city="New"
    )
    updates_df = Tables(
        spark, append_table_rows(tmp_path, small_dir, station_updates=[update_row])
    ).raw("station_updates")
    before_df, _ = store.merge(updates_df, 0)
    [rewritten_bucket] = (tmp_path / "out/stations/v000001").glob("bucket=*")
    assert {path.split("/")[-2] for path in before_df.inputFiles()} == {
        rewritten_bucket.name
    }
    assert "Join" not in physical_plan(store.stations())
    assert rows(store.stations().filter(f"id = {update_row['id']}").select("city")) == [
        ("New",)
    ]


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_starts_from_empty_source_directory(spark, small_dir, tmp_path, job):
    source_table = SOURCE_TABLE_BY_JOB[job]
    output_dir = str(tmp_path / "output")
    data_dir = create_dataset_without_table(source_table, tmp_path, small_dir)
    (tmp_path / f"{source_table}.parquet").mkdir()
    initial_result = job(spark, data_dir, output_dir).toArrow()
    assert bool(len(initial_result)) == (
        job in (updates.stations_upsert, updates.stream_state_ranking)
    )
    append_table_rows(
        tmp_path, small_dir, **{source_table: read_table_rows(small_dir, source_table)}
    )
    final_result = job(spark, data_dir, output_dir).toArrow()
    assert (
        final_result.schema.types == initial_result.schema.types
        and final_result.to_pylist() not in ([], initial_result.to_pylist())
    )


def test_micro_batches_respect_byte_limit(spark, small_dir, tmp_path):
    for i in range(7):
        tables = Tables(
            spark,
            append_table_rows(
                tmp_path, small_dir, station_updates=[update(i, 1, "delete", 0)]
            ),
        )
    output = Output.at(spark, tmp_path / "out")
    batch_sizes = []
    two_file_byte_limit = int(
        filesystem.get_total_bytes(spark, tables.path("station_updates")) * 2.5 / 7
    )
    stream_df = read_table_stream(
        tables, "station_updates", output, batches=1, batch_bytes=two_file_byte_limit
    )
    run_available_now(
        foreach_batch(
            stream_df, output, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [2, 2, 2, 1]


def test_daily_activity_counts_skewed_station_once(spark, small_dir, tmp_path):
    for start in (0, 300):
        update_rows = [
            update(i, i if i % 3 else -1, "upsert", 0)
            for i in range(start, start + 300)
        ]
        data_dir = append_table_rows(tmp_path, small_dir, station_updates=update_rows)
    assert rows(updates.stream_station_activity(spark, data_dir)) == [
        (date(2026, 3, 31), 600, 0, 401, 0)
    ]


def test_duplicate_snapshot_rows_are_partially_aggregated_before_shuffle(
    spark, small_dir, tmp_path, capsys
):
    largest_snapshot = max(
        read_table_rows(small_dir, "grid_snapshots"),
        key=lambda snapshot: len(snapshot["html"] or ""),
    )
    for start in (0, 100):
        duplicates = [
            {**largest_snapshot, "snapshot_id": i} for i in range(start, start + 100)
        ]
        tables = Tables(
            spark, append_table_rows(tmp_path, small_dir, grid_snapshots=duplicates)
        )
    output = Output.at(spark, tmp_path / "out")
    query = (
        ingest.ingest_grid_rows(
            read_table_stream(tables, "grid_snapshots", output), output
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.explain()
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[-1]
    records = output.batches("records")
    assert records.numbers() == [0, 1] and not records.read().isEmpty()
    assert_same_rows(
        records.read().drop("batch"), rows(scrapes.harvest(tables.snapshots))
    )


def test_late_updates_are_quarantined_once(spark, small_dir, tmp_path):
    on_time = update(1, 7, "upsert", 11, timedelta(hours=48))
    late = update(2, 8, "delete", 11, timedelta(hours=48, microseconds=1))
    for batch in (
        [on_time, late],
        [late, on_time, update(3, 7, "delete", 0), update(4, 9, "moved", 0)],
    ):
        data_dir = append_table_rows(tmp_path, small_dir, station_updates=batch)
    assert rows(
        updates.stream_station_activity(spark, data_dir, f"{tmp_path}/out")
    ) == [(date(2026, 3, 31), 1, 1, 1, 1)]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/late_updates").select("update_id")
    ) == [(2,)]


def test_rejects_replaced_source_file(spark, small_dir, tmp_path):
    source_path = shutil.copyfile(
        f"{small_dir}/station_updates.parquet", tmp_path / "station_updates.parquet"
    )
    output = Output.at(spark, tmp_path / "out")
    for _ in range(2):
        assert read_table_stream(
            Tables(spark, str(tmp_path)), "station_updates", output
        ).isStreaming
    os.utime(source_path, (0, 0))
    with pytest.raises(ValueError, match="make the feed a folder"):
        read_table_stream(Tables(spark, str(tmp_path)), "station_updates", output)


def test_update_at_month_boundary_belongs_to_new_month(spark, small_dir, tmp_path):
    station_rows = [{"id": 1, "country_code": "BR", "state_province": "x"}]
    update_rows = [
        update(1, 2, "delete", 0),
        update(2, 1, "upsert", 12, country_code="BR", state_province="y"),
    ]
    data_dir = append_table_rows(
        tmp_path,
        small_dir,
        charging_stations=station_rows,
        station_updates=update_rows,
        state_aliases=[],
    )
    history_df = updates.state_rank_history(spark, data_dir).select(
        "month_start", "state"
    )
    assert_same_rows(history_df, [(date(2026, 3, 1), "X"), (date(2026, 4, 1), "Y")])


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = Output.at(spark, tmp_path).versions("table")
    table.write(spark.range(2))
    with pytest.raises(Exception, match="made up for the test"):
        table.write(
            spark.range(9).selectExpr(
                "IF(id < 8, id, raise_error('made up for the test')) AS id"
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.write(spark.range(1))
    assert (table.numbers(), rows(table.read())) == ([0, 1], [(0,)])


def test_merge_shuffles_few_unchanged_stations(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(station_store, "SMALL_FILE_BYTES", 0)
    store = StationStore(Output.at(spark, tmp_path / "out"))
    store.create(create_raw_stations_df(spark, *({"id": i} for i in range(2000))))
    batch = [update(i, i, "upsert", 0) for i in range(40)]
    updates_df = Tables(
        spark, append_table_rows(tmp_path, small_dir, station_updates=batch)
    ).raw("station_updates")
    original_hint = type(updates_df).hint
    shuffled_row_counts = []

    def hint_spy(df, name, *columns):
        if name == "rebalance":
            shuffled_row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(updates_df), "hint", hint_spy)
    store.merge(updates_df, 0)
    assert 40 <= sum(shuffled_row_counts) < 200
    expected = [(i, i if i < 40 else None) for i in range(2000)]
    assert_same_rows(store.stations().select("id", "update_id"), expected)


def test_filter_false_positives_do_not_affect_merge_result(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setattr(station_store, "SMALL_FILE_BYTES", 0)
    monkeypatch.setattr(station_store, "FILTER_WORDS", 32)
    monkeypatch.setattr(
        station_store, "broadcast_if_small", lambda ids_df, _: ids_df.hint("merge")
    )
    assert_matches_sql(
        updates.stations_upsert(spark, rough_dir),
        rough_dir,
        updates_sql.STATIONS_UPSERT,
    )


def test_merge_ranks_updates_once_and_checkpoints_no_payload_columns(
    spark, small_dir, tmp_path, monkeypatch
):
    store = StationStore(Output.at(spark, tmp_path / "out"))
    store.create(create_raw_stations_df(spark, {"id": 1}, {"id": 2, "city": "Kept"}))
    batch = [
        update(1, 1, "upsert", 5, city="New"),
        update(2, 1, "upsert", 1, city="Old"),
        update(3, 2, "moved", 9),
    ]
    updates_df = Tables(
        spark, append_table_rows(tmp_path, small_dir, station_updates=batch)
    ).raw("station_updates")
    original_checkpoint = type(updates_df).checkpoint
    checkpointed_dfs = []
    monkeypatch.setattr(
        type(updates_df),
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    _, after_df = store.merge(updates_df, 0)
    assert (
        sum(
            len(re.findall(r"\(\d+\) Window\b", physical_plan(df)))
            for df in [*checkpointed_dfs, after_df]
        )
        == 1
    )
    assert not any("city" in df.columns for df in checkpointed_dfs)
    assert_same_rows(
        store.stations().select("id", "city", "update_id"),
        [(1, "New", 1), (2, "Kept", None)],
    )


def test_rewritten_bucket_is_smaller_than_default_parquet(spark, small_dir, tmp_path):
    store = StationStore(Output.at(spark, tmp_path / "out"))
    station_rows = ({"id": i, "station_name": f"Station {i}"} for i in range(20_000))
    store.create(create_raw_stations_df(spark, *station_rows), buckets=1)
    updates_df = Tables(
        spark,
        append_table_rows(
            tmp_path, small_dir, station_updates=[update(1, 0, "delete", 0)]
        ),
    ).raw("station_updates")
    store.merge(updates_df, 0)
    baseline_path = f"{tmp_path}/plain"
    rewritten_path = store.versions.path(1)
    store.stations().write.parquet(baseline_path)
    assert filesystem.get_total_bytes(
        spark, rewritten_path
    ) < 0.7 * filesystem.get_total_bytes(spark, baseline_path)
    expected = [(i, f"Station {i}") for i in range(1, 20_000)]
    assert_same_rows(store.stations().select("id", "station_name"), expected)


def create_updates_df(spark, target_dir, small_dir, *update_rows):
    return Tables(
        spark,
        append_table_rows(target_dir, small_dir, station_updates=list(update_rows)),
    ).raw("station_updates")


def test_merge_scans_stored_stations_once(spark, small_dir, tmp_path):
    store = StationStore(Output.at(spark, tmp_path / "out"))
    store.create(
        create_raw_stations_df(spark, *({"id": i} for i in range(10_000))), buckets=2
    )
    updates_df = create_updates_df(
        spark, tmp_path, small_dir, *(update(i, i, "delete", 0) for i in range(20))
    )
    assert 10_000 <= count_rows_read(spark, lambda: store.merge(updates_df, 0)) < 11_000
    assert_same_rows(store.stations().select("id"), [(i,) for i in range(20, 10_000)])


def test_merge_handles_empty_invalid_insert_only_and_fully_matched_batches(
    spark, small_dir, tmp_path
):
    store = StationStore(Output.at(spark, tmp_path / "out"))
    store.create(
        create_raw_stations_df(spark, {"id": 1, "city": "A"}, {"id": 1}, {}, {}),
        buckets=1,
    )
    initial_rows = [(1, "A", None), (1, None, None)]
    steps = [
        ([], initial_rows),
        ([update(1, None, "delete", 0), update(2, 1, None, 0)], initial_rows),
        ([update(3, 2, "upsert", 0, city="B")] * 2, [*initial_rows, (2, "B", 3)]),
        ([update(4, 1, "upsert", 0), update(5, 2, "delete", 0)], [(1, None, 4)]),
    ]
    for batch_id, (batch, expected) in enumerate(steps):
        store.merge(
            create_updates_df(spark, tmp_path / str(batch_id), small_dir, *batch),
            batch_id,
        )
        assert_same_rows(
            store.stations().select("id", "city", "update_id"),
            expected + [(None, None, None)] * 2,
        )


def test_small_files_are_compacted_at_threshold_and_stay_sorted(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(station_store, "SPARE_FILES", 2)
    store = StationStore(Output.at(spark, tmp_path / "out"))
    file_counts = []
    store.create(
        create_raw_stations_df(spark, *({"id": -i} for i in range(1, 100))), buckets=1
    )
    for i in range(3):
        store.merge(
            create_updates_df(
                spark, tmp_path / str(i), small_dir, update(i, i, "upsert", 0)
            ),
            i,
        )
        files = list(tmp_path.glob(f"out/stations/v{i + 1:06d}/bucket=0/*.parquet"))
        file_counts.append(len(files))
        assert all(
            ids == sorted(ids)
            for ids in (pq.read_table(path)["id"].to_pylist() for path in files)
        )
    assert max(file_counts) <= 3 and file_counts[-1] == 2
    assert_same_rows(store.stations().select("id"), [(i,) for i in range(-99, 3)])


def test_ranking_does_not_rescan_store_or_updates(spark, small_dir, tmp_path):
    station_rows = [
        {"id": i, "country_code": "BR", "state_province": "x"} for i in range(5000)
    ]
    update_rows = [
        update(i, i % 10, "upsert", 0, country_code="BR", state_province="y")
        for i in range(5000)
    ]
    data_dir = append_table_rows(
        tmp_path,
        small_dir,
        charging_stations=station_rows,
        station_updates=update_rows,
        state_aliases=[],
    )
    upsert_rows_read = count_rows_read(
        spark, lambda: updates.stations_upsert(spark, data_dir)
    )
    ranking_rows_read = count_rows_read(
        spark, lambda: updates.stream_state_ranking(spark, data_dir, f"{tmp_path}/out")
    )
    # Only the initial counts require an extra scan.
    assert ranking_rows_read - upsert_rows_read < len(station_rows) + 500
    ranking_df = Output.at(spark, tmp_path / "out").versions("ranking").read()
    assert_same_rows(ranking_df.select("state", "stations"), [("X", 4990), ("Y", 10)])


def test_ranking_is_exact_with_nulls_duplicates_and_saturated_filter(
    spark, rough_dir, monkeypatch
):
    monkeypatch.setattr(station_store, "FILTER_WORDS", 1)
    assert_matches_sql(
        updates.stream_state_ranking(spark, rough_dir),
        rough_dir,
        updates_sql.STREAM_STATE_RANKING,
    )


def test_ranking_resumes_from_manifest_without_change_metadata(
    spark, small_dir, tmp_path
):
    station_rows = [
        {"id": station_id, "country_code": "BR", "state_province": "x"}
        for station_id in (1, 1, 2, None)
    ]
    update_rows = [update(1, 1, "upsert", 0, country_code="BR", state_province="y")]
    data_dir = append_table_rows(
        tmp_path,
        small_dir,
        charging_stations=station_rows,
        station_updates=update_rows,
        state_aliases=[],
    )
    store = StationStore(Output.at(spark, tmp_path / "out"))
    tables = Tables(spark, data_dir)
    store.create(tables.stations)
    store.merge(tables.raw("station_updates"), 0)
    manifest_path = tmp_path / "out/stations/v000001/_manifest.json"
    manifest = json.loads(manifest_path.read_text())
    manifest_path.write_text(
        json.dumps({key: manifest[key] for key in ("buckets", "schema", "written_in")})
    )
    manifest_path.with_name("._manifest.json.crc").unlink()
    updates.stream_state_ranking(spark, data_dir, f"{tmp_path}/out")
    append_table_rows(
        tmp_path, small_dir, station_updates=[update(2, None, "delete", 1)]
    )
    ranking_df = updates.stream_state_ranking(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(ranking_df.select("state", "stations"), [("X", 1), ("Y", 1)])
