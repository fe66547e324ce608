"""Extract fleet records from overlapping snapshots of a scrolled grid and detect changes between scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.cells import number
from voltscout.functions.sql import named_columns
from voltscout.operators.cleaning import clean_fleet
from voltscout.operators.groups import (
    first_row_per_group,
    with_running_window,
    skew_safe_join,
    union_by_name,
    top_k,
)
from voltscout.sources.html_grid import extract_grid_rows
from voltscout.workspace import checkpoint

RECORD_COLUMNS = ("modelo", "fabricante", "quantidade", "marketshare")

# Rows are keyed by a hash of their markup, which keeps the markup out of shuffles and streaming state.
_ROW_KEY = "unhex(sha2(markup, 256)) AS row_key"
_IS_RECORD = f"size(cells) >= {len(RECORD_COLUMNS)}"


def extract_records(snapshots: DataFrame) -> DataFrame:
    """Extract the first four cells of each row with at least four, once per snapshot that contains the row."""
    cell_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(RECORD_COLUMNS)
    )
    id_columns = ["run_id", "snapshot_id"]
    return (
        extract_grid_rows(snapshots, id_columns)
        .filter(_IS_RECORD)
        .selectExpr(*id_columns, _ROW_KEY, *cell_exprs)
    )


def harvest(snapshots: DataFrame) -> DataFrame:
    """Return the raw fleet records of each run, deduplicated by markup."""
    return extract_records(snapshots).drop("snapshot_id").distinct().drop("row_key")


def runs(snapshots: DataFrame) -> DataFrame:
    """Return each run's grid, start time, snapshot count and ``finished`` flag.

    A run is finished if its last two snapshots have the same scroll position.
    """
    snapshot_metadata = snapshots.select(
        "run_id", "snapshot_id", "grid_id", "captured_at", "scroll_top"
    ).distinct()
    last_two = top_k(
        snapshot_metadata, 2, [F.desc("captured_at"), F.desc("snapshot_id")], ["run_id"]
    )
    run_status = last_two.groupBy("run_id").agg(
        *named_columns(finished="count(*) = 2 AND min(scroll_top) = max(scroll_top)")
    )
    run_aggs = named_columns(
        grid_id="min(grid_id)", started_at="min(captured_at)", snapshots="count(*)"
    )
    return snapshot_metadata.groupBy("run_id").agg(*run_aggs).join(run_status, "run_id")


def audit_runs(snapshots: DataFrame) -> DataFrame:
    """Extend ``runs`` with counts of empty snapshots, total grid rows, distinct rows and valid records."""
    grid_rows = (
        extract_grid_rows(snapshots, ["run_id", "snapshot_id"])
        .selectExpr(
            "run_id", "snapshot_id", "position", _ROW_KEY, f"{_IS_RECORD} AS is_record"
        )
        .distinct()
    )
    count_aggs = named_columns(
        empty_snapshots="sum(IF(row_key IS NULL, count, 0))",
        rows_seen="sum(IF(row_key IS NULL, 0, count))",
        distinct_rows="count(row_key)",
        records="count_if(is_record)",
    )
    row_counts = (
        grid_rows.groupBy("run_id", "row_key", "is_record")
        .count()
        .groupBy("run_id")
        .agg(*count_aggs)
    )
    return (
        runs(snapshots)
        .join(row_counts, "run_id")
        .selectExpr("* EXCEPT (finished)", "finished")
    )


def diff_consecutive_runs(snapshots: DataFrame) -> DataFrame:
    """Return the records added, removed or changed since the previous complete scrape of the same grid."""
    record_keys = ["modelo", "fabricante"]
    quantities = checkpoint(
        extract_records(snapshots)
        .groupBy("run_id", *record_keys)
        .agg(*named_columns(quantity=f"max(coalesce({number('quantidade')}, 0D))"))
        .withColumnRenamed("run_id", "seen_in")
    )
    non_empty_runs = quantities.selectExpr("seen_in AS run_id").distinct()
    complete_runs = checkpoint(
        runs(snapshots).filter("finished").join(non_empty_runs, "run_id")
    )
    run_pair_keys = ["grid_id", "run_id", "previous_run_id"]
    run_pairs = (
        with_running_window(
            complete_runs,
            ["started_at", "run_id"],
            ["grid_id"],
            previous={"previous_run_id": "run_id"},
        )
        .filter("previous_run_id IS NOT NULL")
        .selectExpr(
            *run_pair_keys, "explode(array(previous_run_id, run_id)) AS seen_in"
        )
    )
    quantity_aggs = named_columns(
        old_quantity="max(quantity) FILTER (WHERE seen_in = previous_run_id)",
        new_quantity="max(quantity) FILTER (WHERE seen_in = run_id)",
    )
    change_type = "CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        skew_safe_join(quantities, run_pairs, ["seen_in"])
        .groupBy(*run_pair_keys, *record_keys)
        .agg(*quantity_aggs)
        .filter("old_quantity IS DISTINCT FROM new_quantity")
        .selectExpr(
            *run_pair_keys,
            *record_keys,
            f"{change_type} AS change",
            "old_quantity",
            "new_quantity",
        )
    )


def upsert_into_fleet(fleet: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert the latest scraped record for each model and manufacturer, replacing all its existing rows.

    ``origin`` marks a row as ``kept``, ``updated`` or ``inserted``; ``run_id`` is the run that wrote it.
    """
    merge_keys = ["model", "manufacturer"]
    value_columns = ["quantity", "market_share"]
    start_times = snapshots.groupBy("run_id").agg(
        *named_columns(started_at="min(captured_at)")
    )
    scraped = checkpoint(
        clean_fleet(extract_records(snapshots), ["run_id"])
        .dropna(subset=merge_keys)
        .distinct()
    )
    timestamped = skew_safe_join(scraped, start_times, ["run_id"])
    latest_first = [F.desc(name) for name in ("started_at", "run_id", *value_columns)]
    latest = checkpoint(
        first_row_per_group(timestamped, latest_first, merge_keys).select(
            *merge_keys, *value_columns, "run_id"
        )
    )

    existing_keys = fleet.selectExpr(*merge_keys, "true AS known").distinct()
    upserted = latest.join(existing_keys, merge_keys, "left").selectExpr(
        *merge_keys,
        *value_columns,
        "IF(known, 'updated', 'inserted') AS origin",
        "run_id",
    )
    unchanged = skew_safe_join(fleet, latest, merge_keys, "left_anti").selectExpr(
        *merge_keys, *value_columns, "'kept' AS origin"
    )
    return union_by_name([upserted, unchanged])
