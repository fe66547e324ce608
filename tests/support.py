"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltscout.operators.changes import STATION_VALUE_COLUMNS

# Maps each input table to its non-nullable columns.
TABLES = {
    "charging_stations": (),
    "station_updates": ("update_id", "published_at"),
    "vehicle_fleet": (),
    "national_sales": (),
    "sales_sheets": ("sheet_id",),
    "towns": ("town_id", "city", "state_name"),
    "state_aliases": ("alias_key", "state_name"),
    "grid_snapshots": ("snapshot_id", "run_id", "grid_id", "captured_at", "scroll_top"),
    "landed_files": ("file_id", "delivery_id", "file_path", "landed_at", "file_text"),
    "roads": ("road_id",),
}
UNIQUE_KEY_TABLES = ("towns", "state_aliases", "landed_files", "roads")
REDELIVERED_TABLES = ("station_updates", "grid_snapshots")
HOT_KEYS = {
    "charging_stations": "id",
    "station_updates": "id",
    "vehicle_fleet": "modelo",
    "sales_sheets": "sheet_id",
    "grid_snapshots": "run_id",
}

STATION_SCHEMA = "id bigint, " + ", ".join(
    f"{name} string" for name in STATION_VALUE_COLUMNS
)


def make_dirty_table(name: str, table: pa.Table) -> pa.Table:
    """Inject nulls, key skew (about 10% of rows on one key) and duplicates, then shuffle the rows."""
    rng = np.random.default_rng(len(name))
    if name in REDELIVERED_TABLES:
        # Rows sharing an id must remain exact duplicates, so deduplicate first and add duplicates after corrupting values.
        table = table.take(np.unique(table.column(0).to_numpy(), return_index=True)[1])
    for column_index, column in enumerate(table.column_names):
        values = table[column]
        if column == HOT_KEYS.get(name):
            values = pc.if_else(
                rng.random(len(table)) < 0.1, values.drop_null()[0], values
            )
        if column not in TABLES[name]:
            values = pc.if_else(rng.random(len(table)) < 0.03, None, values)
        table = table.set_column(column_index, column, values)
    row_indices = np.arange(len(table))
    if name not in UNIQUE_KEY_TABLES:
        row_indices = np.concatenate(
            [row_indices, rng.choice(row_indices, len(row_indices) // 15)]
        )
    return table.take(rng.permutation(row_indices))


def create_df(spark: SparkSession, schema: str, data: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_string_table(
    column_names: Sequence[str], data: Sequence[Sequence]
) -> pa.Table:
    """Create an Arrow table of string columns."""
    return pa.table(
        {
            name: pa.array([row[i] for row in data], pa.string())
            for i, name in enumerate(column_names)
        }
    )


def create_raw_stations_df(spark: SparkSession, *stations: dict) -> DataFrame:
    """Create a DataFrame of raw stations. ``country_code`` defaults to BR; other omitted columns are null."""
    records = ({"country_code": "BR", **station} for station in stations)
    data = [
        [
            row.get("id"),
            *(
                None if row.get(c) is None else str(row[c])
                for c in STATION_VALUE_COLUMNS
            ),
        ]
        for row in records
    ]
    return create_df(spark, STATION_SCHEMA, data)


def read_table_rows(input_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def append_table_rows(
    target_dir: Path, reference_dir: str, **tables: list[dict]
) -> str:
    """Append rows to each named table in ``target_dir`` as a new Parquet file, using its schema from ``reference_dir``."""
    for name, records in tables.items():
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pq.read_table(f"{reference_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(target_dir)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
    return connection


def rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return [tuple(row) for row in result.collect()]


def physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    # Spark evicts skipped stages from the status store early, so only look up those still tracked.
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert _is_close(got, want), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, input_dir: str, query: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``query`` run in DuckDB."""
    actual = result.toArrow()
    expected = connect_duckdb(input_dir).sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        round(value + 1e-7 * math.pi, 5) if isinstance(value, float) else -math.inf
        for value in row
    ]


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_is_close, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
