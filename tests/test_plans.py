"""Tests for physical plans and cluster requirements: pruned scans, no needless Python UDFs, and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, physical_plan, rows
from voltscout import workspace
from voltscout.plans import cleaning, files, ranking, report, sales
from voltscout.plans.catalog import discover_jobs
from voltscout.sources.outputs import VersionedOutput


def test_ranking_prunes_columns_and_pushes_down_country_filter(spark, small_dir):
    plan = physical_plan(ranking.state_metrics(spark, small_dir))
    assert "In(country_code, [BR,Br,bR,br])" in plan
    assert not re.search("station_name|latitude|connectors", plan)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.prepare_fleet,
        cleaning.prepare_sales,
        cleaning.prepare_stations,
        files.trim_headers,
    ],
)
def test_cleaning_has_no_shuffle_or_python_udf(
    spark, small_dir, without_auto_broadcast, job
):
    assert not re.search(
        r"\bExchange|Python|Arrow|Pandas", physical_plan(job(spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", [sales.yoy_growth, sales.sales_cagr, sales.best_month, sales.monthly_totals]
)
def test_sales_metrics_use_one_shuffle(spark, small_dir, job):
    assert (
        len(re.findall(r"\(\d+\) Exchange", physical_plan(job(spark, small_dir)))) == 1
    )


def test_filter_on_cleaned_stations_is_pushed_down(spark, small_dir):
    plan = physical_plan(cleaning.prepare_stations(spark, small_dir).where("id = 5"))
    assert "EqualTo(id,5)" in plan and "java_method" not in plan


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, without_auto_broadcast):
    """Return a function that runs a job and collects the physical plans of its checkpoints, table writes and result."""
    plans = []

    def capture_plans(cls, name, df_index):
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls,
            name,
            lambda *args: plans.append(physical_plan(args[df_index])) or method(*args),
        )

    def run(job):
        result_df = job(spark, small_dir)
        return [*plans, physical_plan(result_df)]

    capture_plans(type(spark.range(0)), "checkpoint", 0)
    capture_plans(VersionedOutput, "write", 1)
    return run


@pytest.mark.parametrize(
    "job",
    [
        files.csv_scan,
        files.csv_scan_pruned,
        files.sales_file_scan,
        files.delivery_reports,
    ],
)
def test_landed_files_are_parsed_once_and_before_any_join(plans_of, job):
    [plan] = [plan for plan in plans_of(job) if "file_text" in plan]
    assert plan.count("regexp_extract_all(file_text") == 1 and "Join" not in plan


def test_report_scans_fleet_table_twice(plans_of):
    assert (
        sum(
            plan.count("vehicle_fleet.parquet]")
            for plan in plans_of(report.analysis_report)
        )
        == 2
    )


def test_report_has_no_python_udf_or_cross_join(spark, small_dir):
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian",
        physical_plan(report.analysis_report(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name", ["top_states", "kmeans_fit", "charging_corridors", "station_map_sample"]
)
def test_jobs_recover_from_executor_loss(spark, small_dir, monkeypatch, name):
    expected_df = discover_jobs()[name](spark, small_dir)
    jsc = spark.sparkContext._jsc
    reliable_checkpoint = type(expected_df).checkpoint

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = reliable_checkpoint(df)
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(
        type(expected_df), "checkpoint", checkpoint_and_simulate_executor_loss
    )
    assert_same_rows(discover_jobs()[name](spark, small_dir), rows(expected_df))


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^### (\w+)$", guide, re.MULTILINE) == list(discover_jobs())


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(stub_session)
