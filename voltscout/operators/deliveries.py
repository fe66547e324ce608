"""Process deliveries: directory trees that should each contain the report's three input files.

All deliveries are processed in one query plan, keyed by ``delivery_id``, instead of one job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.numeric import round_half_even
from voltscout.functions.sql import literals, named_columns
from voltscout.functions.text import base_name
from voltscout.operators import market, report, scoring
from voltscout.operators.cleaning import clean_fleet, filter_by_country
from voltscout.operators.groups import (
    broadcast_if_small,
    first_row_per_group,
    outer_join_aggregates,
    spread,
    union_by_name,
)
from voltscout.operators.sales import explode_months
from voltscout.sources import landed
from voltscout.sources.layouts import FLEET, LAYOUTS, SALES, STATIONS
from voltscout.workspace import checkpoint

# Locations searched for input files, in priority order.
SEARCH_LOCATIONS = {"download": "download/**/", "docs": "docs/", "root": ""}

_DELIVERY_KEYS = ["delivery_id"]
_FILE_KEYS = ["file_id"]
# Only file IDs are broadcast, at 8 bytes each.
_MAX_BROADCAST_IDS = 2_000_000


def find_candidate_files(files_df: DataFrame) -> DataFrame:
    """Return files with an expected ``file_name`` in a search location, recording the location as ``found_in``."""
    location_expr = """CASE WHEN startswith(file_path, 'download/') THEN 'download'
                       WHEN file_path = 'docs/' || file_name THEN 'docs'
                       WHEN file_path = file_name THEN 'root' END"""
    return (
        landed.filter_files_by_layout(files_df, LAYOUTS)
        .selectExpr("*", f"{base_name('file_path')} AS file_name")
        .selectExpr("*", f"{location_expr} AS found_in")
        .filter("found_in IS NOT NULL")
    )


def select_inputs(files_df: DataFrame) -> DataFrame:
    """Select the latest version of the highest-priority file for each delivery and input.

    Inputs with no candidate get ``found_in = 'missing'``. File contents are never read.
    """
    candidates_df = find_candidate_files(files_df).drop("file_text")
    file_names = literals(layout.file_name for layout in LAYOUTS)
    fallback_df = (
        files_df.select(*_DELIVERY_KEYS)
        .distinct()
        .selectExpr(
            *_DELIVERY_KEYS,
            f"explode(array({file_names})) AS file_name",
            "'missing' AS found_in",
        )
    )
    priority = F.expr(
        f"array_position(array({literals([*SEARCH_LOCATIONS, 'missing'])}), found_in)"
    )
    order_by = [priority, "file_path", F.desc("landed_at"), F.desc("file_id")]
    return first_row_per_group(
        union_by_name([candidates_df, fallback_df]),
        order_by,
        [*_DELIVERY_KEYS, "file_name"],
    ).select(*_DELIVERY_KEYS, "file_name", "found_in", "file_id", "file_path")


def missing_inputs(selected_df: DataFrame) -> DataFrame:
    """Return the inputs that were not found, with the list of ``searched`` paths."""
    paths_expr = f"transform(array({literals(SEARCH_LOCATIONS.values())}), folder -> folder || file_name)"
    return selected_df.filter("found_in = 'missing'").selectExpr(
        *_DELIVERY_KEYS, "file_name", f"{paths_expr} AS searched"
    )


def get_consumed_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the selected files, including their contents, for deliveries that have all three inputs."""
    file_ids_df = checkpoint(
        selected_df.join(
            missing_inputs(selected_df), _DELIVERY_KEYS, "left_anti"
        ).select(*_FILE_KEYS)
    )
    return find_candidate_files(files_df).join(
        broadcast_if_small(file_ids_df, _MAX_BROADCAST_IDS), _FILE_KEYS, "left_semi"
    )


def report_deliveries(files_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return each delivery's ``outcome``, KPIs, ``source_files`` and ``problems``.

    Every candidate file is aggregated to KPIs first, so file contents stay out of the join with the selected files.
    """
    selected_df = checkpoint(select_inputs(files_df))
    consumed_df = selected_df.join(
        missing_inputs(selected_df), _DELIVERY_KEYS, "left_anti"
    ).select(*_DELIVERY_KEYS, *_FILE_KEYS, "file_name")
    parsed_df = landed.parse_and_materialize(
        spread(
            find_candidate_files(files_df).select(*_FILE_KEYS, "file_path", "file_text")
        )
    )

    missing_df = missing_inputs(selected_df).selectExpr(
        "*", "'not found in ' || array_join(searched, ', ') AS reason"
    )
    file_status_df = union_by_name(
        [
            selected_df,
            missing_df,
            landed.rejected(parsed_df).drop("outcome").join(consumed_df, _FILE_KEYS),
        ]
    )
    # A delivery has three inputs, so both collected arrays stay small.
    outcomes_df = file_status_df.groupBy(*_DELIVERY_KEYS).agg(
        *named_columns(
            outcome="""CASE WHEN bool_or(found_in = 'missing') THEN 'missing_file'
                            WHEN count(reason) > 0 THEN 'bad_file' ELSE 'ok' END""",
            source_files="sort_array(collect_list((file_name, file_id, file_path)) FILTER (WHERE reason IS NULL))",
            problems="sort_array(collect_list((file_name, file_path, reason)) FILTER (WHERE reason IS NOT NULL))",
        )
    )
    file_kpis_df = (
        _compute_file_kpis(parsed_df, aliases_df)
        .join(consumed_df, _FILE_KEYS)
        .drop(*_FILE_KEYS, "file_name")
    )
    delivery_kpis_df = report.with_defaults(
        outer_join_aggregates([outcomes_df, file_kpis_df], _DELIVERY_KEYS)
    )
    kpi_exprs = (
        f"IF(outcome = 'ok', {name}, NULL) AS {name}" for name in report.KPI_TYPES
    )
    return delivery_kpis_df.selectExpr(
        *_DELIVERY_KEYS, "outcome", *kpi_exprs, "source_files", "problems"
    )


def _compute_file_kpis(parsed_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Compute the KPIs for each file; KPIs that come from other file types are null."""
    models_df = market.aggregate_by_model(
        clean_fleet(landed.records(parsed_df, FLEET, _FILE_KEYS), _FILE_KEYS),
        _FILE_KEYS,
    )
    yearly_df = landed.records(parsed_df, SALES, _FILE_KEYS)
    stations_df = filter_by_country(landed.records(parsed_df, STATIONS, _FILE_KEYS))

    # Read month names from the header, so that a file without records still has them.
    months_df = landed.get_sales_files_with_months(parsed_df).selectExpr(
        *_FILE_KEYS, "posexplode(month_names) AS (place, month)"
    )
    monthly_df = (
        union_by_name(
            [
                months_df.selectExpr(*_FILE_KEYS, "place + 1 AS month_idx", "month"),
                explode_months(yearly_df, _FILE_KEYS),
            ]
        )
        .groupBy(*_FILE_KEYS, "month_idx")
        .agg(
            *named_columns(
                month="max(month)", units=round_half_even("coalesce(sum(units), 0D)")
            )
        )
    )
    metrics_df = checkpoint(
        scoring.compute_state_metrics(
            scoring.aggregate_by_location(stations_df, aliases_df, _FILE_KEYS),
            _FILE_KEYS,
        )
    )
    return report.compute_kpis(
        models_df,
        yearly_df,
        monthly_df,
        metrics_df,
        scoring.ranking(metrics_df, _FILE_KEYS, limit=1),
        _FILE_KEYS,
    )
