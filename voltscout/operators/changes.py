"""Apply the station change data capture (CDC) feed and derive version history from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import named_columns
from voltscout.operators import scoring
from voltscout.operators.cleaning import STATION_COLUMNS, filter_by_country
from voltscout.operators.groups import (
    join_group_values,
    first_row_per_group,
    with_running_window,
    skew_safe_join,
    union_by_name,
)
from voltscout.operators.states import with_state
from voltscout.workspace import checkpoint

# The raw attribute columns of a station.
STATION_VALUE_COLUMNS = (
    "station_name",
    "city",
    "country_code",
    "state_province",
    "latitude",
    "longitude",
    "power_kw",
    "is_fast_dc",
    "connectors",
    "availability",
)

_IS_VALID_UPDATE = "coalesce(id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete'), false)"


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a station id, a timestamp and a known ``change_kind``."""
    return updates.filter(_IS_VALID_UPDATE)


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation."""
    return updates.filter(f"NOT {_IS_VALID_UPDATE}")


def to_initial_entries(stations: DataFrame) -> DataFrame:
    """Convert a station snapshot to upsert entries with a null ``update_id`` and ``changed_at``."""
    return stations.selectExpr(
        "id",
        *STATION_VALUE_COLUMNS,
        "bigint(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "'upsert' AS change_kind",
    )


def get_latest_entries(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each station. Deletes are kept as tombstones to supersede older updates."""
    entries = filter_valid_updates(updates).select(
        "id", *STATION_VALUE_COLUMNS, "update_id", "changed_at", "change_kind"
    )
    return first_row_per_group(
        entries, [F.desc("changed_at"), F.desc("update_id")], ["id"]
    )


def get_active_stations(entries: DataFrame) -> DataFrame:
    """Return the stations that are not deleted, each with the ``update_id`` that last changed it."""
    return entries.filter("change_kind = 'upsert'").select(
        "id", *STATION_VALUE_COLUMNS, "update_id"
    )


def versions(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of raw station rows, each valid over [``valid_from``, ``valid_to``)."""
    changes = filter_valid_updates(updates).selectExpr(
        *STATION_COLUMNS, "update_id", "change_kind", "changed_at AS valid_from"
    )
    changes = checkpoint(
        first_row_per_group(changes, [F.desc("update_id")], ["id", "valid_from"])
    )
    updated_versions = with_running_window(
        changes, [F.desc("valid_from")], ["id"], previous={"valid_to": "valid_from"}
    )
    first_changes = changes.groupBy("id").agg(
        *named_columns(valid_to="min(valid_from)")
    )
    initial_versions = skew_safe_join(
        stations.select(*STATION_COLUMNS), first_changes, ["id"], "left"
    )
    return union_by_name(
        [
            updated_versions.filter("change_kind = 'upsert'").drop(
                "change_kind", "rank"
            ),
            initial_versions,
        ]
    )


def rank_states_by_month(
    stations: DataFrame, updates: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Rank Brazil's states as of the end of each month that has at least one valid update.

    Versions are pre-aggregated by start and end month, so only the partial aggregates, rather than
    individual stations, are exploded across the months in between.
    """

    def truncate_to_month(timestamp_col: str) -> str:
        return f"trunc(date({timestamp_col}), 'month')"

    partial_aggregates = (
        filter_by_country(versions(filter_by_country(stations), updates))
        .groupBy(
            "state_province",
            *named_columns(
                began=truncate_to_month("valid_from"),
                ended=truncate_to_month("valid_to"),
            ),
        )
        .agg(*named_columns(**scoring.PARTIAL_AGGREGATES))
    )
    update_months = filter_valid_updates(updates).agg(
        *named_columns(months=f"collect_set({truncate_to_month('changed_at')})")
    )
    active_months_expr = "filter(months, m -> (began IS NULL OR began <= m) AND (ended IS NULL OR m < ended))"
    group_cols = ["month_start"]
    metrics = (
        join_group_values(with_state(partial_aggregates, aliases), update_months)
        .selectExpr(
            "state",
            *scoring.PARTIAL_AGGREGATES,
            f"explode({active_months_expr}) AS month_start",
        )
        .groupBy(*group_cols, "state")
        .agg(*named_columns(**scoring.METRIC_AGGREGATES))
    )
    return with_running_window(
        scoring.score(metrics, group_cols), scoring.order_by_score_desc(), group_cols
    ).selectExpr(
        *group_cols,
        "state",
        "int(rank) AS rank",
        "stations",
        "avg_power_kw",
        "fast_dc_rate",
        "score",
    )
