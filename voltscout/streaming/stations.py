"""Streaming jobs that consume the station change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltscout.functions.sql import named_columns
from voltscout.operators import changes, scoring
from voltscout.operators.cleaning import filter_by_country
from voltscout.operators.groups import union_by_name
from voltscout.operators.states import resolve_states
from voltscout.sources.outputs import Output
from voltscout.sources.station_store import StationStore
from voltscout.streaming.feeds import (
    add_to_totals,
    foreach_batch,
    foreach_deduplicated_batch,
)

LATE_THRESHOLD_HOURS = 48
DAILY_SCHEMA = (
    "day date, upserts bigint, deletes bigint, stations bigint, late_updates bigint"
)

_STATION_GROUP_KEYS = ["state_province", "city", *scoring.STATION_ATTRIBUTES]


def apply_updates(
    updates: DataFrame, stations: DataFrame, output: Output
) -> DataStreamWriter:
    """Initialize a ``StationStore`` in ``output`` from ``stations`` and merge each micro-batch into it."""
    store = StationStore(output)
    store.create(stations)
    return foreach_batch(updates, output, store.merge)


def rank_states(
    updates: DataFrame, stations: DataFrame, aliases: DataFrame, output: Output
) -> DataStreamWriter:
    """Publish a new version of ``ranking`` after each micro-batch of updates.

    The ranking is computed from ``counts``, the number of stations per location and attribute combination.
    Each batch retracts the old version of every changed station and adds the new one, reading both as
    written by the store. Integer counts avoid the floating-point drift of a running sum of power values.
    """
    store = StationStore(output)
    counts_table = output.versions("counts")
    store.create(stations)
    if counts_table.latest() < 0:
        add_to_totals(
            counts_table, _to_count_deltas(stations, 1), _STATION_GROUP_KEYS, 0
        )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        merge_result = store.merge(batch_df, batch_id)
        before_df, after_df = store.difference(batch_id) or merge_result
        deltas_df = union_by_name(
            [
                _to_count_deltas(changes.get_active_stations(before_df), -1),
                _to_count_deltas(changes.get_active_stations(after_df), 1),
            ]
        )
        counts_df = add_to_totals(
            counts_table,
            deltas_df,
            _STATION_GROUP_KEYS,
            batch_id + 1,
            keep="n_rows > 0",
        )
        output.versions("ranking").write(_compute_ranking(counts_df, aliases), batch_id)

    return foreach_batch(updates, output, update_ranking)


def read_latest_ranking(output: Output, aliases: DataFrame) -> DataFrame:
    """Return the latest ranking published by ``rank_states``, or rank the initial stations if there is none."""
    ranking_table = output.versions("ranking")
    return (
        ranking_table.read()
        if ranking_table.numbers()
        else _compute_ranking(output.versions("counts").read(), aliases)
    )


def _compute_ranking(counts_df: DataFrame, aliases: DataFrame) -> DataFrame:
    profiles_df = scoring.aggregate_station_profiles(resolve_states(counts_df, aliases))
    return scoring.ranking(scoring.compute_state_metrics(profiles_df))


def _to_count_deltas(stations: DataFrame, sign: int) -> DataFrame:
    attribute_exprs = (
        f"{expr} AS {name}" for name, expr in scoring.STATION_ATTRIBUTES.items()
    )
    return filter_by_country(stations).selectExpr(
        "state_province", "city", *attribute_exprs, f"{sign}L AS n_rows"
    )


def count_activity(
    updates: DataFrame, output: Output, late_hours: int = LATE_THRESHOLD_HOURS
) -> DataStreamWriter:
    """Maintain per-day change counts in ``daily`` and append late-arriving updates to ``late_updates``.

    Each on-time update is exploded into two facts: the change itself and its station's activity on that
    day. Both are deduplicated before counting, so even the distinct station count is a simple sum.
    """
    facts_df = (
        changes.filter_valid_updates(updates)
        .selectExpr("*", "struct(*) AS update", "date(changed_at) AS day")
        .selectExpr(
            "*", f"published_at > changed_at + INTERVAL {late_hours:d} HOURS AS late"
        )
        .selectExpr(
            "*",
            "explode(IF(late, array('late'), array(change_kind, 'station'))) AS fact",
        )
        .selectExpr("*", "IF(fact = 'station', id, update_id) AS subject")
    )
    fact_by_metric = {
        "upserts": "upsert",
        "deletes": "delete",
        "stations": "station",
        "late_updates": "late",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.batches("late_updates").append(
            batch_df.filter("fact = 'late'").select("late_update.*"), batch_id
        )
        indicator_exprs = (
            f"bigint(fact = '{fact}') AS {metric}"
            for metric, fact in fact_by_metric.items()
        )
        add_to_totals(
            output.versions("daily"),
            batch_df.selectExpr("day", *indicator_exprs),
            ["day"],
            batch_id,
        )

    dedup_keys = ["fact", "day", "subject"]
    return foreach_deduplicated_batch(
        facts_df,
        dedup_keys,
        output,
        process_batch,
        late_update="first(IF(late, update, NULL))",
    )
