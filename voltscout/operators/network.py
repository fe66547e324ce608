"""Descriptive statistics of the charging network, computed from raw station rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.cells import number, parse_plug_types
from voltscout.functions.numeric import percent_of, truncate_to_bigint
from voltscout.functions.sql import named_columns
from voltscout.functions.text import strip_whitespace
from voltscout.operators import statistics
from voltscout.operators.cleaning import CITY, COUNTRY, IS_FAST, filter_located_stations
from voltscout.operators.groups import (
    with_running_window,
    outer_join_aggregates,
    union_by_name,
    top_k,
    with_group_aggregates,
)
from voltscout.operators.scoring import aggregate_by_location
from voltscout.operators.states import (
    IS_KNOWN_STATE,
    resolve_states,
    count_state_spellings,
    with_state,
)
from voltscout.workspace import checkpoint


def rollup_stations(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Roll up counts and mean power at the city, state, country and world levels."""
    location_totals = aggregate_by_location(raw, aliases, ["country_code"])
    location_totals = checkpoint(
        location_totals.withColumns(
            {"country_code": F.expr(COUNTRY), "city": F.expr(CITY)}
        )
    )
    metrics = named_columns(
        n_rows="coalesce(sum(n_rows), 0)",
        stations="coalesce(sum(stations), 0)",
        fast_rows="coalesce(sum(fast_rows), 0)",
        avg_power_kw="sum(power_sum) / sum(n_rows)",
    )
    keys = ["country_code", "state", "city"]
    level = "CASE WHEN grouping(state) = 1 THEN 'country' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END"
    subtotals = location_totals.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        *named_columns(level=level), *metrics
    )
    # Aggregate the world row separately, because a grouping set would omit it for empty input.
    grand_total = location_totals.agg(*named_columns(level="'world'"), *metrics)
    return union_by_name([subtotals, grand_total]).selectExpr(
        "level", "* EXCEPT (level)"
    )


def compute_state_shares(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rank known states by row count, with their share and cumulative share of all rows."""
    counts = checkpoint(
        count_state_spellings(raw, aliases)
        .groupBy("state")
        .agg(*named_columns(n_rows="sum(n_rows)"))
    )
    known_states = with_group_aggregates(counts, all_rows="sum(n_rows)").filter(
        IS_KNOWN_STATE
    )
    return with_running_window(
        known_states, [F.desc("n_rows"), "state"], running={"rows_so_far": "n_rows"}
    ).selectExpr(
        "int(rank) AS rank",
        "state",
        "n_rows",
        f"{percent_of('n_rows', 'all_rows')} AS share",
        f"{percent_of('rows_so_far', 'all_rows')} AS cumulative_share",
    )


def power_statistics(raw: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, range and exact quartiles of parseable power values by country and speed."""
    by = ["country_code", "is_fast_dc"]
    value_counts = (
        raw.groupBy(*by, "power_kw")
        .count()
        .select(
            *named_columns(
                country_code=COUNTRY,
                is_fast_dc=IS_FAST,
                value=number("power_kw"),
                n="count",
            )
        )
        .filter("value IS NOT NULL")
    )
    column_renames = {
        name: f"{name}_kw"
        for name in ("mean", "std", "min", "p25", "median", "p75", "max")
    }
    return statistics.describe(value_counts, by).withColumnsRenamed(column_renames)


def compute_connector_mix(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count total and operational rows per state and connector type, with each type's share of the state's rows."""
    counts = raw.groupBy("state_province", "connectors", "availability").count()
    parsed_counts = checkpoint(
        with_state(counts, aliases).selectExpr(
            "state",
            f"{parse_plug_types('connectors')} AS plugs",
            f"lower({strip_whitespace('availability')}) = 'operational' AS in_service",
            "count",
        )
    )
    per_connector = (
        parsed_counts.selectExpr("*", "explode(plugs) AS connector")
        .groupBy("state", "connector")
        .agg(
            *named_columns(
                n_rows="sum(count)", operational_rows="sum(IF(in_service, count, 0))"
            )
        )
    )
    per_state = parsed_counts.groupBy("state").agg(
        *named_columns(all_rows="sum(count)")
    )
    return per_connector.join(per_state, "state").selectExpr(
        *per_connector.columns, f"{percent_of('n_rows', 'all_rows')} AS share"
    )


def cars_per_station(fleet: DataFrame, raw: DataFrame) -> DataFrame:
    """Return a single row with the number of vehicles per station and per fast charger."""
    aggregates = [
        fleet.agg(
            *named_columns(
                total_units=truncate_to_bigint("coalesce(sum(quantity), 0D)")
            )
        ),
        raw.agg(
            *named_columns(
                br_station_count="count(*)", br_fast_count=f"count_if({IS_FAST})"
            )
        ),
    ]
    return outer_join_aggregates(aggregates).selectExpr(
        "*",
        "try_divide(total_units, br_station_count) AS cars_per_station",
        "try_divide(total_units, br_fast_count) AS cars_per_fast_station",
    )


def sample_stations_by_state(
    raw: DataFrame, aliases: DataFrame, size: int = 200, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``size`` stations with valid coordinates per state, with inverse-probability weights.

    Each row gets an exponentially distributed sort key derived from its content hash, and the smallest keys
    are selected, so the sample does not depend on input order. Duplicate rows share a hash, so their keys are
    generated in ascending order as a cumulative sum of exponential spacings. At most ``size`` keys are
    generated per distinct row, since later copies could never be selected.
    """
    row_columns = ["state_province", "id", "latitude", "longitude"]
    deduplicated = (
        filter_located_stations(resolve_states(raw, aliases))
        .groupBy("state", *row_columns)
        .agg(*named_columns(copies="count(*)"))
    )
    stations = checkpoint(
        deduplicated.selectExpr(
            "*", f"xxhash64({seed:d}, {', '.join(row_columns)}) AS digest"
        )
    )

    uniform = "(shiftrightunsigned(xxhash64(digest, copy), 11) + 1) / pow(2, 53)"
    spacings = f"transform(sequence(1, least(copies, {size:d})), copy -> -ln({uniform}) / (copies - copy + 1))"
    append_cumsum = "array_append(times, coalesce(try_element_at(times, -1), 0D) + gap)"
    sort_keys = f"aggregate({spacings}, CAST(array() AS ARRAY<DOUBLE>), (times, gap) -> {append_cumsum})"
    sampled = top_k(
        stations.selectExpr("*", f"explode({sort_keys}) AS wait"),
        size,
        ["wait", "digest"],
        ["state"],
    )
    weights = stations.groupBy("state").agg(
        *named_columns(weight=f"sum(copies) / least(sum(copies), {size:d})")
    )
    return sampled.join(weights, "state").select("state", *row_columns[1:], "weight")
