"""Single-pass approximate aggregations whose memory use and shuffle size do not grow with cardinality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscout.functions.sql import literal, named_columns
from voltscout.operators.cleaning import CITY, COUNTRY
from voltscout.operators.groups import union_by_name, with_group_aggregates
from voltscout.workspace import checkpoint


def estimate_distinct_counts(raw_stations: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct station ids and cities per country and worldwide using HyperLogLog.

    The standard error is ``1.04 / sqrt(2 ** precision)``, 0.8% by default. The worldwide estimates
    come from the union of the per-country sketches, so they need no second pass.
    """
    # Hash cities first because the sketch ignores empty strings, which count as a city here.
    country_aggs = named_columns(
        n_rows="count(*)",
        ids=f"hll_sketch_agg(id, {precision:d})",
        cities=f"hll_sketch_agg(xxhash64({CITY}), {precision:d})",
    )
    country_sketches = checkpoint(
        raw_stations.groupBy(*named_columns(country_code=COUNTRY)).agg(*country_aggs)
    )
    world_sketches = country_sketches.agg(
        *named_columns(
            scope="'world'",
            n_rows="sum(n_rows)",
            ids="hll_union_agg(ids)",
            cities="hll_union_agg(cities)",
        )
    )
    return union_by_name(
        [country_sketches.selectExpr("'country' AS scope", "*"), world_sketches]
    ).selectExpr(
        "scope",
        "country_code",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(hll_sketch_estimate(ids), 0) AS distinct_ids",
        "coalesce(hll_sketch_estimate(cities), 0) AS distinct_cities",
    )


def estimate_yearly_quantiles(sales: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of each year's totals, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = f"percentile_approx(total, array(0.5, 0.9, 0.99), {accuracy:d})"
    return (
        sales.groupBy("year")
        .agg(*named_columns(n_rows="count(*)", found=quantiles))
        .selectExpr(
            "year", "n_rows", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def find_heavy_hitter_models(
    fleet: DataFrame, min_share: float = 0.005, counters: int = 4000
) -> DataFrame:
    """Find the models with at least ``min_share`` of all units, using weighted Misra-Gries summaries.

    Each partition keeps at most ``counters`` totals. The summaries are merged by addition, and a
    model's units are underestimated by less than ``1 / counters`` of all units. The threshold is
    lowered by that error bound, so there are no false negatives.
    """
    if min_share * counters <= 1:
        raise ValueError(
            f"Finding a share of {min_share} takes more than {counters} counters"
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = pa.schema({"model": pa.string(), "units": pa.float64()}).empty_table()
        total = 0.0
        for batch in batches:
            total += batch["units"].to_numpy().sum()
            combined = pa.concat_tables([summary, pa.table(batch).cast(summary.schema)])
            models, sums = (
                combined.group_by("model", use_threads=False)
                .aggregate([("units", "sum")])
                .columns
            )
            units = sums.to_numpy()
            if len(units) > counters:
                units = units - np.partition(units, -counters - 1)[-counters - 1]
            summary = pa.table({"model": models, "units": units}).filter(units > 0)
        yield from summary.to_batches()
        # A sentinel row with a null model holds the partition's exact total.
        yield pa.record_batch(
            {"model": [None], "units": [total]}, schema=summary.schema
        )

    model_units = fleet.filter("model IS NOT NULL AND quantity > 0").selectExpr(
        "model", "quantity AS units"
    )
    summaries = model_units.mapInArrow(
        summarize_partition, "model string, units double"
    )
    merged = checkpoint(
        summaries.groupBy("model").agg(*named_columns(units="sum(units)"))
    )
    return with_group_aggregates(
        merged, total_units="sum(units) FILTER (WHERE model IS NULL)"
    ).filter(
        f"model IS NOT NULL AND units >= {literal(min_share - 1 / counters)} * total_units"
    )
