"""Robustness checks for the state ranking: weight sensitivity analysis and bootstrap confidence intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from voltscout.functions.sql import named_columns
from voltscout.operators import scoring
from voltscout.operators.groups import (
    first_row_per_group,
    with_running_window,
    outer_join_aggregates,
    spread,
    with_group_aggregates,
)
from voltscout.operators.states import with_state
from voltscout.workspace import checkpoint


def compute_weight_sensitivity(metrics_df: DataFrame) -> DataFrame:
    """Summarize each state's rank across all 231 combinations of the three weights that sum to 100 in steps of five."""
    weight_cols = ["on_stations", "on_fast_rate"]
    score_sql = scoring.weighted_score(
        *weight_cols, "(100 - on_stations - on_fast_rate)"
    )
    rescored_df = (
        scoring.normalize_metrics(metrics_df)
        .selectExpr("*", "explode(sequence(0, 100, 5)) AS on_stations")
        .selectExpr("*", "explode(sequence(0, 100 - on_stations, 5)) AS on_fast_rate")
        .selectExpr("state", *weight_cols, f"{score_sql} AS score")
    )
    default_weights = scoring.DEFAULT_WEIGHTS
    has_default_weights = f"on_stations = {default_weights.stations} AND on_fast_rate = {default_weights.fast_rate}"
    agg_exprs = named_columns(
        base_rank=f"int(max(rank) FILTER (WHERE {has_default_weights}))",
        best_rank="int(min(rank))",
        worst_rank="int(max(rank))",
        mean_rank="avg(rank)",
        wins="count_if(rank = 1)",
    )
    return (
        with_running_window(rescored_df, scoring.order_by_score_desc(), weight_cols)
        .groupBy("state")
        .agg(*agg_exprs)
    )


def bootstrap_score_intervals(
    raw_df: DataFrame, aliases_df: DataFrame, num_resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Compute a 90% bootstrap interval for each state's score and the share of resamples in which it ranks first.

    Uses the Poisson bootstrap: every row appears Poisson(1) times in a resample. Rows with identical
    scoring attributes are grouped first and sampled together as Poisson(n), which has the same
    distribution, so the stations are scanned once regardless of the number of resamples.
    """
    attribute_cols = list(scoring.STATION_ATTRIBUTES)
    raw_counts_df = raw_df.groupBy(
        "state_province", *named_columns(**scoring.STATION_ATTRIBUTES)
    ).count()
    profiles_df = checkpoint(
        with_state(raw_counts_df, aliases_df)
        .groupBy("state", *attribute_cols)
        .agg(*named_columns(n_rows="sum(count)"))
    )
    observed_scores_df = scoring.score_station_profiles(profiles_df).select(
        "state", "stations", "score"
    )

    def sample_poisson_counts(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            generators = map(
                np.random.default_rng, batch["seed"].to_numpy().view(np.uint64)
            )
            yield batch.assign(
                drawn=[
                    rng.poisson(n, num_resamples)
                    for rng, n in zip(generators, batch["n_rows"])
                ]
            )

    seeded_df = (
        spread(profiles_df)
        .join(observed_scores_df, "state", "left_semi")
        .selectExpr(
            "*", f"xxhash64({seed:d}, state, {', '.join(attribute_cols)}) AS seed"
        )
    )
    resampled_df = (
        seeded_df.mapInPandas(
            sample_poisson_counts, f"{seeded_df.schema.toDDL()}, drawn array<bigint>"
        )
        .selectExpr("state", *attribute_cols, "posexplode(drawn) AS (resample, n_rows)")
        .where("n_rows > 0")
    )
    bootstrap_scores_df = scoring.score_station_profiles(resampled_df, ["resample"])
    intervals_df = bootstrap_scores_df.groupBy("state").agg(
        *named_columns(
            score_low="percentile(score, 0.05)", score_high="percentile(score, 0.95)"
        )
    )
    wins_df = (
        first_row_per_group(
            bootstrap_scores_df, scoring.order_by_score_desc(), ["resample"]
        )
        .groupBy("state")
        .agg(*named_columns(wins="count(*)"))
    )
    state_stats_df = checkpoint(
        outer_join_aggregates([observed_scores_df, intervals_df, wins_df], ["state"])
    )
    return with_group_aggregates(state_stats_df, contests="sum(wins)").selectExpr(
        "* EXCEPT (wins, contests)", "coalesce(wins / contests, 0D) AS win_share"
    )
