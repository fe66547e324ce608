"""Batched k-means over many groups and many values of k.

An elbow curve needs 14 values of k with 10 random starts each. With MLlib, each of those fits would scan
the points dozens of times, as would every per-country fit. Here all fits share a few scans:

1. Each start samples candidate centroids with k-means||: over a few passes, points are sampled with
   probability proportional to their squared distance from the existing candidates.
2. Each start's candidates are weighted by cluster size and reduced to k initial centroids.
3. All starts run Lloyd iterations together over the full data until their inertia stops improving.
4. For each group and k, the start with the lowest inertia on the full data is selected once its centroids converge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators.groups import skew_safe_join, union_by_name
from voltscout.workspace import cached, checkpoint

STARTS = 10
SEED = 42

_DRAWING_ROUNDS = 3
# Candidates sampled per cluster in each round.
_OVERSAMPLING = 4
# A model has converged only if another iteration would reduce its inertia by less than this fraction.
_MIN_GAIN = 0.001
_MAX_STEPS = 300
# Over-relaxation factor for centroid updates. Any value below 2 reduces inertia; values above 1 converge faster.
_STRIDE = 1.5
# Maximum number of centroids to broadcast, at a few tens of bytes each.
_BROADCAST_CENTRES = 500_000
# Each task buffers this many points before packing them by group into blocks that fit in the CPU cache.
_GATHERED_POINTS = 500_000
_BLOCK_POINTS = 10_000

_MODEL = ["group", "k", "start"]
_BLOCKS = "group string, n_points int, block binary"
_MODELS = "group string, k int, start int, centres array<array<double>>"
_DRAWS = "group string, start int, priority double, point array<double>"
_PARTIALS = (
    "group string, k int, start int, cluster int, centre array<double>, n bigint, offsets array<double>, "
    "inertia double, farthest double, outlier array<double>"
)


def fit(
    points: DataFrame,
    ks: Sequence[int],
    starts: int = STARTS,
    seed: int = SEED,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit k-means for each k on ``points``, which has a string ``group`` column and standardised features.

    Returns one row per ``group``, ``k`` and non-empty cluster, with its ``centre``, point count ``n``
    and ``inertia``. Each centroid is within ``tolerance`` of its cluster mean.
    A group has fewer than k clusters only if it has fewer than k distinct points.
    """
    dimensions = len(points.columns) - 1
    draws = _OVERSAMPLING * max(ks)
    is_final = f"leads AND all_converged AND shift <= {literal(tolerance)}"
    final_models = []
    with cached(points.mapInPandas(_to_blocks, _BLOCKS)) as blocks:
        groups = blocks.select("group").distinct()
        can_broadcast = (
            groups.count() * starts * max(sum(ks), _DRAWING_ROUNDS * draws)
            <= _BROADCAST_CENTRES
        )
        join_to_blocks = partial(_with_models, blocks, can_broadcast)
        candidates = _compute_cluster_stats(
            join_to_blocks(
                _sample_candidates(groups, join_to_blocks, starts, draws, seed)
            ),
            dimensions,
        )
        models = _init_centroids(candidates, ks, seed)
        for _ in range(_MAX_STEPS):
            updated_models = checkpoint(_lloyd_step(join_to_blocks(models), dimensions))
            final_models.append(updated_models.where(is_final))
            models = updated_models.where(
                f"(leads OR NOT converged) AND NOT ({is_final})"
            )
            if models.isEmpty():
                return union_by_name(final_models).selectExpr(
                    "group", "k", "inline(clusters)"
                )
    raise RuntimeError(
        f"The centres still move after {_MAX_STEPS} steps; try a larger tolerance"
    )


def refine(
    points: DataFrame, centres: np.ndarray, max_steps: int
) -> list[tuple[np.ndarray, int, float]]:
    """Run up to ``max_steps`` Lloyd iterations from ``centres``. Centroids of empty clusters are left unchanged.

    Returns each final centroid, in input order, with its point count and inertia.
    """
    with cached(
        points.selectExpr("'' AS group", "*").mapInPandas(_to_blocks, _BLOCKS)
    ) as blocks:
        for step in range(max_steps + 1):
            centres_sql = ", ".join(f"array({literals(centre)})" for centre in centres)
            models_sql = f"array(struct({len(centres)} AS k, 0 AS start, array({centres_sql}) AS centres)) AS models"
            stats = {
                row.cluster: row
                for row in _compute_cluster_stats(
                    blocks.selectExpr("*", models_sql), centres.shape[1]
                ).collect()
            }
            new_centres = np.array(
                [
                    stats[i].mean if i in stats else centre
                    for i, centre in enumerate(centres)
                ]
            )
            if step == max_steps or np.array_equal(new_centres, centres):
                break
            centres = new_centres
    metrics = {cluster: (row.n, row.inertia) for cluster, row in stats.items()}
    return [
        (centre, *metrics.get(cluster, (0, 0.0)))
        for cluster, centre in enumerate(centres)
    ]


def _with_models(blocks: DataFrame, few: bool, models: DataFrame) -> DataFrame:
    """Join each block of points to its group's ``models``, using a broadcast join if ``few`` is true."""
    per_group = models.groupBy("group").agg(
        *named_columns(models="collect_list((k, start, centres))")
    )
    return (
        blocks.join(F.broadcast(per_group), "group")
        if few
        else skew_safe_join(blocks, per_group, ["group"], max_rows=0)
    )


def _sample_candidates(
    groups: DataFrame,
    join_to_blocks: Callable[[DataFrame], DataFrame],
    starts: int,
    draws: int,
    seed: int,
) -> DataFrame:
    """Run k-means|| sampling and return one model per group and start, with the candidates as its centroids."""
    empty_centres = "CAST(array() AS ARRAY<ARRAY<DOUBLE>>) AS centres"
    models = groups.selectExpr(
        "group",
        "0 AS k",
        f"explode(sequence(0, {starts - 1:d})) AS start",
        empty_centres,
    )
    for round_idx in range(_DRAWING_ROUNDS):
        samples = join_to_blocks(models).mapInArrow(
            partial(_sample_from_blocks, draws, (seed, round_idx)), _DRAWS
        )
        ranked = samples.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY group, start ORDER BY priority DESC) AS rank",
        )
        existing = models.selectExpr("group", "start", "explode(centres) AS point")
        candidates = union_by_name([existing, ranked.where(f"rank <= {draws:d}")])
        models = checkpoint(
            candidates.groupBy("group", "start").agg(
                *named_columns(k="0", centres="sort_array(collect_set(point))")
            )
        )
    return models


def _init_centroids(candidates: DataFrame, ks: Sequence[int], seed: int) -> DataFrame:
    """Build an initial model for each group, k and start from that start's few dozen weighted candidates."""

    def build_models(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cluster")
        group = pdf["group"].iloc[0]
        start = int(pdf["start"].iloc[0])
        points = np.stack(pdf["mean"]).T.copy()
        weights = pdf["n"].to_numpy(float)
        centres = [
            _cluster_candidates(
                points, weights, k, np.random.default_rng([seed, k, start])
            ).tolist()
            for k in ks
        ]
        return pd.DataFrame(
            {"group": group, "k": list(ks), "start": start, "centres": centres}
        )

    repartitioned = candidates.repartition(
        candidates.sparkSession.sparkContext.defaultParallelism, "group", "start"
    )
    return repartitioned.groupBy("group", "start").applyInPandas(build_models, _MODELS)


def _lloyd_step(blocks_with_models: DataFrame, dimensions: int) -> DataFrame:
    """Run one Lloyd iteration.

    Returns each model's current ``clusters``, updated ``centres``, convergence flags and whether it is
    the best start for its group and k (``leads``).
    """
    clusters = _compute_cluster_stats(blocks_with_models, dimensions).repartition(
        "group", "k"
    )
    # Reseed empty clusters with the points farthest from their centroids.
    reseed_points = (
        "sort_array(collect_list(far) FILTER (WHERE far.farthest > 0), false).outlier"
    )
    squared_shift = " + ".join(
        f"pow(mean[{axis}] - centre[{axis}], 2)" for axis in range(dimensions)
    )
    over_relaxed = f"zip_with(centre, mean, (here, there) -> here + {literal(_STRIDE)} * (there - here))"
    # Fall back to the mean, since over-relaxation would never converge exactly on a cluster of identical points.
    next_centre = f"IF(10 * n * ({squared_shift}) < inertia, {over_relaxed}, mean)"
    models = clusters.groupBy(*_MODEL).agg(
        *named_columns(
            clusters="collect_list((centre, n, inertia))",
            centres=f"sort_array(slice(concat(collect_list({next_centre}), {reseed_points}), 1, k))",
            shift=f"sqrt(max({squared_shift}))",
            gain=f"coalesce(try_divide(sum(n * ({squared_shift})), sum(inertia)), 0D)",
            inertia="sum(inertia)",
        )
    )
    converged = f"gain < {literal(_MIN_GAIN)} AND size(centres) = size(clusters)"
    return models.selectExpr(
        "*",
        f"{converged} AS converged",
        f"bool_and({converged}) OVER (PARTITION BY group, k) AS all_converged",
        "row_number() OVER (PARTITION BY group, k ORDER BY float(inertia), start) = 1 AS leads",
    )


def _compute_cluster_stats(blocks_with_models: DataFrame, dimensions: int) -> DataFrame:
    """Compute the size, inertia, mean and farthest point of each non-empty cluster."""
    mean = ", ".join(
        f"centre[{axis}] + sum(offsets[{axis}]) / sum(n)" for axis in range(dimensions)
    )
    return (
        blocks_with_models.mapInArrow(_compute_block_partials, _PARTIALS)
        .groupBy(*_MODEL, "cluster", "centre")
        .agg(
            *named_columns(
                n="sum(n)",
                inertia="sum(inertia)",
                mean=f"array({mean})",
                far="max((farthest, outlier))",
            )
        )
    )


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack points into blocks by group, so that models are joined once per block rather than once per point.

    Each block gets its own copy of the models, so points are buffered across batches to avoid fragmenting small groups.
    """
    buffers, n_buffered = defaultdict(list), 0
    for batch in batches:
        values = batch.drop(columns="group").to_numpy()
        for group, row_indices in batch.groupby("group").indices.items():
            buffers[group].append(values[row_indices])
        n_buffered += len(batch)
        if n_buffered >= _GATHERED_POINTS:
            yield from _pack_blocks(buffers)
            buffers, n_buffered = defaultdict(list), 0
    yield from _pack_blocks(buffers)


def _pack_blocks(buffers: dict[str, list[np.ndarray]]) -> Iterator[pd.DataFrame]:
    for group, chunks in buffers.items():
        points = np.concatenate(chunks)
        for block in np.split(points, range(_BLOCK_POINTS, len(points), _BLOCK_POINTS)):
            yield pd.DataFrame([(group, len(block), block.T.tobytes())])


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray, list[tuple]]]:
    """Yield each block's group, points and models (k, start, centres). The arrays are zero-copy views of the batch."""
    for batch in batches:
        for group, n_points, block, models in zip(
            *batch.select(["group", "n_points", "block", "models"]).columns
        ):
            points = np.frombuffer(block.as_buffer()).reshape(-1, n_points.as_py())
            ks, starts, centres = models.values.flatten()
            centre_arrays = (
                model_centres.values.flatten().to_numpy().reshape(-1, len(points))
                for model_centres in centres
            )
            yield group.as_py(), points, list(
                zip(ks.to_pylist(), starts.to_pylist(), centre_arrays)
            )


def _to_record_batch(
    schema: str, group: str, parts: Sequence[Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Concatenate ``parts`` into a record batch for one group.

    Each part holds every column except ``group``. 2D arrays become list columns.
    """
    columns = []
    for values in map(np.concatenate, zip(*parts)):
        if values.ndim > 1:
            list_offsets = np.arange(
                0, values.size + 1, values.shape[1], dtype=np.int32
            )
            values = pa.ListArray.from_arrays(list_offsets, values.ravel())
        columns.append(values)
    names = [field.split()[0] for field in schema.split(",")]
    return pa.record_batch([pa.repeat(group, len(columns[0])), *columns], names)


def _sample_from_blocks(
    draws: int, seed: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's highest-priority points, where priority is cost divided by an exponential variate.

    The top priorities across all blocks form a cost-weighted sample without replacement. The variates are
    derived from hashes of the points, so the sample does not depend on partitioning.
    """
    for group, points, models in _unpack_blocks(batches):
        hashes = pd.util.hash_pandas_object(
            pd.DataFrame(points.T, dtype=np.float32), index=False
        ).to_numpy()
        samples = []
        for _, start, centres in models:
            salt = np.random.default_rng([*seed, start]).integers(
                2**64, dtype=np.uint64
            )
            exp_variates = -np.log(
                ((pd.util.hash_array(hashes ^ salt) >> 12) + 0.5) / 2**52
            )
            costs = _find_nearest_centroids(points, centres)[1] if len(centres) else 1.0
            priorities, sample_idx = (
                values[-draws:]
                for values in np.unique(costs / exp_variates, return_index=True)
            )
            samples.append(
                (
                    np.full(len(sample_idx), start, np.int32),
                    priorities,
                    points.T[sample_idx],
                )
            )
        yield _to_record_batch(_DRAWS, group, samples)


def _compute_block_partials(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group, points, models in _unpack_blocks(batches):
        yield _to_record_batch(
            _PARTIALS,
            group,
            [_compute_cluster_sums(points, *model) for model in models],
        )


def _compute_cluster_sums(
    places: np.ndarray, k: int, start: int, centres: np.ndarray
) -> list[np.ndarray]:
    """Compute one block's partial aggregates per non-empty cluster, as the ``_PARTIALS`` columns after ``group``."""
    labels, costs = _find_nearest_centroids(places, centres)
    sizes = np.bincount(labels)
    max_costs = np.zeros(len(centres))
    outlier_idx = np.zeros(len(centres), int)
    np.maximum.at(max_costs, labels, costs)
    farthest_idx = np.flatnonzero(costs == max_costs[labels])
    outlier_idx[labels[farthest_idx]] = farthest_idx
    offsets = np.column_stack(
        [
            np.bincount(labels, values - centre_values[labels])
            for values, centre_values in zip(places, centres.T)
        ]
    )
    key_columns = np.broadcast_arrays(
        np.int32(k), np.int32(start), np.arange(len(centres), dtype=np.int32)
    )
    columns = (
        *key_columns,
        centres,
        sizes,
        offsets,
        np.bincount(labels, costs),
        max_costs,
        places.T[outlier_idx],
    )
    return [column[np.flatnonzero(sizes)] for column in columns]


def _find_nearest_centroids(
    places: np.ndarray, centres: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it. Ties go to the lowest index."""
    labels = np.zeros(places.shape[1], int)
    min_costs = np.full(places.shape[1], np.inf)
    for cluster, centre in enumerate(centres):
        offsets = places - centre[:, None]
        costs = np.einsum("ij,ij->j", offsets, offsets)
        np.putmask(labels, costs < min_costs, cluster)
        np.minimum(min_costs, costs, out=min_costs)
    return labels, min_costs


def _squared_distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each centroid (rows) to each point (columns). ``places`` has one row per feature."""
    return sum((values - centres[:, [axis]]) ** 2 for axis, values in enumerate(places))


def _cluster_candidates(
    places: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce weighted candidates to at most k centroids using greedy k-means++ and Lloyd iterations."""
    centres = places.T[rng.choice(len(weights), 1, p=weights / weights.sum())]
    costs = _squared_distances(places, centres)[0] * weights
    while len(centres) < k and costs.any():
        trial_centres = places.T[
            rng.choice(len(weights), 2 + int(np.log(k)), p=costs / costs.sum())
        ]
        trial_costs = np.minimum(
            costs, _squared_distances(places, trial_centres) * weights
        )
        best = trial_costs.sum(axis=1).argmin()
        centres, costs = np.vstack([centres, trial_centres[best]]), trial_costs[best]

    labels = None
    for _ in range(_MAX_STEPS):
        labels, prev_labels = _squared_distances(places, centres).argmin(axis=0), labels
        if np.array_equal(labels, prev_labels):
            break
        cluster_weights, *sums = (
            np.bincount(labels, weights * values, len(centres))
            for values in (1.0, *places)
        )
        centres[cluster_weights > 0] = (
            np.column_stack(sums)[cluster_weights > 0]
            / cluster_weights[cluster_weights > 0, None]
        )
    return centres[np.lexsort(centres.T[::-1])]
