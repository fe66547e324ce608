"""Task-local neighbour search for a batch of queries over a few index pages.

A page's entries are in Z-order, so runs of 4, 16, 64, ... entries form a tree of tight bounding boxes.
All queries traverse the tree together, level by level, pruning boxes outside their search radius.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Distances that differ by less than a micrometre are treated as equal.
TOLERANCE_KM = 1e-9

_TREE_FANOUT = 4
_QUERY_BATCH_SIZE = 2048


class TreeLevel(NamedTuple):
    """Bounding boxes stored as one array row per axis, each with a representative point (``place``) and a ``weight``."""

    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray


class QueryBoxPairs(NamedTuple):
    """Candidate query-box pairs, plus every query's search radius (``reach``) and ``total``, which rules may mutate."""

    query: np.ndarray
    place: np.ndarray
    box: TreeLevel
    reach: np.ndarray
    total: np.ndarray


# Updates query state in place and returns a mask of the pairs to keep searching.
PruningRule = Callable[[QueryBoxPairs], np.ndarray]


def closest(pairs: QueryBoxPairs) -> np.ndarray:
    """Shrink each query's search radius to the nearest point seen so far, keeping every box within it."""
    np.minimum.at(
        pairs.reach,
        pairs.query,
        _vector_norms(pairs.box.place - pairs.place) + TOLERANCE_KM,
    )
    return np.ones(len(pairs.query), bool)


def covered(pairs: QueryBoxPairs, enough: float) -> np.ndarray:
    """Sum the weights of boxes fully within the radius; keep searching the rest until the total reaches ``enough``."""
    max_distance = _vector_norms(
        np.maximum(pairs.box.high - pairs.place, pairs.place - pairs.box.low)
    )
    is_contained = max_distance <= pairs.reach[pairs.query]
    np.add.at(pairs.total, pairs.query[is_contained], pairs.box.weight[is_contained])
    return ~is_contained & (pairs.total[pairs.query] < enough)


def search_pages(
    queries: pa.Table,
    page_indices: np.ndarray,
    entries: pa.Table,
    page_sizes: Sequence[int],
    rule: PruningRule,
) -> pa.Table:
    """Search each query's page, returning one row per unpruned query-entry pair and one per non-zero total."""
    levels, children = _build_tree_levels(entries, np.asarray(page_sizes))
    points = _to_axis_arrays(queries["place"])
    radii = queries["reach"].to_numpy().copy()
    totals = np.zeros(len(queries), np.int64)
    matches = []
    for query_idx in np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        box_idx = page_indices[query_idx]
        for level, level_children in zip(reversed(levels), reversed(children)):
            pairs = QueryBoxPairs(
                query_idx,
                points.take(query_idx, 1),
                TreeLevel(*(field.take(box_idx, -1) for field in level)),
                radii,
                totals,
            )
            min_distance = _vector_norms(
                np.clip(pairs.place, pairs.box.low, pairs.box.high) - pairs.place
            )
            is_candidate = rule(pairs) & (min_distance <= radii[query_idx])
            child_idx = level_children[box_idx[is_candidate]]
            query_idx, box_idx = (
                np.repeat(query_idx[is_candidate], (child_idx >= 0).sum(axis=1)),
                child_idx[child_idx >= 0],
            )
        matches.append((query_idx, box_idx))

    query_idx, entry_idx = np.concatenate(matches, axis=1)
    nonzero_idx = np.flatnonzero(totals)
    rows = np.concatenate([query_idx, nonzero_idx])
    is_total_row = np.arange(len(query_idx) + len(nonzero_idx)) >= len(query_idx)
    entry_idx = np.pad(entry_idx, (0, len(nonzero_idx)))
    return pa.table(
        {
            "query": queries["query"].take(rows),
            "place": queries["place"].take(rows),
            "reach": radii[rows],
            "value": entries["value"].take(pa.array(entry_idx, mask=is_total_row)),
            "length": _vector_norms(levels[0].place[:, entry_idx] - points[:, rows]),
            "total": totals[rows] * is_total_row,
        }
    )


def _build_tree_levels(
    entries: pa.Table, sizes: np.ndarray
) -> tuple[list[TreeLevel], list[np.ndarray]]:
    """Build the tree levels from single entries up to whole pages, with each box's child indices padded with -1."""
    points = _to_axis_arrays(entries["place"])
    low, high = (
        _to_axis_arrays(entries[name]) if name in entries.column_names else points
        for name in ("low", "high")
    )
    levels = [TreeLevel(points, low, high, entries["weight"].to_numpy())]
    children = [np.arange(len(entries))[:, None]]
    while sizes.max() > 1:
        points, low, high, weight = levels[-1]
        index_in_page = np.arange(sizes.sum()) - np.repeat(
            sizes.cumsum() - sizes, sizes
        )
        starts = np.flatnonzero(index_in_page % _TREE_FANOUT == 0)
        ends = np.append(starts[1:], len(weight))
        child_idx = starts[:, None] + np.arange(_TREE_FANOUT)
        corners = np.minimum.reduceat(low, starts, 1), np.maximum.reduceat(
            high, starts, 1
        )
        levels.append(
            TreeLevel(
                points.take((starts + ends) // 2, 1),
                *corners,
                np.add.reduceat(weight, starts),
            )
        )
        children.append(np.where(child_idx < ends[:, None], child_idx, -1))
        sizes = -(-sizes // _TREE_FANOUT)
    return levels, children


def _to_axis_arrays(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([axis.to_numpy() for axis in column.flatten()])


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=0))
