"""Exact nearest-neighbour and radius searches on the globe that avoid pairwise joins in dense areas.

Targets are sorted along a Z-order curve and split into equal-sized pages, so a dense city simply
produces more pages. Each page is summarized by a bounding box and a representative point. Running
the same search recursively on these summaries finds the few candidate pages for each query, and the
queries are then cogrouped with only those pages. The number of queries and pages per task is
bounded: pages that many queries need are salted to avoid skew.

Queries and targets must have a ``point`` column. Target points must be distinct, as returned by
``aggregate_by_position``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscout.functions.geo import (
    AXES,
    arc_to_chord_km,
    chord_to_arc_km,
    to_cartesian,
    z_order,
)
from voltscout.functions.sql import literal, named_columns
from voltscout.operators import boxes
from voltscout.operators.groups import (
    Keys,
    broadcast_if_small,
    get_shuffle_partitions,
    union_by_name,
)
from voltscout.workspace import checkpoint

POSITION_COLUMNS = ("latitude", "longitude")
POINT = f"{to_cartesian()} AS point"


class SearchSizes(NamedTuple):
    """Size limits that control how a search is partitioned."""

    page_rows: int = 1024
    task_pages: int = 16
    task_queries: int = 50_000
    # Up to this many targets or page summaries are broadcast to every task instead of being paged.
    broadcast_rows: int = 10_000


DEFAULT_SEARCH_SIZES = SearchSizes()


def aggregate_by_position(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per distinct position, with its ``point`` and the given aggregates."""
    return checkpoint(
        rows.groupBy(*POSITION_COLUMNS)
        .agg(*named_columns(**aggregates))
        .selectExpr("*", POINT)
    )


def find_nearest(
    queries_df: DataFrame,
    targets_df: DataFrame,
    max_km: float = math.inf,
    by: Keys = (),
    sizes: SearchSizes = DEFAULT_SEARCH_SIZES,
) -> DataFrame:
    """Match each distinct query to its nearest target within ``max_km``, dropping unmatched queries.

    Adds the target's ``distance_km`` and ``value``; ties are broken by the smaller value. Queries
    only match targets with the same ``by`` keys.
    """
    nearest_sql = f"min((rint(length / {literal(boxes.TOLERANCE_KM)}), value, length))"
    return (
        _search(
            _prepare_queries(queries_df, max_km, by),
            _entries(targets_df, by, weight="1L"),
            boxes.closest,
            sizes,
        )
        .groupBy("query")
        .agg(*named_columns(best=nearest_sql))
        .selectExpr(
            "query.*", "best.value", f"{chord_to_arc_km('best.length')} AS distance_km"
        )
    )


def sum_within_radius(
    queries_df: DataFrame,
    targets_df: DataFrame,
    max_km: float,
    enough: float = math.inf,
    sizes: SearchSizes = DEFAULT_SEARCH_SIZES,
) -> DataFrame:
    """Sum ``value`` over the targets within ``max_km`` of each distinct query, keeping rows with a positive ``total``.

    Values must be non-negative integers. The search for a query stops early once its total reaches
    ``enough``, so a total at or above that threshold is only a lower bound.
    """
    entries_df = _entries(targets_df, (), weight="bigint(value)")
    matches_df = _search(
        _prepare_queries(queries_df, max_km, ()),
        entries_df,
        partial(boxes.covered, enough=enough),
        sizes,
    )
    return (
        matches_df.groupBy("query")
        .agg(*named_columns(total="sum(total)"))
        .selectExpr("query.*", "total")
    )


def _place(by: Keys) -> str:
    """Return SQL that adds a fourth coordinate to the point, separating groups by more than the Earth's diameter."""
    layer_sql = f"shiftright(xxhash64({', '.join(by)}), 11) * 16384D" if by else "0D"
    return f"struct({layer_sql} AS layer, point.*) AS place"


def _prepare_queries(queries_df: DataFrame, max_km: float, by: Keys) -> DataFrame:
    return queries_df.selectExpr(
        "struct(*) AS query", _place(by), f"{literal(arc_to_chord_km(max_km))} AS reach"
    )


def _entries(targets_df: DataFrame, by: Keys, weight: str) -> DataFrame:
    entries_df = targets_df.selectExpr(_place(by), f"{weight} AS weight", "value")
    return entries_df.selectExpr("*", "place.layer", f"{z_order('place')} AS position")


def _search(
    queries_df: DataFrame,
    entries_df: DataFrame,
    rule: boxes.PruningRule,
    sizes: SearchSizes,
) -> DataFrame:
    """Apply ``rule`` to each query, returning the ``value`` and ``length`` of candidate entries or a resolved ``total``."""
    schema = f"{queries_df.schema.toDDL()}, value {dict(entries_df.dtypes)['value']}, length double, total bigint"
    num_entries = entries_df.count()
    if num_entries <= sizes.broadcast_rows:
        return _search_broadcast(
            queries_df if num_entries else queries_df.limit(0), entries_df, rule, schema
        )

    pages_df = checkpoint(_build_pages(entries_df, num_entries, sizes))
    summaries_df = pages_df.selectExpr(
        "* EXCEPT (page, members)", "page AS value", "0 AS layer", "page AS position"
    )
    routed_df = checkpoint(_search(queries_df, summaries_df, rule, sizes))
    pending_df = routed_df.filter("value IS NOT NULL").selectExpr(
        *queries_df.columns, "value AS page"
    )
    resolved_df = routed_df.filter("value IS NULL").drop("value")
    return union_by_name(
        [_search_partitioned(pending_df, pages_df, rule, schema, sizes), resolved_df]
    )


def _search_broadcast(
    queries_df: DataFrame, entries_df: DataFrame, rule: boxes.PruningRule, schema: str
) -> DataFrame:
    """Search a small set of entries by broadcasting it to every task as a single page."""
    page = entries_df.toArrow().sort_by(
        [("layer", "ascending"), ("position", "ascending")]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from boxes.search_pages(
                pa.table(batch), np.zeros(len(batch), int), page, [len(page)], rule
            ).to_batches()

    return queries_df.mapInArrow(search_batches, schema)


def _search_partitioned(
    queries_df: DataFrame,
    pages_df: DataFrame,
    rule: boxes.PruningRule,
    schema: str,
    sizes: SearchSizes,
) -> DataFrame:
    """Cogroup each query with its ``page`` and search it, replicating each shard of pages once per salt value."""

    def search_shard(shard_queries: pa.Table, shard_pages: pa.Table) -> pa.Table:
        shard_pages = shard_pages.sort_by("page")
        members = shard_pages["members"].combine_chunks()
        page_indices = np.searchsorted(
            shard_pages["page"].to_numpy(), shard_queries["page"].to_numpy()
        )
        return boxes.search_pages(
            shard_queries,
            page_indices,
            pa.Table.from_struct_array(members.flatten()),
            members.value_lengths(),
            rule,
        )

    queries_df, pages_df = (
        df.selectExpr("*", f"page DIV {sizes.task_pages:d} AS shard")
        for df in (queries_df, pages_df)
    )
    salt_counts_df = queries_df.groupBy("shard").agg(
        *named_columns(salts=f"ceil(count(*) / {sizes.task_queries:d})")
    )
    salt_counts_df = broadcast_if_small(checkpoint(salt_counts_df))
    salted_queries_df = queries_df.join(salt_counts_df, "shard").selectExpr(
        "*", "pmod(xxhash64(query), salts) AS salt"
    )
    replicated_pages_df = pages_df.join(salt_counts_df, "shard").selectExpr(
        "*", "explode(sequence(0L, salts - 1)) AS salt"
    )
    return (
        salted_queries_df.groupBy("shard", "salt")
        .cogroup(replicated_pages_df.groupBy("shard", "salt"))
        .applyInArrow(search_shard, schema)
    )


def _build_pages(
    entries_df: DataFrame, num_entries: int, sizes: SearchSizes
) -> DataFrame:
    """Group consecutive entries into one row per ``page``, with its ``members`` and a summary usable as an entry."""
    low_col, high_col = (
        ("low", "high") if "low" in entries_df.columns else ("place", "place")
    )
    summary_specs = {
        "place": ("first", "place"),
        "low": ("min", low_col),
        "high": ("max", high_col),
    }
    summary_exprs = {
        name: "struct("
        + ", ".join(
            f"{agg_func}({source_col}.{axis}) AS {axis}" for axis in ("layer", *AXES)
        )
        + ")"
        for name, (agg_func, source_col) in summary_specs.items()
    }
    member_fields = ", ".join(
        name for name in entries_df.columns if name not in ("layer", "position")
    )
    # These columns define a total order, so a retried task produces the same pages.
    sort_cols = ["layer", "position", "place"]
    num_partitions = min(
        math.ceil(num_entries / sizes.page_rows / sizes.task_pages),
        get_shuffle_partitions(entries_df),
    )
    return (
        entries_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*", f"monotonically_increasing_id() DIV {sizes.page_rows:d} AS page"
        )
        .groupBy("page")
        .agg(
            *named_columns(
                members=f"collect_list(({member_fields}))",
                weight="sum(weight)",
                **summary_exprs,
            )
        )
    )
