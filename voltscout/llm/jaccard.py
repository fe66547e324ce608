"""Cluster near-duplicate documents with an exact Jaccard join on word shingles, using multiple prefix filters.

1. Identical texts are deduplicated into one node. Each node emits its prefix tokens under the first global
   token order (see ``shingles``).
2. Each token is assigned a leader among the nodes that emit it, and tokens with the same leader form a cell.
   Any two similar nodes then share a cell, and a cluster spans only a few cells regardless of prefix length.
3. Each text is shuffled once to each of its cells. Within a cell, a pair is verified only if it shares a prefix
   token under every order and is not already connected. Candidate pairs are never materialized as rows.
4. A cell too large for one task is split into chunks, and each task processes a tile of one or two chunks. The
   first pass processes each chunk separately, which connects most of a cluster. The second pass compares the
   nodes outside the cell's largest component against the whole cell, tile by tile.

See Rong et al., "Efficient and scalable processing of string similarity join" (2013).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import named_columns
from voltscout.llm import arrays, shingles
from voltscout.llm.shingles import TokenOrders
from voltscout.llm.sieve import prefiltered_join
from voltscout.llm.texts import TEXT_EXPR, TextBlock, nest_with_keys, map_texts
from voltscout.operators.graph import connected_components
from voltscout.operators.groups import (
    broadcast_if_small,
    first_row_per_group,
    skew_safe_join,
)
from voltscout.workspace import checkpoint

_TEXT_DIGEST_EXPR = f"unhex(left(sha2({TEXT_EXPR}, 256), 32))"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_EDGE_COLUMNS = ("src", "dst", "shared", "total")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid floating-point error at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the maximum number of its tokens that a similar set can lack, plus one."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // denominator + 1


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings for the join. They do not affect its result."""

    orders: int = 3
    counter_bits: int = 22
    # Approximate number of shingles, and approximate maximum number of texts, in one chunk of a tile.
    tile_shingles: int = 250_000
    tile_texts: int = 1_000


SIMILARITY = SimilarityConfig()
TUNING = JoinTuning()


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``."""

    _docs: DataFrame
    _classes: DataFrame
    _links: DataFrame
    _count_links: Callable[[], DataFrame]

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` (lowest id with its text)."""
        joined = skew_safe_join(
            self._docs.selectExpr("doc_id", f"{_TEXT_DIGEST_EXPR} AS digest"),
            self._classes,
            ["digest"],
        )
        id_exprs = {
            name: f"IF(size = 0, doc_id, {name})"
            for name in ("component_id", "copy_of")
        }
        return joined.select("doc_id", *named_columns(n_shingles="size", **id_exprs))

    def links(self) -> DataFrame:
        """Return enough verified edges between ``copy_of`` ids to span each component, with their ``similarity``."""
        edges = self._links
        for endpoint, id_column in (("src", "doc_id"), ("dst", "other_id")):
            edges = skew_safe_join(
                edges,
                self._classes.selectExpr(
                    f"node AS {endpoint}", f"copy_of AS {id_column}"
                ),
                [endpoint],
            )
        return edges.selectExpr("doc_id", "other_id", "shared / total AS similarity")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, its number of directly similar rows, including exact duplicates.

        Pairs are counted within tiles and never materialized as rows. Every pair must still be verified, so
        unlike finding the components, this takes time quadratic in the number of distinct texts in a cluster.
        """
        counts = self._classes.join(self._count_links(), "node", "left")
        counts = counts.selectExpr(
            "digest", "IF(size = 0, 0, coalesce(others, 0) + copies - 1) AS n_links"
        )
        return skew_safe_join(
            self._docs.selectExpr("doc_id", f"{_TEXT_DIGEST_EXPR} AS digest"),
            counts,
            ["digest"],
        ).drop("digest")

    def survivors(self) -> DataFrame:
        """Deduplicate to one full row per component, keeping the lowest id. Rows without words are always kept."""
        duplicates = self._classes.filter("size > 0 AND (copies > 1 OR NOT leads)")
        keyed_docs = nest_with_keys(
            self._docs, doc_id="doc_id", digest=_TEXT_DIGEST_EXPR
        )
        keep_flags = duplicates.selectExpr(
            "digest", "copy_of", "leads AND NOT tied AS stays"
        )
        untied_rows = prefiltered_join(
            keyed_docs, keep_flags, ["digest"], "left"
        ).filter("stays IS NULL OR stays AND doc_id <=> copy_of")
        # Only rows that share both the text and its lowest id need a shuffle to break the tie.
        ties = duplicates.filter("leads AND tied").selectExpr(
            "copy_of AS doc_id", "digest"
        )
        tie_winners = first_row_per_group(
            prefiltered_join(keyed_docs, ties, ties.columns),
            [F.expr("to_json(doc)")],
            ["digest"],
        )
        return untied_rows.select("doc.*").union(tie_winners.select("doc.*"))


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SIMILARITY,
    tuning: JoinTuning = TUNING,
) -> NearDuplicates:
    """Cluster similar documents into connected components, each identified by its lowest ``doc_id``.

    The full text is split into words on ASCII whitespace, with only A-Z lowercased. A text with fewer
    words than the shingle size forms a single shingle. A null or blank text has no shingles and matches
    nothing. Shingles are compared by fingerprint. Rows match on text only: duplicate ids do not link
    rows, and a component id is null only if all ids in the component are null.
    """
    texts = docs.selectExpr(
        "doc_id", f"{_TEXT_DIGEST_EXPR} AS digest", f"{TEXT_EXPR} AS text"
    )
    orders = shingles.compute_token_orders(
        texts, similarity.shingle_words, tuning.counter_bits
    )
    prefixes = checkpoint(_compute_prefixes(docs, orders, similarity))
    nodes = checkpoint(prefixes.drop("rare", "common"))
    members = checkpoint(_assign_cells(prefixes, similarity))

    candidate_keys = nodes.join(members, "node", "left_semi").selectExpr(
        "node", "digest", "copy_of AS doc_id"
    )
    candidate_rows = prefiltered_join(texts, candidate_keys, ["doc_id", "digest"])
    candidate_texts = checkpoint(
        first_row_per_group(candidate_rows, ["doc_id"], ["node"]).select("node", "text")
    )

    def apply_per_tile(
        tiles: DataFrame, tile_fn: Callable[[_Tile], np.ndarray], *columns: str
    ) -> DataFrame:
        def process_tile(rows: pa.Table) -> pa.Table:
            return pa.table(
                list(tile_fn(_Tile(rows, orders, similarity, tuning.orders))),
                names=columns,
            )

        grouped = candidate_texts.join(broadcast_if_small(tiles), "node").groupBy(
            "cell", "row", "column"
        )
        return grouped.applyInArrow(
            process_tile, ", ".join(f"{name} bigint" for name in columns)
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return apply_per_tile(tiles, _Tile.spanning_links, *_EDGE_COLUMNS).distinct()

    def count_links() -> DataFrame:
        counts = apply_per_tile(
            checkpoint(_build_all_pairs_tiles(members, nodes)),
            _Tile.link_counts,
            "node",
            "others",
        )
        return counts.groupBy("node").agg(*named_columns(others="sum(others)"))

    members = checkpoint(_with_chunk_counts(members, tuning))
    edges = checkpoint(find_edges(_build_initial_tiles(members)))
    components = connected_components(edges)
    remaining_tiles = checkpoint(
        _build_remaining_tiles(members.filter("sides > 1"), components, tuning)
    )
    if not remaining_tiles.isEmpty():
        edges = checkpoint(edges.union(find_edges(remaining_tiles)))
        components = connected_components(edges)
    return NearDuplicates(
        docs, checkpoint(_assign_component_ids(nodes, components)), edges, count_links
    )


def _compute_prefixes(
    docs: DataFrame, orders: TokenOrders, similarity: SimilarityConfig
) -> DataFrame:
    """Return one node per distinct text, with its size and the ``rare`` and ``common`` tokens of its first prefix.

    ``tied`` is true if several rows share the node's lowest id, detected by comparing the first and last of them.
    """

    def extract_prefixes(texts: TextBlock) -> list[tuple]:
        token_sets = orders.token_sets(texts)
        prefixes = []
        for tokens, length in zip(
            token_sets,
            similarity.prefix_lengths(
                np.array([len(token_set) for token_set in token_sets])
            ),
        ):
            n_rare = np.count_nonzero(tokens[:length] < shingles.FIRST_COMMON_TOKEN)
            prefixes.append(
                (
                    len(tokens),
                    tokens[:n_rare].view(np.int64),
                    tokens[n_rare:length].view(np.int64),
                )
            )
        return prefixes

    prefix_col = map_texts(
        extract_prefixes,
        "struct<size: bigint, rare: array<bigint>, common: array<bigint>>",
    )
    doc_prefixes = docs.select(
        "doc_id",
        *named_columns(digest=_TEXT_DIGEST_EXPR, place="monotonically_increasing_id()"),
        prefix_col.alias("prefix"),
    )
    first_row_expr, last_row_expr = (
        f"min_by(place, (doc_id IS NULL, doc_id, {sign}place))" for sign in "+-"
    )
    deduplicated = doc_prefixes.groupBy("digest").agg(
        *named_columns(
            copy_of="min(doc_id)",
            copies="count(*)",
            tied=f"{first_row_expr} <> {last_row_expr}",
            prefix="first(prefix)",
        )
    )
    return deduplicated.selectExpr(
        "monotonically_increasing_id() AS node",
        "digest",
        "copy_of",
        "copies",
        "tied",
        "prefix.*",
    )


def _assign_cells(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``node`` and ``size`` of each member of each ``cell``. The cell id is its leader's node id."""
    numerator, denominator = similarity.ratio
    # Positional filter: the largest set size that can still match if this is the pair's first shared token.
    max_size_expr = (
        f"(size - place) * {numerator + denominator} div {numerator} - size AS reach"
    )
    rare_postings = prefixes.selectExpr(
        "node", "size", "posexplode(rare) AS (place, token)"
    ).selectExpr("token", "node", "size", max_size_expr)
    size_window = "PARTITION BY token ORDER BY size, node"
    has_candidate_expr = f"lead(size) OVER ({size_window}) <= reach OR max(reach) OVER ({size_window} {_PRECEDING_ROWS_FRAME}) >= size"
    rare_postings = (
        rare_postings.selectExpr("*", f"{has_candidate_expr} AS partnered")
        .filter("partnered")
        .drop("partnered")
    )
    # A common token can appear in a third of all prefixes, so aggregate its postings instead of using a skewed window.
    common_postings = prefixes.selectExpr(
        "node", "size", "size(rare) AS oddity", "posexplode(common) AS (later, token)"
    )
    common_postings = common_postings.withColumn(
        "place", F.expr("oddity + later")
    ).selectExpr("token", "node", "size", max_size_expr, "oddity")
    postings = checkpoint(
        common_postings.unionByName(rare_postings.withColumn("oddity", F.lit(0)))
    )

    # The leader is the text with the fewest rare tokens: it is most likely the original, so it matches most others.
    aggregations = named_columns(
        leader="min(struct(oddity, node)).node",
        smallest="min(size)",
        widest="max(reach)",
        n="count(*)",
    )
    token_stats = (
        postings.groupBy("token")
        .agg(*aggregations)
        .filter("n > 1 AND smallest <= widest")
        .drop("n")
    )
    candidates = skew_safe_join(postings, token_stats, ["token"]).filter(
        "node = leader OR smallest <= reach AND size <= widest"
    )
    return candidates.selectExpr("leader AS cell", "node", "size").distinct()


def _chunk_count_expr(tuning: JoinTuning, condition: str = "true") -> str:
    """Return a SQL aggregate for the number of chunks needed to hold the group members matching ``condition``."""
    weight_expr = f"least(greatest(size, {tuning.tile_shingles // tuning.tile_texts}), {tuning.tile_shingles:d})"
    return (
        f"int(ceil(sum(IF({condition}, {weight_expr}, 0)) / {tuning.tile_shingles:d}))"
    )


def _with_chunk_counts(members: DataFrame, tuning: JoinTuning) -> DataFrame:
    chunk_counts = (
        members.groupBy("cell")
        .agg(*named_columns(sides=_chunk_count_expr(tuning), n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    return skew_safe_join(members, chunk_counts, ["cell"])


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the leader to all chunks and about one in four members to a second."""
    primary_chunk, secondary_chunk = (
        f"int(pmod(xxhash64(node, {seed}), sides))" for seed in (0, 1)
    )
    chunks_expr = f"""CASE WHEN node = cell THEN sequence(0, sides - 1)
        WHEN pmod(xxhash64(node, 2), 4) = 0 THEN array_distinct(array({primary_chunk}, {secondary_chunk})) ELSE array({primary_chunk}) END"""
    return members.selectExpr(
        "cell",
        "node",
        "node AS component",
        "0 AS column",
        f"explode({chunks_expr}) AS row",
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, tuning: JoinTuning
) -> DataFrame:
    """Build tiles that pair each chunk of members outside a cell's largest component with every chunk of the cell."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = checkpoint(labelled)
    component_sizes = labelled.groupBy("cell", "component").agg(
        *named_columns(n="count(*)")
    )
    largest_components = component_sizes.groupBy("cell").agg(
        *named_columns(main="max(struct(n, component)).component", parts="count(*)")
    )
    unresolved = skew_safe_join(
        labelled, largest_components.filter("parts > 1"), ["cell"]
    )
    chunk_counts = named_columns(
        outer=_chunk_count_expr(tuning, "component <> main"),
        inner=_chunk_count_expr(tuning, "component = main"),
    )
    chunk_expr = (
        "IF(component = main, outer + pmod(hash(node), inner), pmod(hash(node), outer))"
    )
    chunked = skew_safe_join(
        unresolved, unresolved.groupBy("cell").agg(*chunk_counts), ["cell"]
    ).selectExpr("*", f"{chunk_expr} AS side")
    paired = chunked.selectExpr(
        "*",
        "explode(sequence(0, IF(component = main, outer, outer + inner) - 1)) AS other",
    )
    return paired.select(
        "cell",
        "node",
        "component",
        *named_columns(row="least(side, other)", column="greatest(side, other)"),
    )


def _build_all_pairs_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a tile for every pair of chunks in a cell, including each member's ``copies`` and ``earlier`` cells."""
    earlier_cells_expr = f"collect_list(cell) OVER (PARTITION BY node ORDER BY cell {_PRECEDING_ROWS_FRAME})"
    return (
        members.join(nodes.select("node", "copies"), "node")
        .selectExpr(
            "*", f"{earlier_cells_expr} AS earlier", "pmod(hash(node), sides) AS side"
        )
        .selectExpr("*", "explode(sequence(0, sides - 1)) AS other")
        .selectExpr("*", "least(side, other) AS row", "greatest(side, other) AS column")
    )


class _Tile:
    """The texts compared in one task, with their shingle sets and per-order prefixes stored as bit matrices."""

    def __init__(
        self,
        rows: pa.Table,
        orders: TokenOrders,
        similarity: SimilarityConfig,
        n_orders: int,
    ) -> None:
        token_sets = orders.token_sets(
            TextBlock(rows["text"].cast(pa.large_binary()).to_pylist())
        )
        self._rows = rows
        self._ratio = similarity.ratio
        self._whole = _build_bit_matrix(token_sets)
        self._nodes = rows["node"].to_numpy()
        self._sizes = np.array([len(tokens) for tokens in token_sets])
        prefix_lengths = similarity.prefix_lengths(self._sizes)
        self._filters = [
            _build_bit_matrix(
                [
                    shingles.prefix(tokens, length, order)
                    for tokens, length in zip(token_sets, prefix_lengths)
                ]
            )
            for order in range(n_orders)
        ]

    def spanning_links(self) -> np.ndarray:
        """Return edges that connect all similar texts, skipping pairs already in the same component."""
        components = self._rows["component"].to_numpy().copy()
        edges = []
        for i in range(len(components) - 1):
            candidates = i + np.flatnonzero(components[i:] != components[i])
            for j, overlap, union in (
                self._similar(i, candidates) if len(candidates) else ()
            ):
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    edges.append((*sorted(self._nodes[[i, j]]), overlap, union))
        return np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T

    def link_counts(self) -> np.ndarray:
        """Count similar rows per node. A pair counts only in its first shared cell, in the tile pairing its chunks."""
        chunk, paired_chunk, copies = (
            self._rows[name].to_numpy() for name in ("side", "other", "copies")
        )
        earlier_cells = _build_bit_matrix(
            [np.array(cells, np.int64) for cells in self._rows["earlier"].to_pylist()]
        )
        counts = np.zeros(len(copies), np.int64)
        for i in range(len(copies) - 1):
            candidates = i + 1 + np.flatnonzero(chunk[i + 1 :] == paired_chunk[i])
            matches = self._similar(
                i,
                candidates[~(earlier_cells[candidates] & earlier_cells[i]).any(axis=1)],
            )[:, 0]
            counts[i] += copies[matches].sum()
            counts[matches] += copies[i]
        return np.array([self._nodes, counts])

    def _similar(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return (index, overlap, union) for candidates that pass the length filter, prefix filters and verification."""
        (numerator, denominator), sizes = self._ratio, self._sizes
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], sizes[index])
            >= numerator * np.maximum(sizes[candidates], sizes[index])
        ]
        for prefixes in self._filters:
            candidates = candidates[
                (prefixes[candidates] & prefixes[index]).any(axis=1)
            ]
        overlaps = np.bitwise_count(self._whole[candidates] & self._whole[index]).sum(
            axis=1, dtype=np.int64
        )
        unions = sizes[index] + sizes[candidates] - overlaps
        return np.column_stack([candidates, overlaps, unions])[
            denominator * overlaps >= numerator * unions
        ]


def _build_bit_matrix(token_sets: list[np.ndarray]) -> np.ndarray:
    """Build a packed bit matrix with one row per set and one column per token that appears in at least two sets."""
    token_indices = arrays.distinct(np.concatenate(token_sets))[1]
    is_shared = np.bincount(token_indices) > 1
    shared_mask = is_shared[token_indices]
    columns = (np.cumsum(is_shared) - 1)[token_indices[shared_mask]]
    matrix = np.zeros((len(token_sets), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = (
        arrays.owners(np.array([len(tokens) for tokens in token_sets]))[shared_mask]
        * matrix.shape[1]
        + columns // 64
    )
    np.add.at(
        matrix.ravel(), word_indices, np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return matrix


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component_id`` and a ``leads`` flag marking the representative node that supplies that id."""
    labelled = checkpoint(nodes.join(components, "node", "left"))
    representative_agg = named_columns(
        first="min(struct(copy_of IS NULL, copy_of, digest))"
    )
    representatives = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(*representative_agg)
    )
    # Isolated nodes use their own id as the join key to avoid skew on null.
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    return skew_safe_join(labelled, representatives, ["component"], "left").selectExpr(
        *nodes.columns,
        "coalesce(first.copy_of, copy_of) AS component_id",
        "coalesce(first.digest = digest, true) AS leads",
    )
