"""Per-group joins, aggregations and window operations that stay parallel under data skew."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltscout.functions.sql import identifier, literals, named_columns
from voltscout.workspace import checkpoint

Keys = Sequence[str]
Order = Sequence[Column | str]

# Maximum number of rows from one group that a single task should sort or write.
ROWS_PER_TASK = 100_000
# Broadcast limits: row count, and total bytes in string, binary, array and map columns.
BROADCAST_ROWS = 100_000
MAX_BROADCAST_TEXT_BYTES = 16 * 2**20
# The largest k for which Spark applies its window group limit optimization before the shuffle.
_MAX_GROUP_LIMIT_K = 1000
# Maximum Bloom filter size in 64-bit words, which takes about 50 MB on each executor.
FILTER_WORDS = 2**20
# This many keys per word gives a false positive rate of 1 in 200.
BLOOM_KEYS_PER_WORD = 4
_BLOOM_BITS_PER_KEY = 4
# Boolean column that flags the rows matching the Bloom filter.
BLOOM_MATCH_COLUMN = "_passed"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_aggregates(dfs: Iterable[DataFrame], by: Keys = ()) -> DataFrame:
    """Merge DataFrames with at most one row per group into one wide row per group.

    This is a full outer join in a single shuffle. Without keys it always returns exactly one row.
    """
    union_df = union_by_name(dfs)
    agg_exprs = {
        name: f"any_value({identifier(name)}, true)"
        for name in union_df.columns
        if name not in by
    }
    return union_df.groupBy(*by).agg(*named_columns(**agg_exprs))


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, by: Keys, how: str = "inner"
) -> DataFrame:
    """Join on ``by`` using null-safe equality, so that null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in by}
    join_condition = " AND ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in key_aliases.items()
    )
    return rows.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    by: Keys,
    how: str = "inner",
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Run ``null_safe_join`` between possibly skewed ``rows`` and a ``lookup_df`` with a few rows per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise an extra pass over ``rows``
    finds the hot keys that would overload a task, and these are salted across all partitions.
    """
    lookup_df = checkpoint(lookup_df)
    if _is_broadcastable(lookup_df, max_rows):
        return null_safe_join(rows, F.broadcast(lookup_df), by, how)
    num_partitions = get_shuffle_partitions(rows)
    hash_expr = key_hash(rows, by)
    [hot_keys] = (
        rows.selectExpr(f"{hash_expr} AS key")
        .freqItems(["key"], support=max(0.5 / num_partitions, 1e-4))
        .first()
    )
    num_salts_expr = (
        f"IF({hash_expr} IN ({literals(hot_keys or [None])}), {num_partitions}, 1)"
    )
    # Salt by partition ID rather than row contents, because duplicate rows would hash to the same salt.
    salted_df = rows.selectExpr(
        "*", f"spark_partition_id() % {num_salts_expr} AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _salt"
    )
    # Force a sort-merge join: Spark's size estimate ignores rows added by ``explode``, so it might still broadcast.
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*by, "_salt"], how
    ).drop("_salt")


def key_hash(rows: DataFrame, by: Keys) -> str:
    """Return SQL that hashes the keys cast to their types in ``rows``, so both sides of a join hash consistently."""
    typed_keys = (
        f"try_cast({identifier(name)} AS {dtype})"
        for name, dtype in rows.dtypes
        if name in by
    )
    return f"xxhash64({', '.join(typed_keys)})"


def split_by_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    by: Keys,
    words: int,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys_df``; null keys match each other.

    Each use of either result rescans ``rows``, unless ``materialize`` writes them,
    partitioned by ``BLOOM_MATCH_COLUMN``, and reads them back.
    """
    hash_expr = key_hash(rows, by)
    # ``shiftleft`` uses only the low six bits of the shift amount, so the hash needs no modulo.
    bitmask_expr = " | ".join(
        f"shiftleft(1L, hash({hash_expr}, {seed}))"
        for seed in range(_BLOOM_BITS_PER_KEY)
    )
    bloom_columns = named_columns(
        _word=f"pmod({hash_expr}, {words:d})", _bits=bitmask_expr
    )
    bloom_df = (
        keys_df.select(*bloom_columns)
        .groupBy("_word")
        .agg(*named_columns(_set="bit_or(_bits)"))
    )
    probed_df = rows.select("*", *bloom_columns).join(
        F.broadcast(bloom_df if materialize else checkpoint(bloom_df)), "_word", "left"
    )
    flagged_df = probed_df.withColumn(
        BLOOM_MATCH_COLUMN, F.expr("(_set & _bits) <=> _bits")
    ).drop("_word", "_bits", "_set")
    if materialize:
        flagged_df = materialize(flagged_df)
    return tuple(
        flagged_df.filter(predicate).drop(BLOOM_MATCH_COLUMN)
        for predicate in (BLOOM_MATCH_COLUMN, f"NOT {BLOOM_MATCH_COLUMN}")
    )


def join_group_values(
    rows: DataFrame, group_values_df: DataFrame, by: Keys = ()
) -> DataFrame:
    """Join each group's single row in ``group_values_df`` to all rows of that group."""
    if by:
        return skew_safe_join(rows, group_values_df, by)
    scalar_subquery = group_values_df.selectExpr("struct(*)").scalar()
    return rows.withColumn("_attached", scalar_subquery).selectExpr(
        "* EXCEPT (_attached)", "_attached.*"
    )


def with_group_aggregates(
    rows: DataFrame, by: Keys = (), **agg_exprs: str
) -> DataFrame:
    """Add per-group aggregates to each row, without shuffling a group into one partition as a window would.

    ``rows`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    return join_group_values(
        rows, rows.groupBy(*by).agg(*named_columns(**agg_exprs)), by
    )


def top_k(rows: DataFrame, k: int, order_by: Order, by: Keys = ()) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``; each task applies the limit before the shuffle."""
    if k > _MAX_GROUP_LIMIT_K:
        return (
            with_running_window(rows, order_by, by)
            .filter(f"rank <= {k:d}")
            .withColumn("rank", F.expr("int(rank)"))
        )
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_row_per_group(rows: DataFrame, order_by: Order, by: Keys = ()) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k(rows, 1, order_by, by).drop("rank")


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if the measured size of ``rows`` is small enough, and a sort-merge join otherwise."""
    return rows.hint("broadcast" if _is_broadcastable(rows, max_rows) else "merge")


def _is_broadcastable(rows: DataFrame, max_rows: int) -> bool:
    variable_width_columns = (
        name
        for name, dtype in rows.dtypes
        if re.search("string|binary|array<|map<", dtype)
    )
    concat_args = "".join(
        f", string({identifier(name)})" for name in variable_width_columns
    )
    row_count, text_bytes = rows.selectExpr(
        "count(*)", f"coalesce(sum(octet_length(concat_ws(''{concat_args}))), 0)"
    ).first()
    return row_count <= max_rows and text_bytes <= MAX_BROADCAST_TEXT_BYTES


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores; large scans and streams are returned unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > num_cores:
        return rows
    return rows.repartition(num_cores)


def with_running_window(
    rows: DataFrame,
    order_by: Order,
    by: Keys = (),
    *,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add the row number within each group as ``rank``, along with running sums and lag values.

    ``running`` and ``previous`` map output column names to their source columns.
    If a group has more than ``task_rows`` rows, the data is range-partitioned and processed in
    parallel, and only one summary row per partition and group is carried over to the next partition.
    """
    running, previous = running or {}, previous or {}
    if rows.groupBy(*by).count().filter(f"count > {task_rows:d}").isEmpty():
        return _apply_window_functions(rows, order_by, by, running, previous)

    # Break ties by source partition ID so that many rows with the same sort key can span multiple partitions.
    partitioned_df = rows.withColumn(
        "_range", F.spark_partition_id()
    ).repartitionByRange(*by, *order_by, "_range")
    index_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = checkpoint(
        partitioned_df.sortWithinPartitions(*by, *order_by).withColumns(index_columns)
    )
    repartitioned_df = indexed_df.repartitionById(
        indexed_df.rdd.getNumPartitions(), "_range"
    )
    local_window_df = _apply_window_functions(
        repartitioned_df, ["_place"], ["_range", *by], running, previous
    )

    adjusted_exprs = {
        "rank": "rank + coalesce(_carried.rank, 0)",
        **{
            name: f"coalesce({name} + _carried.{name}, {name}, _carried.{name})"
            for name in running
        },
        **{name: f"IF(rank = 1, _carried.{name}, {name})" for name in previous},
    }
    joined_df = skew_safe_join(
        local_window_df,
        _compute_range_offsets(indexed_df, by, running, previous),
        ["_range", *by],
        "left",
    )
    return joined_df.select(
        *map(identifier, rows.columns), *named_columns(**adjusted_exprs)
    )


def _compute_range_offsets(
    indexed_df: DataFrame,
    by: Keys,
    running: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute the row count, running sums and lag values carried over from preceding range partitions.

    Only a partition's first group can start in an earlier partition, so there is at most one row per partition.
    """
    summaries_df = indexed_df.groupBy("_range", *by).agg(
        *named_columns(rank="count(*)"),
        *named_columns(**{name: f"sum({source})" for name, source in running.items()}),
        *named_columns(
            **{name: f"max_by({source}, _place)" for name, source in previous.items()}
        ),
    )
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(
            F.sum(name).over(preceding_window).alias(name)
            for name in ["rank", *running]
        ),
        *(F.lag(name).over(window).alias(name) for name in previous),
    )
    return summaries_df.select("_range", *by, offsets.alias("_carried")).filter(
        "_carried.rank IS NOT NULL"
    )


def _apply_window_functions(
    rows: DataFrame,
    order_by: Order,
    by: Keys,
    running: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns(
        {
            "rank": F.row_number().over(window).cast("bigint"),
            **{
                name: F.sum(source).over(cumulative_window)
                for name, source in running.items()
            },
            **{name: F.lag(source).over(window) for name, source in previous.items()},
        }
    )
