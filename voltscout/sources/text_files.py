"""Read text files in parallel, either as CSV records or as byte-exact binary parts.

Spark's CSV source cannot split a file whose quoted fields may contain line breaks, because a task cannot
tell whether its split starts inside quotes. Here, a first pass summarizes how each split changes the quote
state. Applying these small summaries in order gives the actual state at the start of every split.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import named_columns
from voltscout.operators.groups import skew_safe_join
from voltscout.sources.landed import ends_in_open_quote
from voltscout.workspace import checkpoint, setting

PART_BYTES = 16 * 2**20

_FRAGMENT_SCHEMA = (
    "file string, began bigint, split bigint, line bigint, whole boolean, text string"
)
_FRAGMENT_COLUMNS = [column.split()[0] for column in _FRAGMENT_SCHEMA.split(", ")]
_BYTE_ORDER_MARK = "\N{BOM}"


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``text`` of each non-empty record, with its ``file`` and ``place``, its sort key within the file.

    Raises ``ValueError`` if a file ends inside a quoted field.
    """
    lines_df = _read_lines(spark, [path]).selectExpr(
        *("file", "split", "line", "make_valid_utf8(value) AS value"),
        f"""contains(value, '"') AND {ends_in_open_quote("value")} AS opens""",
        f"""NOT contains(value, '"') OR {ends_in_open_quote("""('"' || value)""")} AS stays_open""",
    )
    fragments_df = checkpoint(
        lines_df.mapInArrow(
            partial(_assemble_records, _find_cross_split_records(lines_df)),
            _FRAGMENT_SCHEMA,
        )
    )
    concat_aggs = named_columns(
        place="min(struct(split, line))",
        text=r"array_join(sort_array(collect_list((split, text))).text, '\n')",
    )
    cross_split_df = (
        fragments_df.filter("NOT whole")
        .groupBy("file", "began")
        .agg(*concat_aggs)
        .drop("began")
    )
    records_df = (
        fragments_df.filter("whole")
        .selectExpr("file", "struct(split, line) AS place", "text")
        .union(cross_split_df)
    )
    strip_cr_expr = (
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    )
    return records_df.selectExpr("file", "place", strip_cr_expr).filter("text <> ''")


def read_binary_parts(
    spark: SparkSession, paths: Sequence[str], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read each ``file`` as chunks of binary ``content`` that reproduce it exactly when concatenated in ``part`` order."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(part_bytes)):
        concat_aggs = named_columns(
            text=r"array_join(sort_array(collect_list((line, value))).value, '\n')"
        )
        parts_df = checkpoint(
            _read_lines(spark, paths)
            .groupBy("file", "file_size", "split")
            .agg(*concat_aggs)
        )
    # The text reader strips the 3-byte BOM and any trailing newline, so infer both from the file size.
    file_aggs = named_columns(
        unseen="max(file_size) - sum(octet_length(text) + 1) + 1",
        first="min(split)",
        last="max(split)",
    )
    bom_expr = f"IF(split = first AND unseen >= 3, '{_BYTE_ORDER_MARK}', '')"
    newline_expr = r"IF(split < last OR unseen % 3 = 1, '\n', '')"
    return skew_safe_join(
        parts_df, parts_df.groupBy("file").agg(*file_aggs), ["file"]
    ).selectExpr(
        "file",
        "split AS part",
        f"binary({bom_expr} || text || {newline_expr}) AS content",
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line's ``value``, the byte offset of its ``split`` and a ``line`` id that increases within the split."""
    metadata_columns = named_columns(
        file="_metadata.file_path",
        file_size="_metadata.file_size",
        split="_metadata.file_block_start",
    )
    lines_df = spark.read.text(list(paths), lineSep="\n")
    return lines_df.select(
        *metadata_columns, *named_columns(line="monotonically_increasing_id()"), "value"
    )


def _find_cross_split_records(lines_df: DataFrame) -> dict[tuple[str, int], int]:
    """Map each ``(file, split)`` that starts mid-record to the split where that record starts.

    Each line preserves, overwrites or toggles the quote state. Only one row per split is collected to the driver.
    """
    summaries_df = lines_df.groupBy("file", "split").agg(
        *named_columns(
            last_set="max(struct(line, opens)) FILTER (WHERE opens = stays_open)",
            flips="collect_list(line) FILTER (WHERE opens AND NOT stays_open)",
            closes="bool_or(NOT stays_open)",
        )
    )
    toggles_state_expr = (
        "size(filter(flips, line -> line > coalesce(last_set.line, -1))) % 2 = 1"
    )
    summary_rows = summaries_df.selectExpr(
        "file", "split", "last_set.opens", toggles_state_expr, "closes"
    ).collect()
    open_records = {}
    for file, splits in groupby(sorted(summary_rows), key=lambda row: row.file):
        in_quotes, start_split = False, 0
        for _, split, state_override, toggles_state, closes_record in splits:
            if in_quotes:
                open_records[file, split] = start_split
            if closes_record or not in_quotes:
                start_split = split
            in_quotes = (
                in_quotes if state_override is None else state_override
            ) != toggles_state
        if in_quotes:
            raise ValueError(f"{file} has an unclosed quote")
    return open_records


def _assemble_records(
    open_records: Mapping[tuple[str, int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records, plus fragments of the records that cross split boundaries."""

    def iter_fragments() -> Iterator[tuple]:
        lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
        for (file, split), split_lines in groupby(lines, key=lambda line: line[:2]):
            start_split = open_records.get((file, split), split)
            buffered_lines = []
            in_quotes = start_split != split
            for *_, line, value, opens, stays_open in split_lines:
                buffered_lines.append(value)
                in_quotes = stays_open if in_quotes else opens
                if not in_quotes:
                    yield file, start_split, split, line, start_split == split, "\n".join(
                        buffered_lines
                    )
                    start_split, buffered_lines = split, []
            if buffered_lines:
                yield file, start_split, split, line, False, "\n".join(buffered_lines)

    for chunk in batched(iter_fragments(), 10_000):
        yield pa.record_batch(list(map(list, zip(*chunk))), names=_FRAGMENT_COLUMNS)
