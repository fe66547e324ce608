"""Extract data grid rows from HTML snapshots.

The HTML is not valid XML, so Spark's XPath functions reject it, and a regular expression cannot match
nested ``div`` tags. This is the only step of the scraper pipeline that runs in Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from voltscout.operators.groups import Keys, spread
from voltscout.workspace import BATCH_BYTES, BATCH_SETTING, set_default_conf

# The role and CSS class that identify a grid row, and the CSS class that identifies a cell.
ROW_MARK = "row"
CELL_CLASS = "pivotTableCellWrap"

# Parsed rows use far more memory than their HTML, so flush them to Spark after this many input characters.
PORTION_CHARS = 2**20
# Size of the per-batch LRU cache of tag classifications. Snapshots of the same grid repeat the same tags.
_KNOWN_TAGS = 1024

_ROW = pa.struct(
    [
        ("position", pa.int32()),
        ("markup", pa.string()),
        ("cells", pa.list_(pa.string())),
    ]
)
# Positions are 1-based, so 0 is a sentinel for an all-null row.
_NO_ROW = (0, "", ())

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
# A text-only ``div``, which most cells are, is consumed in a single match along with its text and end tag.
_TAG = re.compile(
    rf"""<(?:(?a:div)(?=[\s/>])(?P<attributes>{_ATTRIBUTES})>(?:(?P<only_text>[^<]*+)(?a:</div>))?
        | (?P<closing>/)(?a:div)(?=[\s/>]){_ATTRIBUTES}>
        | !--.*?(?:-->|\Z)
        | (?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
        | /?[a-z][^\s/>]*+{_ATTRIBUTES}>
        | [!?][^>]*+>)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""")


def _roles(attributes: str) -> tuple[bool, bool]:
    """Return ``(is_row, is_cell)`` for a ``div`` with the given attributes."""
    attrs = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    return attrs.get("role") == ROW_MARK and ROW_MARK in classes, CELL_CLASS in classes


def parse_rows(
    html: str, classify_div: Callable[[str], tuple[bool, bool]] = _roles
) -> list[tuple[str, list[str]]]:
    """Return the markup and cell texts of each grid row. Unclosed tags are closed at the end of the fragment."""
    parsed_rows, open_divs, open_rows, open_cells = [], [], [], []
    text_start = 0

    def append_cell_text(markup: str) -> None:
        text = unescape(markup).strip()
        for text_parts in open_cells:
            text_parts.append(text)

    for tag in _TAG.finditer(html):
        start, end = tag.span()
        if open_cells and start > text_start:
            append_cell_text(html[text_start:start])
        text_start = end
        attributes, only_text, closing, _ = tag.groups()
        if attributes is not None:
            is_row, is_cell = classify_div(attributes)
            if only_text is not None and not is_row and not open_cells:
                # Fast path: the div is already closed and has no enclosing cell, so skip the stacks.
                if is_cell:
                    for _, cells in open_rows:
                        cells.append([unescape(only_text).strip()])
                continue
            open_divs.append((is_row, is_cell))
            if is_cell:
                open_cells.append([])
                for _, cells in open_rows:
                    cells.append(open_cells[-1])
            if is_row:
                open_rows.append((start, []))
            if only_text:
                append_cell_text(only_text)
        if (closing or only_text is not None) and open_divs:
            is_row, is_cell = open_divs.pop()
            if is_cell:
                open_cells.pop()
            if is_row:
                parsed_rows.append((*open_rows.pop(), end))
    append_cell_text(html[text_start:])
    parsed_rows += [(start, cells, len(html)) for start, cells in open_rows]
    return [
        (html[start:end], list(map("".join, cells)))
        for start, cells, end in sorted(parsed_rows)
    ]


def extract_grid_rows(snapshots: DataFrame, keep: Keys) -> DataFrame:
    """Extract each grid row's ``position``, ``markup`` and ``cells``. A snapshot with no rows yields one null row.

    Snapshots are sent to Python in Arrow batches of about ``BATCH_BYTES``, which bounds worker memory.
    Spark only reads that setting when an action runs or a stream starts, so it is left set on the session.
    """
    set_default_conf(snapshots.sparkSession, BATCH_SETTING, BATCH_BYTES)
    schema = StructType([*snapshots.select(*keep).schema, *from_arrow_type(_ROW)])
    return spread(snapshots.select(*keep, "html")).mapInArrow(
        partial(parse_in_portions, PORTION_CHARS), schema
    )


def parse_in_portions(
    portion_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode the ``html`` column into grid rows, buffering the rows of only a few snapshots at a time."""
    for batch in batches:
        snapshot_indices = []
        buffered_rows = []
        buffered_chars = 0
        classify_div = lru_cache(_KNOWN_TAGS)(_roles)
        for index, fragment in enumerate(batch["html"]):
            html = fragment.as_py() or ""
            rows = [
                (position, *row)
                for position, row in enumerate(parse_rows(html, classify_div), 1)
            ] or [_NO_ROW]
            snapshot_indices += [index] * len(rows)
            buffered_rows += rows
            buffered_chars += len(html)
            if buffered_chars >= portion_chars or index == len(batch) - 1:
                passthrough = batch.drop_columns("html").take(
                    _build_int_array(snapshot_indices)
                )
                columns = [*passthrough.columns, *_build_row_arrays(buffered_rows)]
                yield pa.record_batch(columns, [*passthrough.column_names, *_ROW.names])
                snapshot_indices = []
                buffered_rows = []
                buffered_chars = 0


def _build_row_arrays(rows: Sequence[tuple[int, str, Sequence[str]]]) -> list[pa.Array]:
    """Build the ``_ROW`` columns from raw buffers, because ``pa.array`` would import pandas in every worker."""
    positions, markups, cells = zip(*rows, strict=True)
    cell_texts = _build_string_array(chain.from_iterable(cells))
    cell_lists = pa.Array.from_buffers(
        _ROW["cells"].type,
        len(rows),
        [None, _build_offsets_buffer(cells)],
        children=[cell_texts],
    )
    validity_bitmap = pa.py_buffer(
        np.packbits(np.array(positions, bool), bitorder="little")
    )
    columns = [_build_int_array(positions), _build_string_array(markups), cell_lists]
    return pa.Array.from_buffers(
        _ROW, len(rows), [validity_bitmap], children=columns
    ).flatten()


def _build_int_array(values: Sequence[int]) -> pa.Array:
    return pa.Array.from_buffers(
        pa.int32(), len(values), [None, pa.py_buffer(np.array(values, np.int32))]
    )


def _build_string_array(values: Iterable[str]) -> pa.Array:
    encoded = [value.encode() for value in values]
    return pa.Array.from_buffers(
        pa.string(),
        len(encoded),
        [None, _build_offsets_buffer(encoded), pa.py_buffer(b"".join(encoded))],
    )


def _build_offsets_buffer(parts: Iterable[Sized]) -> pa.Buffer:
    return pa.py_buffer(np.fromiter(accumulate(map(len, parts), initial=0), np.int32))
