"""Parse CSV files whose contents are stored in a table, one file per row.

Each file has its own header and may be malformed in different ways, which Spark's CSV reader cannot
handle because it uses one schema per scan. Files are parsed with SQL string functions instead, without
a shuffle, and a malformed file is flagged rather than failing the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from voltscout.functions.cells import number, null_if_missing, parse_year
from voltscout.functions.numeric import row_sum
from voltscout.functions.sql import literal, literals
from voltscout.functions.text import base_name, strip_whitespace
from voltscout.operators.cleaning import filter_dated_rows
from voltscout.operators.groups import Keys
from voltscout.sources.layouts import LAYOUTS, SALES, TOTAL_COLUMN, YEAR_COLUMN, Layout
from voltscout.workspace import checkpoint

# A field is quoted only if it starts with a quote. Within it, a doubled quote is an escaped quote.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'

_RECORD = literal(rf"(?:\A\ufeff)?+({_FIELD}(?:,{_FIELD})*+)\r?\n?")
_NEXT_FIELD = literal(rf",({_FIELD})")
_QUOTED_FIELD = literal(rf'(?s)\A"({_QUOTED_TEXT})"?(.*)')
_ENDS_IN_OPEN_QUOTE = literal(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def ends_in_open_quote(line: str) -> str:
    """Return a SQL predicate that is true if the line ends inside a quoted field, so the record continues."""
    return f"({line} RLIKE {_ENDS_IN_OPEN_QUOTE})"


def split_fields(line: str) -> str:
    """Return a SQL expression that splits a CSV record into an array of unquoted fields."""
    quoted_text, trailing_text = (
        f"regexp_extract(field, {_QUOTED_FIELD}, {group})" for group in (1, 2)
    )
    unquote_expr = f"""IF(startswith(field, '"'), replace({quoted_text}, '""', '"') || {trailing_text}, field)"""
    quoted_split_expr = f"transform(regexp_extract_all(',' || {line}, {_NEXT_FIELD}), field -> {unquote_expr})"
    return f"""IF(contains({line}, '"'), {quoted_split_expr}, split({line}, ','))"""


def _case_by_layout(build_expr: Callable[[Layout], str]) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(layout.file_name)} THEN {build_expr(layout)}"
        for layout in LAYOUTS
    )
    return f"CASE {base_name('file_path')} {when_clauses} END"


def filter_files_by_layout(files_df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the files, in any directory, whose base name exactly matches one of the layouts."""
    return files_df.filter(
        f"{base_name('file_path')} IN ({literals(layout.file_name for layout in layouts)})"
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file and validate it against the layout that matches its file name.

    Adds ``kind``, ``raw_header``, ``header``, the data ``records`` as arrays of fields, an
    ``outcome`` (ignored, unreadable, missing_column or loaded) and the rejection ``reason``.
    """
    header_expr = _case_by_layout(
        lambda layout: (
            f"transform(raw_header, name -> {strip_whitespace('name')})"
            if layout.strip_header
            else "raw_header"
        )
    )
    required_columns_expr = _case_by_layout(
        lambda layout: f"array({literals(layout.required)})"
    )
    parse_error_expr = """CASE WHEN size(cells) = 0 THEN 'no header' WHEN cut_off THEN 'unclosed quote'
                     WHEN exists(cells, record -> size(record) > size(header))
                     THEN 'record longer than the header' END"""
    outcome_expr = """CASE WHEN kind = 'other' THEN 'ignored' WHEN damage IS NOT NULL THEN 'unreadable'
                      WHEN size(absent) > 0 THEN 'missing_column' ELSE 'loaded' END"""
    reason_expr = "coalesce(damage, IF(size(absent) > 0, 'missing columns: ' || array_join(absent, ', '), NULL))"
    return (
        _split_records(files_df)
        .selectExpr(
            "*",
            "get(cells, 0) AS raw_header",
            "slice(cells, 2, size(cells)) AS records",
        )
        .selectExpr("*", f"{header_expr} AS header")
        .selectExpr(
            "*",
            f"array_except({required_columns_expr}, header) AS absent",
            f"{parse_error_expr} AS damage",
        )
        .selectExpr(
            "* EXCEPT (cells, cut_off, absent, damage)",
            f"{outcome_expr} AS outcome",
            f"{reason_expr} AS reason",
        )
    )


def parse_and_materialize(files_df: DataFrame) -> DataFrame:
    """Checkpoint the ``parse_files`` result for reuse, dropping the raw text and fields that ``records`` ignores."""
    needed_columns_expr = _case_by_layout(
        lambda layout: (
            "header" if layout == SALES else f"array({literals(layout.required)})"
        )
    )
    indices_expr = f"transform({needed_columns_expr}, name -> int(array_position(header, name)) - 1)"
    projection_expr = (
        "transform(records, record -> transform(places, place -> get(record, place)))"
    )
    records_expr = f"CASE WHEN outcome <> 'loaded' THEN NULL WHEN header = {needed_columns_expr} THEN records ELSE {projection_expr} END"
    parsed_df = parse_files(files_df).selectExpr("*", f"{indices_expr} AS places")
    dropped_columns = "file_text, raw_header, header, records, places"
    return checkpoint(
        parsed_df.selectExpr(
            f"* EXCEPT ({dropped_columns})",
            f"{records_expr} AS records",
            f"{needed_columns_expr} AS header",
        )
    )


def _split_records(files_df: DataFrame) -> DataFrame:
    """Add each file's ``kind``, its parsed ``cells``, and a ``cut_off`` flag for files ending in an unclosed quote."""
    kind_expr = _case_by_layout(lambda layout: literal(layout.kind))
    lines_expr = f"array_remove(regexp_extract_all(file_text, {_RECORD}), '')"
    contents_expr = (
        f"struct(transform(lines, line -> {split_fields('line')}) AS cells, "
        f"{ends_in_open_quote('try_element_at(lines, -1)')} AS cut_off)"
    )
    return (
        files_df.selectExpr("*", f"coalesce({kind_expr}, 'other') AS kind").selectExpr(
            "*", f"IF(kind = 'other', NULL, {lines_expr}) AS lines"
        )
        # The generator blocks predicate pushdown, which would duplicate the parsing expression in later filters.
        .selectExpr("* EXCEPT (lines)", f"inline(array({contents_expr}))")
    )


def rejected(parsed_df: DataFrame, keep: Keys = ()) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "file_path", "kind", "outcome", "reason", *keep
    )


def load_log(parsed_df: DataFrame) -> DataFrame:
    """Return each file's kind, outcome and the number of rows that ``records`` produces for it."""
    year_expr = parse_year(
        f"get(record, int(array_position(header, {literal(YEAR_COLUMN)})) - 1)"
    )
    count_expr = f"""CASE WHEN outcome <> 'loaded' THEN 0L
                     WHEN kind = {literal(SALES.kind)} THEN size(filter(records, record -> {year_expr} IS NOT NULL))
                     ELSE size(records) END"""
    return parsed_df.selectExpr(
        "file_id", "kind", "outcome", f"{count_expr} AS records"
    )


def records(
    parsed_df: DataFrame, layout: Layout, keep: Keys = ("file_id",)
) -> DataFrame:
    """Return the numbered records from the valid files of one layout.

    Fleet and station files yield their required columns as strings, with missing values as null.
    Sales files yield the rows with a valid year, with per-file month arrays and a backfilled ``total``.
    """
    if layout == SALES:
        return _extract_sales_records(parsed_df, keep)
    column_names = [name.lower() for name in layout.required]
    records_df = _explode_records(
        _filter_loadable(parsed_df, layout),
        keep,
        dict(zip(column_names, layout.required)),
    )
    return records_df.selectExpr(
        *keep,
        "record_no",
        *(f"{null_if_missing(name)} AS {name}" for name in column_names),
    )


def get_sales_files_with_months(parsed_df: DataFrame) -> DataFrame:
    """Return the valid sales files, adding ``month_names`` and their header indices as ``month_places``."""
    is_month = f"name <> {literal(YEAR_COLUMN)} AND lower(name) <> {literal(TOTAL_COLUMN.lower())}"
    return _filter_loadable(parsed_df, SALES).selectExpr(
        "*",
        f"filter(header, name -> {is_month}) AS month_names",
        f"array_compact(transform(header, (name, place) -> IF({is_month}, place, NULL))) AS month_places",
    )


def _filter_loadable(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    return parsed_df.filter(f"kind = {literal(layout.kind)} AND outcome = 'loaded'")


def _explode_records(
    parsed_df: DataFrame, keep: Keys, header_by_column: dict[str, str]
) -> DataFrame:
    """Explode to one row per ``record``, extracting fields by header name. Missing fields are null."""
    indices_expr = f"transform(array({literals(header_by_column.values())}), name -> int(array_position(header, name)) - 1)"
    return (
        parsed_df.selectExpr(*keep, f"{indices_expr} AS places", "records")
        .selectExpr(*keep, "places", "posexplode(records) AS (place, record)")
        .selectExpr(
            *keep,
            "place + 1L AS record_no",
            "record",
            *(
                f"get(record, places[{i}]) AS {name}"
                for i, name in enumerate(header_by_column)
            ),
        )
    )


def _extract_sales_records(parsed_df: DataFrame, keep: Keys) -> DataFrame:
    header_by_column = {"ano": YEAR_COLUMN, "total": TOTAL_COLUMN}
    records_df = filter_dated_rows(
        _explode_records(
            get_sales_files_with_months(parsed_df),
            [*keep, "month_names", "month_places"],
            header_by_column,
        )
    )
    return records_df.selectExpr(
        *keep,
        "record_no",
        "year",
        "month_names",
        f"transform(month_places, place -> {number('get(record, place)')}) AS month_units",
        f"{number('total')} AS stated",
    ).selectExpr(
        "* EXCEPT (stated)",
        f"coalesce(stated, aggregate(month_units, 0D, (a, b) -> {row_sum('ab')})) AS total",
        "stated IS NULL AS backfilled",
    )
