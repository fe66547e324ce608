"""Locate and read the report's CSV input files, of any size, from a project directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscout.functions.cells import MISSING_TOKENS, null_if_missing
from voltscout.functions.sql import identifier, named_columns
from voltscout.functions.text import strip_whitespace
from voltscout.operators.cleaning import require_columns
from voltscout.operators.groups import skew_safe_join
from voltscout.sources import filesystem, landed, text_files
from voltscout.sources.layouts import SALES, TOTAL_COLUMN, YEAR_COLUMN, Layout
from voltscout.workspace import checkpoint


def find_input(
    spark: SparkSession,
    file_name: str,
    project_dir: str,
    download_dir: str | None = None,
) -> str:
    """Return the first matching path, searching ``download_dir`` recursively, then ``docs/``, then ``project_dir``."""
    searched_paths = []
    if download_dir:
        searched_paths.append(f"{download_dir}/**/{file_name}")
        if filesystem.exists(spark, download_dir):
            files_df = spark.read.load(
                download_dir,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter=file_name,
            )
            downloaded_path = files_df.selectExpr("min(path)").first()[0]
            if downloaded_path:
                return downloaded_path
    for path in (f"{project_dir}/docs/{file_name}", f"{project_dir}/{file_name}"):
        if filesystem.exists(spark, path):
            return path
        searched_paths.append(path)
    raise FileNotFoundError(
        f"{file_name} is in none of these places: {', '.join(searched_paths)}"
    )


def read_input(
    spark: SparkSession,
    path: str,
    layout: Layout,
    *,
    optional: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read the layout's required columns and the ``optional`` columns as raw strings, resolved by header name.

    Absent optional columns are null. A sales file yields ``ano``, its own month columns and ``total``.
    ``path`` may be a directory of files. Mismatched headers, unclosed quotes and records with more
    fields than the header raise an error.
    """
    records_df = text_files.read_csv_records(spark, path).selectExpr(
        "file", "place", f"{landed.split_fields('text')} AS cells"
    )
    headers_df = checkpoint(
        records_df.groupBy("file").agg(
            *named_columns(place="min(place)", names="min_by(cells, place)")
        )
    )
    header_expr = (
        f"transform(names, name -> {strip_whitespace('name')})"
        if layout.strip_header
        else "names"
    )
    distinct_headers = (
        headers_df.groupBy(F.expr(header_expr)).agg(F.min("file")).take(2)
    )
    if len(distinct_headers) > 1:
        raise ValueError(
            f"{distinct_headers[0][1]} and {distinct_headers[1][1]} have different headers"
        )
    header = distinct_headers[0][0] if distinct_headers else []
    require_columns(header, layout.required)

    column_exprs = {
        name.lower(): _column_expr(header, name)
        for name in (*layout.required, *optional)
    }
    if layout == SALES:
        column_exprs |= _sales_column_exprs(header)
    validated_expr = f"IF(size(cells) > {len(header)}, raise_error(file || ' has a record longer than its header'), cells)"
    return (
        skew_safe_join(
            records_df,
            headers_df.select("file", "place"),
            ["file", "place"],
            "left_anti",
        )
        # explode() ensures each record is split and validated once, regardless of which fields are used downstream.
        .selectExpr(f"explode(array({validated_expr})) AS cells").selectExpr(
            *(
                f"{null_if_missing(expr, missing_tokens)} AS {identifier(name)}"
                for name, expr in column_exprs.items()
            )
        )
    )


def _column_expr(header: Sequence[str], name: str) -> str:
    return f"get(cells, {header.index(name)})" if name in header else "string(NULL)"


def _sales_column_exprs(header: Sequence[str]) -> Mapping[str, str]:
    column_exprs, seen_names = {}, {YEAR_COLUMN, ""}
    for index, name in enumerate(header):
        if name != YEAR_COLUMN and name.lower() != TOTAL_COLUMN.lower():
            # Spark column names are case-insensitive, so suffix duplicates with their column index.
            column_exprs[f"{name}.{index}" if name.lower() in seen_names else name] = (
                f"get(cells, {index})"
            )
            seen_names.add(name.lower())
    return column_exprs | {"total": _column_expr(header, TOTAL_COLUMN)}
