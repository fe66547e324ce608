"""CSV and JSON exports that preserve whitespace, quotes, line breaks and nulls on a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltscout.functions.sql import identifier
from voltscout.operators.groups import ROWS_PER_TASK, Keys, with_group_aggregates
from voltscout.sources.outputs import VersionedOutput

# Column headers for the spreadsheet export of models.
MODEL_HEADER = ("Modelo", "Fabricante", "Quantidade", "Market Share (%)")

# Escape quotes by doubling them, as spreadsheets expect. An explicit line separator preserves carriage returns as data.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}


def write_csv(
    df: DataFrame, path: str, separator: str = ",", folders_by: Keys = ()
) -> None:
    """Write CSV files with a header row, partitioned by ``folders_by`` and quoting fields only when needed."""
    df.write.partitionBy(*folders_by).options(**_CSV_OPTIONS).csv(
        path,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_per_group(
    df: DataFrame, path: str, partition_cols: Keys, file_rows: int = ROWS_PER_TASK
) -> None:
    """Write CSV with one file per partition, splitting only partitions with more than ``file_rows`` rows."""
    salt = F.expr(
        f"pmod(xxhash64({', '.join(map(identifier, df.columns))}), ceil(_rows / {file_rows:d}))"
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // file_rows
    )
    repartitioned_df = with_group_aggregates(
        df, partition_cols, _rows="count(*)"
    ).repartition(num_partitions, *partition_cols, salt)
    write_csv(repartitioned_df.drop("_rows"), path, folders_by=partition_cols)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_csv``. CSV has no native null, so empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, sep=separator, multiLine=True, mode="FAILFAST"
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)


def write_json_array(df: DataFrame, path: str, order_col: str) -> None:
    """Write a small DataFrame as a single JSON array sorted by ``order_col``, which is excluded from the output."""
    fields = ", ".join(identifier(name) for name in df.columns if name != order_col)
    sorted_items_expr = f"sort_array(collect_list(struct({identifier(order_col)}, struct({fields}) AS item))).item"
    df.selectExpr(
        f"to_json({sorted_items_expr}, map('ignoreNullFields', 'false'))"
    ).write.text(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str, indented: bool = False
) -> DataFrame:
    """Read JSON Lines, or one multiline document or array per file if ``indented`` is true."""
    return spark.read.json(path, schema, multiLine=indented, mode="FAILFAST")


def publish_bundle(files_df: DataFrame, bundle: VersionedOutput) -> DataFrame:
    """Publish the binary ``content`` of files or file chunks as compressed ``files`` with a ``manifest``.

    Returns the manifest. It is computed from the written data, so its sizes and checksums reflect
    what can actually be read back.
    """
    spark = files_df.sparkSession
    with bundle.publish() as version_dir:
        files_df.write.parquet(f"{version_dir}/files", compression="zstd")
        written_df = spark.read.schema(files_df.schema).parquet(f"{version_dir}/files")
        manifest_df = written_df.selectExpr(
            "* EXCEPT (content)",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS sha256",
        )
        manifest_df.write.parquet(f"{version_dir}/manifest")
    return spark.read.schema(manifest_df.schema).parquet(
        f"{bundle.current_path()}/manifest"
    )
