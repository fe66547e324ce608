"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import assert_same_rows, create_df

# Covers null and blank texts, null and duplicate IDs, a duplicate row, NUL and UTF-8 characters of up to four bytes.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (None, "a text without an id"),
    (None, None),
    (903, "one of two texts with one id"),
    (903, "the other, née 日本語 😀 \x00 with\u00a0odd\u2003spaces"),
    (904, "the same row twice"),
    (904, "the same row twice"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc digest size node block spans ids offset rank failures kept rejected leads host part tokenizer n_tokens"
).split()


def documents(
    spark: SparkSession, data: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns that test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", data).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("x").alias(name)
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words with a heavily skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join("aeioubdlmn"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"new{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: Iterable[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def read_ids_and_texts(dataset_dir: str, table_name: str = "documents") -> list[tuple]:
    table = pq.read_table(f"{dataset_dir}/{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def create_extended_dataset(
    target_dir: Path, source_dir: str, **tables: list[dict]
) -> str:
    """Copy the named tables from ``source_dir`` to ``target_dir``, appending the given records to each."""
    for name, records in tables.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_rows]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def assert_matches_reference_sql(
    result_df: DataFrame, dataset_dir: str, table_name: str, query: str
) -> None:
    connection = duckdb.connect()
    connection.register(
        table_name, pq.read_table(f"{dataset_dir}/{table_name}.parquet")
    )
    actual = result_df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
