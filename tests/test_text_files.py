"""CSV files read in many small splits. The damage in these files is made up for the test."""

import csv
import io
import random

import pytest

from tests.support import assert_same_rows, rows
from voltscout.sources import csv_files, text_files
from voltscout.sources.layouts import FLEET
from voltscout.workspace import setting

HEADER = "Modelo,Fabricante,Quantidade,MarketShare"
CELLS = [
    "é",
    '5 " wheel',
    '"x,y"',
    '"two\nlines"',
    '"\n""\n,""\r\n\n"',
    '"' + "long\n" * 40 + '"',
    '""""',
    '",\n"',
]


def read(spark, path, text):
    path.write_bytes(text.encode())
    return csv_files.read_input(spark, str(path), FLEET)


def test_reads_splits_starting_inside_quoted_fields(spark, tmp_path):
    rng = random.Random(0)
    body = "".join(
        ",".join(rng.choices(CELLS, k=4)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(40)
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "70"):
        records_df = read(spark, tmp_path / "fleet.csv", f"\N{BOM}\n{HEADER}\n{body}")
        assert records_df.rdd.getNumPartitions() > 30
        assert_same_rows(
            records_df, filter(None, csv.reader(io.StringIO(body, newline="")))
        )


def test_rejects_unclosed_quote(spark, tmp_path):
    with pytest.raises(ValueError, match="unclosed quote"):
        read(
            spark,
            tmp_path / "fleet.csv",
            f'{HEADER}\nA,X,1,2\n"B,X,1,2\nC,X,1,2\nD,X,1,2\n',
        )


def test_rejects_extra_fields_even_when_first_is_empty(spark, tmp_path):
    with pytest.raises(Exception, match="longer than its header"):
        read(spark, tmp_path / "fleet.csv", f"{HEADER}\nA,X,1,2,,lost\n").count()


def test_files_in_directory_require_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nA,X,1,2\n")
    (tmp_path / "b.csv").write_text(f" {HEADER}\nB,Y")
    assert_same_rows(
        csv_files.read_input(spark, str(tmp_path), FLEET),
        [("A", "X", "1", "2"), ("B", "Y", None, None)],
    )
    (tmp_path / "c.csv").write_text(
        "Fabricante,Modelo,Quantidade,MarketShare\nZ,C,1,2\n"
    )
    with pytest.raises(ValueError, match="different headers"):
        csv_files.read_input(spark, str(tmp_path), FLEET)


def test_binary_parts_reassemble_to_original_bytes(spark, tmp_path):
    body = b"one\r\n\n\xff\xfe\n" + b"long" * 30 + b"\nlast line, over several splits"
    files = {
        "a": body,
        "b": body + b"\n",
        "c": b"\xef\xbb\xbf" + body,
        "d": b"\xef\xbb\xbf" + body + b"\n\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    parts = sorted(
        rows(text_files.read_binary_parts(spark, [str(tmp_path)], part_bytes=16))
    )
    assert len(parts) > len(files)
    assert {
        name: b"".join(part for path, _, part in parts if path.endswith(name))
        for name in files
    } == files
