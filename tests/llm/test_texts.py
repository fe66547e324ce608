"""Tests for splitting documents into Arrow batches and text blocks within tasks."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from voltscout.llm.texts import (
    BATCH_BYTES,
    BATCH_SETTING,
    split_into_blocks,
    map_texts,
    rebalance_documents,
)


@pytest.fixture
def default_batches(spark):
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.unset(BATCH_SETTING)


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=40), max_size=30), st.integers(1, 200))
def test_blocks_contain_each_text_once_and_stay_near_target_size(texts, block_bytes):
    blocks = list(split_into_blocks(pa.array(texts, pa.string()), block_bytes))
    assert [text.decode() for _, block in blocks for text in block.each] == texts
    for row_slice, block in blocks:
        assert [text.decode() for text in block.each] == texts[row_slice]
        assert block.bounds[-2] <= 1.5 * block_bytes


def test_small_remainder_does_not_create_extra_block():
    assert [
        len(block.each) for _, block in split_into_blocks(pa.array(["x" * 9] * 41), 100)
    ] == [11, 10, 10, 10]


def test_arrow_batch_size_is_bounded_for_long_documents(spark, default_batches):
    num_partitions = spark.sparkContext.defaultParallelism
    doc_length = 2**18
    docs = spark.range(0, 40 * num_partitions, 1, num_partitions).selectExpr(
        f"rpad(string(id), {doc_length}, 'x') AS text"
    )
    batch_bytes_col = map_texts(
        lambda block: [len(block.raw)] * len(block.each), "bigint", block_bytes=2**30
    )
    batch_sizes = [
        size for [size] in rebalance_documents(docs).select(batch_bytes_col).collect()
    ]
    assert (
        len(batch_sizes) == 40 * num_partitions
        and max(batch_sizes) <= BATCH_BYTES + 2 * doc_length
    )


def test_document_larger_than_batch_is_not_split(spark, default_batches):
    docs = spark.range(2).selectExpr(
        f"rpad(string(id), {2 * BATCH_BYTES}, 'x') AS text"
    )
    length_col = map_texts(lambda block: [len(text) for text in block.each], "bigint")
    assert (
        rebalance_documents(docs).select(length_col).collect()
        == [(2 * BATCH_BYTES,)] * 2
    )


def test_configured_batch_size_is_not_overridden(spark, default_batches):
    spark.conf.set(BATCH_SETTING, "32m")
    configured_size = spark.conf.get(BATCH_SETTING)
    rebalance_documents(spark.range(1))
    assert spark.conf.get(BATCH_SETTING) == configured_size
