"""Request/response exchange between text blocks and the shards of a key space, using two Spark shuffles.

All requests from one block to one shard are batched into a single compressed row. Responses come back in
request order, so neither needs to carry its position within the block.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from voltscout.llm import arrays
from voltscout.operators.groups import get_shuffle_partitions

MESSAGE_SCHEMA = "block bigint, shard int, payload binary"


def build_requests(block_id: int, requests: np.ndarray, shards: np.ndarray) -> pa.Table:
    """Batch a block's requests into one message per destination shard."""
    shard_ids, counts = np.unique(shards, return_counts=True)
    payloads = _serialize_records(requests[np.argsort(shards, kind="stable")], counts)
    return pa.table(
        {
            "block": np.full(len(shard_ids), block_id),
            "shard": shard_ids.astype(np.int32),
            "payload": payloads,
        }
    )


def process_requests(
    messages: DataFrame,
    request_dtype: np.dtype,
    handler: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return a response message for each request message. ``handler`` maps one shard's requests to one response each."""

    def process_shard(shard_messages: pa.Table) -> pa.Table:
        requests, counts = _deserialize_records(
            shard_messages["payload"], request_dtype
        )
        return shard_messages.set_column(
            2, "payload", _serialize_records(handler(requests), counts)
        )

    # Shards are equally sized, so assign them round-robin; hash partitioning would give some tasks several times the load.
    return (
        messages.repartitionById(get_shuffle_partitions(messages), "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, MESSAGE_SCHEMA)
    )


def decode_responses(
    responses: pa.Table, shards: np.ndarray, response_dtype: np.dtype
) -> np.ndarray:
    """Decode one block's responses and restore the original request order."""
    ordered = np.empty(len(shards), response_dtype)
    ordered[np.argsort(shards, kind="stable")] = _deserialize_records(
        responses.sort_by("shard")["payload"], response_dtype
    )[0]
    return ordered


def _serialize_records(records: np.ndarray, counts: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(1).compress
    ranges = pairwise(arrays.bounds(counts).tolist())
    return pa.array(
        [compress(records[start:end].tobytes()) for start, end in ranges], pa.binary()
    )


def _deserialize_records(
    payloads: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffer = bytearray()
    offsets = [0]
    for payload in payloads:
        buffer += decompress(payload.as_py())
        offsets.append(len(buffer))
    return (
        np.frombuffer(buffer, record_dtype),
        np.diff(offsets) // record_dtype.itemsize,
    )
