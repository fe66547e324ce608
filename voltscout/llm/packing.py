"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition into runs of consecutive documents and checkpoints them. Prefix sums
over the per-partition token counts give each run its global offset, and the second pass splits the runs
within their partitions. Only sequences that cross a run boundary are shuffled, well under 1% of the tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.functions.sql import named_columns
from voltscout.llm import arrays
from voltscout.llm.texts import TEXT_EXPR, split_into_blocks
from voltscout.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from voltscout.operators.groups import with_running_window, skew_safe_join
from voltscout.workspace import checkpoint

RUN_BYTES = 2**20

_RUNS_SCHEMA = "offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary"
_PIECE_FIELDS = ("offset", "length", "doc_id", "start", "doc_tokens")
_PIECE_STRUCT_FIELDS = ", ".join(f"{name}: bigint" for name in _PIECE_FIELDS)
_SEQUENCES_SCHEMA = f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{_PIECE_STRUCT_FIELDS}>>"


def pack(
    docs: DataFrame,
    encoder: Encoder,
    length: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Return one row per sequence: 0-based ``sequence_id``, ``n_tokens``, ``ids`` and document boundaries ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, and documents are concatenated in input
    order. ``ids`` holds little-endian uint32 values. Every sequence is full except the last, which is padded
    with ``pad_id`` unless its length is a power of two. Each piece records its ``offset`` and ``length`` in
    the sequence, its ``doc_id``, its ``start`` in that document and the document's token count ``doc_tokens``.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as needed.
    Every row is packed, even if its ``doc_id`` is null or duplicated.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text")
    tokenized = texts.mapInArrow(
        partial(_tokenize, encoder, end_id, run_bytes), _RUNS_SCHEMA
    )
    # Checkpoint with the partition id so that offsets stay valid even if a retry would partition the rows differently.
    runs = checkpoint(tokenized.withColumn("partition", F.spark_partition_id()))
    partition_totals = checkpoint(
        runs.groupBy("partition").agg(*named_columns(total="sum(n_tokens)"))
    )
    running_totals = with_running_window(
        partition_totals, ["partition"], running={"reached": "total"}
    )
    global_runs = skew_safe_join(
        runs,
        running_totals.selectExpr("partition", "reached - total AS before"),
        ["partition"],
    )
    global_runs = global_runs.selectExpr(
        "before + offset AS offset", "doc_ids", "doc_tokens", "ids"
    )

    full_sequences, fragments = (
        global_runs.mapInArrow(partial(_split_runs, length, whole), _SEQUENCES_SCHEMA)
        for whole in (True, False)
    )
    return full_sequences.unionByName(_merge_fragments(fragments, length, pad_id))


def _tokenize(
    encoder: Encoder, end_id: int, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for rows, texts in split_into_blocks(batch["text"], run_bytes):
            token_ids, token_counts = encoder.encode(texts)
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(token_counts)], batch["doc_id"][rows]
                    ),
                    "doc_tokens": [token_counts + 1],
                    "ids": [zstandard.compress(token_ids.tobytes(), 1)],
                }
            )
            offset += len(token_ids)


def _split_runs(
    length: int, whole: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the full-length sequences of each run if ``whole`` is true, otherwise the fragments at its boundaries."""
    for batch in batches:
        for offset, doc_ids, doc_tokens, token_ids in zip(*batch.columns):
            token_ids = zstandard.decompress(token_ids.as_buffer())
            sequences = _build_sequence_batch(
                length,
                offset.as_py(),
                doc_ids.values,
                doc_tokens.values.to_numpy(),
                token_ids,
            )
            yield sequences.filter(
                (sequences["n_tokens"].to_numpy() == length) == whole
            )


def _build_sequence_batch(
    length: int,
    offset: int,
    doc_ids: pa.Array,
    doc_tokens: np.ndarray,
    token_ids: bytes,
) -> pa.RecordBatch:
    doc_bounds = offset + arrays.bounds(doc_tokens)
    sequence_bounds = np.union1d(
        doc_bounds[[0, -1]],
        np.arange(offset + -offset % length, doc_bounds[-1], length),
    )
    piece_bounds = np.union1d(doc_bounds, sequence_bounds)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    fields = [
        starts % length,
        np.diff(piece_bounds),
        doc_ids.take(doc_indices),
        starts - doc_bounds[doc_indices],
        doc_tokens[doc_indices],
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    buffers = [
        None,
        pa.py_buffer(
            ((sequence_bounds - offset) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "sequence_id": sequence_bounds[:-1] // length,
            "n_tokens": np.diff(sequence_bounds),
            "ids": pa.Array.from_buffers(
                pa.binary(), len(sequence_bounds) - 1, buffers
            ),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, sequence_bounds).astype(np.int32), pieces
            ),
        }
    )


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    sorted_parts_expr = (
        "sort_array(collect_list(struct(pieces[0].offset, ids, pieces)))"
    )
    sequences = fragments.groupBy("sequence_id").agg(
        *named_columns(n_tokens="sum(n_tokens)", parts=sorted_parts_expr)
    )
    pad_length_expr = f"IF(bit_count(n_tokens) = 1, 0, {length:d} - int(n_tokens))"
    padding_expr = f"unhex(repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', {pad_length_expr}))"
    ids_expr = (
        f"aggregate(parts.ids, X'', (joined, more) -> joined || more) || {padding_expr}"
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"{ids_expr} AS ids",
        "flatten(parts.pieces) AS pieces",
    )
