"""Exact substring deduplication: remove passages found in an earlier document, using PFP-based suffix sorting.

The corpus is stored as compressed blocks, and each block is parsed locally (see ``prefix_free``):

1. Blocks emit short trigger fingerprints, which are counted globally. A trigger that occurs once cannot be
   part of a duplicate, so only the repetitive part of the corpus reaches the next stage.
2. Blocks shuffle their distinct phrases to shards, keyed by closing trigger. Each shard combines the suffix
   arrays of its dictionary and its parse to find the first document in each run of equal suffixes.
   To avoid skew, the suffixes of a hot trigger are partitioned individually by content instead.
3. Blocks remove the suffixes that also occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltscout.llm import arrays, exchange
from voltscout.llm.prefix_free import PrefixFreeParser, Phrases
from voltscout.llm.texts import TextBlock, split_into_blocks
from voltscout.workspace import checkpoint

_BLOCKS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, n_bytes bigint, data binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_FINGERPRINT_COUNT_DTYPE = np.dtype([("fingerprint", np.uint32), ("count", np.uint16)])
_LEAD_RANGE_DTYPE = np.dtype([("least", np.uint8), ("most", np.uint8)])
_UNIQUE, _SHARED, _HOT = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. These bound per-task memory and never affect the result."""

    block_bytes: int = 2 * 2**20
    # Corpus bytes per shard.
    shard_bytes: int = 8 * 2**20
    # Number of phrases copied or sorted per chunk.
    lot_phrases: int = 32_768
    # Occurrence count at which a trigger becomes a hot key, too frequent for a single shard.
    hot_count: int = 16_384


DEFAULT_SIZES = PartitionSizes()


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, sizes: PartitionSizes = DEFAULT_SIZES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` UTF-8 byte ranges and the ``kept``
    bytes for each row. Removal may split a character; use ``make_valid_utf8`` to repair it. Substrings are
    matched against the original input and never span documents. Null text is treated as empty, and long texts
    are not truncated. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(coalesce(string(text), '')) AS text"
    )
    blocks_df = texts_df.mapInArrow(
        partial(_compress_blocks, sizes.block_bytes), _BLOCKS_SCHEMA
    )
    blocks_df = checkpoint(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    [n_bytes] = blocks_df.selectExpr("coalesce(sum(n_bytes), 0)").first()
    num_shards = max(
        n_bytes // sizes.shard_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    stages = _DedupStages(PrefixFreeParser(min_bytes), sizes, num_shards)

    def apply_per_block(
        responses_df: DataFrame,
        stage: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, block_responses: stage(row, block_responses), schema
        )

    trigger_counts_df = blocks_df.mapInArrow(
        stages.send_tallies, exchange.MESSAGE_SCHEMA
    )
    frequencies_df = checkpoint(
        exchange.process_requests(
            trigger_counts_df, _FINGERPRINT_COUNT_DTYPE, stages.classify
        )
    )
    phrases_df = apply_per_block(
        frequencies_df, stages.send_phrases, exchange.MESSAGE_SCHEMA
    )
    duplicates_df = checkpoint(
        exchange.process_requests(phrases_df, stages.record_type, stages.find_repeated)
    )
    responses_df = frequencies_df.withColumn("final", F.lit(False)).union(
        duplicates_df.withColumn("final", F.lit(True))
    )
    return apply_per_block(responses_df, stages.cut, _RESULT_SCHEMA)


def _compress_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in split_into_blocks(batch["text"], block_bytes):
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts.each)], batch["doc_id"][rows]
                    ),
                    "lengths": [np.diff(texts.bounds) - 1],
                    "n_bytes": [len(texts.raw)],
                    "data": [zstandard.compress(texts.raw, 1)],
                }
            )


class _ParsedBlock:
    """A decompressed, parsed block. Each stage re-parses it because the parse is larger than the text."""

    def __init__(
        self, row: pa.Table | pa.RecordBatch, parser: PrefixFreeParser
    ) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.lengths = row["lengths"][0].values.to_numpy()
        raw = zstandard.decompress(row["data"][0].as_buffer())
        starts = arrays.bounds(self.lengths + 1)
        self.texts = TextBlock(
            [raw[start : start + length] for start, length in zip(starts, self.lengths)]
        )
        self.phrases = parser.parse(self.texts)
        self.keys = self.texts.hashes(
            self.phrases.triggers, self.phrases.triggers + parser.window
        )
        unique_idx, self.key_numbers = arrays.distinct(self.keys)
        self.distinct_keys = self.keys[unique_idx]

    def docs_of(self, phrases: Phrases) -> np.ndarray:
        return self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
            self.texts.owner(phrases.triggers)
        ]


class _DeduplicatedContexts:
    """Distinct contexts, each attributed to the earliest document that contains it."""

    def __init__(
        self, unique_idx: np.ndarray, inverse: np.ndarray, docs: np.ndarray
    ) -> None:
        self.examples, self._numbers = unique_idx, inverse
        self.first_docs = np.full(len(unique_idx), _MAX_DOC_ID)
        np.minimum.at(self.first_docs, inverse, docs)
        self._later = docs > self.first_docs[inverse]

    def spread(
        self, duplicate_ranges: np.ndarray, min_leads: np.ndarray, max_leads: np.ndarray
    ) -> np.ndarray:
        """Map duplicate lead ranges back to every occurrence. Occurrences in later documents get their full range."""
        lead_ranges = duplicate_ranges[self._numbers]
        lead_ranges["least"][self._later], lead_ranges["most"][self._later] = (
            min_leads[self._later],
            max_leads[self._later],
        )
        return lead_ranges


@dataclass(frozen=True)
class _DedupStages:
    parsing: PrefixFreeParser
    sizes: PartitionSizes
    shards: int

    @property
    def record_type(self) -> np.dtype:
        return np.dtype(
            [
                ("context", self.parsing.context_type),
                ("doc", np.int64),
                ("lot", np.uint8),
            ]
        )

    def send_tallies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _ParsedBlock(batch.slice(row, 1), self.parsing)
                # Fingerprint collisions only overestimate a trigger's frequency, so no duplicates are missed.
                counts = np.minimum(
                    np.bincount(block.key_numbers), np.iinfo(np.uint16).max
                )
                trigger_counts = np.rec.fromarrays(
                    [block.distinct_keys >> 32, counts], _FINGERPRINT_COUNT_DTYPE
                )
                yield from exchange.build_requests(
                    block.number, trigger_counts, block.distinct_keys % self.shards
                ).to_batches()

    def classify(self, trigger_counts: np.ndarray) -> np.ndarray:
        inverse = arrays.distinct(trigger_counts["fingerprint"])[1]
        return np.digitize(
            np.bincount(inverse, trigger_counts["count"]), [2, self.sizes.hot_count]
        ).astype(np.uint8)[inverse]

    def send_phrases(self, row: pa.Table, frequencies: pa.Table) -> pa.Table:
        block = _ParsedBlock(row, self.parsing)
        phrases, deduped, shard_keys = self._repetitive_part(block, frequencies)
        contexts = self.parsing.contexts(block.texts, phrases.take(deduped.examples))
        records = np.rec.fromarrays(
            [contexts, deduped.first_docs, shard_keys >> 56], self.record_type
        )
        return exchange.build_requests(block.number, records, shard_keys % self.shards)

    def find_repeated(self, records: np.ndarray) -> np.ndarray:
        """Return each record's min and max lead that occurs in an earlier document; min > max means no duplicates."""
        duplicate_ranges = np.empty(len(records), _LEAD_RANGE_DTYPE)
        chunk_ids = records["lot"].astype(np.int64) % (
            len(records) // self.sizes.lot_phrases + 1
        )
        for chunk_id in np.unique(chunk_ids):
            contexts = records["context"][chunk_ids == chunk_id]
            doc_ids = records["doc"][chunk_ids == chunk_id]
            deduped = _DeduplicatedContexts(*arrays.distinct(contexts), doc_ids)
            lead_ranges = self._repeated_leads(
                contexts[deduped.examples], deduped.first_docs
            )
            duplicate_ranges[chunk_ids == chunk_id] = deduped.spread(
                lead_ranges, contexts["least"], contexts["most"]
            )
        return duplicate_ranges

    def cut(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _ParsedBlock(row, self.parsing)
        phrases, deduped, shard_keys = self._repetitive_part(
            block, responses.filter(pc.invert(responses["final"]))
        )
        duplicate_ranges = exchange.decode_responses(
            responses.filter(responses["final"]),
            shard_keys % self.shards,
            _LEAD_RANGE_DTYPE,
        )
        lead_ranges = deduped.spread(duplicate_ranges, phrases.least, phrases.most)
        duplicates = Phrases(
            phrases.triggers, lead_ranges["least"], lead_ranges["most"]
        ).take(lead_ranges["least"] <= lead_ranges["most"])
        # A phrase's suffixes start so close together that its first and last duplicates cover every byte between them.
        n_bytes = len(block.texts.raw)
        coverage_deltas = np.bincount(
            duplicates.triggers - duplicates.most, minlength=n_bytes
        )
        coverage_deltas -= np.bincount(
            duplicates.triggers - duplicates.least + self.parsing.depth,
            minlength=n_bytes,
        )
        return _build_result_rows(
            block, np.cumsum(coverage_deltas, out=coverage_deltas) > 0
        )

    def _repetitive_part(
        self, block: _ParsedBlock, frequencies: pa.Table
    ) -> tuple[Phrases, _DeduplicatedContexts, np.ndarray]:
        """Return the phrases with a non-unique trigger, their distinct contexts, and each context's shard key."""
        frequency_classes = exchange.decode_responses(
            frequencies, block.distinct_keys % self.shards, np.dtype(np.uint8)
        )[block.key_numbers]
        shared = block.phrases.take(frequency_classes == _SHARED)
        hot = block.phrases.take(frequency_classes == _HOT).one_per_suffix()
        phrases = Phrases(*map(np.concatenate, zip(shared, hot)))
        deduped = _DeduplicatedContexts(
            *self._distinct_contexts(block.texts, phrases), block.docs_of(phrases)
        )

        distinct_phrases = phrases.take(deduped.examples)
        is_hot = deduped.examples >= len(shared.triggers)
        starts = distinct_phrases.triggers - np.where(is_hot, distinct_phrases.most, 0)
        ends = starts + np.where(is_hot, self.parsing.depth, self.parsing.window)
        return phrases, deduped, block.texts.hashes(starts, ends)

    def _distinct_contexts(
        self, texts: TextBlock, phrases: Phrases
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``arrays.distinct`` per chunk and then across chunks, since low-entropy text has a phrase at every byte."""
        unique_idx = np.empty(0, np.int64)
        inverse = np.empty(len(phrases.triggers), np.int64)
        for start in range(0, len(inverse), self.sizes.lot_phrases):
            chunk = slice(start, start + self.sizes.lot_phrases)
            chunk_unique_idx, chunk_inverse = arrays.distinct(
                self.parsing.contexts(texts, phrases.take(chunk))
            )
            inverse[chunk] = len(unique_idx) + chunk_inverse
            unique_idx = np.append(unique_idx, start + chunk_unique_idx)
        merged_unique_idx, merged_inverse = arrays.distinct(
            self.parsing.contexts(texts, phrases.take(unique_idx))
        )
        return unique_idx[merged_unique_idx], merged_inverse[inverse]

    def _repeated_leads(self, contexts: np.ndarray, docs: np.ndarray) -> np.ndarray:
        order = self.parsing.suffix_order(contexts)
        suffix_doc_ids = docs[order.contexts]
        is_duplicate = (
            suffix_doc_ids
            > np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(order.fresh))[
                np.cumsum(order.fresh) - 1
            ]
        )
        min_leads = np.full(len(contexts), np.iinfo(np.uint8).max)
        max_leads = np.zeros(len(contexts), np.int64)
        np.minimum.at(
            min_leads, order.contexts[is_duplicate], order.leads[is_duplicate]
        )
        np.maximum.at(
            max_leads, order.contexts[is_duplicate], order.leads[is_duplicate]
        )
        return np.rec.fromarrays([min_leads, max_leads], _LEAD_RANGE_DTYPE)


def _build_result_rows(block: _ParsedBlock, remove_mask: np.ndarray) -> pa.Table:
    """Build the result rows for a block from a mask of the bytes to remove."""
    texts, (starts, ends) = block.texts, arrays.runs(remove_mask)
    doc_starts = texts.bounds[texts.owner(starts)]
    span_offsets = np.searchsorted(starts, texts.bounds)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    n_removed = np.diff(arrays.bounds(ends - starts)[span_offsets])
    keep_mask = ~remove_mask
    keep_mask[texts.bounds[1:] - 1] = False
    kept_buffers = [
        arrays.bounds(block.lengths - n_removed).astype(np.int32),
        texts.data[keep_mask],
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": block.lengths,
            "n_removed": n_removed,
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(n_removed), [None, *map(pa.py_buffer, kept_buffers)]
            ),
        }
    )
