"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch of deltas is committed to the ``journal`` by an atomic rename. Each version of ``totals`` is
the previous version plus one batch, so the corpus is never recounted. Upserts and deletes look up a
document's current entries; to support them, the journal is periodically compacted into ``holdings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscout.functions.sql import literal, named_columns
from voltscout.llm.texts import map_texts
from voltscout.llm.tokenizing import Encoder
from voltscout.operators.groups import skew_safe_join, union_by_name
from voltscout.sources.outputs import Output
from voltscout.workspace import checkpoint, create_literal_df

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")
COMPACTION_THRESHOLD = 32

_ENTRY_COLUMN_TYPES = (
    {"doc_id": "bigint"}
    | dict.fromkeys(GROUP, "string")
    | dict.fromkeys(MEASURES, "bigint")
)
_KEY_COLUMNS = ["doc_id", "tokenizer"]


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the tokens in each document and return one ledger entry per row.

    The columns are ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_docs`` (1), ``n_bytes`` and ``n_tokens``.
    Null text counts as empty, long text is not truncated, and rows are not deduplicated.
    """
    token_count = map_texts(
        lambda texts: encoder.encode(texts)[1], "bigint", block_bytes=2 * 2**20
    )
    metadata_columns = named_columns(
        tokenizer=literal(encoder.version),
        n_docs="1L",
        n_bytes="bigint(coalesce(octet_length(text), 0))",
    )
    return docs.select(
        "doc_id", "source", "lang", *metadata_columns, token_count.alias("n_tokens")
    )


def negate_entries(entries: DataFrame) -> DataFrame:
    """Negate the measures to produce deltas that reverse these entries."""
    return entries.selectExpr(
        "doc_id", *GROUP, *(f"-{name} AS {name}" for name in MEASURES)
    )


class TokenLedger:
    """A single-writer journal and its totals, stored in one output directory.

    Batch ids must increase, as they do in ``foreachBatch``, and replaying a batch is idempotent.
    A null id, source or language is a regular key value, and a null measure counts as 0. An empty batch
    is committed and leaves the totals unchanged. Extra columns are ignored. Regardless of journal
    length, a lookup reads one compacted snapshot and fewer than ``compaction_threshold`` batches.
    """

    def __init__(
        self, output: Output, compaction_threshold: int = COMPACTION_THRESHOLD
    ) -> None:
        self._journal = output.batches("journal")
        self._totals = output.versions("totals")
        self._holdings = output.versions("holdings")
        self._compact_after = compaction_threshold
        self._nothing = create_literal_df(
            output.spark,
            [],
            ", ".join(
                f"{name}: {dtype}" for name, dtype in _ENTRY_COLUMN_TYPES.items()
            ),
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Commit signed deltas: entries as they are for inserts, or passed through ``negate_entries`` for deletes.

        Earlier batches are not read. To update a document, pass its negated old entry and its new entry.
        """
        if not self._journal.has(batch_id):
            if batch_id < max(self._journal.numbers(), default=0):
                raise ValueError(
                    f"Batch {batch_id} is negative or older than one that is already committed"
                )
            self._journal.append(
                _aggregate_deltas(_cast_entries(deltas), "doc_id").sortWithinPartitions(
                    "doc_id"
                ),
                batch_id,
            )
        self._roll_forward()

    def revise(self, entries: DataFrame, batch_id: int) -> None:
        """Upsert entries by ``doc_id`` and ``tokenizer``."""
        entries = (
            self._nothing
            if self._journal.has(batch_id)
            else checkpoint(_cast_entries(entries))
        )
        self.add(entries.unionByName(negate_entries(self._held(entries))), batch_id)

    def delete(self, keys: DataFrame, batch_id: int) -> None:
        """Delete entries by ``doc_id`` and ``tokenizer``. Unknown and duplicate keys are ignored."""
        self.add(
            negate_entries(
                self._held(self._nothing if self._journal.has(batch_id) else keys)
            ),
            batch_id,
        )

    def synchronize(self, entries: DataFrame, tokenizer: str) -> None:
        """Diff a full corpus against this tokenizer's current entries and commit the result as the next batch."""
        current_entries = self._entries().filter(f"tokenizer = {literal(tokenizer)}")
        self.add(
            _cast_entries(entries).unionByName(negate_entries(current_entries)),
            max(self._journal.numbers(), default=-1) + 1,
        )

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return the totals as of a batch, by default the latest. Groups that net to zero are omitted."""
        self._roll_forward()
        return (
            self._totals.read(batch_id)
            if self._totals.numbers()
            else self._nothing.drop("doc_id")
        )

    def _held(self, keys: DataFrame) -> DataFrame:
        """Look up entries by key. Files are sorted by id, so the range filter skips most Parquet pages."""
        if not self._journal.numbers():
            return self._nothing
        keys = checkpoint(keys.select(*_KEY_COLUMNS).distinct())
        min_id, max_id = map(
            literal, keys.selectExpr("min(doc_id)", "max(doc_id)").first()
        )
        candidates = self._entries().filter(
            f"doc_id IS NULL OR doc_id BETWEEN {min_id} AND {max_id}"
        )
        return skew_safe_join(candidates, keys, _KEY_COLUMNS)

    def _entries(self) -> DataFrame:
        """Read the latest snapshot and subsequent batches, compacting them once the threshold is reached."""
        snapshot_id = self._holdings.latest()
        uncompacted_ids = [
            batch_id for batch_id in self._journal.numbers() if batch_id > snapshot_id
        ]
        snapshot_paths = [self._holdings.path(snapshot_id)] if snapshot_id >= 0 else []
        entries = self._journal.spark.read.schema(self._nothing.schema).parquet(
            *snapshot_paths, *map(self._journal.path, uncompacted_ids)
        )
        if not uncompacted_ids or len(uncompacted_ids) < self._compact_after:
            return entries
        return self._holdings.write(
            _aggregate_deltas(entries, "doc_id").sort("doc_id"), uncompacted_ids[-1]
        )

    def _roll_forward(self) -> None:
        """Apply committed batches missing from the totals, including any whose writer failed after the commit."""
        for batch_id in self._journal.numbers()[len(self._totals.numbers()) :]:
            deltas = self._journal.spark.read.parquet(self._journal.path(batch_id))
            previous_totals = [self._totals.read()] if self._totals.numbers() else []
            self._totals.write(
                _aggregate_deltas(union_by_name([deltas, *previous_totals])), batch_id
            )


def _cast_entries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in _ENTRY_COLUMN_TYPES.items()
        )
    )


def _aggregate_deltas(entries: DataFrame, *extra_keys: str) -> DataFrame:
    sums = entries.groupBy(*extra_keys, *GROUP).agg(
        *named_columns(**{name: f"coalesce(sum({name}), 0)" for name in MEASURES})
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in MEASURES))
