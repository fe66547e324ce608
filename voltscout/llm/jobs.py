"""Jobs that run the corpus operators on a data directory and return flat results for easy storage and comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltscout.functions.sql import literals, named_columns
from voltscout.llm import (
    chat,
    decontamination,
    jaccard,
    packing,
    pii,
    quality,
    repeats,
    secrets,
    urls,
)
from voltscout.llm.texts import rebalance_documents
from voltscout.llm.token_ledger import TokenLedger, count_tokens
from voltscout.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from voltscout.operators.groups import skew_safe_join
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables
from voltscout.workspace import create_literal_df

# Default crawl allow/block rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts per generic kind, a digest of those spans, and all spans."""
    doc_spans = secrets.find_secrets(_read_documents(spark, data_dir))
    return _summarise_spans(doc_spans, [rule.kind for rule in secrets.GENERIC_RULES])


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Remove passages repeated from earlier documents and return removal counts and a digest of the remaining text."""
    deduplicated = repeats.remove_repeats(_read_documents(spark, data_dir), min_bytes)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *named_columns(n_spans="bigint(size(removed))", kept_sha256="sha2(kept, 256)"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and return each document's metrics, failure bitmask and current verdict."""
    ledger = quality.write_ledger(
        _read_documents(spark, data_dir), Output.at(spark, output_dir)
    )
    return quality.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *named_columns(base_failed=f"NOT {quality.BASE_POLICY.keeps}"),
        *("kept", "failures", "policy_version"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return the near-duplicate cluster of each document."""
    return jaccard.jaccard_join(
        _read_documents(spark, data_dir),
        jaccard.SimilarityConfig(shingle_words, threshold),
    ).members()


def chat_digests(events: DataFrame) -> DataFrame:
    """Format an event log, parse it back and return the sizes and digests of each conversation.

    SHA-256 needs its entire input in one row. Single-part conversations are therefore hashed before the
    aggregation shuffle, and only the text of multipart conversations is shuffled and concatenated.
    """
    multipart_ids = (
        events.filter(f"{chat.part_number_expr()} <> 0")
        .selectExpr("conv_id", "true AS divided")
        .distinct()
    )
    parts = skew_safe_join(
        chat.parse_rendered(chat.format_event_log(events)),
        multipart_ids,
        ["conv_id"],
        "left",
    )
    text_exprs = {
        "turns_sha256": r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')",
        "loss_sha256": "loss_text",
    }
    concat_exprs = {
        name: f"array_join(sort_array(collect_list(struct(part, IF(divided, {expr}, sha2({expr}, 256))))).col2, '')"
        for name, expr in text_exprs.items()
    }
    digest_exprs = {
        name: f"IF(any(divided), sha2({expr}, 256), {expr})"
        for name, expr in concat_exprs.items()
    }
    return parts.groupBy("conv_id").agg(
        *named_columns(
            n_turns="sum(size(turns))", turns_sha256=digest_exprs["turns_sha256"]
        ),
        *named_columns(
            loss_chars="sum(length(loss_text))", loss_sha256=digest_exprs["loss_sha256"]
        ),
        *named_columns(formatted_chars="sum(length(formatted))"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    length: int = 1024,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and a checksum of its token ids."""
    sequences = packing.pack(
        _read_documents(spark, data_dir), Encoder(spark, tokenizer_path), length
    )
    piece_ids_expr = f"substring(ids, int({TOKEN_ID_DTYPE.itemsize} * offset + 1), int({TOKEN_ID_DTYPE.itemsize} * length))"
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({piece_ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Classify each crawled page as allowed or blocked, and report the matching rule."""
    rules_df = create_literal_df(
        spark, rules, "host: string, path: string, verdict: string"
    )
    return urls.classify_urls(Tables(spark, data_dir).raw("pages"), rules_df)


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Synchronize the token ledger in ``output_dir`` with the documents and return its totals."""
    encoder = Encoder(spark, tokenizer_path)
    ledger = TokenLedger(Output.at(spark, output_dir))
    ledger.synchronize(
        count_tokens(_read_documents(spark, data_dir), encoder), encoder.version
    )
    return ledger.totals()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item and the matching passage."""
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), Tables(spark, data_dir).raw("benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for PII and return counts per fixed format, a digest of those spans, and all spans."""
    docs = _read_documents(spark, data_dir)
    return _summarise_spans(
        pii.find_personal_data(docs, pii.bootstrap_tagger(docs)),
        [fmt.kind for fmt in pii.PII_FORMATS],
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_documents(Tables(spark, data_dir).raw("documents"))


def _summarise_spans(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(kinds: Sequence[str]) -> str:
        return f"filter(spans, span -> span.kind IN ({literals(kinds)}))"

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size({filter_spans([kind])}))" for kind in base_kinds
    }
    digest_expr = f"sha2({serialize_spans(filter_spans(base_kinds))}, 256)"
    return found.select(
        "doc_id",
        *named_columns(
            **count_exprs, base_sha256=digest_expr, spans=serialize_spans("spans")
        ),
    )
