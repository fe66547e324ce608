"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages but the
last preserve the input columns. See the individual operators for edge-case handling; in short, null
and empty texts fail the quality rules, and duplicate rows are reduced to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltscout.llm import decontamination, jaccard, packing, quality, secrets
from voltscout.llm.texts import rebalance_documents
from voltscout.llm.tokenizing import Encoder
from voltscout.sources.outputs import Output
from voltscout.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents that pass the current quality policy, which rejects null, empty and very short texts."""
    return quality.filter_documents(
        docs, quality.write_ledger(rebalance_documents(docs), Output.at(spark, None))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per cluster (Jaccard >= 0.8 on 5-word shingles); blank texts never match."""
    return jaccard.jaccard_join(
        rebalance_documents(docs),
        jaccard.SimilarityConfig(shingle_words=5, threshold=0.8),
    ).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table; null and empty texts are kept."""
    return decontamination.decontaminate(
        rebalance_documents(docs), Tables(spark, sf_dir).raw("benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``; null texts stay null."""
    redacted_df = secrets.redact_secrets(rebalance_documents(docs))
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 1,024-token sequences with document boundaries; a null or empty text becomes one end-of-text token."""
    return packing.pack(rebalance_documents(docs), Encoder(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, publishing each result as Parquet and reading it back.

    All outputs of a run share one version number. With ``resume``, the latest run in ``output_dir``
    continues after its published stages, whose outputs are not revalidated against the input.
    """
    docs = Tables(spark, sf_dir).raw("documents")
    output = Output.at(spark, output_dir)
    latest_version = max(output.versions(name).latest() for name, _ in STAGES)
    version = max(latest_version, 0) if resume else latest_version + 1
    for name, stage in STAGES:
        stage_output = output.versions(name)
        docs = (
            stage_output.read(version)
            if stage_output.has(version)
            else stage_output.write(stage(spark, docs, sf_dir), version)
        )
    return docs
