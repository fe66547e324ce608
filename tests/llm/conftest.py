"""Fixtures for the corpus job tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_DOCS, create_extended_dataset
from voltscout.llm.tokenizing import Encoder


@pytest.fixture(scope="session")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Create a copy of the smallest corpus with edge-case rows appended."""
    edge_cases = [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_DOCS]
    return create_extended_dataset(
        tmp_path_factory.mktemp("corpus"),
        small_dir,
        documents=edge_cases,
        benchmark=[{}],
        pages=[{}],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(small_dir, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder(spark)
