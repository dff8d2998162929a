from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from hazeline.operators.frames import create_local_df


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def documents(spark):
    """Return a factory for document DataFrames, with sequential ids from 0 unless ids are given."""

    def make_documents_df(texts, ids=None):
        return create_local_df(
            spark,
            zip(ids or range(len(texts)), texts, strict=True),
            "doc_id long, text string",
        )

    return make_documents_df
