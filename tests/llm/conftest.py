"""Fixtures that load the sample documents and benchmark as plain Python values."""

import pytest

from tests.support.tables import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="session")
def sample_items(sample_dir):
    return [(row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")]
