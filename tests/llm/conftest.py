"""Fixture that loads the smallest test corpus without Spark."""

import pytest

from tests.builders import read_input_rows


@pytest.fixture(scope="session")
def small_corpus(small_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    )
