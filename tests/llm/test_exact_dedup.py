"""Tests for exact deduplication against Python and SQL reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from certloom.llm import exact_dedup
from certloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from certloom.llm.queries import exact_duplicate_groups
from certloom.operators.tuning import session_settings
from certloom.statements import render_statement
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, connect
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("bits_per_round", [1, 3])
def test_finds_duplicates_across_multiple_merge_rounds(
    spark, as_if_huge, monkeypatch, bits_per_round
):
    variants = ["a b", "a\tb", "a \r\n b", " a b", "a b ", "A b", "a b"]
    texts = [*variants, *(f"text {i % 150}" if i % 3 else "hot" for i in range(600))]
    rows = [*enumerate(texts, start=100), *make_edge_case_rows()][::-1]
    monkeypatch.setattr(exact_dedup, "RUN_ENTRIES", 25)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert collect_sorted_rows(
            find_exact_duplicates(
                make_documents_df(spark, rows), bits_per_round=bits_per_round
            )
        ) == reference_exact_dedup(rows)


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    docs_df = make_documents_df(spark, list(enumerate("abab")))
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit("00" * 32))
    assert collect_sorted_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    monkeypatch.setattr(exact_dedup, "_witness", lambda text: lit("00" * 8))
    with pytest.raises(RuntimeError, match="Different texts"):
        find_exact_duplicates(docs_df)


def test_drops_duplicate_but_keeps_distinct_text_with_same_id(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b"),
            (2, "a  b"),
            (2, "own"),
            (3, "c d"),
            (3, "c\td"),
            (4, None),
            (4, ""),
        ],
    )
    deduped_rows = collect_sorted_rows(drop_exact_duplicates(docs_df), "doc_id", "text")
    assert [(doc_id, (text or "").split()) for doc_id, text in deduped_rows] == [
        (1, ["a", "b"]),
        (2, ["own"]),
        (3, ["c", "d"]),
        (4, []),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(make_documents_df(spark, []))) == []
    )


def test_job_matches_reference_sql(spark, small_dir):
    expected = (
        connect(small_dir, ["documents"])
        .sql(render_statement("exact_duplicate_groups"))
        .to_arrow_table()
    )
    assert_same_rows(exact_duplicate_groups(spark, small_dir).toArrow(), expected)
