"""Tests for applying keep/drop decisions to documents with broadcast and shuffle joins."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, substring

from certloom.llm.joins import filter_kept_documents
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_documents_df

DECISIONS_SCHEMA = "doc_id bigint, kept boolean, initial string"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("as_if_huge")


def test_filter_deduplicates_kept_rows_and_preserves_schema(spark, either_join):
    labelled_rows = [
        (1, "a", True),
        (2, "b", False),
        (3, "c", True),
        (3, "c", True),
        (4, "d", True),
        (4, "e", False),
    ]
    labelled_rows += [(5, "f", False), (5, "f", False), (6, "g", True), (6, "h", True)]
    docs_df = make_documents_df(
        spark, [*((doc_id, text) for doc_id, text, _ in labelled_rows), (None, "no id")]
    )
    docs_df = docs_df.select("kept", "text", "`a.b`", col("doc_id").cast("int"), "size")
    decisions_df = spark.createDataFrame(
        [(doc_id, is_kept, text) for doc_id, text, is_kept in labelled_rows],
        DECISIONS_SCHEMA,
    )

    filtered_df = filter_kept_documents(
        docs_df, decisions_df, initial=substring("text", 1, 1)
    )
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(1, "a"), (3, "c"), (4, "d"), (6, "g"), (6, "h")]
    assert sorted(filtered_df.collect()) == [
        ("my kept", text, "my a.b", doc_id, "my size") for doc_id, text in expected
    ]


def test_unique_ids_skip_fingerprinting_and_shuffle(spark, capsys):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "a"), (3, None)])
    decisions_df = spark.createDataFrame(
        [(1, True, "a"), (2, False, "a"), (3, True, "")], DECISIONS_SCHEMA
    )

    filtered_df = filter_kept_documents(
        docs_df, decisions_df, initial=raise_error(lit("fingerprinted")).cast("string")
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [(1, "a"), (3, None)]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
