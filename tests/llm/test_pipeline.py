"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from certloom.llm.packing import assemble_sequences
from certloom.llm.queries import BYTE_TOKENIZER
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    checksum,
    make_documents_df,
    encode_with_tokenizers,
    generate_text,
)


def test_drops_low_quality_and_duplicate_documents_and_packs_the_rest(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(80)}
    # Synthetic low-quality documents and duplicates.
    low_quality = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(100, 160)
    }
    duplicates = {
        200: clean[1].replace(" ", "  "),
        201: clean[2] + " and three more",
        202: clean[2].capitalize(),
    }
    make_documents_df(
        spark, [*(clean | low_quality | duplicates).items(), (3, clean[3])]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 150)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    layout_df = corpus_pipeline.run(spark, str(tmp_path))
    token_ids = {
        doc_id: encode_with_tokenizers(BYTE_TOKENIZER, text) + [0]
        for doc_id, text in clean.items()
    }
    assert collect_sorted_rows(layout_df, "doc_id", "length", "ids_crc32") == [
        (doc_id, len(token_ids[doc_id]), checksum(token_ids[doc_id]))
        for doc_id in token_ids
    ]


def test_assembled_sequences_preserve_all_tokens(spark, small_dir):
    texts = {1: generate_text(1, 3000), 2: generate_text(2, 40)}
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, list(texts.items())), small_dir
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    token_ids = {doc_id: [] for doc_id in texts}
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        token_ids[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert token_ids == {
        doc_id: encode_with_tokenizers(BYTE_TOKENIZER, text) + [0]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "stage, kept_ids",
    [
        (corpus_pipeline.drop_exact_copies, [1, 3, 5]),
        (corpus_pipeline.drop_near_copies, [1, 2, 3]),
    ],
)
def test_dedup_stages_remove_duplicates_and_preserve_schema(
    spark, small_dir, stage, kept_ids
):
    long_text = generate_text(0, 30_000)
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (3, long_text),
            (4, long_text),
            (5, f"{long_text} more"),
            (None, "no id"),
        ],
    )
    deduped_df = stage(spark, docs_df, small_dir)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.collect()) == sorted(
        set(docs_df.filter(docs_df.doc_id.isin(kept_ids)).collect())
    )


def test_quality_filter_and_packing_process_rows_independently(
    spark, small_dir, small_corpus
):
    docs_df = make_documents_df(
        spark,
        [
            *small_corpus[:20],
            *small_corpus[:20],
            (900, None),
            (901, ""),
            (None, "no id"),
        ],
    )
    filtered_df = corpus_pipeline.reject_junk(spark, docs_df, small_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(
        Counter(
            collect_sorted_rows(filtered_df.filter("doc_id < 900"), "doc_id")
        ).values()
    ) == {2}
    layout_df = corpus_pipeline.pack_sequences(spark, docs_df, small_dir)
    assert collect_sorted_rows(
        layout_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
