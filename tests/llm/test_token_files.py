"""Tests for writing flat token files and reading them back with Spark and NumPy."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from certloom.llm.queries import BYTE_TOKENIZER, token_file_export
from certloom.llm.token_files import read_token_files, write_token_files
from certloom.llm.tokenizing import read_tokenizer
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    checksum,
    make_documents_df,
    encode_with_tokenizers,
    make_edge_case_rows,
    pack_token_ids,
)


def build_expected_token_stream(rows, end_id=0):
    """Yield each document's ID, start offset and token IDs in file order."""
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        token_ids = encode_with_tokenizers(BYTE_TOKENIZER, text) + [end_id]
        yield doc_id, offset, token_ids
        offset += len(token_ids)


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_shards_form_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, as_if_huge, end_id, dtype
):
    rows = make_edge_case_rows()[::-1]
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        read_tokenizer(BYTE_TOKENIZER),
        end_id,
    )
    expected = list(build_expected_token_stream(rows, end_id))
    assert collect_sorted_rows(manifest_df, "dtype") == [(dtype,)] * 3
    actual = collect_sorted_rows(read_token_files(spark, str(output_dir)))
    assert actual == [
        (doc_id, offset, len(token_ids), pack_token_ids(token_ids))
        for doc_id, offset, token_ids in expected
    ]

    memmap_token_ids = [
        token_ids.tolist()
        for path in sorted(output_dir.glob("*.tokens"))
        for token_ids in np.split(
            np.memmap(path, dtype, "r"),
            np.fromfile(path.with_suffix(".offsets"), "<u8")[1:-1],
        )
    ]
    assert memmap_token_ids == [token_ids for _, _, token_ids in expected]


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    args = make_documents_df(spark, []), str(tmp_path), read_tokenizer(BYTE_TOKENIZER)
    assert (
        collect_sorted_rows(write_token_files(*args))
        == collect_sorted_rows(read_token_files(spark, str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_export_reports_file_contents_and_detects_truncated_shard(
    spark, small_dir, small_corpus, tmp_path
):
    report_df = token_file_export(spark, small_dir, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        (doc_id, offset, len(token_ids), checksum(token_ids))
        for doc_id, offset, token_ids in build_expected_token_stream(small_corpus)
    ]

    shard = next(tmp_path.glob("*.tokens"))
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(PythonException, match="do not match the manifest"):
        report_df.collect()
