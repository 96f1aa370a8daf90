"""Tests for the transducer, and for BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest

from certloom.llm import tokenizing
from certloom.llm.bpe import BpeCodec, BpeMerger, compile_lexicon
from certloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from certloom.llm.tokenizing import (
    Chunker,
    DocumentEncoder,
    to_ragged_ids,
    read_tokenizer,
)
from certloom.llm.transducer import Transducer, compile_transducer
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    encode_with_tokenizers,
    library_tokenizer,
    make_edge_case_rows,
)

TEXT_FRAGMENTS = [
    *"abZ1é'.,<|_  \n\t  ́\x1f確😀",
    "'s",
    "'ll",
    "the",
    "Σ",
    "<|endoftext|>",
    "<|startoftext|>",
]


def generate_random_texts(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def split_by_offsets(ids, offsets):
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


def build_transducer(lexicon, tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_transducer(lexicon))
    return Transducer(str(tmp_path / "lexicon"))


def test_transducer_lookup_matches_lexicon(tmp_path):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abé\0", k=rng.randrange(6))) for _ in range(500)}
    )
    lexicon = {
        word.encode(): rng.choices(range(3), k=rng.randrange(4)) for word in words[::2]
    }
    is_known, *ids = build_transducer(lexicon, tmp_path).look_up(pa.array(words))
    assert is_known.tolist() == [word.encode() in lexicon for word in words]
    assert split_by_offsets(*ids) == list(lexicon.values())


def test_common_suffixes_share_transducer_states(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert (
        len(build_transducer(lexicon, tmp_path).keys) == len("abc" + "ing" + "ed") + 1
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_encoding_matches_full_text_encoding(name):
    texts = generate_random_texts(5000)
    merger = BpeMerger(read_tokenizer(name))
    ids = Chunker(read_tokenizer(name)).encode(
        pa.array(texts),
        lambda chunks: to_ragged_ids(
            [merger.encode(chunk) for chunk in chunks.to_pylist()]
        ),
    )
    assert split_by_offsets(*ids) == [
        encode_with_tokenizers(name, text) for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 20_000)
    encode = DocumentEncoder(read_tokenizer(BYTE_TOKENIZER), 0)
    texts = generate_random_texts(1000)
    for batch in (texts[start : start + 100] for start in range(0, len(texts), 100)):
        assert split_by_offsets(*encode(pa.array(batch))) == [
            encode_with_tokenizers(BYTE_TOKENIZER, text) + [0] for text in batch
        ]


def test_chunker_does_not_split_for_unrecognised_tokenizer():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert Chunker(json.dumps(config)).split(
        pa.array(["a b, c"])
    ).distinct.to_pylist() == ["a b, c"]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_codec_matches_library_for_known_and_unseen_words(spark, name):
    rows = make_edge_case_rows()
    tokenizer = read_tokenizer(name)
    codec = BpeCodec(
        spark,
        tokenizer,
        compile_lexicon(make_documents_df(spark, rows), tokenizer, n_words=150),
    )
    expected = [(doc_id, encode_with_tokenizers(name, text)) for doc_id, text in rows]
    assert collect_sorted_rows(
        codec.encode(make_documents_df(spark, rows))
    ) == sort_rows(expected)

    invalid_token_rows = [(90, None), (91, [70, None, 99_999, 71])]
    encoded_df = spark.createDataFrame(
        expected + invalid_token_rows, "doc_id long, ids array<int>"
    )
    decode = library_tokenizer(name).decode
    expected_texts = [
        (doc_id, decode(ids, skip_special_tokens=False))
        for doc_id, ids in [*expected, (90, []), (91, [70, 71])]
    ]
    assert collect_sorted_rows(codec.decode(encoded_df)) == sort_rows(expected_texts)


def test_codec_encodes_with_lexicon_from_empty_input(spark):
    tokenizer = read_tokenizer(WORD_TOKENIZER)
    codec = BpeCodec(
        spark, tokenizer, compile_lexicon(make_documents_df(spark, []), tokenizer)
    )
    assert collect_sorted_rows(codec.encode(make_documents_df(spark, []))) == []
    assert collect_sorted_rows(
        codec.encode(
            make_documents_df(spark, [(1, "New"), (2, None)]), with_decoded=True
        )
    ) == [
        (1, encode_with_tokenizers(WORD_TOKENIZER, "New"), "new</w>"),
        (2, [], ""),
    ]


def test_round_trip_digests_match_library(spark, small_dir, small_corpus):
    def compute_expected_summary(text):
        ids = encode_with_tokenizers(WORD_TOKENIZER, text)
        hash_inputs = " ".join(map(str, ids)), library_tokenizer(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == [
        (doc_id, *compute_expected_summary(text)) for doc_id, text in small_corpus
    ]
