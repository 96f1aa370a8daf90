"""Tests for license notice detection against a brute-force search of all word spans."""

import random
import re

import pytest

from certloom.llm.license_scan import BASE_NOTICES, Notice, scan_licenses
from certloom.llm.queries import license_report
from tests.builders import sort_rows, collect_sorted_rows
from tests.compare import edit_distance
from tests.llm.corpora import ascii_lower, make_documents_df, make_edge_case_rows


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_finds_base_notices_at_any_word_position(spark, small_corpus, tmp_path):
    notice_texts = [
        "CC BY cc-by\ncc_by",
        "acc by cc byé",
        "é ALL  rights...Reserved",
        "general public licence; cc by",
    ]
    rows = [*small_corpus, *make_edge_case_rows(), *enumerate(notice_texts, start=1000)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        words = split_license_words(text)
        matches = [
            (start, label)
            for label, phrase, _ in BASE_NOTICES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )

    report = collect_sorted_rows(license_report(spark, str(tmp_path)).drop("matches"))
    assert [row[:6] for row in report] == sort_rows(expected)
    assert [row[6:] for row in report[-4:]] == [
        ("cc-by", 1),
        ("", 0),
        ("reserved", 1),
        ("cc-by,gpl", 1),
    ]


def test_match_offsets_refer_to_original_text(spark):
    text = "Größe 確認 © 2020: Al rights\n  reservd! (MIT-License)"
    ((_, _, matches),) = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [(1, text)]))
    )
    assert [
        (label, word_index, text[start:end], edits)
        for label, _, word_index, start, end, edits in map(dict.values, matches)
    ] == [
        ("reserved", 4, "Al rights\n  reservd", 2),
        ("mit", 7, "MIT-License", 0),
    ]


def test_finds_all_fuzzy_matches_within_threshold_with_min_edit_distance(spark):
    notice = Notice("gpl", "general public license", 2)
    rng = random.Random(1)

    def generate_misspelt_notice():
        # Synthetic test data: corrupt the notice with random character edits.
        chars = list(notice.phrase)
        for _ in range(rng.randrange(5)):
            position = rng.choice([0, len(chars) - 1, len(chars), *range(len(chars))])
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "e", " ", "é"]
            )
        return (
            rng.choice(["", "a ", "the "])
            + "".join(chars)
            + rng.choice(["", " e", " holds"])
        )

    def compute_min_edit_distance(text):
        words = split_license_words(text)
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        return min(edit_distance(span, notice.phrase) for span in spans)

    texts = [generate_misspelt_notice() for _ in range(600)]
    results = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), [notice])
    )
    for text, (_, _, matches) in zip(texts, results):
        edits = compute_min_edit_distance(text)
        assert [match["edits"] for match in matches] == (
            [edits] if edits <= 2 else []
        ), text


def test_empty_input_returns_no_matches_and_too_short_notice_raises(spark):
    assert collect_sorted_rows(scan_licenses(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="more characters"):
        scan_licenses(make_documents_df(spark, []), [Notice("short", "cc", 2)])
