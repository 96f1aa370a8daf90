"""Fuzzy matching of short license notices in texts.

A notice that allows k edits is split into k + 1 *seeds*. By the pigeonhole principle, every occurrence
contains at least one seed unchanged. A single Aho-Corasick pass finds all seeds, and only a small window
around each is verified with the `regex` library's fuzzy matching. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from certloom.llm.batches import (
    to_python_list,
    lengths_to_offsets,
    slice_batches,
    text_or_empty,
)
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

_MATCHES_SCHEMA = "array<struct<label: string, phrase: string, word: bigint, start: bigint, end: bigint, edits: int>>"
_WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010FFFF]+"
# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# The three notices that every scan reports on.
BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license", 2),
    Notice("reserved", "all rights reserved", 2),
)
# The names and opening words of other widely used licenses.
NOTICES = BASE_NOTICES + (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return each row's doc_id, word count (`n_words`) and license notice `matches`.

    Words are sequences of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive
    for A-Z, and any separator between words counts as one space. Matches align to word boundaries. Each
    has the notice's `label` and `phrase`, the zero-based index of its first `word`, its `start` and `end`
    character offsets in the original text, and the minimum number of `edits` needed.

    There is one output row per input row, including duplicates and null IDs. Null text is treated as
    empty, with no words or matches. Long texts are not truncated.
    """
    notices = [
        Notice(label, _normalize_text(phrase.encode())[0].strip(" "), edits)
        for label, phrase, edits in notices
    ]
    if not notices or any(len(notice.phrase) <= notice.max_edits for notice in notices):
        raise ValueError(
            "Give at least one notice, each with more characters than allowed edits"
        )
    df = documents.select("doc_id", text_or_empty())
    matches_type = DataType.fromDDL(_MATCHES_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(notices)
        for batch in slice_batches(batches):
            word_counts, matches = zip(
                *map(scanner.scan, to_python_list(batch["text"].cast(pa.binary())))
            )
            matches_array = pa.array(matches, to_arrow_type(matches_type))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(word_counts),
                    "matches": matches_array,
                }
            )

    return df.mapInArrow(
        scan_batches,
        f"doc_id {dict(df.dtypes)['doc_id']}, n_words bigint, matches {_MATCHES_SCHEMA}",
    )


class _Scanner:
    """Matches notices using a seed automaton and fuzzy patterns, compiled once per task."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [
            [
                regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in notices
        ]
        postings_by_seed = defaultdict(list)
        for notice_id, (_, phrase, max_edits) in enumerate(notices):
            padded = f" {phrase} "
            boundaries = [
                len(padded) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                postings_by_seed[padded[start:end]].append((notice_id, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, postings in postings_by_seed.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def scan(self, raw: bytes) -> tuple[int, list[tuple]]:
        """Return a text's word count and its matches sorted by position."""
        normalized, n_words = _normalize_text(raw)
        candidates = {
            (notice_id, pos - offset)
            for pos, postings in self.seeds.iter(normalized)
            for notice_id, offset in postings
        }
        hits = _drop_overlapping_matches(
            {
                hit
                for candidate in candidates
                if (hit := self._verify(normalized, *candidate))
            }
        )
        if not hits:
            return n_words, []
        spans = np.array(
            [
                word.span()
                for word in regex.finditer(_WORD_PATTERN, raw.decode(errors="replace"))
            ]
        )
        space_offsets = lengths_to_offsets(spans[:, 1] - spans[:, 0] + 1)
        matches = []
        for start, end, notice_id, edits in hits:
            start_word, end_word = np.searchsorted(space_offsets, [start, end])
            matches.append(
                (
                    *self.notices[notice_id][:2],
                    start_word,
                    spans[start_word, 0],
                    spans[end_word - 1, 1],
                    edits,
                )
            )
        return n_words, matches

    def _verify(
        self, normalized: str, notice_id: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match near `start` with the fewest edits, from its leading to its trailing space, or None."""
        end = start + len(self.notices[notice_id].phrase) + 2
        for edits, pattern in enumerate(self.patterns[notice_id]):
            if match := pattern.search(normalized, max(0, start - edits), end + edits):
                return (
                    match.start(),
                    match.end() - 1,
                    notice_id,
                    sum(match.fuzzy_counts),
                )
        return None


def _normalize_text(raw: bytes) -> tuple[str, int]:
    """Return the lowercased words, joined and padded with single spaces, and the word count."""
    words = raw.translate(_NORMALIZATION_TABLE).split()
    return f" {b' '.join(words).decode(errors='replace')} ", len(words)


def _drop_overlapping_matches(
    hits: set[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    """Drop inexact matches that overlap a better match of the same notice."""
    selected, covered = [], defaultdict(set)
    for start, end, notice_id, edits in sorted(hits, key=lambda hit: (hit[3], hit)):
        if edits == 0 or covered[notice_id].isdisjoint(range(start, end)):
            selected.append((start, end, notice_id, edits))
            covered[notice_id].update(range(start, end))
    return sorted(selected)
