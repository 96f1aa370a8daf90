"""Tests for SetSketch, and for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from certloom.llm.batches import lengths_to_offsets
from certloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from certloom.llm.queries import near_duplicate_groups
from certloom.llm.setsketch import (
    JointEstimate,
    choose_bands,
    merge_sketches,
    build_sketches,
)
from certloom.llm.shingles import mix64
from certloom.statements import render_statement
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, connect
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def sketches_of(*ranges, n_registers=2048):
    elements = mix64(
        np.concatenate([np.arange(*bounds, dtype=np.uint64) for bounds in ranges])
    )
    return build_sketches(
        elements,
        lengths_to_offsets([end - start for start, end in ranges]),
        n_registers,
    )


def reference_near_dedup(rows, k, threshold_percent):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(text)
        if doc_id is not None:
            shingle_sets.append(
                (
                    doc_id,
                    {
                        tuple(words[i : i + k])
                        for i in range(max(len(words) - k + 1, bool(words)))
                    },
                )
            )
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    return sorted(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_merged_sketches_equal_sketch_of_union():
    left, right, singleton, union, empty = sketches_of(
        (0, 4000), (3000, 9000), (9000, 9001), (0, 9001), (0, 0)
    )
    assert np.array_equal(merge_sketches(merge_sketches(left, right), singleton), union)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (0, 850), (100, 1100), (500, 3000), (1000, 2000)]
)
def test_joint_estimate_approximates_jaccard_similarity(start, end):
    similarity = (min(end, 1000) - start) / max(end, 1000)
    estimate = JointEstimate(*sketches_of((0, 1000), (start, end)), 1000, end - start)
    assert estimate.most_likely() == pytest.approx(similarity, abs=0.03)
    assert estimate.may_reach(0.8) == (similarity >= 0.8)


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.85, 1.0])
def test_lsh_bands_meet_target_false_negative_rate(similarity):
    n_bands, band_width = choose_bands(similarity, 1e-6)
    assert (1 - similarity**band_width) ** n_bands <= 1e-6


def test_finds_all_near_duplicates_across_small_cells_and_blocks(spark, as_if_huge):
    rng = random.Random(9)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        )

    unique_words = [f"w{i}" for i in range(400)]
    page_words = generate_text(20, 120).split()
    texts = [
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 140, 7)),
        *(replace_random_words(page_words, 1) for _ in range(30)),
        *(replace_random_words(generate_text(21, 120).split(), 2) for _ in range(60)),
        *(
            f"{generate_text(22, 100)} {generate_text(seed, 15)}"
            for seed in range(30, 50)
        ),
        *(" ".join(unique_words[300:end]) for end in (322, 319, 316)),
        *[
            "ONE",
            "one\ttwo",
            "One  two",
            "two one",
            "one two one two",
            "two one two one two",
        ]
        * 3,
    ]
    rng.shuffle(texts)
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, start=100),
        (900, generate_text(23, 30)),
        (901, generate_text(23, 30)),
        (901, generate_text(24, 30)),
    ]
    groups_df = find_near_duplicates(
        make_documents_df(spark, rows),
        SimilarityConfig(3, 85),
        cell_bytes=40_000,
        block_sketches=12,
    )
    assert collect_sorted_rows(groups_df) == reference_near_dedup(rows, 3, 85)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicates(make_documents_df(spark, []))) == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = (
        connect(medium_dir, ["documents"])
        .sql(render_statement("near_duplicate_groups"))
        .to_arrow_table()
    )
    assert_same_rows(near_duplicate_groups(spark, medium_dir).toArrow(), expected)
