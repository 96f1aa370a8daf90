"""Tests for random indexing, network calibration, and the classifier's held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from certloom.llm.quality import train_quality_classifier
from certloom.llm.queries import quality_scores
from certloom.llm.random_indexing import DIMENSIONS, learn_context_vectors, mean_pool
from certloom.llm.two_layer_network import fit_network, fit_temperature
from tests.builders import make_df, collect_sorted_rows, read_input_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    texts = [
        *(f"the {pet} sleeps" for pet in ("cat", "dog")),
        "buy ### now",
        "alone",
    ] * 5
    corpus_df = make_documents_df(spark, list(enumerate(texts)))
    vectors = learn_context_vectors(corpus_df)
    cat, dog, junk, alone = mean_pool(
        pa.array(["cat", "dog", "###", "alone"]), vectors
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ junk < 0.5 and not alone.any()
    assert np.array_equal(vectors, learn_context_vectors(corpus_df.coalesce(1)))


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(7).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(8)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_depend_only_on_full_text_with_edge_case_rows_and_labels(spark):
    # Every second document is synthetic low-quality text.
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 50)
                if doc_id % 2
                else generate_text(doc_id, 50).replace(" ", "$$$ ")
            ),
        )
        for doc_id in range(100, 300)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 280)] + [
        (100, 0),
        (None, 1),
        (281, None),
        (283, 7),
        (999, 0),
    ]
    text_with_junk_suffix = generate_text(1, 2000) + generate_text(2, 30_000).replace(
        " ", "$$$ "
    )
    corpus_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *rows,
            (400, rows[-1][1]),
            (401, text_with_junk_suffix),
        ],
    )
    classifier = train_quality_classifier(
        corpus_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )
    scored_rows = collect_sorted_rows(
        corpus_df.select("doc_id", classifier.score().alias("score"))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == corpus_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] >= 0.7 for doc_id in range(280, 300)] == [False, True] * 10
    assert (scores[-3], scores[400]) == pytest.approx(
        (scores[-2], scores[299])
    ) and scores[401] < 0.7


@pytest.mark.parametrize("labels, n_kept", [([], 2), ([(1, 1)], 2), ([(1, 0)], 0)])
def test_classifier_keeps_all_or_no_documents_when_a_class_is_missing(
    spark, labels, n_kept
):
    corpus_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    classifier = train_quality_classifier(
        corpus_df, make_df(spark, LABELS_SCHEMA, labels)
    )
    assert classifier.keep_good(corpus_df).count() == n_kept


def test_held_out_recall_is_at_least_90_percent_per_class(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    scores = collect_sorted_rows(quality_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in scores
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in scores
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
