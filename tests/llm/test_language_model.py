"""Tests for language model token counts, probability normalisation and training."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from certloom.llm import language_model
from certloom.llm.language_model import TrainingConfig, train_language_model
from certloom.llm.log_bilinear import END, Architecture, LogBilinear
from certloom.llm.queries import language_model_scores
from certloom.operators.joins import join_by_block
from certloom.operators.tuning import session_settings
from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, split_words

SMALL_ARCHITECTURE = Architecture(dimensions=8)


def reference_unigram_scores(training_rows, rows):
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 1) / total) for count in token_counts
        )


def assert_close(actual, expected):
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-10
    )


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(5)
    unigram = rng.dirichlet(np.ones(24))
    model = LogBilinear(SMALL_ARCHITECTURE.dimensions, unigram)
    model.weights[:] = rng.normal(0, 0.5, model.weights.shape)
    lifts = np.exp(model.log_lifts(np.indices((24, 24, 24)).reshape(3, -1)))
    assert model.n_classes > 1
    assert unigram @ lifts.reshape(24, -1) == pytest.approx(1, abs=1e-5)


def test_large_weights_do_not_overflow_normalisers():
    model = LogBilinear(SMALL_ARCHITECTURE.dimensions, np.ones(24) / 24)
    model.weights[:] = np.random.default_rng(5).normal(0, 3, model.weights.shape)
    lifts = np.exp(model.log_lifts(np.indices((24, 24, 24)).reshape(3, -1)))
    assert model.unigram @ lifts.reshape(24, -1) == pytest.approx(1, abs=1e-3)


def test_scoring_peak_memory_per_token_is_bounded():
    model = LogBilinear(16, np.ones(1000) / 1000)
    examples = np.random.default_rng(5).integers(0, 1000, (3, 200_000))
    tracemalloc.start()
    try:
        log_lifts = model.log_lifts(examples)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * len(log_lifts) * model.weights[0].nbytes
    assert log_lifts[::1000] == pytest.approx(
        model.log_lifts(examples[:, ::1000]), abs=1e-5
    )


def test_training_coalesces_small_partitions_and_uses_all_documents(spark, monkeypatch):
    round_dfs = []
    monkeypatch.setattr(
        language_model, "_train_round", lambda df, *_: round_dfs.append(df)
    )
    rows = [(i, f"w{i % 40} text{i}") for i in range(200)]
    train_language_model(
        make_documents_df(spark, rows).repartition(24), SMALL_ARCHITECTURE
    )
    assert [df.rdd.getNumPartitions() for df in round_dfs] == [
        spark.sparkContext.defaultParallelism
    ] * 2
    assert sorted(
        text for df in round_dfs for (text,) in collect_sorted_rows(df)
    ) == sorted(text for _, text in rows)


def test_context_does_not_cross_document_boundaries():
    model = LogBilinear(SMALL_ARCHITECTURE.dimensions, np.ones(24) / 24)
    assert model.examples(
        np.array([5, 15, 20, 7]), np.array([0, 3, 3, 4])
    ).tolist() == [
        [5, 15, 20, END, END, 7, END],
        [END, 5, 15, 20, END, END, 7],
        [END, END, 5, 15, END, END, END],
    ]


def test_learns_order_of_rare_words_in_large_vocabulary(spark):
    # Synthetic corpus of filler words and a less frequent phrase.
    rng = random.Random(7)
    fillers = [f"filler{i}" for i in range(17_000)]
    phrase = [f"rare{i}" for i in range(7)] + ["long" * 20]
    texts = [" ".join(rng.sample(fillers, len(fillers))) for _ in range(41)]
    texts += [" ".join([f"once{i}", *phrase]) for i in range(40)]
    model = train_language_model(make_documents_df(spark, list(enumerate(texts))))
    eval_rows = [
        (0, " ".join(phrase)),
        (1, " ".join([*phrase[:2], *phrase[-3:1:-1], *phrase[-2:]])),
    ]
    (_, in_order_score), (_, reordered_score) = collect_sorted_rows(
        model.score(make_documents_df(spark, eval_rows)), "doc_id", "score"
    )
    assert in_order_score > reordered_score + 0.1
    assert set(model.vocabulary.to_pylist()) == {*fillers, *phrase}


def test_unigram_scores_are_exact_with_in_memory_and_joined_counts(spark, as_if_huge):
    rows = make_edge_case_rows()
    model = train_language_model(
        make_documents_df(spark, rows[::2]), SMALL_ARCHITECTURE, listed_words=40
    )
    scores = collect_sorted_rows(model.score(make_documents_df(spark, rows)))
    assert_close(
        [row[:-1] for row in scores],
        sort_rows(reference_unigram_scores(rows[::2], rows)),
    )
    assert all(-math.inf < score < 0 for *_, score in scores)


def test_frequent_oversized_word_does_not_skew_lookup_join(
    spark, as_if_huge, monkeypatch
):
    lookups_per_task = []

    def spy_on_join(*args):
        joined_df = join_by_block(*args)
        partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            F.sum(size("rows"))
        )
        lookups_per_task.extend(count for _, count in partition_counts_df.collect())
        return joined_df

    monkeypatch.setattr(language_model, "join_by_block", spy_on_join)
    rows = [(i, f"page {i} {'footer' * 20}") for i in range(1200)]
    model = train_language_model(make_documents_df(spark, rows), SMALL_ARCHITECTURE)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        scores = collect_sorted_rows(model.score(make_documents_df(spark, rows)))
    assert_close(
        [row[:-1] for row in scores], list(reference_unigram_scores(rows, rows))
    )
    assert sum(lookups_per_task) == len(rows) and max(lookups_per_task) < 0.6 * len(
        rows
    )


def test_learns_word_order(spark):
    rng = random.Random(6)

    def generate_cyclic_words():
        start = rng.randrange(12)
        return [f"w{(start + step) % 12}" for step in range(60)]

    training_df = make_documents_df(
        spark, [(i, " ".join(generate_cyclic_words() + [str(i)])) for i in range(300)]
    )
    model = train_language_model(
        training_df,
        SMALL_ARCHITECTURE,
        TrainingConfig(batch_tokens=64, learning_rate=0.3),
    )
    words = generate_cyclic_words()
    eval_rows = [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    (_, unigram_score, in_order_score), (_, _, shuffled_score) = collect_sorted_rows(
        model.score(make_documents_df(spark, eval_rows)),
        "doc_id",
        "unigram_score",
        "score",
    )
    assert in_order_score > unigram_score / 2 and unigram_score > shuffled_score


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_ARCHITECTURE)
    assert collect_sorted_rows(model.score(make_documents_df(spark, []))) == []
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "two words"), (2, None)]))
    ) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]


def test_job_counts_only_training_split_and_beats_baseline_on_holdout(
    spark, small_dir, small_corpus
):
    training_rows = [row for row in small_corpus if zlib.crc32(b"%d" % row[0]) % 7 != 2]
    scores_df = language_model_scores(spark, small_dir)
    unigram_rows = collect_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert_close(
        unigram_rows, list(reference_unigram_scores(training_rows, small_corpus))
    )

    train_tokens, baseline_scores, model_scores = zip(
        *collect_sorted_rows(
            scores_df.filter("held_out"), "train_tokens", "base_score", "score"
        )
    )
    assert len(model_scores) == len(small_corpus) - len(training_rows)
    assert set(train_tokens) == {
        sum(len(split_words(text)) + 1 for _, text in training_rows)
    }
    assert sum(model_scores) > sum(baseline_scores)
