"""Text scoring with a log-bilinear language model trained on a full corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. Token
counts are exact, and every token is used for training: in each round, every task trains a replica on its
shard of the texts, and the replicas are merged vector by vector.

Every word that meets a minimum count gets its own token, as a target and in both context positions. The
network therefore grows with the corpus, and each worker holds a full copy. All other words map to a single
token whose probability is split by add-one smoothed counts, so probabilities sum to one over the known words
plus one unknown. Counts of the most frequent (*listed*) words are broadcast; the rest stay in a table and
are joined. That join is salted for unlisted words that are still frequent, such as a long URL in every
page's footer.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from certloom.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    to_list_array,
    to_python_list,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    split_words,
    text_or_empty,
)
from certloom.llm.corpus_statistics import count_words, get_top_words
from certloom.llm.joins import get_max_salts
from certloom.llm.log_bilinear import (
    END,
    RARE,
    Architecture,
    LogBilinear,
    NoiseContrastiveTrainer,
    sum_by_row,
)
from certloom.llm.workers import WorkerSingleton
from certloom.operators.blocks import BLOCK_COLUMN
from certloom.operators.joins import join_by_block
from certloom.operators.tuning import session_settings
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

MAX_BROADCAST_WORDS = 1 << 19
_TOKENS_PER_MATMUL = 1 << 18
_VECTORS_PER_BLOCK = 1 << 11
_REPLICAS_PER_GROUP = 256
_TOKENS_PER_SENT_VECTOR = 8
# Use small input batches in tasks that hold the network in memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
# The updated rows of one weight block, each with its weighted delta followed by its accumulated squared gradients.
_DELTAS_SCHEMA = "part bigint, block bigint, rows binary, changes binary"
# An unlisted word with more occurrences than this in one batch is treated as a skewed join key.
_MAX_RARE_OCCURRENCES = 8
# Each row holds either a text's statistics, or an unlisted word and the row ID of each occurrence in a batch.
_SCORES_SCHEMA = "row bigint, n_tokens bigint, n_known bigint, log_counts double, log_lift double, word string, rows array<bigint>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch is one full pass, split into `rounds` that each end with a replica merge."""

    epochs: int = 1
    rounds: int = 2
    batch_tokens: int = 8192
    noise_tokens: int = 8
    learning_rate: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: all word counts, the most frequent words (`listed`), and the network with its vocabulary."""

    counts: DataFrame
    listed: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int
    vocabulary: pa.Array
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's doc_id, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

        `score` comes from the full model, and `unigram_score` from add-one smoothed counts alone. There is
        one output row per input row, including duplicates and null IDs. A null or empty text is scored as
        just the end token, and long texts are not truncated.
        """
        network, n_texts = self.network, self.n_texts
        state = (network.dimensions, network.unigram, network.weights)
        scorer = WorkerSingleton(
            documents.sparkSession,
            _Scorer,
            self.listed,
            n_texts,
            self.vocabulary,
            state,
        )
        df = documents.select(
            monotonically_increasing_id().alias("row"), "doc_id", text_or_empty()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield from scorer.get()(batch).to_batches()

        with session_settings(documents.sparkSession, _SMALL_BATCH_CONF):
            scored = materialize(
                df.mapInArrow(
                    score_batches,
                    f"doc_id {dict(df.dtypes)['doc_id']}, {_SCORES_SCHEMA}",
                ),
                "scores",
            )
        unlisted_stats = (
            _join_word_counts(
                scored.select("word", "rows").dropna(subset="word"), self.counts
            )
            .select(explode("rows").alias("row"), "count")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                F.sum(log1p("count")).alias("more_log_counts"),
            )
        )
        text_stats = scored.filter(col("row").isNotNull()).join(
            unlisted_stats, "row", "left"
        )
        log_total = math.log(self.n_tokens + self.n_distinct + 1)
        log_unigram = (
            col("log_counts")
            + zeroifnull("more_log_counts")
            - col("n_tokens") * log_total
        )
        return text_stats.select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("more_known")).alias("n_known"),
            (log_unigram / math.log(10)).alias("unigram_score"),
            ((log_unigram + col("log_lift")) / math.log(10)).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    listed_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Count words and train a model on every row, including duplicates. Null text is treated as empty.

    A model trained on empty input has only the unknown token and scores every text as 0.
    """
    texts = documents.select(text_or_empty())
    counts = count_words(texts, _split_lowercase_words)
    top_words = get_top_words(counts, listed_words).combine_chunks()
    n_texts = texts.count()
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    n_tokens = n_words + n_texts
    n_distinct = n_distinct + (n_texts > 0)

    vocabulary, word_counts = _build_vocabulary(counts, architecture.min_count)
    token_counts = np.append(n_texts, word_counts)
    unigram = np.append(
        0, (token_counts + 1) * (token_counts > 0) / (n_tokens + n_distinct + 1)
    )
    unigram[RARE] = 1 - unigram.sum()
    network = LogBilinear(architecture.dimensions, unigram)
    if n_texts:
        max_replicas = _get_max_replicas(
            texts, n_tokens // training.rounds, len(network.weights)
        )
        for round_index in range(training.epochs * training.rounds):
            shard = texts.filter(
                pmod(xxhash64("text"), lit(training.rounds))
                == round_index % training.rounds
            )
            with session_settings(texts.sparkSession, _SMALL_BATCH_CONF):
                _train_round(
                    shard.coalesce(max_replicas),
                    network,
                    vocabulary,
                    training,
                    round_index,
                )
    else:
        network.weights[:] = 0
    return LanguageModel(
        counts, top_words, n_texts, n_tokens, n_distinct, vocabulary, network
    )


def _build_vocabulary(counts: DataFrame, min_count: int) -> tuple[pa.Array, np.ndarray]:
    """Return words meeting `min_count` and their counts, most frequent first, with no cap on number or length."""
    words = counts.filter(col("count") >= min_count).toArrow()
    words = words.sort_by([("count", "descending"), ("word", "ascending")])
    return words["word"].combine_chunks(), words["count"].to_numpy()


def _get_max_replicas(texts: DataFrame, n_tokens: int, n_vectors: int) -> int:
    """Return the maximum number of tasks to use for one training round.

    A replica sends back much of the network no matter how little it reads. To keep shuffle size proportional
    to the corpus, exceed one replica per core only if each still gets several tokens per weight vector.
    """
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        n_tokens // (n_vectors * _TOKENS_PER_SENT_VECTOR),
    )


def _train_round(
    texts: DataFrame,
    network: LogBilinear,
    vocabulary: pa.Array,
    training: TrainingConfig,
    number: int,
) -> None:
    """Train one replica per partition and apply their deltas to the network. Only updated vectors are shuffled.

    Each vector is updated by sum((1 + s) * delta) / (1 + sum(s)), where s is a replica's accumulated squared
    gradients. This averages the deltas for frequent words and sums them for rare words, so each occurrence
    of a rare word contributes fully regardless of the number of tasks.
    """
    dimensions = network.dimensions
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        (vocabulary, network.unigram, network.weights)
    )

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (vocab, unigram, weights), partition_id = (
            broadcast_state.value,
            TaskContext.get().partitionId(),
        )
        replica = LogBilinear(dimensions, unigram, weights.copy())
        trainer = NoiseContrastiveTrainer(
            replica,
            [number, partition_id],
            training.noise_tokens,
            training.learning_rate,
        )
        for batch in slice_batches(batches):
            trainer.train(
                _build_examples(replica, _split_lowercase_words(batch["text"]), vocab),
                training.batch_tokens,
            )
        for start in range(0, len(weights), _VECTORS_PER_BLOCK):
            block = slice(start, start + _VECTORS_PER_BLOCK)
            delta = replica.weights[block] - weights[block]
            if len(rows := np.flatnonzero(delta.any(axis=1))):
                sq_grads = trainer.squares[start + rows, None]
                yield _serialize_deltas(
                    partition_id,
                    start,
                    start + rows,
                    np.hstack([delta[rows] * sq_grads, sq_grads - 1]),
                )

    def sum_deltas(group: pa.Table) -> pa.Table:
        rows, changes = (
            b"".join(to_python_list(column))
            for column in group.sort_by("part").select(["rows", "changes"])
        )
        sums = sum_by_row(*_deserialize_deltas(rows, changes))
        return pa.table(
            _serialize_deltas(
                group["parent"][0].as_py(), group["block"][0].as_py(), *sums
            )
        )

    deltas = texts.mapInArrow(train_replica, _DELTAS_SCHEMA)
    n_parts = texts.rdd.getNumPartitions()
    while n_parts > 1:
        parent = floor(col("part") / _REPLICAS_PER_GROUP)
        deltas = (
            deltas.withColumn("parent", parent)
            .groupBy("parent", "block")
            .applyInArrow(sum_deltas, _DELTAS_SCHEMA)
        )
        n_parts = -(-n_parts // _REPLICAS_PER_GROUP)
    for serialized in materialize(
        deltas.select("rows", "changes"), "weight-changes"
    ).toLocalIterator():
        rows, changes = _deserialize_deltas(*serialized)
        network.weights[rows] += changes[:, :-1] / (1 + changes[:, -1:])
    broadcast_state.destroy()


def _serialize_deltas(
    part: int, block: int, rows: np.ndarray, changes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "part": [part],
            "block": [block],
            "rows": [rows.tobytes()],
            "changes": [changes.tobytes()],
        }
    )


def _deserialize_deltas(rows: bytes, changes: bytes) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.frombuffer(rows, np.int64)
    return row_indices, np.frombuffer(changes, np.float32).reshape(len(row_indices), -1)


def _join_word_counts(occurrences: DataFrame, counts: DataFrame) -> DataFrame:
    """Join per-batch word occurrences to their training counts, salting frequent words to avoid skew."""
    salt = pmod(xxhash64(col("rows")[0]), lit(get_max_salts(occurrences.sparkSession)))
    salted = occurrences.withColumn(
        BLOCK_COLUMN, when(size("rows") > _MAX_RARE_OCCURRENCES, salt).otherwise(0)
    )
    return join_by_block(salted, counts, ["word"])


def _split_lowercase_words(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts))


def _lookup_word_ranks(words: EncodedWords, ranked_words: pa.Array) -> np.ndarray:
    """Return each distinct word's index in `ranked_words`, or -1 if it is missing."""
    codes = pc.index_in(ranked_words, value_set=words.distinct)
    ranks = np.full(len(words.distinct), -1, np.int32)
    ranks[codes.drop_null().to_numpy()] = pc.indices_nonzero(
        codes.is_valid()
    ).to_numpy()
    return ranks


def _build_examples(
    network: LogBilinear, words: EncodedWords, vocabulary: pa.Array
) -> np.ndarray:
    ranks = _lookup_word_ranks(words, vocabulary)
    return network.examples(
        np.where(ranks < 0, RARE, ranks + END + 1)[words.codes], words.offsets
    )


class _Scorer:
    """Computes partial scores for a batch from the broadcast counts, and emits unlisted words for a later join."""

    def __init__(
        self,
        top_words: pa.Table,
        n_texts: int,
        vocabulary: pa.Array,
        network_state: tuple,
    ):
        self.listed = top_words["word"].combine_chunks()
        self.vocabulary = vocabulary
        self.log_counts = np.log1p(np.append(top_words["count"].to_numpy(), 0))
        self.n_texts = n_texts
        self.network = LogBilinear(*network_state)

    def __call__(self, batch: pa.RecordBatch) -> pa.Table:
        words = _split_lowercase_words(batch["text"])
        ranks = _lookup_word_ranks(words, self.listed)
        text_indices = offsets_to_row_indices(words.offsets)
        examples = _build_examples(self.network, words, self.vocabulary)
        chunks = np.array_split(
            examples, -(-examples.shape[1] // _TOKENS_PER_MATMUL), axis=1
        )
        log_lifts = np.concatenate([self.network.log_lifts(chunk) for chunk in chunks])

        unlisted = np.flatnonzero((ranks < 0)[words.codes])
        unlisted = unlisted[np.argsort(words.codes[unlisted])]
        codes, n_occurrences = np.unique(words.codes[unlisted], return_counts=True)
        n_words = np.diff(words.offsets)
        log_counts = np.bincount(
            text_indices, self.log_counts[ranks][words.codes], len(batch)
        )
        text_stats = {
            "doc_id": batch["doc_id"],
            "row": batch["row"],
            "n_tokens": n_words + 1,
            "n_known": n_words
            - np.bincount(text_indices[unlisted], minlength=len(batch))
            + (self.n_texts > 0),
            "log_counts": log_counts + math.log1p(self.n_texts),
            "log_lift": np.add.reduceat(
                log_lifts, words.offsets[:-1] + np.arange(len(batch))
            ),
        }
        rows = to_list_array(
            batch["row"].take(text_indices[unlisted]), lengths_to_offsets(n_occurrences)
        )
        occurrences = {"word": words.distinct.take(codes), "rows": rows}
        return pa.concat_tables(
            [pa.table(text_stats), pa.table(occurrences)], promote_options="default"
        )
