"""Document quality classification using only text features.

Word vectors are learned from the whole corpus by random indexing, which needs no labels. A two-layer
network is then trained on the mean-pooled vectors of a bounded sample of labelled documents. Scoring is
a single pass without a shuffle, and the broadcast data has a fixed size of about 8 MB.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from certloom.llm.batches import to_list_array, slice_batches, text_or_empty
from certloom.llm.random_indexing import learn_context_vectors, n_features, mean_pool
from certloom.llm.two_layer_network import Network, fit_network
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_EXAMPLES = 40_000
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Text quality model: broadcast context vectors and a network that scores the mean-pooled vectors."""

    context_vectors: Broadcast
    network: Network

    def score(self, text: str = "text") -> Column:
        """Return the calibrated probability that a text is high quality, using all its words. Null is treated as empty."""
        network = self.network
        return _apply_pooled_udf(
            self.context_vectors,
            text,
            lambda pooled: pa.array(network.probabilities(pooled)),
            "double",
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows scoring at least `threshold`, unchanged. Each row is scored independently on its text only."""
        return documents.filter(self.score() >= threshold)


def train_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Learn word vectors from all documents and train the network on up to `max_examples` rows of `labels`.

    Each label row has a `doc_id` and a `quality`, 1 for good and 0 for bad; other values and null ids are
    ignored. Label rows are deduplicated, and a document with both labels is an example of both classes.
    If all examples share one label, every text gets that label as its score. With no examples, no
    documents are filtered out.
    """
    vectors = documents.sparkSession.sparkContext.broadcast(
        learn_context_vectors(documents)
    )
    labels = labels.select("doc_id", "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    id_hash = xxhash64("doc_id")
    downsampled = labels.filter(
        pmod(id_hash, lit(1 + labels.count() // (4 * max_examples))) == 0
    )
    sample = downsampled.distinct().orderBy(id_hash, "quality").limit(max_examples)

    feature_dim = n_features(vectors.value)
    features = _apply_pooled_udf(
        vectors, "text", _matrix_to_list_array, "array<float>"
    ).alias("features")
    labelled = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = labelled.select(id_hash.alias("draw"), "quality", features).groupBy(
        "draw", "quality"
    )
    examples = examples.agg(F.min("features").alias("features")).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("quality", "ascending")])
    pooled = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, feature_dim)
    )
    return QualityClassifier(
        vectors, fit_network(pooled, examples["quality"].to_numpy())
    )


def _matrix_to_list_array(pooled: np.ndarray) -> pa.Array:
    return to_list_array(pooled.ravel(), np.arange(len(pooled) + 1) * pooled.shape[1])


def _apply_pooled_udf(
    vectors: Broadcast,
    text: str,
    postprocess: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return postprocess(
            np.concatenate(
                [mean_pool(batch["text"], vectors.value) for batch in batches]
            )
        )

    return arrow_udf(process_batch, return_type)(text_or_empty(text))
