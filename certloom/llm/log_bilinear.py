"""A class-factored log-bilinear model in NumPy that predicts a token from the previous two.

Each token has its own context and target embedding. Each context embedding is multiplied by its position
matrix, and the results are summed to form the prediction. The next token's probability factors into two
softmaxes: one over the classes, and one over the tokens in its class. In both, an outcome's probability is
proportional to its unigram prior * exp(target[outcome] . prediction). An exact normalizer therefore needs
only about sqrt(vocabulary size) terms, and is computed for the contexts that occur.
"""

from typing import NamedTuple

import numpy as np

from certloom.llm.batches import lengths_to_offsets, offsets_to_row_indices
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

# Token IDs for out-of-vocabulary words and end of text. END also pads the context at the start of a text.
RARE, END = 0, 1
_TOKEN_NOISE_GROUP_SIZE = 64
# Smaller, because most classes have only a few tokens per batch.
_IN_CLASS_NOISE_GROUP_SIZE = 16
_TERMS_PER_MATMUL = 1 << 16
_TOKENS_PER_LOOKUP = 1 << 13


class Architecture(NamedTuple):
    """The minimum training count for a word to enter the vocabulary, and the embedding size."""

    min_count: int = 5
    dimensions: int = 16


class LogBilinear:
    """Model parameters, stored as views into one `weights` matrix (a vector per row) so replicas are easy to merge.

    Outcomes are indexed with tokens first, then classes. Softmax k covers the outcomes from `bounds[k]` up to
    `bounds[k + 1]`: the tokens of class k or, for the last softmax, all classes.
    """

    def __init__(
        self, dimensions: int, unigram: np.ndarray, weights: np.ndarray | None = None
    ):
        self.dimensions = dimensions
        self.unigram = unigram
        class_offsets = _compute_class_offsets(unigram)
        self.n_classes = len(class_offsets)
        self.bounds = np.append(
            class_offsets, [len(unigram), len(unigram) + self.n_classes]
        )
        self.class_of = offsets_to_row_indices(self.bounds[:-1]).astype(np.int32)
        class_priors = np.add.reduceat(unigram, class_offsets)
        self.shares = np.append(
            unigram / class_priors[self.class_of], class_priors
        ).astype(np.float32)
        if weights is None:
            shape = (len(self.shares) + len(unigram) + 2 * dimensions, dimensions)
            weights = np.random.default_rng(0).standard_normal(shape, np.float32)
            weights *= 0.05
            weights[-2 * dimensions :] = np.vstack(
                [np.eye(dimensions), np.eye(dimensions)[::-1] / 2]
            )
        self.weights = weights
        self.targets, self.contexts, positions = np.split(
            weights, [len(self.shares), -2 * dimensions]
        )
        self.positions = positions.reshape(2, dimensions, dimensions)

    def examples(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append END to each text in a ragged array, and stack the tokens with those one and two positions earlier."""
        tokens = np.insert(tokens, offsets[1:], END)
        prev1 = np.roll(tokens, 1)
        prev2 = np.where(prev1 == END, END, np.roll(prev1, 1))
        return np.stack([tokens, prev1, prev2])

    def predictions(self, context_vectors: np.ndarray) -> np.ndarray:
        """Return the predicted vector for each pair of context embeddings."""
        return np.add(*(context_vectors @ self.positions))

    def log_lifts(self, examples: np.ndarray) -> np.ndarray:
        """Return the log ratio of each token's normalized conditional probability to its unigram probability."""
        order = np.argsort(examples[0])
        examples = examples.take(order, axis=1)
        classes = self.class_of[examples[0]]
        predicted, logits = self._predictions_and_fits(examples, classes)
        logits = logits - self._log_normalizers(self.n_classes, predicted)
        offsets = lengths_to_offsets(np.bincount(classes))
        for class_id in np.flatnonzero(np.diff(offsets)):
            members = slice(offsets[class_id], offsets[class_id + 1])
            logits[members] -= self._log_normalizers(class_id, predicted[members])
        log_ratios = np.empty(len(order))
        log_ratios[order] = logits
        return log_ratios

    def _predictions_and_fits(
        self, examples: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's predicted vector and summed token and class logits, copying only a chunk at a time."""
        predicted = np.empty((len(classes), self.dimensions), np.float32)
        logits = np.empty(len(classes), np.float32)
        for start in range(0, len(classes), _TOKENS_PER_LOOKUP):
            chunk = slice(start, start + _TOKENS_PER_LOOKUP)
            predicted[chunk] = self.predictions(
                self.contexts.take(examples[1:, chunk], axis=0)
            )
            targets = self.targets.take(examples[0, chunk], axis=0)
            targets += self.targets.take(len(self.unigram) + classes[chunk], axis=0)
            logits[chunk] = np.einsum("td,td->t", predicted[chunk], targets)
        return predicted, logits

    def _log_normalizers(self, softmax_id: int, predicted: np.ndarray) -> np.ndarray:
        """Return the log normalizer of the given softmax for each prediction."""
        outcomes = slice(self.bounds[softmax_id], self.bounds[softmax_id + 1])
        targets = self.targets[outcomes].T
        priors = self.shares[outcomes]
        targets_base2 = np.multiply(targets, np.float32(np.log2(np.e)), order="C")
        sums = np.empty(len(predicted))
        step = -(-_TERMS_PER_MATMUL // len(priors))
        with np.errstate(all="ignore"):
            for start in range(0, len(predicted), step):
                terms = predicted[start : start + step] @ targets_base2
                sums[start : start + step] = np.exp2(terms, out=terms) @ priors
            log_sums = np.log(sums)
            # Recompute in log space when a sum is close to float32 overflow or underflow.
            for row in np.flatnonzero(~(np.abs(log_sums) < 70)):
                log_sums[row] = np.logaddexp.reduce(
                    predicted[row] @ targets + np.log(priors, dtype=np.float64)
                )
        return log_sums


class NoiseContrastiveTrainer:
    """Trains a model with noise-contrastive estimation (NCE), drawing `noise` samples per softmax from the unigram prior.

    NCE needs no normalizer. Adjacent examples share noise samples, which reduces a step to a few batched
    matrix products. Updates use sparse Adagrad, with one learning rate per vector.
    """

    def __init__(
        self, model: LogBilinear, seed: list[int], noise: int, learning_rate: float
    ):
        self.model = model
        self.noise = noise
        self.learning_rate = learning_rate
        self.random = np.random.default_rng(seed)
        self.cumulative = np.append(0, np.cumsum(model.shares, dtype=np.float64))
        self.squares = np.ones(len(model.weights), np.float32)

    def train(self, examples: np.ndarray, batch_tokens: int) -> None:
        """Run one pass over the examples. Batches are strided so that each spans many texts."""
        weights = self.model.weights
        n_batches = -(-examples.shape[1] // batch_tokens)
        for batch_index in range(n_batches):
            rows, gradient = self._gradient(examples[:, batch_index::n_batches].copy())
            sq_grads = (
                self.squares[rows]
                + np.einsum("vd,vd->v", gradient, gradient) / gradient.shape[1]
            )
            self.squares[rows] = sq_grads
            weights[rows] = (
                weights.take(rows, axis=0)
                + gradient * (self.learning_rate / np.sqrt(sq_grads))[:, None]
            )

    def _gradient(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the weight rows used by these examples, and the gradient of each."""
        model = self.model
        examples = examples.take(np.argsort(examples[0], kind="stable"), axis=1)
        tokens = examples[0]
        contexts = model.contexts.take(examples[1:], axis=0)
        classes = model.class_of[tokens]
        predicted = model.predictions(contexts)
        class_softmax_ids = np.full_like(classes, model.n_classes)
        class_pred_grads, class_rows, class_grads = self._contrast(
            class_softmax_ids,
            len(model.unigram) + classes,
            predicted,
            _TOKEN_NOISE_GROUP_SIZE,
        )
        token_pred_grads, token_rows, token_grads = self._contrast(
            classes, tokens, predicted, _IN_CLASS_NOISE_GROUP_SIZE
        )
        pred_grads = class_pred_grads + token_pred_grads
        context_grads = pred_grads @ model.positions.transpose(0, 2, 1)
        position_grads = contexts.transpose(0, 2, 1) @ pred_grads
        position_rows = np.arange(
            len(model.weights) - 2 * model.dimensions, len(model.weights)
        )
        return sum_by_row(
            np.concatenate(
                [
                    *class_rows,
                    *token_rows,
                    *(len(model.targets) + examples[1:]),
                    position_rows,
                ]
            ),
            np.concatenate(
                [*class_grads, *token_grads, *context_grads, *position_grads]
            ),
        )

    def _contrast(
        self,
        softmax_ids: np.ndarray,
        outcomes: np.ndarray,
        predicted: np.ndarray,
        group_size: int,
    ) -> tuple:
        """Return prediction gradients, true and noise target rows, and their gradients. `softmax_ids` must be sorted."""
        targets = self.model.targets
        dimensions = self.model.dimensions
        sizes = np.bincount(softmax_ids)
        n_groups = -(-sizes // group_size)
        padded_indices = (
            np.arange(len(softmax_ids))
            + lengths_to_offsets(n_groups * group_size - sizes)[softmax_ids]
        )
        grouped = np.zeros((n_groups.sum(), group_size, dimensions), np.float32)
        grouped.reshape(-1, dimensions)[padded_indices] = predicted
        noise = self._draw(offsets_to_row_indices(lengths_to_offsets(n_groups)))

        positives = targets.take(outcomes, axis=0)
        negatives = targets.take(noise, axis=0)
        pos_errors = (
            1 - self._judged_real(np.einsum("td,td->t", predicted, positives))[:, None]
        )
        neg_errors = -self._judged_real(grouped @ negatives.transpose(0, 2, 1))
        pred_grads = pos_errors * positives + (neg_errors @ negatives).reshape(
            -1, dimensions
        ).take(padded_indices, axis=0)
        noise_grads = (neg_errors.transpose(0, 2, 1) @ grouped).reshape(-1, dimensions)
        return (
            pred_grads,
            (outcomes, noise.ravel()),
            (pos_errors * predicted, noise_grads),
        )

    def _draw(self, softmax_ids: np.ndarray) -> np.ndarray:
        start = self.model.bounds[softmax_ids, None]
        end = self.model.bounds[softmax_ids + 1, None]
        samples = self.random.uniform(
            self.cumulative[start], self.cumulative[end], (len(softmax_ids), self.noise)
        )
        return (np.searchsorted(self.cumulative, samples, side="right") - 1).clip(
            start, end - 1
        )

    def _judged_real(self, logits: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * (logits - np.float32(np.log(self.noise))))


def sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and the sum of the vectors for each."""
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    width = vectors.shape[1]
    sums = np.zeros(len(unique_rows) * width, np.float32)
    np.add.at(
        sums, (inverse[:, None] * width + np.arange(width)).ravel(), vectors.ravel()
    )
    return unique_rows, sums.reshape(-1, width)


def _compute_class_offsets(unigram: np.ndarray) -> np.ndarray:
    """Return start offsets of classes whose sqrt probabilities sum to about one, roughly minimizing terms per token."""
    sqrt_probs = np.sqrt(unigram)
    starts = np.flatnonzero(
        np.diff(np.floor(np.cumsum(sqrt_probs) - sqrt_probs), prepend=-1)
    )
    return starts[(starts == 0) | (unigram[starts] > 0)]
