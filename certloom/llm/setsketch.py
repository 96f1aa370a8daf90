"""SetSketch (Ertl, VLDB 2021): a mergeable, locality-sensitive sketch of a set.

Each element draws an exponentially distributed value per register. The register keeps the minimum,
quantized on a logarithmic scale as floor(1 - log_b(x)) in 16 bits. The sketch of a union is the element-wise
maximum of the sketches. Registers collide with probability at least the sets' Jaccard similarity, so
*bands* of registers can serve as locality-sensitive hashing (LSH) keys for finding candidate pairs.
"""

import math

import numpy as np

from certloom.llm.batches import offsets_to_row_indices
from certloom.llm.shingles import mix64
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

# Logarithm base, exponential rate and maximum register value: the paper's parameters for 2-byte registers.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
# Reject a similarity when twice the log-likelihood ratio reaches this. The false rejection rate is 1 in 10^8 pairs.
_REJECTION_THRESHOLD = 32.0
_MAX_BANDS = 64
_MAX_BAND_WIDTH = 6
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the LSH band count and width that give a false negative rate of at most `miss_rate` at `similarity`."""
    for band_width in range(_MAX_BAND_WIDTH, 0, -1):
        n_bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_width)))
            if similarity < 1
            else 1
        )
        if n_bands <= _MAX_BANDS:
            break
    return n_bands, band_width


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Build one row of registers per set in a ragged array of 64-bit hashes. Empty sets produce all zeros.

    Each element generates ascending values with exponential spacings and assigns each to a random register.
    It stops once its value cannot lower any register's minimum, so most elements of a large set need one draw.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf, np.float32)
    set_indices = offsets_to_row_indices(offsets)
    last_values = np.zeros(len(elements), np.float32)
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + max(1, n_drawn // 3), dtype=np.uint64)
        hash_halves = mix64(elements + draws[:, None] * _GOLDEN_RATIO).view(np.uint32)
        spacings = -np.log1p((hash_halves[:, 0::2] + 0.5) * -(2.0**-32)).astype(
            np.float32
        )
        values = last_values + spacings.cumsum(axis=0)
        registers = set_indices * n_registers + (
            hash_halves[:, 1::2].astype(np.int64) * n_registers >> 32
        )
        np.minimum.at(minima.reshape(-1), registers.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_values = values[-1][active]
        n_drawn += len(draws)
    quantized = np.floor(
        1 - np.log(minima.astype(np.float64) / (RATE * n_registers)) / math.log(BASE)
    )
    return quantized.clip(0, LARGEST).astype("<u2")


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Estimates the Jaccard similarity J of pairs of sets from their sketches and known sizes.

    Let u and v be the left and right sizes as fractions of their sum. The left register is greater with
    probability u - vJ, the right with probability v - uJ, and they are equal with probability J.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self.greater = (left > right).sum(axis=-1, dtype=np.int32)
        self.less = (left < right).sum(axis=-1, dtype=np.int32)
        self.equal = left.shape[-1] - self.greater - self.less
        self.u = left_size / (left_size + right_size)
        self.v = right_size / (left_size + right_size)

    def most_likely(self) -> np.ndarray:
        """Return the maximum likelihood estimate of J, which is the smaller root of a quadratic."""
        n_registers = self.greater + self.less + self.equal
        product = self.u * self.v
        linear_coeff = self.u**2 * (self.equal + self.less) + self.v**2 * (
            self.equal + self.greater
        )
        sqrt_discriminant = np.sqrt(
            np.maximum(linear_coeff**2 - 4 * n_registers * self.equal * product**2, 0)
        )
        return (linear_coeff - sqrt_discriminant) / (2 * n_registers * product)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity`, up to an additive constant."""
        probs = (self.u - self.v * similarity, self.v - self.u * similarity, similarity)
        counts = (self.greater, self.less, self.equal)
        return sum(
            count * np.log(np.maximum(prob, 1e-12))
            for count, prob in zip(counts, probs)
        )

    def may_reach(self, min_similarity: float) -> np.ndarray:
        """Return True where the likelihood-ratio test cannot reject J >= `min_similarity`."""
        mle = self.most_likely()
        return (mle >= min_similarity) | (
            2 * (self.log_likelihood(mle) - self.log_likelihood(min_similarity))
            < _REJECTION_THRESHOLD
        )
