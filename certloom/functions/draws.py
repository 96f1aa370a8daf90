"""Deterministic sampling based on a hash of the row key, stable across retries and repartitioning."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

from certloom.functions.text import string_array

_FRACTION_BITS = 53


def random_uniform(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(seed), lit(salt), *key_columns)
    return shiftrightunsigned(key_hash, 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def random_choice(uniform_sample: Column, values: Sequence[str]) -> Column:
    """Select one of `values` with equal probability, given a uniform sample in [0, 1)."""
    return string_array(values)[(uniform_sample * len(values)).cast("int")]


def weighted_choice(uniform_sample: Column, weights: Mapping[str, int]) -> Column:
    """Select a key with probability proportional to its weight, given a uniform sample in [0, 1)."""
    scaled = uniform_sample * sum(weights.values())
    return coalesce(
        *(
            when(scaled < bound, value)
            for value, bound in zip(weights, accumulate(weights.values()))
        )
    )
