"""Deterministic hash-based random sampling.

Each value is derived from a hash of the row's key and a seed. Unlike ``rand``, it does not depend on
partitioning or row order, so results are stable across task retries, queries and reruns.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

Key = Sequence[Column | str]


def _hash_key(key: Key, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *key)


def uniform(key: Key, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(_hash_key(key, seed), 11) / float(2**53)


def uniform_int(key: Key, low: int, high: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return F.pmod(_hash_key(key, seed), high - low + 1) + low


def weighted_choice(
    key: Key, weights: Mapping[str | int, float], seed: int = DEFAULT_SEED
) -> Column:
    """Sample a key from ``weights`` with probability proportional to its weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"weights must not be negative, and one must be positive: {dict(weights)}"
        )
    sample = uniform(key, seed) * total_weight
    positive_weights = {
        outcome: weight for outcome, weight in weights.items() if weight > 0
    }
    *outcomes, last_outcome = positive_weights
    cases = [
        F.when(sample < bound, outcome)
        for outcome, bound in zip(outcomes, accumulate(positive_weights.values()))
    ]
    return F.coalesce(*cases, F.lit(last_outcome))
