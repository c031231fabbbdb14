"""Randomness as a hash of a seed and a key.

A draw then depends neither on row order nor on partitioning, and a task that runs again after
an executor is lost draws the same numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5, shiftrightunsigned, xxhash64

from wardlens.schema import SEED


def seeded_md5(key: str, seed: int = SEED) -> Column:
    """The hexadecimal MD5 of ``<seed>:<key>``, which other tools can reproduce."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def uniform_draw(key: str, purpose: str, seed: int = SEED) -> Column:
    """A number in [0, 1) for each key; draws for different purposes are independent."""
    bits = shiftrightunsigned(xxhash64(lit(seed), lit(purpose), key), 11)
    return bits / float(2**53)


def splitmix64(keys: np.ndarray, salt: int) -> np.ndarray:
    """64 well-mixed bits for each integer key, inside a task (the SplitMix64 finalizer)."""
    bits = keys.astype(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def poisson_draws(keys: np.ndarray, means: np.ndarray, salt: int) -> np.ndarray:
    """A Poisson count for each integer key, inside a task. The means take few different values."""
    uniform = splitmix64(keys, salt) / 2.0**64
    others = np.flatnonzero(means != 1)
    draws = _poisson_quantiles(1, uniform)
    other_means = means[others]
    for mean in np.unique(other_means).tolist():
        own = others[other_means == mean]
        draws[own] = _poisson_quantiles(mean, uniform[own])
    return draws


def _poisson_quantiles(mean: int, shares: np.ndarray) -> np.ndarray:
    reach = 9 * math.sqrt(mean) + 9
    counts = np.arange(max(int(mean - reach), 0), int(mean + reach))
    log_chances = np.log(mean / np.maximum(counts, 1)).cumsum()
    cumulative = np.exp(log_chances - log_chances.max()).cumsum()
    return counts[0] + np.searchsorted(cumulative / cumulative[-1], shares)
