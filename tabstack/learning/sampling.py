"""Deterministic row sampling from aggregated counts.

Each draw is a function of a 64-bit key derived from the seed, tree, pattern and label, so samples
do not depend on how the patterns are partitioned across tasks.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tabstack.hashing import mix64

_KEY_STEP = 0x9E3779B97F4A7C15
_MIN_MEAN_FOR_REJECTION = 64
_TABLE_BITS = 40
_LOG_FACTORIALS = np.array([math.lgamma(n + 1) for n in range(64)])

# Tail probabilities P(X >= k) for X ~ Poisson(1) and k = 0, 1, 2, ...
_POISSON_TAIL = np.cumsum(
    [math.exp(-1) / math.factorial(n) for n in range(40, -1, -1)]
)[::-1]


def make_sampling_keys(
    values: np.ndarray, seed: int, trees: Sequence[int]
) -> np.ndarray:
    """Return sampling keys shaped [label, tree, pattern] for a [feature, pattern] array."""
    keys = _derived(np.full(values.shape[1], seed, np.uint64), 0)
    for feature_values in values:
        keys = mix64(keys + feature_values.view(np.uint64))
    stream_ids = 2 * np.array(trees, np.uint64) + np.array([[1], [2]], np.uint64)
    return mix64(keys + mix64(stream_ids)[:, :, None])


def binomial(n: np.ndarray, p: float, keys: np.ndarray) -> np.ndarray:
    """Draw the number of rows sampled out of n when each is selected with probability p."""
    if p > 0.5:
        return n - binomial(n, 1 - p, keys)
    trials = n.ravel()
    keys = keys.ravel()
    samples = np.zeros(n.size, np.int64)
    mean = trials * p
    inversion_idx = np.flatnonzero((mean > 0) & (mean < _MIN_MEAN_FOR_REJECTION))
    rejection_idx = np.flatnonzero(mean >= _MIN_MEAN_FOR_REJECTION)
    if len(inversion_idx):
        samples[inversion_idx] = _sample_by_inversion(
            trials[inversion_idx], p, keys[inversion_idx]
        )
    samples[rejection_idx] = _sample_by_rejection(
        trials[rejection_idx], p, keys[rejection_idx]
    )
    return samples.reshape(n.shape)


def poisson_bootstrap(n: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample each of n rows Poisson(1) times and return the total and distinct row counts."""
    keys = keys.ravel()
    n_sampled = np.zeros(n.size, np.int64)
    n_distinct = n_active = binomial(n.ravel(), _POISSON_TAIL[1], keys)
    active_idx, k = np.arange(n.size), 1
    while len(active_idx := active_idx[n_active > 0]):
        n_active = n_active[n_active > 0]
        n_sampled[active_idx] += n_active
        p_repeat = _POISSON_TAIL[k + 1] / _POISSON_TAIL[k]
        n_active = binomial(n_active, p_repeat, _derived(keys[active_idx], -k - 1))
        k = k + 1
    return n_sampled.reshape(n.shape), n_distinct.reshape(n.shape)


def _derived(keys: np.ndarray, counter: int) -> np.ndarray:
    return mix64(keys + np.uint64((counter + 1) * _KEY_STEP % 2**64))


def _uniform(keys: np.ndarray, counter: int) -> np.ndarray:
    """Return one uniform draw per key from the open interval (0, 1) for the given counter."""
    return ((_derived(keys, counter) >> 12).view(np.int64) + 0.5) / 2**52


def _sample_by_inversion(trials: np.ndarray, p: float, keys: np.ndarray) -> np.ndarray:
    """Draw binomial samples by inverse transform, with one CDF table per distinct trial count."""
    encoded = pa.array(trials).dictionary_encode()
    n = encoded.dictionary.to_numpy()[:, None]
    row_idx = encoded.indices.to_numpy().astype(np.int64)
    k = np.arange(min(n.max(), 3 * _MIN_MEAN_FOR_REJECTION))
    ratios = np.maximum(n - k, 0) * (p / (1 - p) / (k + 1))
    pmf = np.hstack([np.exp(n * math.log1p(-p)), ratios[:, :-1]]).cumprod(axis=1)
    scaled_cdf = np.where(k < n, np.minimum(pmf.cumsum(axis=1), 1), 1) * 2**_TABLE_BITS
    table = scaled_cdf.astype(np.int64) + (
        np.arange(len(n))[:, None] << _TABLE_BITS + 1
    )
    draws = (_derived(keys, 0) >> 64 - _TABLE_BITS).view(np.int64) + (
        row_idx << _TABLE_BITS + 1
    )
    return np.searchsorted(table.ravel(), draws, "right") - row_idx * len(k)


def _sample_by_rejection(trials: np.ndarray, p: float, keys: np.ndarray) -> np.ndarray:
    """Draw binomial samples by transformed rejection, with constants from Hörmann (1993)."""
    samples = np.zeros(len(trials), np.int64)
    pending = np.arange(len(trials))
    counter = 0
    while len(pending):
        n = trials[pending]
        u = _uniform(keys[pending], counter) - 0.5
        v = _uniform(keys[pending], counter + 1)
        stddev = np.sqrt(n * p * (1 - p))
        us = 0.5 - abs(u)
        b = 1.15 + 2.53 * stddev
        a = -0.0873 + 0.0248 * b + 0.01 * p
        proposal = np.floor((2 * a / us + b) * u + n * p + 0.5)
        k = proposal.clip(0, n)
        mode = np.floor((n + 1) * p)
        log_threshold = np.log(v * (2.83 + 5.1 / b) * stddev / (a / us**2 + b))
        log_pmf_ratio = _log_factorial_ratio(mode, k) + _log_factorial_ratio(
            n - mode, n - k
        )
        log_pmf_ratio += (k - mode) * math.log(p / (1 - p))
        samples[pending] = k
        pending = pending[(k != proposal) | (log_threshold > log_pmf_ratio)]
        counter = counter + 2
    return samples


def _log_factorial_ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ln(a! / b!) by Stirling's series; numerically stable for large, close inputs."""
    leading_term = (a + 0.5) * np.log1p((a - b) / (b + 1)) + (a - b) * (
        np.log(b + 1) - 1
    )
    return leading_term + _stirling_correction(a) - _stirling_correction(b)


def _stirling_correction(n: np.ndarray) -> np.ndarray:
    correction = (1 / 12 - 1 / 360 / (n + 1) ** 2) / (n + 1)
    small_n = n[is_small := n < len(_LOG_FACTORIALS)]
    leading_term = (
        (small_n + 0.5) * np.log(small_n + 1) - (small_n + 1) + math.log(math.tau) / 2
    )
    correction[is_small] = _LOG_FACTORIALS[small_n.astype(int)] - leading_term
    return correction
