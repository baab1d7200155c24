"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from xxhash import xxh64_intdigest

from tabstack.hashing import mix64
from tabstack.llm.batches import Ragged

_SEEDS_PER_TRY = 64


class PerfectHash(NamedTuple):
    """Maps n keys to slots 0 to n - 1 without collisions; other strings get an arbitrary slot.

    A key's hash selects a bucket. A non-negative bucket entry is the seed used to rehash the
    bucket's keys. A negative entry is the bitwise complement of the slot of the bucket's only key.
    """

    entries: np.ndarray

    @classmethod
    def of(cls, keys: Sequence[bytes]) -> "PerfectHash":
        hashes, n = _hash_strings(keys), len(keys)
        if n == 0 or len(np.unique(hashes)) < n:
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        bucket_ids = (hashes % n).astype(np.intp)
        sizes = np.bincount(bucket_ids, minlength=n)
        buckets = list(Ragged.of_lengths(hashes[np.argsort(bucket_ids)], sizes))

        entries = np.zeros(n, np.int64)
        is_occupied = np.zeros(n, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            entries[bucket], slots = _find_seed(buckets[bucket], is_occupied)
            is_occupied[slots] = True
        entries[sizes == 1] = ~np.flatnonzero(~is_occupied)
        return cls(entries)

    def slots(self, strings: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_strings(strings)
        n = len(self.entries)
        entries = self.entries[hashes % n]
        return np.where(entries < 0, ~entries, _compute_slots(hashes, entries, n))


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, strings), np.uint64, len(strings))


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64)) % n_slots).astype(np.intp)


def _find_seed(hashes: np.ndarray, is_occupied: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the first seed that maps a bucket's keys to distinct free slots, and those slots."""
    for start in count(0, _SEEDS_PER_TRY):
        seeds = np.arange(start, start + _SEEDS_PER_TRY)
        slots = np.sort(_compute_slots(hashes, seeds[:, None], len(is_occupied)))
        is_collision_free = ~is_occupied[slots].any(axis=1) & np.diff(slots).all(axis=1)
        if is_collision_free.any():
            return seeds[is_collision_free.argmax()], slots[is_collision_free.argmax()]
