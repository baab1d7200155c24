"""Self-join 64-bit fingerprints within a maximum Hamming distance using binary tries.

Nodes are traversed in pairs while accumulating the Hamming distance between their prefixes. Once
the distance exceeds the threshold, all fingerprint pairs below the two nodes are pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 65_536


class Tries(NamedTuple):
    """Path-compressed tries. Nodes 0 to n - 1 are fingerprint leaves; the others have two children.

    All fingerprints below a node match its ``sample`` except in its low ``open_bits``.
    """

    sample: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, starts: np.ndarray) -> "Tries":
        """Build one trie per offset in ``starts``. Fingerprints must strictly increase in each."""
        n = len(fingerprints)
        # Node n + i is the internal node that splits fingerprints i - 1 and i.
        tries = cls(
            np.tile(fingerprints, 2),
            np.zeros(2 * n, np.uint64),
            np.zeros((2, 2 * n), int),
        )
        first, last = starts, np.append(starts[1:], n) - 1
        parent, side = np.zeros_like(first), np.zeros_like(first)
        while len(first):
            is_internal = first < last
            tries.children[side, parent] = first
            first, last, parent, side = (
                arr[is_internal] for arr in (first, last, parent, side)
            )
            open_bits = _smear_bits_right(fingerprints[first] ^ fingerprints[last])
            split = _find_first_with_bit(
                fingerprints, first, last, open_bits ^ (open_bits >> 1)
            )
            tries.children[side, parent], tries.open_bits[n + split] = (
                n + split,
                open_bits,
            )
            parent, side = np.tile(n + split, 2), np.repeat([0, 1], len(split))
            first, last = np.append(first, split), np.append(split - 1, last)
        return tries

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf pairs in the same trie within Hamming distance ``max_distance``.

        Each pair is visited once, from its lowest common ancestor. Depth-first traversal bounds the
        number of pending pairs.
        """
        internal = np.flatnonzero(self.open_bits)
        initial_distance = np.zeros(len(internal), np.uint8)
        stack = [
            (*self.children[:, internal], self.open_bits[internal], initial_distance)
        ]
        while stack:
            pairs = stack.pop()
            if len(pairs[0]) > _PAIRS_PER_STEP:
                stack.append(tuple(arr[_PAIRS_PER_STEP:] for arr in pairs))
            a, b, prev_open_mask, distance = (arr[:_PAIRS_PER_STEP] for arr in pairs)

            open_a = self.open_bits[a]
            open_b = self.open_bits[b]
            open_mask = open_a | open_b
            diff_bits = (self.sample[a] ^ self.sample[b]) & prev_open_mask & ~open_mask
            distance = distance + np.bitwise_count(diff_bits)
            is_close = distance <= max_distance
            if len(match_idx := np.flatnonzero(is_close & (open_mask == 0))):
                yield a[match_idx], b[match_idx]

            if len(idx := np.flatnonzero(is_close & (open_mask != 0))):
                to_expand = np.where(open_a[idx] >= open_b[idx], a[idx], b[idx])
                pair_state = a[idx] + b[idx] - to_expand, open_mask[idx], distance[idx]
                children = self.children[:, to_expand].ravel()
                stack.append(
                    (children, *[np.concatenate([arr, arr]) for arr in pair_state])
                )


def find_component_roots(
    fingerprints: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, using union-find on close pairs."""
    root = np.arange(len(fingerprints))
    for a, b in Tries.of(fingerprints, starts).close_pairs(max_distance):
        while (needs_union := root[a] != root[b]).any():
            a, b = root[a[needs_union]], root[b[needs_union]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    return root


def _smear_bits_right(numbers: np.ndarray) -> np.ndarray:
    """Set all bits below the most significant set bit of each number."""
    for shift in (1, 2, 4, 8, 16, 32):
        numbers = numbers | numbers >> shift
    return numbers


def _find_first_with_bit(
    fingerprints: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search for the first index with ``bit`` set (unset at ``low``, set at ``high``)."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        has_bit = fingerprints[middle] & bit != 0
        low = np.where(has_bit, low, middle)
        high = np.where(has_bit, middle, high)
    return high
