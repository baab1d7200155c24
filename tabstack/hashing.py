"""Hashing arrays of numbers inside a task."""

import numpy as np


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers in which every bit affects every other."""
    # The shifts and multipliers of the SplitMix64 finalizer.
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)
