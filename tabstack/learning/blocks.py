"""Blocks of pattern counts, stored as NumPy arrays inside a Spark task."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabstack.learning.counts import MISSING, NEGATIVES, POSITIVES

# Features with at most this many distinct values get one histogram bin per value. High-cardinality
# ("wide") features use a bucketed search instead. Both methods find the same splits.
MAX_LISTED_VALUES = 256


class FeatureBins(NamedTuple):
    """Distinct feature values, edge-padded to shape [bin, feature]. Wide features have one bin."""

    values: np.ndarray
    is_wide: np.ndarray

    @classmethod
    def of(cls, distinct_values: Sequence[np.ndarray]) -> "FeatureBins":
        is_wide = np.array(
            [len(values) > MAX_LISTED_VALUES for values in distinct_values]
        )
        bins = [
            np.array([np.inf]) if wide else v
            for v, wide in zip(distinct_values, is_wide)
        ]
        n_bins = max(2, *map(len, bins))
        padded = [np.pad(values, (0, n_bins - len(values)), "edge") for values in bins]
        return cls(np.stack(padded, axis=1), is_wide)


def least_values(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Return each feature's smallest distinct values across all parts.

    Keeps only as many values as are needed to tell whether the feature is wide.
    """
    return [
        np.unique(np.concatenate(arrays))[: MAX_LISTED_VALUES + 1]
        for arrays in zip(*parts)
    ]


def to_feature_matrix(
    table: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    """Build a [feature, row] matrix that matches :func:`tabstack.learning.counts.feature_value`."""
    columns = [
        np.asarray(table[name].cast(pa.float64(), safe=False)) for name in features
    ]
    return np.nan_to_num(np.stack(columns), nan=MISSING) + 0.0


@dataclass
class Block:
    """Distinct patterns: ``values`` [feature, pattern] and row ``counts`` [label, pattern].

    ``bins`` holds each value's bin index, and ``order`` holds the pattern indices sorted by each
    wide feature. These four fields never change. ``margin`` is each pattern's score under the
    current model, and ``statistics`` is its contribution to the sums of the trees being grown.
    ``memo`` caches intermediate results for as long as the block stays in the same task.
    """

    values: np.ndarray
    counts: np.ndarray
    bins: np.ndarray
    order: dict[int, np.ndarray]
    margin: np.ndarray | float = 0.0
    statistics: np.ndarray | None = None
    memo: dict = field(default_factory=dict)

    @classmethod
    def of(cls, table: pa.Table, features: Sequence[str], bins: FeatureBins) -> "Block":
        """Sort the patterns and merge duplicates, so that sums do not depend on input order."""
        values = to_feature_matrix(table, features)
        sort_order = np.lexsort(values[::-1])
        values = values.take(sort_order, axis=1)
        starts = np.flatnonzero(
            np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
        )
        counts = np.stack(
            [table[name].to_numpy()[sort_order] for name in (NEGATIVES, POSITIVES)]
        )
        values, counts = values.take(starts, axis=1), np.add.reduceat(
            counts, starts, axis=1
        )
        bin_indices = np.array(
            list(map(np.searchsorted, bins.values.T, values)), np.uint8
        )
        wide_features = np.flatnonzero(bins.is_wide).tolist()
        order = {
            i: values[i].argsort(kind="stable").astype(np.int32) for i in wide_features
        }
        return cls(values, counts, bin_indices, order)

    @property
    def constants(self) -> tuple:
        return self.values, self.counts, self.bins, self.order
