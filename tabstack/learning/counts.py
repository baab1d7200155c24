"""Aggregate training data into label counts per distinct feature pattern.

Rows with identical features are interchangeable to a learner, so counting them is lossless. This
is a single aggregation with a map-side combine, and the only training step that scans the rows.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.limits import PATTERNS_PER_TASK
from tabstack.workspace import checkpoint_eagerly

NEGATIVES = "n_negative"
POSITIVES = "n_positive"

# Sentinel for missing features in arrays. It sorts below every value, as infinities are clipped.
MISSING = -math.inf


def finite_or_null(feature: str) -> Column:
    """Cast a feature to double and clip it to the finite range. Null and NaN become null."""
    value = F.col(feature).cast("double") + 0.0
    max_double = F.lit(sys.float_info.max)
    clipped = F.greatest(F.least(value, max_double), -max_double)
    return F.when(value.isNotNull() & ~F.isnan(value), clipped)


def feature_value(feature: str) -> Column:
    """Convert a feature to a finite double or ``MISSING`` for the training and scoring arrays."""
    return F.coalesce(finite_or_null(feature), F.lit(MISSING))


@dataclass(frozen=True)
class PatternCounts:
    """A checkpointed table of features, ``n_negative`` and ``n_positive``, with summary statistics.

    ``digest`` is a checksum of the counts, used to detect whether an earlier fit saw the same data.
    """

    table: DataFrame
    features: tuple[str, ...]
    n_patterns: int
    n_rows: int
    digest: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
    ) -> "PatternCounts":
        """Count labels per pattern and ``by`` group. Any label other than 0 or 1 fails the job."""
        validated = F.when(F.col(label).isin(0, 1), F.col(label))
        validated = validated.otherwise(
            F.raise_error(f"{label} must be 0 or 1 in every training row")
        )
        counts_df = df.groupBy(*by, *features).agg(
            F.count_if(validated == 0).alias(NEGATIVES),
            F.count_if(validated == 1).alias(POSITIVES),
        )
        return cls._measure(counts_df, tuple(features), by)

    @classmethod
    def of_counted(
        cls, counts_df: DataFrame, features: Sequence[str]
    ) -> "PatternCounts":
        """Re-aggregate existing counts by a different set of features, such as derived ones."""
        sums = [F.sum(name).alias(name) for name in (NEGATIVES, POSITIVES)]
        return cls._measure(
            counts_df.groupBy(*features).agg(*sums), tuple(features), ()
        )

    @classmethod
    def _measure(
        cls, counts_df: DataFrame, features: tuple[str, ...], by: Sequence[str]
    ) -> "PatternCounts":
        counts_df = checkpoint_eagerly(counts_df)
        n_patterns, n_rows, digest = counts_df.agg(
            F.count("*"),
            F.sum(F.col(NEGATIVES) + F.col(POSITIVES)),
            F.bit_xor(
                F.xxhash64(
                    *by, *features, *map(F.isnull, features), NEGATIVES, POSITIVES
                )
            ),
        ).first()
        return cls(counts_df, features, n_patterns, n_rows or 0, digest or 0)

    @property
    def fits_in_task(self) -> bool:
        return self.n_patterns <= PATTERNS_PER_TASK.of(self.table.sparkSession)

    @property
    def repeats_patterns(self) -> bool:
        """Whether patterns repeat enough that new data is likely to have low cardinality too."""
        return self.fits_in_task and 2 * self.n_patterns <= self.n_rows

    def where(self, condition: Column) -> "PatternCounts":
        """Filter the counts, e.g. to exclude one fold. Summary statistics are not recomputed."""
        return replace(self, table=self.table.where(condition))
