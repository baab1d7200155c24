"""Score DataFrames with trained models."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.counts import feature_value
from tabstack.learning.passes import Scorer
from tabstack.limits import BROADCAST_BYTES
from tabstack.workspace import checkpoint_eagerly

_PATTERNS_PER_SCORING_TASK = 256
_VALUE_BYTES = 8
_ROW_OVERHEAD_BYTES = 64


def with_scores(
    df: DataFrame,
    features: Sequence[str],
    scorers: Sequence[Scorer],
    output_col: str,
    by_pattern: bool,
) -> DataFrame:
    """Add an array column containing one score per scorer.

    With ``by_pattern``, each distinct feature pattern is scored once and the scores are broadcast
    joined back to the rows within the JVM. If the patterns exceed the broadcast limit, or the
    DataFrame is streaming, rows are scored in Arrow batches without a shuffle.
    """

    def score_all(values: np.ndarray) -> np.ndarray:
        return np.stack([scorer(values) for scorer in scorers])

    join_keys = {f"_value_{i}": feature_value(f) for i, f in enumerate(features)}
    keyed_df = df.withColumns(join_keys)
    scores = apply_matrix_function(score_all, list(join_keys))
    if by_pattern and not df.isStreaming:
        patterns_df = checkpoint_eagerly(keyed_df.select(*join_keys).distinct())
        n_patterns = patterns_df.count()
        bytes_per_pattern = _ROW_OVERHEAD_BYTES + _VALUE_BYTES * (
            len(join_keys) + len(scorers)
        )
        if n_patterns * bytes_per_pattern <= BROADCAST_BYTES.of(df.sparkSession):
            n_tasks = min(
                n_patterns // _PATTERNS_PER_SCORING_TASK + 1,
                df.sparkSession.sparkContext.defaultParallelism,
            )
            scored_df = checkpoint_eagerly(
                patterns_df.repartition(n_tasks, *join_keys).withColumn(
                    output_col, scores
                )
            )
            return keyed_df.join(F.broadcast(scored_df), list(join_keys), "left").drop(
                *join_keys
            )
    return keyed_df.withColumn(output_col, scores).drop(*join_keys)


def apply_matrix_function(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[Column | str]
) -> Column:
    """Apply a [column, row] -> [output, row] function as a UDF that returns one array per row."""

    @F.arrow_udf("array<double>")
    def apply_to_batch(*batch: pa.Array) -> pa.Array:
        outputs = func(np.stack([column.to_numpy() for column in batch]))
        offsets = np.arange(outputs.shape[1] + 1, dtype=np.int32) * len(outputs)
        return pa.ListArray.from_arrays(offsets, outputs.T.ravel())

    return apply_to_batch(*columns)
