"""Model selection for tree ensembles by out-of-fold accuracy on shared folds."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.learning.ensembles import TreeEnsemble, TreeEnsembleModel
from tabstack.learning.out_of_fold import fit_fold_models, copy_with_seed
from tabstack.operators.folds import FOLD
from tabstack.params import describe_stage
from tabstack.sources.sinks import write_table

_REPORT_SCHEMA = "candidate int, settings string, oof_accuracy double, is_best boolean"


@dataclass(frozen=True)
class TuningResult:
    """The tables written by :func:`tune` and the best model, refitted on all rows."""

    held_out: DataFrame
    report: DataFrame
    best_model: TreeEnsembleModel


def tune(
    candidates: Sequence[TreeEnsemble],
    folds_df: DataFrame,
    n_folds: int,
    key_cols: Sequence[str],
    output_dir: str,
    seed: int = 0,
) -> TuningResult:
    """Cross-validate candidates, numbered from 1, that share the same features and label.

    Writes held_out_predictions, with each candidate's out-of-fold ``probability`` for every row,
    and tuning_report. The most accurate candidate is selected, with ties going to the first.
    Pattern counts are computed once for all fits, and an interrupted run resumes from fold_fits.
    """
    estimators = {
        f"candidate_{n}": copy_with_seed(est, seed)
        for n, est in enumerate(candidates, 1)
    }
    if len({(*est.get("inputCols"), est.get("labelCol")) for est in candidates}) != 1:
        raise ValueError("give one or more candidates with the same features and label")
    label_col = candidates[0].get("labelCol")
    models = fit_fold_models(
        estimators, folds_df, n_folds, seed, f"{output_dir}/fold_fits"
    )
    probabilities = [
        fold_models[0].probability(F.col(f"{name}_score"))
        for name, fold_models in models.by_learner.items()
    ]
    exploded_df = models.vote(folds_df).select(
        *key_cols, FOLD, label_col, F.posexplode(F.array(*probabilities))
    )
    candidate_id = (F.col("pos") + 1).alias("candidate")
    probability = F.col("col").alias("probability")
    oof_df = exploded_df.select(candidate_id, *key_cols, FOLD, label_col, probability)
    oof_df = write_table(oof_df, f"{output_dir}/held_out_predictions")

    is_correct = (F.col("probability") > 0.5) == (F.col(label_col) == 1)
    accuracy_expr = F.count_if(is_correct) / F.count("*")
    accuracy = dict(oof_df.groupBy("candidate").agg(accuracy_expr).collect())
    estimators_by_id = dict(enumerate(estimators.values(), 1))
    best_id = max(estimators_by_id, key=lambda n: accuracy.get(n, 0))
    report_rows = [
        (
            n,
            json.dumps(describe_stage(estimators_by_id[n])),
            accuracy.get(n),
            n == best_id,
        )
        for n in estimators_by_id
    ]
    report_df = folds_df.sparkSession.createDataFrame(
        report_rows, _REPORT_SCHEMA
    ).repartition(1)
    report_df = write_table(
        report_df.sortWithinPartitions("candidate"), f"{output_dir}/tuning_report"
    )
    return TuningResult(
        oof_df, report_df, estimators_by_id[best_id].fit_counts(models.counts)
    )
