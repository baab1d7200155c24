"""Out-of-fold prediction: each training row is predicted by a model fitted without its fold.

Any ``pyspark.ml`` estimator is supported. The built-in learners are cheaper: one scan counts the
patterns per fold for all their fits, and one join scores all their models. Other estimators can
also share work across folds by implementing ``fit_folds``; see :class:`FoldEnsemble`.
"""

import hashlib
import json
import logging
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack import __version__
from tabstack.concurrency import run_concurrently
from tabstack.learning.base import PatternLearner, PatternModel
from tabstack.learning.counts import PatternCounts
from tabstack.learning.scoring import with_scores
from tabstack.operators.folds import FOLD
from tabstack.sources import files
from tabstack.sources.sinks import write_table

log = logging.getLogger(__name__)

_OWN_FOLD = "_own_fold"


class FoldEnsemble(Model):
    """One model combining a learner's fold models, returned by ``fit_folds(folded, n_folds)``."""

    @abstractmethod
    def __len__(self) -> int: ...

    @abstractmethod
    def with_labels(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column whose entry k is the 0/1 label predicted with fold k held out."""


@dataclass(frozen=True)
class FoldModels:
    """Fold models keyed by learner name. The model at index k was fitted with fold k held out.

    If all models were just fitted on the same per-fold ``counts``, those counts can be scored
    instead of the training rows.
    """

    by_learner: Mapping[str, Sequence[Transformer] | FoldEnsemble]
    counts: PatternCounts | None = None

    @property
    def n_folds(self) -> int:
        return len(next(iter(self.by_learner.values())))

    def vote(self, df: DataFrame, fold: str | None = FOLD) -> DataFrame:
        """Add one prediction column per learner, plus ``<name>_score`` for pattern learners.

        Rows with a valid ID in the ``fold`` column get the out-of-fold 0/1 prediction. Other rows,
        or all rows if ``fold`` is None, get the mean prediction of all fold models.
        """
        fold_id = F.col(fold) if fold else F.lit(None).cast("int")
        df = df.withColumn(
            _OWN_FOLD, F.when(fold_id.between(0, self.n_folds - 1), fold_id)
        )
        models_by_features = defaultdict(dict)
        generic_models = {}
        for name, models in self.by_learner.items():
            if isinstance(models, FoldEnsemble):
                df = _predict_by_fold_ensemble(df, name, models)
            elif isinstance(models[0], PatternModel):
                models_by_features[tuple(models[0].get("inputCols"))][name] = models
            else:
                generic_models[name] = models
        for features, models_by_learner in models_by_features.items():
            df = _predict_by_pattern(df, features, models_by_learner)
        if generic_models:
            df = _predict_by_transform(df, generic_models, range(self.n_folds))
        return df.drop(_OWN_FOLD)


def fit_fold_models(
    learners: Mapping[str, Estimator],
    folded: DataFrame,
    n_folds: int,
    seed: int = 0,
    store: str | None = None,
) -> FoldModels:
    """Fit a copy of each learner once per ``fold`` of the table, holding that fold out.

    All learners with a ``seed`` param get the same seed; the input learners are not modified.
    If a ``store`` directory is given, each pattern learner's fit is saved as soon as it completes,
    and later calls with the same data and params load it instead of refitting.
    """
    spark = folded.sparkSession
    counts_cache = {}
    fit_tasks = []

    def fit_all_folds(fit_fold: Callable[[int], Transformer]) -> list[Transformer]:
        return run_concurrently(
            spark, [partial(fit_fold, fold) for fold in range(n_folds)]
        )

    for name, learner in learners.items():
        learner = copy_with_seed(learner, seed)
        if isinstance(learner, PatternLearner):
            columns = (*learner.get("inputCols"), learner.get("labelCol"))
            if columns not in counts_cache:
                counts_cache[columns] = learner.count(folded, by=(FOLD,))
            folder = (
                store
                and f"{store}/{name}-{_fingerprint(learner, counts_cache[columns])}"
            )
            fit_fold = partial(_fit_on_counts, learner, counts_cache[columns], folder)
            fit_tasks.append(partial(fit_all_folds, fit_fold))
        elif hasattr(learner, "fit_folds"):
            fit_tasks.append(partial(learner.fit_folds, folded, n_folds))
        else:
            fit_tasks.append(
                partial(fit_all_folds, partial(_fit_on_rows, learner, folded))
            )

    all_use_counts = all(
        isinstance(learner, PatternLearner) for learner in learners.values()
    )
    shared_counts = (
        next(iter(counts_cache.values()))
        if all_use_counts and len(counts_cache) == 1
        else None
    )
    return FoldModels(
        dict(zip(learners, run_concurrently(spark, fit_tasks))), shared_counts
    )


def copy_with_seed(learner: Estimator, seed: int) -> Estimator:
    """Return a copy of the learner, setting its ``seed`` param if it has one."""
    return learner.copy(
        {learner.getParam("seed"): seed} if learner.hasParam("seed") else {}
    )


def _fit_on_rows(learner: Estimator, folded: DataFrame, fold: int) -> Transformer:
    return learner.copy().fit(folded.where(F.col(FOLD) != fold))


def _fit_on_counts(
    learner: PatternLearner, counts: PatternCounts, folder: str | None, fold: int
) -> PatternModel:
    spark = counts.table.sparkSession
    counts = counts.where(F.col(FOLD) != fold)
    if folder is None:
        return learner.fit_counts(counts)
    path = f"{folder}/without_fold_{fold}"
    if files.is_complete(spark, path):
        log.info("reusing the finished fit %s", path)
        return learner.model_of(spark.read.parquet(path), counts)
    return learner.model_of(write_table(learner.train(counts), path), counts)


def _fingerprint(learner: PatternLearner, counts: PatternCounts) -> str:
    """Hash the package version, learner, params and data so that stale fits are not reused."""
    data_signature = [counts.n_rows, counts.digest]
    payload = [__version__, type(learner).__name__, learner.settings(), data_signature]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:16]


def _predict_by_pattern(
    df: DataFrame,
    features: Sequence[str],
    models_by_learner: Mapping[str, Sequence[PatternModel]],
) -> DataFrame:
    models = [
        model for fold_models in models_by_learner.values() for model in fold_models
    ]
    by_pattern = all(model.get("scoreByPattern") for model in models)
    df = with_scores(
        df, features, [model.scorer() for model in models], "_scores", by_pattern
    )

    def to_label(score: Column) -> Column:
        return (score > 0).cast("double")

    scores, fold, offset, columns = F.col("_scores"), F.col(_OWN_FOLD), 0, {}
    for name, fold_models in models_by_learner.items():
        oof_score = F.get(scores, offset + fold)
        fold_scores = [scores[offset + i] for i in range(len(fold_models))]
        columns[name] = F.coalesce(
            to_label(oof_score), _mean([to_label(score) for score in fold_scores])
        )
        columns[f"{name}_score"] = F.coalesce(oof_score, _mean(fold_scores))
        offset += len(fold_models)
    return df.withColumns(columns).drop("_scores")


def _predict_by_fold_ensemble(
    df: DataFrame, name: str, ensemble: FoldEnsemble
) -> DataFrame:
    oof_label = F.get(name, F.col(_OWN_FOLD)).cast("double")
    mean_label = _mean([F.col(name)[fold] for fold in range(len(ensemble))])
    return ensemble.with_labels(df, name).withColumn(
        name, F.coalesce(oof_label, mean_label)
    )


def _predict_by_transform(
    df: DataFrame,
    models_by_learner: Mapping[str, Sequence[Transformer]],
    all_folds: range,
) -> DataFrame:
    """Predict each fold with its out-of-fold models, and rows without a fold with all models."""

    def predict(fold_df: DataFrame, folds: Sequence[int]) -> DataFrame:
        for name, models in models_by_learner.items():
            label_cols = [f"_label_{fold}" for fold in folds]
            for fold, label_col in zip(folds, label_cols):
                fold_df = _with_prediction(fold_df, models[fold], label_col)
            fold_df = fold_df.withColumn(
                name, _mean([F.col(label_col) for label_col in label_cols])
            ).drop(*label_cols)
        return fold_df

    tasks = [
        partial(predict, df.where(F.col(_OWN_FOLD) == fold), [fold])
        for fold in all_folds
    ]
    tasks.append(partial(predict, df.where(F.isnull(_OWN_FOLD)), all_folds))
    return reduce(DataFrame.unionByName, run_concurrently(df.sparkSession, tasks))


def _with_prediction(df: DataFrame, model: Transformer, output_col: str) -> DataFrame:
    has_prediction_col = model.hasParam("predictionCol")
    prediction_col = (
        model.getOrDefault("predictionCol") if has_prediction_col else "prediction"
    )
    return model.transform(df).select(
        *df.columns, F.col(prediction_col).cast("double").alias(output_col)
    )


def _mean(values: Sequence[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)
