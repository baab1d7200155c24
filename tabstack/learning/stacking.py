"""Stacked generalization (Wolpert, 1992): train a final estimator on base model predictions."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabstack.concurrency import run_concurrently
from tabstack.learning.base import PatternLearner
from tabstack.learning.counts import PatternCounts
from tabstack.learning.out_of_fold import (
    FoldEnsemble,
    FoldModels,
    fit_fold_models,
    copy_with_seed,
)
from tabstack.operators.folds import with_folds, with_stratified_folds
from tabstack.params import describe_stage


class StackingClassifier(Estimator):
    """Fits the base estimators per fold, then the final estimator on their out-of-fold predictions.

    Each base estimator's predictions are passed on in a column named after it. Folds are contiguous
    in ``order``, within each label if ``stratify_by`` names the label column. ``seed`` is applied
    to every estimator. See :func:`fit_fold_models` for ``store``.
    """

    def __init__(
        self,
        base: Mapping[str, Estimator],
        final: Estimator,
        order: Sequence[str],
        n_folds: int = 5,
        seed: int = 0,
        store: str | None = None,
        stratify_by: str | None = None,
    ):
        super().__init__()
        self.base = {
            name: copy_with_seed(estimator, seed) for name, estimator in base.items()
        }
        self.final = copy_with_seed(final, seed)
        self.order = order
        self.n_folds = n_folds
        self.seed = seed
        self.store = store
        self.stratify_by = stratify_by

    def with_folds(self, dataset: DataFrame) -> DataFrame:
        if self.stratify_by:
            return with_stratified_folds(
                dataset, self.stratify_by, self.order, self.n_folds
            )
        return with_folds(dataset, self.order, self.n_folds)

    def fit_folded(self, folds_df: DataFrame) -> "StackModel":
        """Fit on a DataFrame whose folds were assigned by :meth:`with_folds`."""
        base = fit_fold_models(self.base, folds_df, self.n_folds, self.seed, self.store)
        return StackModel(base, self._fit_final(base, folds_df), self._design())

    def _fit(self, dataset: DataFrame) -> "StackModel":
        return self.fit_folded(self.with_folds(dataset))

    def _fit_final(self, base: FoldModels, folds_df: DataFrame) -> Transformer:
        """Fit the final estimator, using the base pattern counts instead of rows where possible."""
        final = self.final
        first_base = next(iter(self.base.values()))
        if base.counts and isinstance(final, PatternLearner):
            input_cols = final.get("inputCols")
            if set(input_cols) <= set(self.base) and final.get(
                "labelCol"
            ) == first_base.get("labelCol"):
                predictions_df = base.vote(base.counts.table)
                return final.fit_counts(
                    PatternCounts.of_counted(predictions_df, input_cols)
                )
        return final.fit(base.vote(folds_df))

    def _design(self) -> dict[str, Any]:
        return {
            "base": {
                name: describe_stage(estimator) for name, estimator in self.base.items()
            },
            "final": describe_stage(self.final),
            "order": list(self.order),
            "n_folds": self.n_folds,
            "seed": self.seed,
            "stratify_by": self.stratify_by,
        }


class StackModel(Model, MLReadable, MLWritable):
    """Averages each base estimator's predictions across fold models, then applies the final model.

    ``design`` holds the configuration used to fit the stack and is saved with the model.
    """

    def __init__(self, base: FoldModels, final: Transformer, design: Mapping[str, Any]):
        super().__init__()
        self.base = base
        self.final = final
        self.design = design

    def out_of_fold(self, folds_df: DataFrame) -> DataFrame:
        """Like ``transform``, but use out-of-fold base predictions for rows that have a fold."""
        return self.final.transform(self.base.vote(folds_df))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.final.transform(self.base.vote(dataset, fold=None))

    def write(self) -> MLWriter:
        return _StackWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StackReader()


class _StackWriter(MLWriter):
    def __init__(self, model: StackModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        submodels, ensemble_names = {"final": self.model.final}, []
        for name, models in self.model.base.by_learner.items():
            if isinstance(models, FoldEnsemble):
                ensemble_names.append(name)
                submodels[f"base/{name}"] = models
            else:
                submodels |= {
                    f"base/{name}/{fold}": model for fold, model in enumerate(models)
                }
        save_tasks = [
            partial(model.save, f"{path}/{subpath}")
            for subpath, model in submodels.items()
        ]
        run_concurrently(self.sparkSession, save_tasks)
        metadata = {"design": self.model.design, "committees": ensemble_names}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, metadata)


class _StackReader(MLReader):
    def load(self, path: str) -> StackModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        design = metadata["design"]

        def load_submodel(subpath: str) -> Transformer:
            return DefaultParamsReader.loadParamsInstance(f"{path}/{subpath}", spark)

        def load_fold_models(name: str) -> FoldEnsemble | list[Transformer]:
            if name in metadata["committees"]:
                return load_submodel(f"base/{name}")
            folds = range(design["n_folds"])
            return run_concurrently(
                spark, [partial(load_submodel, f"base/{name}/{k}") for k in folds]
            )

        base = run_concurrently(
            spark, [partial(load_fold_models, name) for name in design["base"]]
        )
        return StackModel(
            FoldModels(dict(zip(design["base"], base))), load_submodel("final"), design
        )
