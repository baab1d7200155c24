"""Base ``pyspark.ml`` classes for the learners: shared params, fitting, scoring and persistence."""

from abc import abstractmethod
from typing import ClassVar

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.counts import NEGATIVES, POSITIVES, PatternCounts
from tabstack.learning.passes import Scorer, Trainer, run_training
from tabstack.learning.scoring import with_scores
from tabstack.params import Stage, param


class ClassifierParams(Stage):
    inputCols = param(
        "inputCols", "the numeric feature columns", TypeConverters.toListString
    )
    labelCol = param("labelCol", "the 0/1 label column", TypeConverters.toString)
    predictionCol = param(
        "predictionCol", "output: the predicted label", TypeConverters.toString
    )
    scoreCol = param(
        "scoreCol", "output: a score, positive for label 1", TypeConverters.toString
    )
    probabilityCol = param(
        "probabilityCol",
        "output, of tree models: the chance of label 1",
        TypeConverters.toString,
    )
    defaults = {
        "labelCol": "label",
        "predictionCol": "prediction",
        "scoreCol": "score",
        "probabilityCol": "probability",
    }


class PatternModel(ClassifierParams, Model):
    """A fitted classifier. ``rows`` stores the model data (trees or weights)."""

    scoreByPattern = param(
        "scoreByPattern",
        "score each distinct feature pattern once instead of each row",
        TypeConverters.toBoolean,
    )
    defaults = {"scoreByPattern": True}

    def __init__(self, rows: pa.Table | None = None, **params):
        super().__init__(**params)
        self.rows = rows

    @abstractmethod
    def scorer(self) -> Scorer: ...

    def outputs(self, score: Column) -> dict[str, Column]:
        """Return the columns that ``transform`` adds, keyed by name."""
        return {
            self.get("scoreCol"): score,
            self.get("predictionCol"): (score > 0).cast("int"),
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = with_scores(
            dataset,
            self.get("inputCols"),
            [self.scorer()],
            "_scores",
            self.get("scoreByPattern"),
        )
        return scored.withColumns(self.outputs(F.col("_scores")[0])).drop("_scores")

    def accuracy_on(self, counts: PatternCounts) -> DataFrame:
        """Compute ``n_rows``, ``n_correct`` and ``accuracy`` without rescanning the source rows."""
        scored = self.transform(counts.table, {self.scoreByPattern: False})
        is_positive = F.col(self.get("predictionCol")) == 1
        correct_count = F.when(is_positive, F.col(POSITIVES)).otherwise(
            F.col(NEGATIVES)
        )
        n_rows = F.coalesce(F.sum(F.col(NEGATIVES) + F.col(POSITIVES)), F.lit(0))
        n_correct = F.coalesce(F.sum(correct_count), F.lit(0))
        accuracy = F.try_divide(n_correct, n_rows).alias("accuracy")
        return scored.agg(
            n_rows.alias("n_rows"), n_correct.alias("n_correct"), accuracy
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class PatternLearner(ClassifierParams, Estimator):
    """An estimator that trains on :class:`PatternCounts`, which can be reused across fits."""

    model_type: ClassVar[type[PatternModel]]

    @abstractmethod
    def trainer(self) -> Trainer: ...

    def count(self, dataset: DataFrame, by: tuple[str, ...] = ()) -> PatternCounts:
        return PatternCounts.of(
            dataset, self.get("inputCols"), self.get("labelCol"), by
        )

    def train(self, counts: PatternCounts) -> DataFrame:
        """Train a new model and return its data as a DataFrame that can be written or queried."""
        return run_training(self.trainer(), counts)

    def model_of(self, model_df: DataFrame, counts: PatternCounts) -> PatternModel:
        """Collect the result of :meth:`train` into a model. Its size is bounded by the params."""
        model = self.model_type(
            model_df.toArrow(), scoreByPattern=counts.repeats_patterns
        )
        return self._copyValues(model)

    def fit_counts(self, counts: PatternCounts) -> PatternModel:
        return self.model_of(self.train(counts), counts)

    def _fit(self, dataset: DataFrame) -> PatternModel:
        return self.fit_counts(self.count(dataset))


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.sparkSession.createDataFrame(self.instance.rows).write.parquet(
            f"{path}/data"
        )
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> PatternModel:
        model = super().load(path)
        model.rows = self.sparkSession.read.parquet(f"{path}/data").toArrow()
        return model
