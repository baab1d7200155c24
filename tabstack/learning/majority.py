"""A learner that predicts the majority label of a row's group.

It serves as a baseline and as an example of a custom estimator for out-of-fold prediction: it
trains on raw rows, stores its model as a table of any size, and fits all folds in one aggregation.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.out_of_fold import FoldEnsemble
from tabstack.operators.folds import FOLD
from tabstack.operators.lookup import LookupTable
from tabstack.params import Stage, param
from tabstack.workspace import checkpoint_eagerly


class GroupMajorityClassifier(Stage, Estimator):
    """Predicts the majority label of each group.

    Tied, null and unseen groups fall back to the global majority label, or 0 if that is also tied.
    """

    groupCol = param("groupCol", "the column to group by", TypeConverters.toString)
    labelCol = param("labelCol", "the 0/1 label column", TypeConverters.toString)
    defaults = {"labelCol": "label"}

    def fit_folds(self, folded: DataFrame, n_folds: int) -> "GroupMajorityModel":
        return self._fit_on(folded, [F.col(FOLD) != fold for fold in range(n_folds)])

    def _fit(self, dataset: DataFrame) -> "GroupMajorityModel":
        return self._fit_on(dataset, [F.lit(True)])

    def _fit_on(self, df: DataFrame, filters: Sequence[Column]) -> "GroupMajorityModel":
        """Fit one ensemble member per filter, using each group's positive minus negative count."""
        group_col = self.get("groupCol")
        label = F.col(self.get("labelCol"))
        member_cols = _member_columns(len(filters))
        margins = [
            F.count_if(cond & (label == 1)) - F.count_if(cond & (label == 0))
            for cond in filters
        ]
        margins = checkpoint_eagerly(
            df.groupBy(group_col).agg(*margins).toDF(group_col, *member_cols)
        )
        global_labels = [
            int((margin or 0) > 0)
            for margin in margins.agg(*map(F.sum, member_cols)).first()
        ]
        overrides = {
            name: (
                F.when(F.col(name) < 0, 0)
                if global_label
                else F.when(F.col(name) > 0, 1)
            )
            for name, global_label in zip(member_cols, global_labels)
        }
        overrides_df = (
            margins.withColumns(overrides)
            .dropna(subset=group_col)
            .dropna("all", subset=member_cols)
        )
        return GroupMajorityModel(
            LookupTable.of_stored(overrides_df, [group_col]), overall=global_labels
        )


class GroupMajorityModel(Stage, FoldEnsemble):
    """Stores each member's global majority label and a distributed table of per-group overrides.

    ``fit`` produces a single member. ``transform`` adds ``prediction``, the members' majority vote.
    """

    overall = param(
        "overall", "each member's overall majority label", TypeConverters.toListInt
    )

    def __init__(self, overrides: LookupTable | None = None, **params):
        super().__init__(**params)
        self.dissenters = overrides

    def __len__(self) -> int:
        return len(self.get("overall"))

    def with_labels(self, df: DataFrame, output_col: str) -> DataFrame:
        member_cols = _member_columns(len(self))
        labels = map(F.coalesce, member_cols, map(F.lit, self.get("overall")))
        return self.dissenters.attach(df).select(
            *df.columns, F.array(*labels).alias(output_col)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_positive = F.size(F.array_remove("prediction", 0))
        labelled_df = self.with_labels(dataset, "prediction")
        return labelled_df.withColumn(
            "prediction", (2 * n_positive > len(self)).cast("int")
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


def _member_columns(n_members: int) -> list[str]:
    return [f"_member_{i}" for i in range(n_members)]


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.dissenters.table.write.parquet(f"{path}/data")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> GroupMajorityModel:
        model = super().load(path)
        overrides_df = self.sparkSession.read.parquet(f"{path}/data")
        model.dissenters = LookupTable.of_stored(overrides_df, overrides_df.columns[:1])
        return model
