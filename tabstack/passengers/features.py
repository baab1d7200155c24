"""Feature pipelines that transform raw passenger records into seven integer-encoded features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.operators.binning import Bins, fit_quantile_bins
from tabstack.operators.columns import require_columns
from tabstack.operators.impute import (
    ConstantFill,
    FillStrategy,
    RandomFill,
    fill_with_fallbacks,
    fill_missing,
)
from tabstack.params import Stage, param
from tabstack.passengers import codes, derive
from tabstack.passengers.fills import (
    FareRepair,
    median_age_fills,
    with_imputed_integer_ages,
)
from tabstack.passengers.tables import KEY, LABEL, stack
from tabstack.sources.sinks import write_table

REQUIRED_COLUMNS = (
    KEY,
    "pclass",
    "full_name",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)


class _FeatureParams(Stage):
    seed = param("seed", "seed of the random age fill", TypeConverters.toInt)
    ownAgeRange = param(
        "ownAgeRange",
        "draw missing ages around the mean of the transformed table, not of the fitted one; "
        "a stream always uses the fitted one",
        TypeConverters.toBoolean,
    )
    defaults = {"seed": codes.SEED, "ownAgeRange": True}


class PassengerFeatures(_FeatureParams, Estimator):
    """Estimator for the standard feature pipeline. Fits the median fare and age sampling range."""

    def _fit(self, dataset: DataFrame) -> "PassengerFeaturesModel":
        require_columns(dataset, REQUIRED_COLUMNS)
        fare_fill, age_fill = run_concurrently(
            dataset.sparkSession,
            [
                lambda: ConstantFill.median_of(dataset, "fare"),
                lambda: RandomFill.fit(dataset, "age", KEY),
            ],
        )
        return self.model_of(fare_fill, age_fill)

    def model_of(
        self, fare_fill: ConstantFill, age_fill: RandomFill
    ) -> "PassengerFeaturesModel":
        """Build the model from precomputed statistics."""
        age_range = [age_fill.low, age_fill.high, age_fill.fallback]
        return PassengerFeaturesModel(
            fareMedian=fare_fill.value, ageRange=age_range, **self.settings()
        )


class PassengerFeaturesModel(_FeatureParams, Model):
    """Drops invalid passengers, imputes age, fare and port, and adds the feature columns.

    Ages are truncated to whole years, and ``age_filled`` flags the randomly imputed ones.
    """

    fareMedian = param("fareMedian", "the fare given to passengers without one")
    ageRange = param(
        "ageRange", "the low and high bound and the fallback of drawn ages"
    )

    def with_fitted_age_range(self) -> "PassengerFeaturesModel":
        """Return a copy that uses the fitted age range instead of recomputing it from the input."""
        return self.copy({self.ownAgeRange: False})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, REQUIRED_COLUMNS)
        if self.get("ownAgeRange") and not dataset.isStreaming:
            age_fill = RandomFill.fit(dataset, "age", KEY, self.get("seed"))
        else:
            age_fill = RandomFill(KEY, self.get("seed"), *self.get("ageRange"))
        imputed_df = with_imputed_integer_ages(derive.accepted(dataset), age_fill)
        imputed_df = fill_missing(
            imputed_df, "fare", ConstantFill(self.get("fareMedian"))
        )
        imputed_df = fill_missing(
            imputed_df, "embarked", ConstantFill(codes.DEFAULT_PORT)
        )
        return derive.with_features(derive.with_titles(imputed_df))


@dataclass(frozen=True)
class FittedRecipe:
    """Feature pipeline that uses training statistics instead of constants and random imputation.

    Replaces zero fares with the class median and bins fares by quartile. Imputes missing ages with
    the median by title and class, and missing ports with the mode.
    """

    fare_repair: FareRepair
    fare_quartiles: Bins
    median_ages: dict[str, FillStrategy]
    commonest_port: ConstantFill

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FittedRecipe":
        def fit_fares() -> tuple[FareRepair, Bins]:
            fare_repair = FareRepair.fit(train_df)
            return fare_repair, fit_quantile_bins(
                fare_repair.transform(train_df), "fare", 4
            )

        fare_stats, median_ages, port_fill = run_concurrently(
            train_df.sparkSession,
            [
                fit_fares,
                lambda: median_age_fills(train_df),
                lambda: ConstantFill.mode_of(train_df, "embarked"),
            ],
        )
        return cls(*fare_stats, median_ages, port_fill)

    def transform(self, df: DataFrame) -> DataFrame:
        imputed_df = self.fare_repair.transform(derive.accepted(df))
        imputed_df = fill_with_fallbacks(
            derive.with_titles(imputed_df), "age", self.median_ages, "age_source"
        )
        imputed_df = fill_missing(imputed_df, "embarked", self.commonest_port)
        fare_band = self.fare_quartiles.index(F.col("fare"))
        return derive.with_features(imputed_df).withColumn("fare_band", fare_band)


@dataclass(frozen=True)
class FeatureTables:
    """Output tables written by a feature job."""

    train: DataFrame
    test: DataFrame
    rejected: DataFrame


def build_feature_tables(
    train_df: DataFrame,
    test_df: DataFrame,
    output_dir: str,
    keys: Sequence[str] = (KEY,),
    fitted_model: PassengerFeaturesModel | None = None,
) -> FeatureTables:
    """Run the standard pipeline and write features_train, features_test and rejected_passengers.

    The ``keys`` columns pass through unchanged. Any ``fitted_model`` must be fit on ``train_df``.
    """
    _require_inputs(train_df, test_df)
    model = fitted_model or PassengerFeatures().fit(train_df)
    output_cols = (*codes.FEATURES, "age_filled")
    return _write_tables(
        lambda: model.with_fitted_age_range()
        .transform(train_df)
        .select(*keys, LABEL, *output_cols),
        lambda: model.transform(test_df).select(*keys, *output_cols),
        stack(derive.rejected(train_df), derive.rejected(test_df)),
        output_dir,
    )


def build_fitted_feature_tables(
    train_df: DataFrame, test_df: DataFrame, output_dir: str
) -> FeatureTables:
    """Run :class:`FittedRecipe` and write the same tables as :func:`build_feature_tables`."""
    _require_inputs(train_df, test_df)
    model = FittedRecipe.fit(train_df)
    return _write_tables(
        lambda: model.transform(train_df).select(KEY, LABEL, *codes.FEATURES),
        lambda: model.transform(test_df).select(KEY, *codes.FEATURES),
        stack(derive.rejected(train_df), derive.rejected(test_df)),
        output_dir,
    )


def _require_inputs(train_df: DataFrame, test_df: DataFrame) -> None:
    require_columns(train_df, (*REQUIRED_COLUMNS, LABEL), "the training table")
    require_columns(test_df, REQUIRED_COLUMNS, "the test table")


def _write_tables(
    build_train: Callable[[], DataFrame],
    build_test: Callable[[], DataFrame],
    rejected_df: DataFrame,
    output_dir: str,
) -> FeatureTables:
    write_tasks = [
        lambda: write_table(build_train(), f"{output_dir}/features_train"),
        lambda: write_table(build_test(), f"{output_dir}/features_test"),
        lambda: write_table(rejected_df, f"{output_dir}/rejected_passengers"),
    ]
    return FeatureTables(*run_concurrently(rejected_df.sparkSession, write_tasks))
