"""Training jobs: first-level stacking and the end-to-end pipeline from CSV to a trained model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstack.concurrency import run_concurrently
from tabstack.learning.base import PatternLearner, PatternModel
from tabstack.learning.counts import PatternCounts
from tabstack.learning.out_of_fold import fit_fold_models, copy_with_seed
from tabstack.operators.folds import FOLD, with_folds
from tabstack.operators.metrics import MisalignedError
from tabstack.passengers import fills, manifests, reports
from tabstack.passengers.codes import N_FOLDS, SEED
from tabstack.passengers.features import (
    FeatureTables,
    PassengerFeatures,
    PassengerFeaturesModel,
    build_feature_tables,
)
from tabstack.passengers.models import Design, boosted_trees
from tabstack.passengers.submission import write_submission
from tabstack.passengers.tables import DATASET, KEY, LABEL, TEST, TRAIN, stack
from tabstack.sources.sinks import write_model, write_table

# Manifests can contain duplicate passengers, so line_id is part of the composite key.
LINE_KEYS = (KEY, "line_id")


@dataclass(frozen=True)
class LevelTwoTables:
    """Predicted labels, one column per base learner: out-of-fold for train, averaged for test."""

    train: DataFrame
    test: DataFrame


def out_of_fold_votes(
    learners: Mapping[str, Estimator],
    train: DataFrame,
    test: DataFrame,
    seed: int = SEED,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Union train and test and add each learner's predictions. Folds are contiguous in key order."""
    train_folds = with_folds(train, [KEY], n_folds)
    return fit_fold_models(learners, train_folds, n_folds, seed).vote(
        stack(train_folds, test)
    )


@dataclass(frozen=True)
class FirstLevel:
    """Base learner predictions for both feature tables and, if available, the fold counts."""

    features: FeatureTables
    keys: Sequence[str]
    learners: Sequence[str]
    votes: DataFrame
    has_counts: bool

    @classmethod
    def fit(
        cls,
        features: FeatureTables,
        config: Design,
        output_dir: str,
        keys: Sequence[str] = (KEY,),
    ) -> "FirstLevel":
        """Fit the base learners, checkpointing each fit under fold_fits so a rerun can resume."""
        ensemble = config.stack(keys, store=f"{output_dir}/fold_fits")
        train_folds = ensemble.with_folds(features.train)
        models = fit_fold_models(
            ensemble.base, train_folds, ensemble.n_folds, ensemble.seed, ensemble.store
        )
        combined = stack(train_folds, features.test)
        if models.counts:
            combined = combined.unionByName(
                models.counts.table, allowMissingColumns=True
            )
        return cls(
            features,
            keys,
            list(ensemble.base),
            models.vote(combined),
            bool(models.counts),
        )

    def write(self, output_dir: str) -> LevelTwoTables:
        """Write level_two_train and level_two_test."""
        train = self._of(TRAIN).select(*self.keys, FOLD, LABEL, *self.learners)
        test = self._of(TEST).select(*self.keys, *self.learners)
        writes = [
            lambda: write_table(train, f"{output_dir}/level_two_train"),
            lambda: write_table(test, f"{output_dir}/level_two_test"),
        ]
        tables = LevelTwoTables(*run_concurrently(self.votes.sparkSession, writes))
        validate_out_of_fold_votes(
            tables.train, self.features.train, self.keys, self.learners
        )
        return tables

    def count_votes(self, learners: Sequence[str]) -> PatternCounts:
        """Build the pattern counts for level-two training, reusing the fold counts if available."""
        if self.has_counts:
            return PatternCounts.of_counted(
                self.votes.where(F.isnull(DATASET)), learners
            )
        return PatternCounts.of(self._of(TRAIN), learners, LABEL)

    def _of(self, dataset: str) -> DataFrame:
        return self.votes.where(F.col(DATASET) == dataset)


def validate_out_of_fold_votes(
    predictions: DataFrame,
    train: DataFrame,
    keys: Sequence[str],
    learners: Sequence[str],
) -> None:
    """Raise unless every training row has exactly one 0/1 prediction from each learner.

    Keys are compared by row count and a sum of hashes to avoid shuffling the rows.
    """
    key_aggs = [F.count("*"), F.sum(F.xxhash64(*keys).cast("decimal(38, 0)"))]
    n_rows, checksum = train.agg(*key_aggs).first()
    actual = predictions.agg(
        *key_aggs, *[F.count_if(F.col(name).isin(0, 1)) for name in learners]
    ).first()
    if tuple(actual) != (n_rows, checksum, *[n_rows] * len(learners)):
        raise MisalignedError(
            f"{actual[0]} rows with the votes {dict(zip(learners, actual[2:]))} "
            f"do not match the {n_rows} training rows one to one"
        )


def train_from_csv(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    config: Design = Design(),
) -> DataFrame:
    """Run the full pipeline on two CSV files, directories or globs; see :func:`train_from_lines`."""
    return train_from_lines(
        manifests.parse_files(spark, train_path, test_path), output_dir, config
    )


def train_from_lines(
    parsed: DataFrame, output_dir: str, config: Design = Design()
) -> DataFrame:
    """Run the full training pipeline on parsed train and test manifest lines.

    Writes all outputs of :func:`predict_from_lines`, plus the reports, the level-two tables and
    training_summary, which is returned. The summary's accuracy is measured on the boosted model's
    own training data, so it is an optimistic estimate.
    """
    job = _ManifestJob.start(parsed, output_dir)

    def fit_and_summarize(features: FeatureTables) -> DataFrame:
        learner = copy_with_seed(boosted_trees(), config.seed)
        counts = learner.count(features.train)
        model, n_test, n_rejected = run_concurrently(
            parsed.sparkSession,
            [
                lambda: learner.fit_counts(counts),
                features.test.count,
                features.rejected.count,
            ],
        )
        summary = model.accuracy_on(counts).select(
            F.col("n_rows").alias("n_train"),
            F.lit(n_test).cast("bigint").alias("n_test"),
            F.lit(n_rejected).cast("bigint").alias("n_rejected"),
            "n_correct",
            F.col("accuracy").alias("training_accuracy"),
        )
        writes = [
            lambda: write_table(summary, f"{output_dir}/training_summary"),
            lambda: job.deliver(model, features, counts),
        ]
        return run_concurrently(parsed.sparkSession, writes)[0]

    def train_models() -> DataFrame:
        features = job.features()
        tasks = [
            lambda: fit_and_summarize(features),
            lambda: FirstLevel.fit(features, config, output_dir, LINE_KEYS).write(
                output_dir
            ),
        ]
        return run_concurrently(parsed.sparkSession, tasks)[0]

    def generate_reports() -> None:
        reports.write_reports(job.train, job.statistics, f"{output_dir}/reports")

    return run_concurrently(parsed.sparkSession, [train_models, generate_reports])[0]


def predict_from_lines(
    parsed: DataFrame, output_dir: str, learner: PatternLearner
) -> DataFrame:
    """Fit and save a model, and write predictions, from parsed train and test manifest lines.

    Writes the typed tables, both quarantine tables, the feature tables, the model directory, the
    submission CSV directory and predictions, which is returned. Training lines are not
    deduplicated. Duplicate test passengers use only their last well-formed line, and are left
    unscored if that record is rejected or there is no usable training data.
    """
    job = _ManifestJob.start(parsed, output_dir)
    features = job.features()
    counts = learner.count(features.train)
    return job.deliver(learner.fit_counts(counts), features, counts)


@dataclass(frozen=True)
class _ManifestJob:
    """Pipeline steps shared by the manifest jobs."""

    train: DataFrame
    test: DataFrame
    statistics: fills.TrainStatistics
    folder: str

    @classmethod
    def start(cls, parsed: DataFrame, output_dir: str) -> "_ManifestJob":
        tables = manifests.ingest(parsed, output_dir)
        train = tables.train.drop(DATASET)
        test = tables.test.drop(DATASET)
        return cls(train, test, fills.TrainStatistics.fit(train), output_dir)

    @property
    def recipe(self) -> PassengerFeaturesModel:
        median_fare = fills.median_fare(self.statistics.fare_quartiles)
        return PassengerFeatures().model_of(median_fare, self.statistics.age_fill)

    def features(self) -> FeatureTables:
        return build_feature_tables(
            self.train, self.test, self.folder, LINE_KEYS, self.recipe
        )

    def deliver(
        self, model: PatternModel, features: FeatureTables, counts: PatternCounts
    ) -> DataFrame:
        """Save the model, and write predictions and submission."""
        spark = self.train.sparkSession
        is_scored = F.isnotnull("probability").alias("is_scored")

        def write_predictions() -> DataFrame:
            scored = model.transform(features.test.where(F.lit(counts.n_rows > 0)))
            scored = scored.select(
                *LINE_KEYS, "probability", F.col("prediction").alias(LABEL)
            )
            records = scored.unionByName(
                self.test.select(*LINE_KEYS), allowMissingColumns=True
            )
            # A scored line appears twice in the union; max picks the row with a non-null probability.
            latest_record = F.max(F.struct("line_id", "probability", LABEL)).alias(
                "last"
            )
            deduplicated = records.groupBy(KEY).agg(latest_record).select(KEY, "last.*")
            deduplicated = deduplicated.select(
                *LINE_KEYS, is_scored, "probability", LABEL
            )
            predictions = write_table(deduplicated, f"{self.folder}/predictions")
            write_submission(predictions.where("is_scored"), self.folder)
            return predictions

        def save_model() -> None:
            write_model(
                spark, PipelineModel([self.recipe, model]), f"{self.folder}/model"
            )

        return run_concurrently(spark, [write_predictions, save_model])[0]
