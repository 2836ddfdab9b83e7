"""Jobs that split and preprocess the feature extract for training.

Except for ``preprocess_features`` and the stratified jobs, all split the stays chronologically and fit on the earliest
70 percent.
"""

import logging
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.clinical import FEATURES, STAY_COLUMNS
from wardlight.functions.numbers import DEFAULT_SEED
from wardlight.functions.sqltext import constant_element_at
from wardlight.operators import (
    engineering,
    neighbours,
    oversampling,
    preprocessing,
    splits,
)
from wardlight.operators.neighbours import NEIGHBOURS, SearchSettings
from wardlight.operators.preprocessing import (
    MAX_CORRELATION,
    MIN_VARIANCE,
    Preprocessor,
)
from wardlight.operators.quantiles import exact_medians
from wardlight.operators.reshape import (
    feature_columns,
    with_feature_names,
    pack_features,
    union_all,
)
from wardlight.operators.splits import filter_split
from wardlight.plans.inputs import stays_by_time
from wardlight.session import run_concurrently
from wardlight.sources.models import load_preprocessor, save_preprocessor
from wardlight.sources.outputs import create_feature_list_df, read_output, write_table
from wardlight.sources.storage import Location, materialize, resolve_job_folder
from wardlight.sources.tables import read_extract, read_table, create_local_df

log = logging.getLogger(__name__)

_METADATA_COLUMNS = ("stay_id", "label", "split")
_PREPARED_SCHEMA = "stay_id bigint, label int, split string, features array<double>"


@dataclass(frozen=True)
class PreparedStays:
    """Preprocessed stays (``stay_id``, ``label``, ``split``, ``features`` vector) and their fitted preprocessor."""

    rows: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def of(cls, stays: DataFrame, preprocessor: Preprocessor) -> "PreparedStays":
        """Apply the preprocessor to raw stays that have a ``split`` column."""
        return cls(preprocessor.transform(stays, _METADATA_COLUMNS), preprocessor)

    def frozen(self) -> "PreparedStays":
        """Return a copy with materialized rows to avoid recomputation on repeated reads."""
        return PreparedStays(materialize(self.rows), self.preprocessor)

    def save(self, folder: Location) -> "PreparedStays":
        """Write the train and test sets, selected feature names and preprocessor, and return the reloaded result."""
        spark = folder.spark
        tables = [
            (filter_split(self.rows, split), folder / f"{split}.parquet")
            for split in ("train", "test")
        ]
        tables.append(
            (
                create_feature_list_df(spark, self.preprocessor.kept),
                folder / "feature_names.csv",
                "csv",
            )
        )
        run_concurrently(spark, (partial(write_table, *table) for table in tables))
        save_preprocessor(self.preprocessor, folder)
        return self.load(folder)

    @classmethod
    def load(cls, folder: Location) -> "PreparedStays":
        """Load the train and test sets and the preprocessor written by ``save``."""
        rows = union_all(
            read_output(folder / f"{split}.parquet", _PREPARED_SCHEMA)
            for split in ("train", "test")
        )
        return cls(rows, load_preprocessor(folder))


def prepare_stratified(
    spark: SparkSession, data_dir: str, test_share: float, seed: int
) -> PreparedStays:
    """Read the extract, hold out a test set stratified by label, and preprocess all stays."""
    stays = splits.split_stratified(
        read_extract(spark, data_dir), test_share, 0.0, seed
    )
    return PreparedStays.of(
        stays, preprocessing.fit_preprocessor(filter_split(stays, "train"))
    )


def prepare_by_time(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    split: str | None = None,
) -> PreparedStays:
    """Preprocess all stays, or a single split, loading the preprocessor from ``state_dir`` or fitting one if unset."""
    stays = stays_by_time(spark, data_dir)
    if state_dir:
        preprocessor = load_preprocessor(Location(spark, str(state_dir)))
    else:
        preprocessor = preprocessing.fit_preprocessor(stays.only("train"))
    return PreparedStays.of(stays.only(split) if split else stays.rows, preprocessor)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stays 70/15/15 chronologically, so models are tested on later stays than they are trained on."""
    return stays_by_time(spark, data_dir).rows.select(*STAY_COLUMNS, "split")


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly split the stays into train, validation and test sets, stratified by label."""
    return splits.split_stratified(
        read_table(spark, data_dir, "stay_features").select("stay_id", "label"),
        seed=seed,
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign the stays to cross-validation folds, stratified by label."""
    return splits.assign_stratified_folds(
        read_table(spark, data_dir, "stay_features"), folds, seed
    )


def impute_train_medians(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute missing feature values with the training set medians, and report any remaining nulls."""
    stays = stays_by_time(spark, data_dir)
    medians = exact_medians(stays.only("train"), FEATURES)
    features_without_median = [
        feature for feature, median in medians.items() if median is None
    ]
    report = {
        "features_without_median": features_without_median,
        "splits": splits.split_report(stays.rows, features_without_median),
    }
    log.info("After filling: %s", report)
    (
        resolve_job_folder(spark, "impute_train_medians", output_dir) / "report.json"
    ).write_json(report)
    return pack_features(
        engineering.fill_nulls(stays.rows, medians), _METADATA_COLUMNS, FEATURES
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar features and the GCS total, drop temperatures, and cap and log-transform skewed features."""
    stays = stays_by_time(spark, data_dir)
    engineered_df = engineering.engineer(
        stays.rows, engineering.fit_rate_cap(stays.only("train"))
    )
    return pack_features(
        engineered_df, _METADATA_COLUMNS, feature_columns(engineered_df)
    )


def column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each engineered feature as continuous, skewed, binary or indicator."""
    train_df = stays_by_time(spark, data_dir).only("train")
    # The rate column is classified as skewed by name, so capping it would not affect the grouping.
    groups = preprocessing.group_features(engineering.engineer(train_df, rate_cap=None))
    rows = [
        (
            group.feature,
            group.kind,
            group.position,
            group.sketch.n if group.sketch else 0,
        )
        for group in groups
    ]
    return create_local_df(
        spark, rows, "feature string, kind string, position int, n_values bigint"
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit each feature's imputation value, mean and scale on the training set, and save them for scoring."""
    preprocessor = preprocessing.fit_scaling(
        stays_by_time(spark, data_dir).only("train")
    )
    save_preprocessor(
        preprocessor, resolve_job_folder(spark, "fit_preprocessor", output_dir)
    )
    rows = [
        (s.feature, s.kind, s.position, s.fill, s.mean, s.scale)
        for s in preprocessor.scalings
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, kind string, position int, fill double, mean double, scale double",
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    *,
    min_variance: float = MIN_VARIANCE,
    max_correlation: float = MAX_CORRELATION,
) -> DataFrame:
    """Report whether each feature is kept, has low variance, or is highly correlated with an earlier feature."""
    train_df = stays_by_time(spark, data_dir).only("train")
    selection_results = preprocessing.judge_features(
        train_df, preprocessing.fit_scaling(train_df), min_variance, max_correlation
    )
    schema = "feature string, position int, variance double, status string, partner string, r double"
    return create_local_df(spark, map(astuple, selection_results), schema)


def apply_preprocessor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the preprocessor, reload it as a scoring job would, and return transformed values in long format."""
    stays = stays_by_time(spark, data_dir)
    folder = resolve_job_folder(spark, "apply_preprocessor", output_dir)
    save_preprocessor(preprocessing.fit_preprocessor(stays.only("train")), folder)
    preprocessor = load_preprocessor(folder)
    return (
        preprocessor.transform(stays.rows, _METADATA_COLUMNS)
        .select(*_METADATA_COLUMNS, F.posexplode("features").alias("position", "value"))
        .select(
            "stay_id",
            constant_element_at(preprocessor.kept).cast("string").alias("feature"),
            "split",
            "label",
            "value",
        )
    )


def preprocessing_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, mean, standard deviation and class counts per split as a pre-training sanity check."""
    return preprocessing.sanity_report(prepare_by_time(spark, data_dir).rows)


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the exact k-nearest neighbours of each stay within the minority class of the training set."""
    points = oversampling.find_minority(_prepare_train_split(spark, data_dir)).points
    return neighbours.exact_neighbours(points, k, settings=search)


def minority_neighbours_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find approximate nearest neighbours within the minority class when it is too large for an exact search."""
    points = oversampling.find_minority(_prepare_train_split(spark, data_dir)).points
    return neighbours.approximate_neighbours(points, k, seed, search)


def oversample_minority(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Balance the training set by interpolating synthetic minority rows between nearest neighbours (SMOTE)."""
    return oversampling.oversample(
        _prepare_train_split(spark, data_dir), k, seed, search
    )


def preprocess_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build and save model-ready datasets from the extract under ``data_dir``.

    Apply a stratified split, fit the preprocessor, select features and oversample the training set. Only the original
    stays are returned; synthetic rows are written to the output folder.
    """
    folder = resolve_job_folder(spark, "preprocess_features", output_dir)
    prepared = prepare_stratified(spark, data_dir, test_share, seed).save(folder)
    balanced_df = write_table(
        oversampling.oversample(filter_split(prepared.rows, "train"), seed=seed),
        folder / "train_balanced.parquet",
    )
    all_splits_df = prepared.rows.unionByName(
        balanced_df.withColumn("split", F.lit("train_balanced")),
        allowMissingColumns=True,
    )
    report = [
        row.asDict()
        for row in sorted(preprocessing.sanity_report(all_splits_df).collect())
    ]
    log.info("Prepared sets: %s", report)
    (folder / "report.json").write_json(report)
    return with_feature_names(prepared.rows, prepared.preprocessor.kept)


def _prepare_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_by_time(spark, data_dir, split="train").rows
