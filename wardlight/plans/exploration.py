"""Jobs that profile the feature extract before modelling."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.clinical import FEATURES, STAY_COLUMNS
from wardlight.functions.numbers import DEFAULT_SEED
from wardlight.functions.sqltext import constant
from wardlight.operators import correlation, leakage, profiling, splits
from wardlight.operators.engineering import exploratory_columns
from wardlight.operators.reshape import feature_columns
from wardlight.session import run_concurrently
from wardlight.sources.outputs import write_table
from wardlight.sources.storage import materialize, resolve_job_folder
from wardlight.sources.tables import read_extract, read_feature_list, read_table

log = logging.getLogger(__name__)

# Categorical column -> source hospital table.
CATEGORY_COLUMNS = {
    "gender": "patients",
    "admission_type": "admissions",
    "race": "admissions",
    "first_careunit": "icustays",
}


def explore_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Profile the extract under ``data_dir`` and return summary statistics for its label and features.

    Writes the summary along with missingness, histogram, correlation, label count and leakage reports. If the
    directory also contains a feature list, the overview reports mismatches between that list and the extract.
    """
    extract = read_extract(spark, data_dir)
    features = feature_columns(extract)
    job_dir = resolve_job_folder(spark, "explore_features", output_dir)

    overview = {"columns": dict(extract.dtypes)}
    if (feature_list_df := read_feature_list(spark, data_dir)) is not None:
        expected_features = {row.feature for row in feature_list_df.dropna().collect()}
        overview["listed_but_absent"] = sorted(expected_features - set(features))
        overview["present_but_unlisted"] = sorted(set(features) - expected_features)
    (job_dir / "overview.json").write_json(overview)

    report_builders = {
        "summary": lambda: profiling.describe(extract, ["label", *features]),
        "missingness": lambda: profiling.missingness(extract),
        "histograms": lambda: profiling.histograms(extract, features),
        "correlations": lambda: correlation.correlation_report(
            extract, ["label", *features]
        ),
        "label_counts": lambda: extract.groupBy("label").agg(F.count("*").alias("n")),
        "leakage_warnings": lambda: leakage.audit_leakage(extract, features).filter(
            " OR ".join(leakage.WARNING_COLUMNS)
        ),
    }

    def write_report(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return write_table(builder(), job_dir / f"{name}.parquet")

    summary, *_ = run_concurrently(
        spark, (partial(write_report, *entry) for entry in report_builders.items())
    )
    return summary


def profile_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles and distinct counts of every feature in a single scan."""
    return profiling.describe_approx(
        read_table(spark, data_dir, "stay_features"), FEATURES
    )


def missingness_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    sparse_percent: float = 90.0,
) -> DataFrame:
    """Count missing values per column, and write the extract with sparse columns dropped."""
    extract = read_table(spark, data_dir, "stay_features")
    report = materialize(profiling.missingness(extract, sparse_percent))
    sparse_cols = [row.column_name for row in report.filter("is_sparse").collect()]
    log.info("Dropping %d sparse columns: %s", len(sparse_cols), sparse_cols)
    write_table(
        extract.drop(*sparse_cols),
        resolve_job_folder(spark, "missingness_report", output_dir)
        / "dense_extract.parquet",
    )
    return report


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise missingness correlations to find features that tend to be missing together."""
    return correlation.missingness_correlations(
        read_table(spark, data_dir, "stay_features"), FEATURES
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the hospital tables' categorical columns, including nulls, and flag each mode."""
    tables = {
        column: read_table(spark, data_dir, table)
        for column, table in CATEGORY_COLUMNS.items()
    }
    return profiling.category_counts(tables)


def label_candidates(
    spark: SparkSession, data_dir: str, *, most_values: int = 5
) -> DataFrame:
    """Compute value counts for low-cardinality columns that could be labels or flags."""
    return profiling.low_cardinality_counts(
        read_table(spark, data_dir, "stay_features"), ["label", *FEATURES], most_values
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 40
) -> DataFrame:
    """Build an equal-width histogram of every feature."""
    return profiling.histograms(
        read_table(spark, data_dir, "stay_features"), FEATURES, bins
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and features, flagging pairs among the 25 most correlated columns."""
    return correlation.correlation_report(
        read_table(spark, data_dir, "stay_features"), ["label", *FEATURES]
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features with potential target leakage, based on their names and values."""
    return leakage.audit_leakage(read_table(spark, data_dir, "stay_features"), FEATURES)


def exploratory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive candidate features: imputed labs with flags, log transforms, calendar flags and coma scale totals."""
    return exploratory_columns(read_table(spark, data_dir, "stay_features"))


def sample_stays(
    spark: SparkSession, data_dir: str, *, size: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of stays, and list each stay's missing features."""
    sample = splits.sample_fixed_size(
        read_table(spark, data_dir, "stay_features"), size, seed
    )
    return profiling.with_missing_features(sample, FEATURES).select(
        *STAY_COLUMNS, "missing_features"
    )


def audit_labels_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance and class weights per split, along with features whose names suggest target leakage."""
    class_balance = splits.class_balance(
        splits.split_by_time(read_table(spark, data_dir, "stay_features"))
    )
    return class_balance.withColumn(
        "suspect_features", constant(leakage.find_outcome_related_features(FEATURES))
    )
