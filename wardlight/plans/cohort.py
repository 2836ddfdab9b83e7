"""Jobs that build a labelled cohort, its features and a training dataset from the hospital tables."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.clinical import FEATURES, STAY_COLUMNS, VITAL_FEATURES
from wardlight.operators import cohort, features, labs, vitals
from wardlight.operators.cohort import TREATMENT_STARTS, StudyDesign
from wardlight.operators.engineering import fill_nulls
from wardlight.operators.quantiles import exact_medians
from wardlight.operators.reshape import pack_features, union_all
from wardlight.operators.splits import SPLITS, filter_split, split_by_time, split_report
from wardlight.session import run_concurrently
from wardlight.sources.outputs import (
    FILE_FORMATS,
    RunOutputs,
    validate_formats,
    create_feature_list_df,
    write_table,
)
from wardlight.sources.storage import materialize, resolve_job_folder
from wardlight.sources.tables import read_table

log = logging.getLogger(__name__)

_WINDOW_COLUMNS = ("stay_id", "hadm_id", "intime", "obs_end")


class HospitalTables:
    """Builds cohort and feature DataFrames from the hospital tables in a directory for a given study design."""

    def __init__(self, spark: SparkSession, data_dir: str, design: StudyDesign):
        self.spark = spark
        self.table = partial(read_table, spark, data_dir)
        self.design = design

    def cohort(self) -> DataFrame:
        return cohort.build_cohort(
            *map(self.table, ("icustays", "patients", "admissions")), self.design
        )

    def treatment_starts(self) -> DataFrame:
        return cohort.treatment_starts(
            self.table("inputevents"), self.table("procedureevents")
        )

    def labelled(self) -> DataFrame:
        return cohort.label_cohort(self.cohort(), self.treatment_starts(), self.design)

    def windows(self) -> DataFrame:
        """Return the labelled stays' observation windows, materialized because each feature reads them repeatedly."""
        return materialize(self.labelled().select(*_WINDOW_COLUMNS))

    def vital_summary(self, stays: DataFrame) -> DataFrame:
        readings = vitals.clean_readings(
            self.table("chartevents"), self.design.fio2_in_percent
        )
        return vitals.summarise_readings(
            features.filter_to_observation_window(readings, stays, "charttime")
        )

    def feature_tables(self, stays: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        """Return a builder for each of the five feature tables. Expects materialized, labelled stays."""
        inputs = self.table("inputevents")
        return {
            "static_features": lambda: features.static_features(stays),
            "vital_features": lambda: vitals.pivot_summary(
                stays, self.vital_summary(stays)
            ),
            "lab_features": lambda: labs.lab_features(
                stays, self.table("labevents"), self.design
            ),
            "fluid_features": lambda: features.fluid_features(
                stays, inputs, self.table("outputevents"), self.design
            ),
            "vasopressor_features": lambda: features.vasopressor_features(
                stays, inputs
            ),
        }

    def matrix(self) -> DataFrame:
        """Build the raw feature matrix, with one column per feature."""
        stays = materialize(self.labelled())
        return features.build_feature_matrix(
            stays, run_concurrently(self.spark, self.feature_tables(stays).values())
        )


def stay_cohort(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return stays that meet the minimum length of stay, with patient and admission details and window bounds."""
    return HospitalTables(spark, data_dir, design).cohort()


def cohort_labels(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Label stays by outcome in the prediction window, excluding those with an event in the observation window."""
    labelled = HospitalTables(spark, data_dir, design).labelled()
    return labelled.select(
        "stay_id", "hadm_id", "intime", "deathtime", *TREATMENT_STARTS, "label"
    )


def cohort_labels_any_event(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Flag stays whose status changes when labelled using all treatment starts instead of the first of each type."""
    hospital = HospitalTables(spark, data_dir, design)
    stays = hospital.cohort().select(
        "stay_id", "intime", "deathtime", *design.window_bounds()
    )
    return cohort.relabel_by_any_event(stays, hospital.treatment_starts())


def cohort_attrition(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Count the stays and patients remaining after each cohort filter, ending with the positive outcomes."""
    hospital = HospitalTables(spark, data_dir, design)
    tables = map(hospital.table, ("icustays", "patients", "admissions"))
    return cohort.attrition(*tables, hospital.treatment_starts(), design)


def clean_vitals(
    spark: SparkSession, data_dir: str, *, fio2_in_percent: bool = False
) -> DataFrame:
    """Convert raw chart events to named vital signs in standard units, clipped to their valid range."""
    return vitals.clean_readings(
        read_table(spark, data_dir, "chartevents"), fio2_in_percent
    )


def vital_summary(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Compute eight summary statistics per vital sign over each labelled stay's observation window."""
    hospital = HospitalTables(spark, data_dir, design)
    return hospital.vital_summary(hospital.windows())


def vital_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Write the vital sign statistics as one wide row per stay, and return them packed into an array column."""
    hospital = HospitalTables(spark, data_dir, design)
    stays = hospital.windows()
    pivoted = vitals.pivot_summary(stays, hospital.vital_summary(stays))
    saved = write_table(
        pivoted,
        resolve_job_folder(spark, "vital_features", output_dir)
        / "vital_features.parquet",
    )
    return pack_features(saved, ["stay_id"], VITAL_FEATURES)


def lab_features(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return the latest observed value of sixteen lab tests in each stay's admission, with missing-value flags."""
    hospital = HospitalTables(spark, data_dir, design)
    return labs.lab_features(hospital.windows(), hospital.table("labevents"), design)


def latest_labs_per_stay(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return the latest value per lab test in each stay's observation window, avoiding leakage from later stays."""
    hospital = HospitalTables(spark, data_dir, design)
    return labs.latest_per_stay(
        materialize(hospital.cohort().select(*_WINDOW_COLUMNS)),
        hospital.table("labevents"),
        design,
    )


def fluid_features(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Compute fluid intake, urine output, fluid balance and an oliguria flag over each stay's observation window."""
    hospital = HospitalTables(spark, data_dir, design)
    return features.fluid_features(
        hospital.windows(),
        *map(hospital.table, ("inputevents", "outputevents")),
        design,
    )


def vasopressor_features(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Compute a vasopressor flag and the maximum infusion rate over each stay's observation window."""
    hospital = HospitalTables(spark, data_dir, design)
    return features.vasopressor_features(
        hospital.windows(), hospital.table("inputevents")
    )


def static_features(
    spark: SparkSession, data_dir: str, *, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Encode age, pre-ICU hours, length of stay, gender, admission urgency and care unit as numeric features."""
    return features.static_features(HospitalTables(spark, data_dir, design).labelled())


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Write each stay's label and 152 features without imputation, and return the matrix with features packed."""
    path = (
        resolve_job_folder(spark, "feature_matrix", output_dir)
        / "feature_matrix_raw.parquet"
    )
    return pack_features(
        write_table(HospitalTables(spark, data_dir, design).matrix(), path),
        STAY_COLUMNS,
        FEATURES,
    )


def build_training_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Build imputed train, validation and test sets from the hospital tables, saving each intermediate result.

    Stays are split chronologically, and nulls are imputed with medians from the training split only. Each stage reads
    the previous stage's saved output, so losing an executor recomputes at most the current stage.
    """
    hospital = HospitalTables(spark, data_dir, design)
    outputs = RunOutputs(
        resolve_job_folder(spark, "build_training_dataset", output_dir)
    )

    def build_and_save(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return outputs.save(builder(), name)

    stays = outputs.save(hospital.cohort(), "cohort")
    stays = outputs.save(
        cohort.label_cohort(stays, hospital.treatment_starts(), design),
        "cohort_labelled",
    )
    tables = run_concurrently(
        spark,
        (
            partial(build_and_save, *entry)
            for entry in hospital.feature_tables(stays).items()
        ),
    )
    matrix = split_by_time(
        outputs.save(features.build_feature_matrix(stays, tables), "feature_matrix_raw")
    )

    imputed = fill_nulls(matrix, exact_medians(filter_split(matrix, "train"), FEATURES))
    split_dfs = run_concurrently(
        spark,
        (
            partial(outputs.save, filter_split(imputed, split), split)
            for split in SPLITS
        ),
    )
    outputs.save(create_feature_list_df(spark, FEATURES), "feature_list", "csv")
    dataset = union_all(split_dfs)
    report = split_report(dataset, FEATURES)
    log.info("Rows, positives and remaining nulls: %s", report)
    outputs.save_document(report, "report")
    outputs.make_current()
    return pack_features(dataset, [*STAY_COLUMNS, "split"], FEATURES)


def save_cohort_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    file_formats: Sequence[str] = FILE_FORMATS,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Save the cohort in each file format, then read the current outputs back and return their union."""
    validate_formats(*file_formats)
    outputs = RunOutputs(resolve_job_folder(spark, "save_cohort_formats", output_dir))
    stays = materialize(HospitalTables(spark, data_dir, design).cohort())
    unique_formats = list(dict.fromkeys(file_formats))
    run_concurrently(
        spark, (partial(outputs.save, stays, "cohort", fmt) for fmt in unique_formats)
    )
    outputs.make_current()
    dfs_by_format = {
        fmt: outputs.read_current("cohort", stays.schema, fmt) for fmt in unique_formats
    }
    return union_all(
        df.select(F.lit(fmt).alias("file_format"), "*")
        for fmt, df in dfs_by_format.items()
    )
