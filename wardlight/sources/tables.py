"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.clinical import FEATURES, is_flag
from wardlight.sources.storage import Location

FEATURE_TYPES = {
    feature: "int" if is_flag(feature) else "double" for feature in FEATURES
}

SCHEMAS = {
    "patients": "subject_id bigint, gender string, anchor_age int, dod date",
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "deathtime timestamp_ntz, admission_type string, race string, hospital_expire_flag int"
    ),
    "icustays": (
        "stay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, intime timestamp_ntz, "
        "outtime timestamp_ntz, los double"
    ),
    "chartevents": (
        "stay_id bigint, itemid bigint, charttime timestamp_ntz, storetime timestamp_ntz, valuenum double, "
        "valueuom string, value string"
    ),
    "labevents": (
        "labevent_id bigint, subject_id bigint, hadm_id bigint, itemid bigint, charttime timestamp_ntz, "
        "storetime timestamp_ntz, valuenum double, valueuom string, comments string"
    ),
    "inputevents": (
        "stay_id bigint, itemid bigint, starttime timestamp_ntz, storetime timestamp_ntz, amount double, "
        "amountuom string, rate double"
    ),
    "outputevents": "stay_id bigint, itemid bigint, charttime timestamp_ntz, storetime timestamp_ntz, value double",
    "procedureevents": "stay_id bigint, itemid bigint, starttime timestamp_ntz, storetime timestamp_ntz",
    "stay_features": (
        "stay_id bigint, intime timestamp_ntz, label int, "
        + ", ".join(f"{feature} {dtype}" for feature, dtype in FEATURE_TYPES.items())
    ),
    "model_scores": "stay_id bigint, model string, split string, label int, risk_score double",
    "service_calls": (
        "call_id bigint, ts timestamp_ntz, client string, stay_ref string, features map<string, string>, "
        "model_version string, latency_s double, served_score double, log_line string"
    ),
    "model_versions": (
        "model_name string, version string, alias string, stage string, tags map<string, string>, "
        "run_metrics map<string, double>, artifact string"
    ),
}

# A feature extract is either the upstream table or a raw feature matrix written by this library.
EXTRACT_PATTERNS = ("stay_features*.parquet", "*feature_matrix_raw*.parquet")
FEATURE_LIST_PATTERNS = ("*feature_list*.csv",)


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of an input table: a Parquet file or folder named ``<name>.parquet``."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_location(spark, data_dir, name).path
    )


def find_extract(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = EXTRACT_PATTERNS
) -> Location:
    """Search ``data_dir`` recursively for the feature extract."""
    location = Location(spark, str(data_dir)).find(patterns)
    if location is None:
        raise FileNotFoundError(
            f"No feature extract named like {' or '.join(patterns)} below {data_dir}"
        )
    return location


def read_extract(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = EXTRACT_PATTERNS
) -> DataFrame:
    """Read the feature extract under ``data_dir``, inferring its schema."""
    return spark.read.parquet(find_extract(spark, data_dir, patterns).path)


def read_feature_list(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the ``feature`` column of the feature list CSV under ``data_dir``, or return ``None`` if not found."""
    location = Location(spark, str(data_dir)).find(FEATURE_LIST_PATTERNS)
    return (
        None
        if location is None
        else spark.read.csv(location.path, schema="feature string", header=True)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per feature, as a local relation that needs no Python worker."""
    columns = StructType.fromDDL(schema).names
    return create_df_from_records(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def create_df_from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Like ``create_local_df``, for records keyed by column name. Missing columns are null; extra keys are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )
