"""Feature extraction over each stay's observation window, and feature matrix assembly.

``stays`` is always a stored or materialized cohort with ``stay_id``, ``intime`` and ``obs_end``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import (
    EMERGENCY_PATTERN,
    OLIGURIA_ML_PER_HOUR,
    STAY_COLUMNS,
    UNIT_FLAGS,
    URINE_ITEMS,
)
from wardlight.functions.numbers import flag
from wardlight.operators.cohort import StudyDesign, vasopressor_doses
from wardlight.operators.joins import join_lookup
from wardlight.sources.tables import FEATURE_TYPES


def filter_to_observation_window(
    events: DataFrame, stays: DataFrame, time_col: str
) -> DataFrame:
    """Return the events of the given stays between ``intime`` and ``obs_end``, inclusive."""
    joined = join_lookup(
        events, stays.select("stay_id", "intime", "obs_end"), ["stay_id"]
    )
    return joined.filter(
        F.col(time_col).between(F.col("intime"), F.col("obs_end"))
    ).select(*events.columns)


def static_features(stays: DataFrame) -> DataFrame:
    """Select features that need no event data: age, pre-ICU hours, length of stay, gender, urgency and care unit."""
    return stays.select(
        "stay_id",
        "age",
        "pre_icu_hours",
        "los_days",
        flag(F.col("gender") == "M").alias("gender_male"),
        flag(F.col("admission_type").rlike(f"(?i){EMERGENCY_PATTERN}")).alias(
            "emergency_flag"
        ),
        *(
            flag(F.col("first_careunit") == unit).alias(name)
            for unit, name in UNIT_FLAGS.items()
        ),
    )


def fluid_features(
    stays: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Compute fluid intake, urine output and fluid balance per stay, with negative balance and oliguria flags."""
    fluid_intake = inputs.filter(F.col("amountuom") == "mL").selectExpr(
        "stay_id", "starttime AS time", "amount AS ml", "false AS is_urine"
    )
    urine_output = outputs.filter(F.col("itemid").isin(*URINE_ITEMS)).selectExpr(
        "stay_id", "charttime AS time", "value AS ml", "true AS is_urine"
    )
    is_urine, ml = F.col("is_urine"), F.col("ml")
    totals = (
        filter_to_observation_window(
            fluid_intake.unionByName(urine_output), stays, "time"
        )
        .groupBy("stay_id")
        .agg(
            F.sum(F.when(~is_urine, ml)).alias("total_input_ml"),
            F.sum(F.when(is_urine, ml)).alias("total_urine_ml"),
            F.sum(F.when(is_urine, 1)).alias("urine_n_obs"),
        )
    )
    balance = F.coalesce("total_input_ml", F.lit(0.0)) - F.coalesce(
        "total_urine_ml", F.lit(0.0)
    )
    urine_rate = F.col("total_urine_ml") / design.observation_hours
    derived_cols = {
        "fluid_balance_ml": balance,
        "urine_rate_ml_hr": urine_rate,
        "fluid_negative_flag": flag(balance < 0),
        "oliguria_flag": flag(urine_rate < OLIGURIA_ML_PER_HOUR),
    }
    return (
        stays.select("stay_id")
        .join(totals, "stay_id", "left")
        .withColumns(derived_cols)
    )


def vasopressor_features(stays: DataFrame, inputs: DataFrame) -> DataFrame:
    """Compute a vasopressor use flag and the maximum rate within each stay's observation window."""
    doses = filter_to_observation_window(
        vasopressor_doses(inputs).select("stay_id", "starttime", "rate"),
        stays,
        "starttime",
    )
    treated = doses.groupBy("stay_id").agg(
        F.lit(1).alias("vaso_flag"), F.max("rate").alias("vaso_max_rate")
    )
    return (
        stays.select("stay_id")
        .join(treated, "stay_id", "left")
        .fillna({"vaso_flag": 0, "vaso_max_rate": 0.0})
    )


def build_feature_matrix(
    stays: DataFrame, feature_tables: Iterable[DataFrame]
) -> DataFrame:
    """Left join the feature tables to the labelled stays, matching the feature extract's column order and types."""
    matrix = stays.select(*STAY_COLUMNS)
    for table in feature_tables:
        matrix = matrix.join(table, "stay_id", "left")
    return matrix.selectExpr(
        *STAY_COLUMNS,
        *(f"{dtype}({name}) AS {name}" for name, dtype in FEATURE_TYPES.items()),
    )
