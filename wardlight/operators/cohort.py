"""Cohort selection and outcome labelling.

Each stay begins with an observation window, followed by a short gap and then the prediction window. A stay is
positive if the patient dies or first needs vasopressors, ventilation or dialysis during the prediction window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import DIALYSIS_ITEMS, VASOPRESSOR_ITEMS, VENTILATION_ITEMS
from wardlight.functions.numbers import flag
from wardlight.functions.times import in_time_window, hours_interval, minutes_between
from wardlight.operators.joins import join_lookup
from wardlight.sources.storage import materialize

TREATMENT_STARTS = ("vaso_start", "intub_start", "rrt_start")
ATTRITION_STAGES = ("all_stays", "linked", "long_enough", "event_free", "positive")
_FIRST_EVENT_COLUMNS = ("deathtime", *TREATMENT_STARTS)


@dataclass(frozen=True)
class StudyDesign:
    """Study configuration: the three window lengths, the minimum length of stay and three optional stricter rules.

    With ``every_start_counts``, any treatment start is an outcome, not only the stay's first. With ``labs_per_stay``,
    a stay uses only lab results from its own window, not those of other stays in the same admission. With
    ``fio2_in_percent``, FiO2 values of 21 or more are interpreted as percentages instead of being clipped to 1.
    """

    observation_hours: float = 24.0
    gap_hours: float = 2.0
    prediction_hours: float = 24.0
    min_stay_days: float = 1.0
    every_start_counts: bool = False
    labs_per_stay: bool = False
    fio2_in_percent: bool = False

    def __post_init__(self) -> None:
        if (
            self.observation_hours <= 0
            or self.prediction_hours <= 0
            or self.gap_hours < 0
        ):
            raise ValueError(
                "Observation and prediction hours must be positive, and gap hours must not be negative"
            )

    def window_bounds(self) -> dict[str, Column]:
        """Return the observation end and the prediction start and end, computed from a stay's ``intime``."""
        obs_end = F.col("intime") + hours_interval(self.observation_hours)
        pred_start = obs_end + hours_interval(self.gap_hours)
        return {
            "obs_end": obs_end,
            "pred_start": pred_start,
            "pred_end": pred_start + hours_interval(self.prediction_hours),
        }


def build_cohort(
    stays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Return the stays that meet the minimum length of stay, with patient and admission details and window bounds."""
    return (
        stays.filter(F.col("los") >= design.min_stay_days)
        .join(patients, "subject_id")
        .join(admissions.drop("subject_id"), "hadm_id")
        .select(
            "stay_id",
            "subject_id",
            "hadm_id",
            "intime",
            "outtime",
            "first_careunit",
            F.round("los", 4).alias("los_days"),
            F.col("anchor_age").alias("age"),
            "gender",
            "dod",
            "deathtime",
            "admittime",
            "admission_type",
            "race",
            "hospital_expire_flag",
            F.round(minutes_between(F.col("admittime"), F.col("intime")) / 60, 2).alias(
                "pre_icu_hours"
            ),
        )
        .withColumns(design.window_bounds())
    )


def vasopressor_doses(input_events: DataFrame) -> DataFrame:
    """Filter input events to vasopressor doses with a positive amount."""
    return input_events.filter(
        F.col("itemid").isin(*VASOPRESSOR_ITEMS) & (F.col("amount") > 0)
    )


def treatment_starts(input_events: DataFrame, procedures: DataFrame) -> DataFrame:
    """Return ``stay_id``, ``treatment`` and ``starttime`` for every start of a treatment that counts as an outcome."""
    vasopressors = vasopressor_doses(input_events).select(
        "stay_id", F.lit("vaso_start").alias("treatment"), "starttime"
    )
    support_type = F.when(
        F.col("itemid").isin(*VENTILATION_ITEMS), "intub_start"
    ).otherwise("rrt_start")
    organ_support = procedures.filter(
        F.col("itemid").isin(*VENTILATION_ITEMS, *DIALYSIS_ITEMS)
    )
    return vasopressors.unionByName(
        organ_support.select("stay_id", support_type.alias("treatment"), "starttime")
    )


def with_status(
    stays: DataFrame, starts: DataFrame, every_start_counts: bool
) -> DataFrame:
    """Add the first start of each treatment, the stay's ``status`` and, for a positive stay, its ``outcome_time``.

    A stay is 'excluded' if it has an outcome in the observation window. Otherwise it is 'positive' if it has one in the
    prediction window, and 'negative' if not. Unless ``every_start_counts`` is set, a first start before the stay or in
    the gap masks later starts of the same treatment.
    """
    start = F.col("starttime")
    agg_exprs = [
        F.min(F.when(F.col("treatment") == name, start)).alias(name)
        for name in TREATMENT_STARTS
    ]
    event_cols = _FIRST_EVENT_COLUMNS
    if every_start_counts:
        stays = materialize(stays)
        windows = stays.select("stay_id", "intime", "obs_end", "pred_start", "pred_end")
        starts = join_lookup(starts, windows, ["stay_id"])
        agg_exprs.append(
            F.min(F.when(_in_observation_window(start), start)).alias("observed_start")
        )
        agg_exprs.append(
            F.min(F.when(_in_prediction_window(start), start)).alias("predicted_start")
        )
        event_cols = ("deathtime", "observed_start", "predicted_start")
    return (
        stays.join(starts.groupBy("stay_id").agg(*agg_exprs), "stay_id", "left")
        .withColumn("status", _status(event_cols))
        .withColumn(
            "outcome_time",
            F.when(F.col("status") == "positive", _first_outcome_time(event_cols)),
        )
        .drop("observed_start", "predicted_start")
    )


def label_cohort(
    cohort: DataFrame, starts: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Add the first treatment starts and the ``label``, and drop stays with an outcome in the observation window."""
    stays = with_status(cohort, starts, design.every_start_counts).filter(
        F.col("status") != "excluded"
    )
    return stays.withColumn("label", flag(F.col("status") == "positive")).drop(
        "status", "outcome_time"
    )


def relabel_by_any_event(cohort: DataFrame, starts: DataFrame) -> DataFrame:
    """Compare each stay's status using only first treatment starts with its status using all starts."""
    stays = with_status(cohort, starts, every_start_counts=True).select(
        "stay_id",
        _status(_FIRST_EVENT_COLUMNS).alias("status_first"),
        F.col("status").alias("status_any"),
        "outcome_time",
    )
    return stays.withColumn("changed", F.col("status_first") != F.col("status_any"))


def attrition(
    stays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    starts: DataFrame,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Count the stays and patients remaining after each cohort criterion, in a single pass."""
    last_step = (
        F.when(F.col("has_patient").isNull() | F.col("has_admission").isNull(), 1)
        .when(F.col("los").isNull() | (F.col("los") < design.min_stay_days), 2)
        .when(F.col("status") == "excluded", 3)
        .when(F.col("status") == "negative", 4)
        .otherwise(5)
    )
    steps = range(1, len(ATTRITION_STAGES) + 1)
    joined_df = (
        stays.withColumns(design.window_bounds())
        .join(
            patients.select("subject_id", F.lit(True).alias("has_patient")),
            "subject_id",
            "left",
        )
        .join(
            admissions.select(
                "hadm_id", "deathtime", F.lit(True).alias("has_admission")
            ),
            "hadm_id",
            "left",
        )
    )
    totals = (
        with_status(joined_df, starts, design.every_start_counts)
        .select("subject_id", last_step.alias("last_step"))
        .groupBy("subject_id")
        .agg(
            *(
                F.count_if(F.col("last_step") >= step).alias(f"stays_{step}")
                for step in steps
            )
        )
        .agg(
            F.array(
                *(F.coalesce(F.sum(f"stays_{step}"), F.lit(0)) for step in steps)
            ).alias("stays"),
            F.array(*(F.count_if(F.col(f"stays_{step}") > 0) for step in steps)).alias(
                "patients"
            ),
        )
    )
    index = F.col("index")
    n_stays = F.get("stays", index)
    n_previous = F.get("stays", index - 1)
    return totals.select(
        "*", F.posexplode(F.lit(list(ATTRITION_STAGES))).alias("index", "stage")
    ).select(
        (index + 1).alias("step"),
        "stage",
        n_stays.alias("n_stays"),
        F.get("patients", index).alias("n_patients"),
        (n_previous - n_stays).alias("n_removed"),
        F.try_divide(n_stays, n_previous).alias("share_kept"),
    )


def _in_observation_window(time: Column) -> Column:
    return in_time_window(time, F.col("intime"), F.col("obs_end"))


def _in_prediction_window(time: Column) -> Column:
    return in_time_window(time, F.col("pred_start"), F.col("pred_end"))


def _first_outcome_time(event_cols: Sequence[str]) -> Column:
    return F.least(
        *(F.when(_in_prediction_window(time), time) for time in map(F.col, event_cols))
    )


def _status(event_cols: Sequence[str]) -> Column:
    is_excluded = reduce(
        or_, (_in_observation_window(time) for time in map(F.col, event_cols))
    )
    return (
        F.when(is_excluded, "excluded")
        .when(_first_outcome_time(event_cols).isNotNull(), "positive")
        .otherwise("negative")
    )
