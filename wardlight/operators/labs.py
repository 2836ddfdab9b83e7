"""Features from lab results, which are keyed by admission rather than by stay.

An admission can have many stays. Results are therefore joined to stays on the admission and a time bucket (``slot``)
as long as the observation window, so that a result is never compared with stays from other days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import LAB_ITEMS, LABS, MISSING_SUFFIX
from wardlight.functions.sqltext import constant
from wardlight.functions.times import hours_interval, time_bucket
from wardlight.operators.cohort import StudyDesign
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import running_totals
from wardlight.sources.storage import materialize

# Caps the range join's fan-out per result. Admissions with more overlapping stays use a running count instead.
MAX_OVERLAPPING_WINDOWS = 32


def latest_per_stay(
    stays: DataFrame,
    labs: DataFrame,
    design: StudyDesign = StudyDesign(),
    most_overlapping: int = MAX_OVERLAPPING_WINDOWS,
) -> DataFrame:
    """Return the latest result and the result count for each test within each stay's observation window."""
    results = _get_valid_results(labs, design)
    overlap_counts = (
        _explode_window_buckets(stays, design).groupBy("hadm_id", "slot").count()
    )
    hot_keys = materialize(
        overlap_counts.filter(F.col("count") > most_overlapping)
        .select("hadm_id")
        .distinct()
    )
    if hot_keys.isEmpty():
        latest = _get_latest_by_range_join(stays, results, design)
    else:
        low_overlap_stays = join_lookup(stays, hot_keys, ["hadm_id"], "left_anti")
        latest = _get_latest_by_range_join(
            low_overlap_stays, results, design
        ).unionByName(
            _get_latest_by_running_count(
                *(
                    join_lookup(df, hot_keys, ["hadm_id"], "left_semi")
                    for df in (stays, results)
                )
            )
        )
    return latest.select(
        "stay_id",
        _lab_name(),
        F.col("valuenum").alias("value"),
        "charttime",
        "n_results",
    )


def latest_per_admission(
    stays: DataFrame, labs: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return each admission's latest result per test within the observation window of any of its stays."""
    # A window covers the rest of the bucket it starts in and the beginning of the next. Two timestamps therefore
    # summarise all windows overlapping a bucket, and each result joins to one row however many stays overlap.
    is_start_bucket = F.col("slot") == time_bucket(
        F.col("intime"), hours_interval(design.observation_hours)
    )
    coverage = (
        _explode_window_buckets(stays, design)
        .groupBy("hadm_id", "slot")
        .agg(
            F.min(F.when(is_start_bucket, F.col("intime"))).alias("covered_from"),
            F.max(F.when(~is_start_bucket, F.col("obs_end"))).alias("covered_until"),
        )
    )
    return (
        join_lookup(
            _get_valid_results(labs, design), materialize(coverage), ["hadm_id", "slot"]
        )
        .filter("charttime >= covered_from OR charttime <= covered_until")
        .groupBy("hadm_id", "itemid")
        .agg(_latest_result()["valuenum"].alias("value"))
        .select("hadm_id", _lab_name(), "value")
    )


def lab_features(
    stays: DataFrame, labs: DataFrame, design: StudyDesign = StudyDesign()
) -> DataFrame:
    """Return one row per stay with the latest value and a missing indicator for each test."""
    join_key, get_latest = (
        ("stay_id", latest_per_stay)
        if design.labs_per_stay
        else ("hadm_id", latest_per_admission)
    )
    pivot_exprs = (
        F.expr(f"max(if(lab = '{lab}', value, NULL)) AS lab_{lab}") for lab in LABS
    )
    return (
        stays.select("stay_id", "hadm_id")
        .join(
            get_latest(stays, labs, design).groupBy(join_key).agg(*pivot_exprs),
            join_key,
            "left",
        )
        .selectExpr(
            "stay_id",
            *(f"lab_{lab}" for lab in sorted(LABS)),
            *(f"int(lab_{lab} IS NULL) AS lab_{lab}{MISSING_SUFFIX}" for lab in LABS),
        )
    )


def _get_latest_by_range_join(
    stays: DataFrame, results: DataFrame, design: StudyDesign
) -> DataFrame:
    return (
        join_lookup(
            results, _explode_window_buckets(stays, design), ["hadm_id", "slot"]
        )
        .filter(F.col("charttime").between(F.col("intime"), F.col("obs_end")))
        .groupBy("stay_id", "itemid")
        .agg(_latest_result().alias("latest"), F.count("*").alias("n_results"))
        .select("stay_id", "itemid", "latest.valuenum", "latest.charttime", "n_results")
    )


def _get_latest_by_running_count(stays: DataFrame, results: DataFrame) -> DataFrame:
    """Find each window's latest result using a running count of results per admission and test.

    The count is read at both window boundaries. The difference is the number of results in the window, and the count
    at the end is the sequence number of its latest result.
    """
    boundaries = stays.withColumn(
        "itemid", F.explode(constant(list(LAB_ITEMS)))
    ).selectExpr(
        "stay_id",
        "hadm_id",
        "itemid",
        "stack(2, intime, -1, obs_end, 1) AS (charttime, side)",
    )
    timeline = results.withColumn("side", F.lit(0)).unionByName(
        boundaries, allowMissingColumns=True
    )
    group_cols = ["hadm_id", "itemid"]
    is_result = F.col("side") == 0
    order_cols = ["charttime", "side", "labevent_id", "stay_id"]
    running_counts = running_totals(
        timeline, group_cols, order_cols, {"number": is_result.cast("int")}
    )
    window_counts = (
        running_counts.filter(~is_result)
        .groupBy("stay_id", *group_cols)
        .agg(
            (F.max("number") - F.min("number")).alias("n_results"),
            F.max("number").alias("number"),
        )
        .filter(F.col("n_results") > 0)
    )
    numbered_results = running_counts.filter(is_result).select(
        *group_cols, "number", "valuenum", "charttime"
    )
    return window_counts.join(numbered_results, [*group_cols, "number"]).drop(
        "hadm_id", "number"
    )


def _get_valid_results(labs: DataFrame, design: StudyDesign) -> DataFrame:
    valid_labs = labs.filter(F.col("itemid").isin(*LAB_ITEMS)).filter(
        "valuenum IS NOT NULL AND hadm_id IS NOT NULL AND charttime IS NOT NULL"
    )
    bucket = time_bucket(F.col("charttime"), hours_interval(design.observation_hours))
    return valid_labs.select(
        "hadm_id",
        bucket.alias("slot"),
        "itemid",
        "charttime",
        "labevent_id",
        "valuenum",
    )


def _explode_window_buckets(stays: DataFrame, design: StudyDesign) -> DataFrame:
    bucket = time_bucket(F.col("intime"), hours_interval(design.observation_hours))
    return stays.select(
        "stay_id",
        "hadm_id",
        "intime",
        "obs_end",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
    )


def _lab_name() -> Column:
    return constant(LAB_ITEMS)[F.col("itemid").cast("int")].alias("lab")


def _latest_result() -> Column:
    return F.max(F.struct("charttime", "labevent_id", "valuenum"))
