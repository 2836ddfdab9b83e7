"""Vital sign readings: cleaning, summary statistics and pivoting to wide format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import (
    FAHRENHEIT_ITEM,
    FIO2_ITEM,
    MISSING_SUFFIX,
    ROOM_AIR_PERCENT,
    VITAL_BOUNDS,
    VITAL_ITEMS,
    VITAL_STATISTICS,
    VITALS,
)
from wardlight.functions.sqltext import constant

# Feature name suffix -> summary column.
_SUMMARY_COLUMNS = {
    "n_obs": "n_obs",
    "mean": "mean",
    "min": "min_value",
    "max": "max_value",
    "std": "std",
    "first": "first_reading",
    "last": "last_reading",
    "delta": "delta",
}


def clean_readings(chart_events: DataFrame, fio2_in_percent: bool = False) -> DataFrame:
    """Map item IDs to vital sign names, standardise units and clip values to their valid range."""
    item_id = F.col("itemid").cast("int")
    raw_value = F.col("valuenum")
    converted = F.when(item_id == FAHRENHEIT_ITEM, (raw_value - 32) * 5 / 9)
    if fio2_in_percent:
        converted = converted.when(
            (item_id == FIO2_ITEM) & (raw_value >= ROOM_AIR_PERCENT), raw_value / 100
        )
    bounds = constant(
        {
            code: [float(bound) for bound in VITAL_BOUNDS[vital]]
            for code, vital in VITAL_ITEMS.items()
        }
    )
    return chart_events.filter(
        F.col("itemid").isin(*VITAL_ITEMS) & raw_value.isNotNull()
    ).select(
        "stay_id",
        "charttime",
        constant(VITAL_ITEMS)[item_id].alias("vital"),
        F.greatest(
            bounds[item_id][0],
            F.least(bounds[item_id][1], converted.otherwise(raw_value)),
        ).alias("value"),
    )


def compute_reading_moments(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per stay and vital that ``merge_moments`` can update incrementally."""
    timestamped_value = F.struct("charttime", "value")
    return readings.groupBy("stay_id", "vital").agg(
        F.count("*").alias("n_obs"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("*")).alias("squared_deviations"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min(timestamped_value).alias("earliest"),
        F.max(timestamped_value).alias("latest"),
    )


def merge_moments(new_moments: DataFrame, existing_moments: DataFrame) -> DataFrame:
    """Merge new and existing moments by stay and vital, returning only the keys present in ``new_moments``."""
    n_existing = "coalesce(known.n_obs, 0)"
    existing_weight = f"{n_existing} / (new.n_obs + {n_existing})"
    mean_delta = "coalesce(known.mean - new.mean, 0)"
    return (
        new_moments.alias("new")
        .join(existing_moments.alias("known"), ["stay_id", "vital"], "left")
        .selectExpr(
            "stay_id",
            "vital",
            f"new.n_obs + {n_existing} AS n_obs",
            f"new.mean + {mean_delta} * {existing_weight} AS mean",
            "new.squared_deviations + coalesce(known.squared_deviations, 0)"
            f" + {mean_delta} * {mean_delta} * new.n_obs * {existing_weight} AS squared_deviations",
            "least(new.min_value, known.min_value) AS min_value",
            "greatest(new.max_value, known.max_value) AS max_value",
            "least(new.earliest, known.earliest) AS earliest",
            "greatest(new.latest, known.latest) AS latest",
        )
    )


def summarise_moments(moments: DataFrame) -> DataFrame:
    """Derive eight summary statistics per stay and vital. Timestamp ties are ordered by ascending value."""
    return moments.selectExpr(
        "stay_id",
        "vital",
        "n_obs",
        "mean",
        "min_value",
        "max_value",
        "CASE WHEN n_obs = 1 THEN NULL WHEN min_value = max_value THEN 0D"
        " ELSE sqrt(squared_deviations / (n_obs - 1)) END AS std",
        "earliest.value AS first_reading",
        "latest.value AS last_reading",
        "latest.value - earliest.value AS delta",
    )


def summarise_readings(readings: DataFrame) -> DataFrame:
    """Summarise cleaned readings by stay and vital. All statistics use partial aggregation before the shuffle."""
    return summarise_moments(compute_reading_moments(readings))


def pivot_summary(stays: DataFrame, summary: DataFrame) -> DataFrame:
    """Pivot to one row per stay, with a column per vital and statistic and a missing-value flag per vital."""
    stats_struct = F.struct(*_SUMMARY_COLUMNS.values())
    pivoted = (
        summary.groupBy("stay_id")
        .pivot("vital", list(VITALS))
        .agg(F.first(stats_struct))
    )
    return (
        stays.select("stay_id")
        .join(pivoted, "stay_id", "left")
        .selectExpr(
            "stay_id",
            *(
                f"double(`{vital}`.{_SUMMARY_COLUMNS[statistic]}) AS {vital}_{statistic}"
                for statistic in VITAL_STATISTICS
                for vital in sorted(VITALS)
            ),
            *(f"int(`{vital}` IS NULL) AS {vital}{MISSING_SUFFIX}" for vital in VITALS),
        )
    )
