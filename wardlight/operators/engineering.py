"""Derived features: calendar columns, Glasgow Coma Scale (GCS) totals, and log transforms of skewed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import MISSING_SUFFIX, VITAL_STATISTICS, VITALS
from wardlight.functions.sqltext import constant_sql, quote_identifier
from wardlight.functions.times import CALENDAR_FEATURES, off_hours_flags
from wardlight.operators.quantiles import exact_medians, exact_quantiles
from wardlight.operators.reshape import feature_columns

# Temperature is too sparse to train on, and the GCS components are replaced by their total.
DROPPED_PREFIXES = ("temp_c_", "gcs_")
SKEWED_FEATURES = ("pre_icu_hours", "los_days", "vaso_max_rate")
CAPPED_FEATURE = "vaso_max_rate"
CAP_QUANTILE = 0.99
GCS_TOTAL = "gcs_total_mean"

# These tests are ordered mainly for sick patients, so their missingness is informative.
SELECTIVE_LABS = ("lab_lactate", "lab_bilirubin", "lab_pao2")
_GCS_COMPONENTS = ("gcs_eye", "gcs_verb", "gcs_motor")


def fit_rate_cap(train: DataFrame) -> float | None:
    """Return the vasopressor rate above which values count as charting errors, or ``None`` without training values."""
    return exact_quantiles(train, [CAPPED_FEATURE], [CAP_QUANTILE])[CAPPED_FEATURE][0]


def dropped_features(df: DataFrame) -> list[str]:
    """Return the raw features that ``engineer`` drops."""
    return [
        feature
        for feature in feature_columns(df)
        if feature.startswith(DROPPED_PREFIXES)
    ]


def engineer(df: DataFrame, rate_cap: float | None) -> DataFrame:
    """Transform raw features into model inputs, preserving nulls.

    The GCS total is the sum of its components. If any is null, it falls back to the existing total column, if present.
    """
    dropped = dropped_features(df)
    columns = {
        name: quote_identifier(name) for name in df.columns if name not in dropped
    }
    for feature in SKEWED_FEATURES:
        value = feature
        if feature == CAPPED_FEATURE and rate_cap is not None:
            value = f"if({value} > {constant_sql(rate_cap)}, {constant_sql(rate_cap)}, {value})"
        columns[feature] = f"log1p(if({value} < 0, 0, {value})) AS {feature}"
    calendar_exprs = (
        f"{date_part}(intime) AS {name}"
        for name, date_part in CALENDAR_FEATURES.items()
    )
    fallback_total = GCS_TOTAL if GCS_TOTAL in df.columns else "NULL"
    gcs_total_expr = f"coalesce(gcs_motor_mean + gcs_verb_mean + gcs_eye_mean, {fallback_total}) AS {GCS_TOTAL}"
    return df.selectExpr(*columns.values(), *calendar_exprs, gcs_total_expr)


def source_features(engineered: Sequence[str]) -> list[str]:
    """Return the raw features that the given engineered features depend on. Calendar features need only ``intime``."""
    gcs_mean_cols = [f"{component}_mean" for component in _GCS_COMPONENTS]
    sources = dict.fromkeys(CALENDAR_FEATURES, []) | {
        GCS_TOTAL: [*gcs_mean_cols, GCS_TOTAL]
    }
    return [
        source for feature in engineered for source in sources.get(feature, [feature])
    ]


def indicator_source_features(indicator: str) -> list[str]:
    """Return the raw features (a lab value or a vital sign's statistics) that an indicator flags as all missing."""
    name = indicator.removesuffix(MISSING_SUFFIX)
    return (
        [f"{name}_{statistic}" for statistic in VITAL_STATISTICS]
        if name in VITALS
        else [name]
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Impute nulls in the given columns, casting them to double because the median of a flag may be 0.5."""
    return df.selectExpr(
        *(
            (
                f"coalesce(double({quote_identifier(name)}), {constant_sql(fill_values[name])}) AS {quote_identifier(name)}"
                if name in fill_values
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def exploratory_columns(df: DataFrame) -> DataFrame:
    """Build candidate features for exploratory analysis. Do not train on them: medians are computed over all rows."""
    medians = exact_medians(df, SELECTIVE_LABS)
    zero = F.lit(0.0)
    gcs_first_cols = [
        F.coalesce(f"{component}_first", zero) for component in _GCS_COMPONENTS
    ]
    gcs_mean_cols = [F.col(f"{component}_mean") for component in _GCS_COMPONENTS]
    columns = {
        **{lab: F.coalesce(lab, F.lit(medians[lab])) for lab in SELECTIVE_LABS},
        **{lab + MISSING_SUFFIX: F.col(lab).isNull() for lab in SELECTIVE_LABS},
        "pre_icu_hours_log1p": F.log1p(F.coalesce("pre_icu_hours", zero)),
        "los_days_log1p": F.log1p(F.coalesce("los_days", zero)),
        "vaso_max_rate_log1p": F.log1p(F.coalesce(F.abs("vaso_max_rate"), zero)),
        **off_hours_flags(F.col("intime")),
        "gcs_total_first": sum(gcs_first_cols),
        "gcs_component_mean": F.try_divide(
            sum(F.coalesce(c, zero) for c in gcs_mean_cols),
            sum(c.isNotNull().cast("int") for c in gcs_mean_cols),
        ),
    }
    return df.select(
        "stay_id", *(column.alias(name) for name, column in columns.items())
    )
