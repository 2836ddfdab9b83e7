"""Fit imputation, scaling and feature selection on training data and apply them to any dataset.

The fitted state is a few parameters per feature. It is applied as a single projection that is identical for training
and scoring, in both batch and streaming jobs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import MISSING_SUFFIX
from wardlight.functions.numbers import has_variation
from wardlight.functions.sqltext import array_sql, constant_sql, quote_identifier
from wardlight.operators.correlation import pairwise_correlations
from wardlight.operators.engineering import (
    SKEWED_FEATURES,
    dropped_features,
    engineer,
    fit_rate_cap,
)
from wardlight.operators.quantiles import Sketch, exact_medians, sketch_columns
from wardlight.operators.reshape import feature_columns

# Feature positions are assigned by kind, in this order.
FEATURE_KINDS = ("continuous", "skewed", "binary", "indicator")
_SCALED_KINDS = ("continuous", "skewed")
MIN_VARIANCE = 0.01
MAX_CORRELATION = 0.95


@dataclass(frozen=True)
class FeatureGroup:
    """A feature's kind, position and sketch of its training values (``None`` if they are all null)."""

    feature: str
    kind: str
    position: int
    sketch: Sketch | None


@dataclass(frozen=True)
class FeatureScaling:
    """Imputation and scaling parameters for one feature, with its training variance after preprocessing."""

    feature: str
    kind: str
    position: int
    fill: float | None
    mean: float
    scale: float
    variance: float

    def prepared_sql(self) -> str:
        """Return SQL for the preprocessed value. Indicators have no fitted fill value and default to 0 when null."""
        imputed_sql = f"coalesce(double({quote_identifier(self.feature)}), {constant_sql(self.fill or 0.0)})"
        if self.kind not in _SCALED_KINDS:
            return imputed_sql
        return (
            f"({imputed_sql} - {constant_sql(self.mean)}) / {constant_sql(self.scale)}"
        )


@dataclass(frozen=True)
class SelectionResult:
    """A feature's selection status and, if it is redundant, the earlier feature it correlates with."""

    feature: str
    position: int
    variance: float
    status: str
    partner: str | None = None
    r: float | None = None


@dataclass(frozen=True)
class Preprocessor:
    """Fitted state for transforming a raw stay into a model's feature vector."""

    rate_cap: float | None
    dropped_columns: Sequence[str]
    scalings: Sequence[FeatureScaling]
    kept: Sequence[str]

    def keeping(self, selection_results: Sequence[SelectionResult]) -> "Preprocessor":
        """Return a copy restricted to the selected features."""
        return replace(
            self,
            kept=[
                result.feature
                for result in selection_results
                if result.status == "kept"
            ],
        )

    def prepared_sql(self) -> list[str]:
        """Return SQL expressions over engineered columns that preprocess the selected features, in position order."""
        return [
            scaling.prepared_sql()
            for scaling in self.scalings
            if scaling.feature in self.kept
        ]

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and a ``features`` array of preprocessed selected features in position order."""
        features_sql = array_sql(self.prepared_sql())
        return engineer(df, self.rate_cap).selectExpr(
            *passthrough_cols, f"CAST({features_sql} AS array<double>) AS features"
        )

    def to_document(self) -> dict:
        """Serialize the fitted state to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping) -> "Preprocessor":
        """Deserialize a preprocessor from the output of ``to_document``."""
        return cls(
            **{
                **document,
                "scalings": [
                    FeatureScaling(**scaling) for scaling in document["scalings"]
                ],
            }
        )


def group_features(engineered_train: DataFrame) -> list[FeatureGroup]:
    """Infer each engineered feature's kind from its name and training values, then assign positions by kind."""
    features = feature_columns(engineered_train)
    value = F.col("value")
    sketches = sketch_columns(
        engineered_train,
        features,
        rows=F.count("*"),
        zeros=F.count_if(value == 0),
        ones=F.count_if(value == 1),
        varies=has_variation(value),
        mean=F.avg(value),
        variance=F.var_pop(value),
    )
    kinds = {
        feature: _infer_feature_kind(feature, sketches.get(feature))
        for feature in features
    }
    sorted_features = sorted(
        features, key=lambda feature: FEATURE_KINDS.index(kinds[feature])
    )
    return [
        FeatureGroup(name, kinds[name], position, sketches.get(name))
        for position, name in enumerate(sorted_features)
    ]


def fit_scaling(train: DataFrame) -> Preprocessor:
    """Fit the rate cap and each feature's fill value, mean and scale on raw training data, without selection."""
    rate_cap = fit_rate_cap(train)
    engineered_df = engineer(train, rate_cap)
    groups = [group for group in group_features(engineered_df) if group.sketch]
    sketches = {
        group.feature: group.sketch for group in groups if group.kind in _SCALED_KINDS
    }
    medians = exact_medians(engineered_df, list(sketches), sketches)
    scalings = [_compute_scaling(group, medians.get(group.feature)) for group in groups]
    return Preprocessor(
        rate_cap, dropped_features(train), scalings, [group.feature for group in groups]
    )


def judge_features(
    train: DataFrame,
    preprocessor: Preprocessor,
    min_variance: float = MIN_VARIANCE,
    max_correlation: float = MAX_CORRELATION,
) -> list[SelectionResult]:
    """Exclude low-variance features, then features highly correlated with an earlier one.

    The earlier feature counts even if it is itself excluded for correlation.
    """
    candidates = [
        scaling for scaling in preprocessor.scalings if scaling.variance > min_variance
    ]
    names = [scaling.feature for scaling in candidates]
    correlated_with = {}
    if len(candidates) > 1:
        preprocessed_df = engineer(train, preprocessor.rate_cap).selectExpr(
            *(
                f"{scaling.prepared_sql()} AS {quote_identifier(scaling.feature)}"
                for scaling in candidates
            )
        )
        for pair in sorted(
            pairwise_correlations(preprocessed_df, names)
            .filter(F.abs("r") > max_correlation)
            .collect()
        ):
            correlated_with.setdefault(names[pair.b], (names[pair.a], pair.r))

    def get_selection_status(feature: str) -> tuple:
        if feature in correlated_with:
            return ("correlated", *correlated_with[feature])
        return ("kept",) if feature in names else ("low_variance",)

    return [
        SelectionResult(
            s.feature, s.position, s.variance, *get_selection_status(s.feature)
        )
        for s in preprocessor.scalings
    ]


def fit_preprocessor(train: DataFrame) -> Preprocessor:
    """Fit scaling and feature selection on raw training data."""
    preprocessor = fit_scaling(train)
    return preprocessor.keeping(judge_features(train, preprocessor))


def sanity_report(preprocessed_df: DataFrame) -> DataFrame:
    """Report class counts, missing values, and the mean and standard deviation of all feature values per split."""
    is_first_position = F.coalesce("position", F.lit(0)) == 0
    value = F.col("value")
    return (
        preprocessed_df.select(
            "split", "label", F.posexplode_outer("features").alias("position", "value")
        )
        .groupBy("split")
        .agg(
            F.count_if(is_first_position).alias("n_stays"),
            F.count_if(is_first_position & (F.col("label") == 1)).alias("positives"),
            F.count_if(is_first_position & (F.col("label") != 1)).alias("negatives"),
            F.coalesce(F.max("position") + 1, F.lit(0)).alias("n_features"),
            F.count_if(
                F.col("position").isNotNull() & (value.isNull() | F.isnan(value))
            ).alias("n_missing"),
            F.round(F.avg(value), 6).alias("mean"),
            F.round(F.stddev_pop(value), 6).alias("std"),
        )
    )


def _infer_feature_kind(feature: str, sketch: Sketch | None) -> str:
    if feature.endswith(MISSING_SUFFIX):
        return "indicator"
    if feature in SKEWED_FEATURES:
        return "skewed"
    if (
        sketch
        and 0
        < sketch.aggregates["ones"]
        == sketch.n - sketch.aggregates["zeros"]
        < sketch.n
    ):
        return "binary"
    return "continuous"


def _compute_scaling(group: FeatureGroup, median: float | None) -> FeatureScaling:
    """Compute a feature's imputation and scaling parameters.

    Imputation adds a known number of identical values, so the new mean and variance are derived from the observed ones.
    """
    stats = group.sketch.aggregates
    fill_value = (
        float(stats["ones"] > stats["zeros"]) if group.kind == "binary" else median
    )
    null_fraction = 1 - group.sketch.n / stats["rows"]
    delta = (fill_value or 0.0) - stats["mean"]
    mean = stats["mean"] + delta * null_fraction
    variance = (1 - null_fraction) * (stats["variance"] + delta * delta * null_fraction)

    common_args = (group.feature, group.kind, group.position, fill_value)
    if group.kind not in _SCALED_KINDS:
        return FeatureScaling(*common_args, mean=0.0, scale=1.0, variance=variance)
    if not stats["varies"] or variance == 0:
        return FeatureScaling(*common_args, mean=fill_value, scale=1.0, variance=0.0)
    return FeatureScaling(
        *common_args, mean=mean, scale=math.sqrt(variance), variance=1.0
    )
