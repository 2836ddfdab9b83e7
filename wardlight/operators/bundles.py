"""Portable models: a standardiser with linear weights or boosted trees, stored as one JSON document."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.numbers import sigmoid
from wardlight.functions.strict_json import is_text, with_json_object
from wardlight.operators.engineering import source_features
from wardlight.operators.preprocessing import Preprocessor

LEAF = -1
# Standardised values are clipped to this magnitude, so extreme inputs saturate the score instead of producing NaN.
MAX_ABS_VALUE = 1e300

_TREE_FIELDS = (
    "feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "value array<double>, cover array<double>"
)
_ARTIFACT_FIELDS = (
    "feature_names array<variant>, "
    "standardizer struct<mean array<double>, scale array<double>>, "
    f"model struct<bias double, weights array<double>, trees array<struct<{_TREE_FIELDS}>>>, "
    "predictor string, training_stays string"
)
_ARTIFACT_PARTS = (
    "feature_names",
    "standardizer.*",
    "model.*",
    "predictor",
    "training_stays",
)


@dataclass(frozen=True)
class Bundle:
    """A model over standardised features. Each tree is a mapping of lists indexed by node, with the root at 0.

    Trained models are also served as bundles. They use a ``preprocessor`` instead of the standardiser, and may name
    their preprocessed training table in ``training_stays``. A random forest's margin is a probability, not log-odds.
    """

    features: Sequence[str]
    mean: Sequence[float]
    scale: Sequence[float]
    bias: float
    weights: Sequence[float] | None = None
    trees: Sequence[Mapping[str, Sequence]] | None = None
    version: str | None = None
    preprocessor: Preprocessor | None = None
    training_stays: str | None = None
    in_log_odds: bool = True

    @classmethod
    def from_entry(cls, entry: Row) -> "Bundle":
        """Build a bundle from a row returned by ``unpack_artifacts``."""
        if not (entry.is_linear or entry.is_trees):
            raise ValueError(
                f"Version {entry.version} of {entry.model_name!r} holds no usable model"
            )
        model = (
            {"weights": entry.weights}
            if entry.is_linear
            else {"trees": [tree.asDict() for tree in entry.trees]}
        )
        return cls(
            entry.feature_names,
            entry.mean,
            entry.scale,
            entry.bias,
            version=entry.version,
            **model,
        )

    def inputs(self) -> Sequence[str]:
        """Return the names of the model's raw input features."""
        return source_features(self.features) if self.preprocessor else self.features

    def probability(self, margin: Column) -> Column:
        """Convert a raw margin to a probability."""
        return (
            sigmoid(margin)
            if self.in_log_odds
            else F.when(margin > 1, 1.0).otherwise(margin)
        )

    def used_positions(self) -> list[int]:
        """Return the indices of the features that can affect a score."""
        if self.weights is not None:
            return [position for position, weight in enumerate(self.weights) if weight]
        return sorted(
            {position for tree in self.trees for position in tree["feature"]} - {LEAF}
        )

    def to_artifact(self) -> dict:
        """Return the bundle as a JSON-serialisable artifact for the model registry."""
        if self.preprocessor:
            raise ValueError(
                "A trained model is registered by the folder that it was saved to, not as a document"
            )
        model = (
            {"weights": list(self.weights)}
            if self.weights is not None
            else {"trees": list(self.trees)}
        )
        return {
            "feature_names": list(self.features),
            "standardizer": {"mean": list(self.mean), "scale": list(self.scale)},
            "model": {"bias": self.bias, **model},
        }


def unpack_artifacts(registry: DataFrame) -> DataFrame:
    """Parse each version's artifact into columns; ``is_linear`` and ``is_trees`` flag valid bundles of each type.

    For a trained Spark ML model, the artifact instead stores the saved model's directory in ``predictor``.
    """

    def is_complete(column: str) -> Column:
        return (F.size(column) == F.size("feature_names")) & F.forall(
            column, lambda value: value.isNotNull()
        )

    has_feature_names = (F.size("feature_names") > 0) & F.forall(
        "feature_names", is_text
    )
    is_valid = (
        has_feature_names
        & is_complete("mean")
        & is_complete("scale")
        & F.col("bias").isNotNull()
    )
    return (
        with_json_object(registry, "artifact", _ARTIFACT_FIELDS, "doc")
        .select("model_name", "version", *(f"doc.{field}" for field in _ARTIFACT_PARTS))
        .withColumns(
            {
                "is_linear": (is_valid & is_complete("weights")).eqNullSafe(True),
                "is_trees": (is_valid & (F.size("trees") > 0)).eqNullSafe(True),
                "feature_names": F.col("feature_names").cast("array<string>"),
            }
        )
    )


def coefficient_table(artifacts: DataFrame) -> DataFrame:
    """Return one row per valid linear bundle and feature, with the score for an all-zero input as a sanity check."""
    margin_at_zero = F.expr(
        "aggregate(terms, bias, (total, term) -> total - term.weights * term.mean / if(term.scale = 0, 1, term.scale))"
    )
    return (
        artifacts.filter("is_linear")
        .withColumn("terms", F.arrays_zip("feature_names", "mean", "scale", "weights"))
        .select("*", sigmoid(margin_at_zero).alias("zero_score"))
        .select("*", F.posexplode("terms").alias("position", "term"))
        .selectExpr(
            "model_name",
            "version",
            "position",
            "term.feature_names AS feature",
            "term.mean",
            "term.scale",
            "term.weights AS weight",
            "bias",
            "zero_score",
        )
    )
