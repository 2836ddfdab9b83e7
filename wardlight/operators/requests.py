"""Parse, validate and score raw requests, whose ``features`` map (name to string) may be incomplete or invalid.

Every step is a projection, so the same code handles batch and streaming input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.clinical import FEATURES, MISSING_SUFFIX, REQUEST_RANGES
from wardlight.functions.numbers import parse_number_sql
from wardlight.functions.risk import (
    DISPLAY_DECIMALS,
    contribution_direction,
    is_alert,
    risk_level,
)
from wardlight.functions.sqltext import constant, constant_sql, quote_identifier
from wardlight.functions.times import (
    calendar_features,
    off_hours_flags,
    parse_timestamp,
)
from wardlight.operators.bundles import Bundle
from wardlight.operators.engineering import indicator_source_features
from wardlight.operators.explanation import contributions, with_largest_contributions
from wardlight.operators.scoring import margin, standardise

NUM_EXPLAINED_FEATURES = 3
REQUEST_KEYS = ("call_id", "ts", "stay_ref")


def parse_requests(calls: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse the given features into ``numbers`` (null if missing) and set ``error`` if the request cannot be scored."""
    names_sql = constant_sql(list(features))
    invalid_features = F.expr(
        f"filter({names_sql}, (name, index) -> texts[index] IS NOT NULL AND numbers[index] IS NULL)"
    )
    error = F.when(F.col("features").isNull(), "The request has no features").when(
        F.size("faulty") > 0,
        F.concat(F.lit("Not a finite number: "), F.array_join("faulty", ", ")),
    )
    return (
        calls.withColumn("texts", _extract_raw_values(features))
        .withColumn(
            "numbers", F.expr(f"transform(texts, text -> {parse_number_sql('text')})")
        )
        .withColumn("faulty", invalid_features)
        .withColumn("error", error)
        .drop("texts", "faulty")
    )


def answer_requests(calls: DataFrame, bundle: Bundle) -> DataFrame:
    """Score and explain each request, returning an error for invalid ones.

    The unrounded ``score`` and the model input ``feature_vector`` are included for logging.
    """
    prediction_exprs = {
        "score": bundle.probability(margin(bundle)),
        "contributions": contributions(bundle),
    }
    scored_df = _prepare_requests(calls, bundle).withColumns(prediction_exprs)
    top_features = F.transform(
        "top",
        lambda entry: F.struct(
            entry["feature"].alias("feature"),
            F.round(entry["contribution"], DISPLAY_DECIMALS).alias("contribution"),
            contribution_direction(entry["contribution"]).alias("direction"),
        ),
    )
    score = F.col("score")
    has_error = F.col("error").isNotNull()
    response_exprs = {
        "model_version": F.lit(bundle.version).cast("string"),
        "risk_score": F.round(score, DISPLAY_DECIMALS),
        "risk_level": risk_level(score),
        "alert": is_alert(score),
        "top_features": top_features,
        "score": score,
        "feature_vector": F.col("standardised"),
    }
    masked_exprs = (
        F.when(~has_error, column).alias(name)
        for name, column in response_exprs.items()
    )
    # The generator blocks predicate pushdown, which would duplicate each step's expression for every reference to it.
    response = F.inline(
        F.array(F.struct(has_error.alias("failed"), "error", *masked_exprs))
    )
    return with_largest_contributions(
        scored_df, bundle.features, NUM_EXPLAINED_FEATURES
    ).select(*REQUEST_KEYS, response)


def range_violations(
    calls: DataFrame, ranges: Mapping[str, tuple[float, float]] = REQUEST_RANGES
) -> DataFrame:
    """Return the non-null request values that are non-numeric or out of range, for the features in ``ranges``."""
    bounds = constant(
        {feature: [float(low), float(high)] for feature, (low, high) in ranges.items()}
    )[F.col("feature")]
    value = F.expr(parse_number_sql("raw_value"))
    violation = (
        F.when(value.isNull(), "not_a_number")
        .when(value < bounds[0], "below")
        .when(value > bounds[1], "above")
    )
    return (
        calls.select("call_id", F.explode("features").alias("feature", "raw_value"))
        .filter(F.col("feature").isin(*ranges) & F.col("raw_value").isNotNull())
        .withColumn("problem", violation)
        .filter(F.col("problem").isNotNull())
    )


def admission_time() -> Column:
    """Parse the request's ``intime`` string as a timestamp, returning null if it is missing or invalid."""
    return parse_timestamp(F.col("features")["intime"])


def time_features(calls: DataFrame) -> DataFrame:
    """Extract each request's admission time and derive its calendar features."""
    admissions = calls.select("call_id", admission_time().alias("intime"))
    return admissions.withColumns(
        {**calendar_features(F.col("intime")), **off_hours_flags(F.col("intime"))}
    )


def _extract_raw_values(names: Sequence[str]) -> Column:
    """Return an array of the request's raw string values for the given feature names.

    Each lookup in a stored map decodes its keys again. The no-op ``map_filter`` decodes all entries once up front.
    """
    lookup_sql = f"transform({constant_sql(list(names))}, name -> sent[name])"
    return F.expr(
        f"transform(array(map_filter(features, (name, text) -> true)), sent -> {lookup_sql})[0]"
    )


def _prepare_requests(calls: DataFrame, bundle: Bundle) -> DataFrame:
    """Build the ``standardised`` feature vector.

    If the bundle has a fitted preprocessor, requests are first converted to the extract's raw stay schema.
    """
    passthrough_cols = [*REQUEST_KEYS, "error"]
    input_names = bundle.inputs()
    parsed_df = parse_requests(calls, input_names)
    input_exprs = [f"numbers[{position}]" for position in range(len(input_names))]
    if not bundle.preprocessor:
        return standardise(parsed_df, bundle, passthrough_cols, input_exprs)

    feature_exprs = dict.fromkeys(FEATURES, "double(NULL)") | dict(
        zip(input_names, input_exprs)
    )
    all_source_features = []
    for indicator in (name for name in input_names if name.endswith(MISSING_SUFFIX)):
        source_features = indicator_source_features(indicator)
        all_missing_sql = f"forall(slice(flagged, {len(all_source_features) + 1}, {len(source_features)}), text -> text IS NULL)"
        feature_exprs[indicator] = (
            f"coalesce({feature_exprs[indicator]}, if({all_missing_sql}, 1D, 0D))"
        )
        all_source_features += source_features
    select_exprs = (
        f"{expr} AS {quote_identifier(name)}" for name, expr in feature_exprs.items()
    )
    enriched_df = parsed_df.withColumns(
        {
            "intime": admission_time(),
            "flagged": _extract_raw_values(all_source_features),
        }
    )
    return standardise(
        enriched_df.selectExpr(*passthrough_cols, "intime", *select_exprs),
        bundle,
        passthrough_cols,
    )
