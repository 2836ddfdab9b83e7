"""Score rows with a model bundle. The model is embedded in the query plan, so scoring needs no join or shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import dot_product, sigmoid
from wardlight.functions.sqltext import array_sql, constant_sql, quote_identifier
from wardlight.operators.bundles import MAX_ABS_VALUE, Bundle
from wardlight.operators.engineering import engineer
from wardlight.operators.matrix_scoring import tree_margin
from wardlight.operators.reshape import union_all, to_double_array
from wardlight.session import repartition_if_small

_LINEAR_MODELS_SCHEMA = (
    "array<struct<version string, bias double, "
    "terms array<struct<source int, mean double, scale double, weight double>>>>"
)


def standardise(
    df: DataFrame,
    bundle: Bundle,
    keep_columns: Sequence[str],
    exprs: Sequence[str] | None = None,
) -> DataFrame:
    """Select ``keep_columns`` and a ``standardised`` vector built from the feature columns or the SQL in ``exprs``.

    Nulls are imputed with the model's mean, and a scale of 0 is treated as 1. A bundle with a preprocessor applies its
    training-time preprocessing to the raw stays instead.
    """
    if bundle.preprocessor:
        df = engineer(df, bundle.preprocessor.rate_cap)
        scaled_exprs = bundle.preprocessor.prepared_sql()
    else:
        exprs = exprs or [quote_identifier(feature) for feature in bundle.features]
        scaled_exprs = (
            _standardise_sql(value, constant_sql(mean), constant_sql(scale or 1.0))
            for value, mean, scale in zip(exprs, bundle.mean, bundle.scale, strict=True)
        )
    return df.selectExpr(
        *keep_columns, f"{array_sql(map(_clip_sql, scaled_exprs))} AS standardised"
    )


def margin(bundle: Bundle) -> Column:
    """Return the model's raw output for the ``standardised`` vector."""
    if bundle.weights is None:
        return tree_margin(bundle, F.col("standardised"))
    return bundle.bias + dot_product("standardised", bundle.weights)


def score_stays(
    df: DataFrame, bundle: Bundle, keep_columns: Sequence[str]
) -> DataFrame:
    """Score a wide feature table, returning ``keep_columns``, ``margin`` and ``score``."""
    scored_df = standardise(df, bundle, keep_columns).select(
        *keep_columns, margin(bundle).alias("margin")
    )
    return scored_df.withColumn("score", bundle.probability(F.col("margin")))


def score_with_bundles(
    df: DataFrame, bundles: Sequence[Bundle], keep_columns: Sequence[str]
) -> DataFrame:
    """Score every row with every bundle, returning ``keep_columns``, ``version`` and ``score``.

    Linear bundles without a preprocessor share one scan and one expression over a literal array of their coefficients.
    """
    linear_bundles = [
        bundle
        for bundle in bundles
        if bundle.weights is not None and not bundle.preprocessor
    ]
    scored_dfs = [
        score_stays(df, bundle, keep_columns).withColumn(
            "version", F.lit(bundle.version)
        )
        for bundle in bundles
        if bundle.weights is None or bundle.preprocessor
    ]
    scored_dfs += (
        [_score_with_linear(df, linear_bundles, keep_columns)] if linear_bundles else []
    )
    return union_all(
        scored_df.select(*keep_columns, "version", "score") for scored_df in scored_dfs
    )


def is_valid_vector(vector: Column, width: int) -> Column:
    """Return whether a vector has exactly ``width`` elements, all of them finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return ((F.size(vector) == width) & all_finite).eqNullSafe(True)


def _score_with_linear(
    df: DataFrame, bundles: Sequence[Bundle], keep_columns: Sequence[str]
) -> DataFrame:
    feature_names = list(
        dict.fromkeys(feature for bundle in bundles for feature in bundle.features)
    )

    def build_model_sql(bundle: Bundle) -> str:
        scales = (scale or 1.0 for scale in bundle.scale)
        terms = zip(
            map(feature_names.index, bundle.features),
            bundle.mean,
            scales,
            bundle.weights,
        )
        terms_sql = array_sql(
            f"struct({', '.join(map(constant_sql, term))})" for term in terms
        )
        return f"struct({constant_sql(bundle.version)}, {constant_sql(bundle.bias)}, {terms_sql})"

    # Use aggregate(), because unrolling the sum would generate a method too large for the JVM to compile.
    value_sql = _clip_sql(
        _standardise_sql("raw[term.source]", "term.mean", "term.scale")
    )
    weighted_sum = F.expr(
        f"aggregate(terms, 0D, (total, term) -> total + term.weight * {value_sql})"
    )
    models = F.expr(array_sql(map(build_model_sql, bundles))).cast(
        _LINEAR_MODELS_SCHEMA
    )
    exploded_df = repartition_if_small(
        df.select(*keep_columns, to_double_array(feature_names).alias("raw")), "raw"
    ).select("*", F.inline(models))
    return exploded_df.withColumn("score", sigmoid(F.col("bias") + weighted_sum))


def _standardise_sql(value: str, mean: str, scale: str) -> str:
    return f"coalesce(({value} - {mean}) / {scale}, 0D)"


def _clip_sql(value: str) -> str:
    return f"greatest(least({value}, {MAX_ABS_VALUE}D), -{MAX_ABS_VALUE}D)"
