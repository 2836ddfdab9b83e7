"""Fit a portable linear model bundle directly from raw features."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import exact_mean, has_variation
from wardlight.operators.bundles import Bundle
from wardlight.operators.engineering import fill_nulls
from wardlight.operators.quantiles import exact_medians
from wardlight.operators.reshape import unpivot_columns
from wardlight.operators.scoring import standardise
from wardlight.operators.training import LearningSet, LinearModel, Logistic


def fit_bundle(
    train_df: DataFrame, features: Sequence[str], l2_penalty: float, max_iterations: int
) -> tuple[Bundle, LinearModel]:
    """Fit a logistic regression on standardised features and return the bundle and the fitted model.

    The objective is the class-balanced mean log loss plus ``l2_penalty / 2`` times the sum of squared weights.
    Nulls are imputed with the feature's median, or with 0 if it has none. A constant feature gets scale 1 and weight 0.
    """
    imputed_df = fill_nulls(
        train_df,
        {
            feature: median or 0.0
            for feature, median in exact_medians(train_df, features).items()
        },
    )
    variance = F.when(has_variation("value"), F.var_pop("value")).otherwise(0.0)
    stats_rows = (
        unpivot_columns(imputed_df, features)
        .groupBy("position")
        .agg(exact_mean("value"), variance)
        .collect()
    )
    moments = {position: stats for position, *stats in stats_rows}
    means, variances = zip(
        *(moments.get(position, (0.0, 0.0)) for position in range(len(features)))
    )
    standardiser = Bundle(
        features,
        means,
        [math.sqrt(variance) or 1.0 for variance in variances],
        bias=0.0,
    )

    scaled_df = standardise(
        imputed_df, standardiser, ["stay_id", "label"]
    ).withColumnRenamed("standardised", "features")
    dataset = LearningSet.of(scaled_df, features)
    model = Logistic(
        c=1 / (l2_penalty * dataset.n_train), max_iterations=max_iterations
    ).fit(dataset)
    weights = [
        weight if variance else 0.0
        for weight, variance in zip(model.weights, variances)
    ]
    return replace(standardiser, bias=model.bias, weights=weights), model
