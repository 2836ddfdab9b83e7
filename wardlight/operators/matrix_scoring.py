"""Scoring Arrow batches with NumPy, where a model would be too large as a column expression.

Hundreds of tree nodes, or a hundred variants of a linear model, generate a method that the JVM refuses to optimise or
even to compile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.matrices import lists_to_matrix, matrix_to_lists
from wardlight.operators.bundles import Bundle
from wardlight.operators.trees import Ensemble


def tree_margin(bundle: Bundle, standardised: Column) -> Column:
    """A tree model's margin for a standardised vector; null for a null vector."""
    ensemble = Ensemble.of(bundle.trees)
    bias = bundle.bias

    @F.arrow_udf("double")
    def margin(vectors: pa.Array) -> pa.Array:
        absent = vectors.is_null().to_numpy(zero_copy_only=False)
        margins = np.zeros(len(vectors))
        if not absent.all():
            margins[~absent] = bias + ensemble.sums(
                lists_to_matrix(vectors.drop_null()).T
            )
        return pa.array(margins, mask=absent)

    return margin(standardised)


def permuted_margins(
    bundle: Bundle, positions: Sequence[int], own: Column, donated: Column
) -> Column:
    """An array with the margin of a standardised vector as it is, then with each position taken from another vector."""
    ensemble = None if bundle.trees is None else Ensemble.of(bundle.trees)
    weights, bias = bundle.weights, bundle.bias

    @F.arrow_udf("array<double>")
    def margins(own_vectors: pa.Array, donated_vectors: pa.Array) -> pa.Array:
        values = lists_to_matrix(own_vectors).T.copy()
        donations = lists_to_matrix(donated_vectors).T.copy()
        if ensemble:
            sums = ensemble.sums_with_one_swapped(values, donations, positions)
        else:
            sums = _permuted_linear_sums(
                np.array(weights)[:, None], values, donations, list(positions)
            )
        return matrix_to_lists(bias + sums.T)

    return margins(own, donated)


def _permuted_linear_sums(
    weights: np.ndarray, values: np.ndarray, donated: np.ndarray, positions: list[int]
) -> np.ndarray:
    """Adding the terms before and after a position leaves no trace of the swapped value, so ties stay ties."""
    terms = np.pad(weights * values, ((1, 1), (0, 0)))
    before = terms.cumsum(axis=0)
    after = terms[::-1].cumsum(axis=0)[::-1]
    return np.vstack(
        [before[-1], (before[:-2] + weights * donated + after[2:])[positions]]
    )
