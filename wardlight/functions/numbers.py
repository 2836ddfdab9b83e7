"""Column expressions for arithmetic, numeric parsing and deterministic pseudorandom values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.sqltext import constant_sql

DEFAULT_SEED = 42

# Matches a decimal number with an optional sign, exponent and surrounding spaces.
_DECIMAL = r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal number, yielding null for anything else."""
    cast_sql = f"try_cast({expr} AS double)"
    return f"if({expr} RLIKE {constant_sql(_DECIMAL)} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def dot_product(vector: str, weights: Sequence[float]) -> Column:
    """Return the weighted sum of a vector column. Terms are added pairwise to keep the expression tree shallow."""
    terms = [
        f"{constant_sql(weight)} * {vector}[{index}]"
        for index, weight in enumerate(weights)
    ]
    while len(terms) > 1:
        terms = [
            f"({' + '.join(terms[start : start + 2])})"
            for start in range(0, len(terms), 2)
        ]
    return F.expr(terms[0])


def has_variation(column: Column | str) -> Column:
    """Return whether a group's values differ. Unlike checking variance > 0, this is unaffected by rounding error."""
    return F.min(column) < F.max(column)


def exact_mean(column: Column | str) -> Column:
    """Return a group's mean, with no rounding error when all values are equal."""
    return F.when(has_variation(column), F.avg(column)).otherwise(F.min(column))


def sample_std(column: Column | str) -> Column:
    """Return a group's sample standard deviation: null for one value, exactly 0 for several equal values."""
    return F.when(has_variation(column), F.stddev_samp(column)).when(
        F.count(column) > 1, 0.0
    )


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed, salt and keys.

    Unlike ``rand``, it is stable across task retries, row orders and file layouts. Different salts give
    independent values, so a split and the folds within it are uncorrelated even when they share a seed.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Map ``seeded_hash`` to a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(1 << 53)
