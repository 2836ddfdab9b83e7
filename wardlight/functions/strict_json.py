"""Strict JSON parsing.

``from_json`` alone is permissive: it ignores content after the first value, returns partial results on type mismatches
and coerces any value to a string. A malformed log line or model artifact must instead be rejected entirely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_WHITESPACE = " \t\n\r\f\v"


def with_json_object(
    df: DataFrame, input_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``, null unless it is exactly one object matching ``fields_ddl``.

    The input is wrapped in a JSON array and followed by a sentinel containing its own hash. The parser reaches the
    sentinel only if the object is complete and has no trailing content.
    """
    trimmed = F.btrim(F.col(input_col), F.lit(_WHITESPACE))
    sentinel = F.xxhash64(input_col)
    wrapped = F.concat(
        F.lit('{"items":['),
        trimmed,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    schema = f"items array<struct<{fields_ddl}, _seal bigint>>, damage string"
    # The explode blocks predicate pushdown, so the JSON is parsed once however many filters use the result.
    parsed_df = df.withColumn(
        output_col,
        F.explode(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))),
    )
    items = F.col(output_col)["items"]
    is_valid = (
        F.col(output_col)["damage"].isNull()
        & (F.size(items) == 2)
        & (F.get(items, 1)["_seal"] == sentinel)
    )
    return parsed_df.withColumn(output_col, F.when(is_valid, F.get(items, 0)))


def is_text(variant: Column) -> Column:
    """Return whether a ``variant`` field holds a JSON string."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def is_absent(variant: Column) -> Column:
    """Return whether a ``variant`` field is missing or a JSON null."""
    return variant.isNull() | F.is_variant_null(variant)
