"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The names of the columns returned by ``doc_key_columns``. Sorting by them gives the corpus order.
DOC_KEY_COLUMNS = ["place", "content"]
_NULL_ID_SENTINEL = 2**63 - 1


def doc_key_columns() -> list[Column]:
    """Return two non-null key columns that distinguish documents even with duplicate ids. Null ids sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "place"
        ),
        F.xxhash64("text").alias("content"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, new_fields: Column) -> DataFrame:
    """Flatten the ``row`` and ``new_fields`` structs into columns. New fields replace columns of the same name."""
    structs_df = df.select("row", new_fields.alias("added"))
    columns = {
        name.lower(): F.col(struct_name)[name].alias(name)
        for struct_name in ("row", "added")
        for name in structs_df.schema[struct_name].dataType.names
    }
    return structs_df.select(*columns.values())


def with_struct_fields(df: DataFrame, new_fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    return unpack_row(
        df.select(pack_row(), new_fields.alias("fields")), F.col("fields")
    )


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible across trillions of inputs."""
    return F.struct(
        F.xxhash64(*cols).alias("low"), F.xxhash64(F.lit(1), *cols).alias("high")
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where the optimiser would recompute it per array element."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Return a struct for the zero-based, half-open range from ``start`` to ``end``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merge_spans(
    spans: Column,
    start_fields: Sequence[str] = ("start",),
    end_fields: Sequence[str] = ("end",),
) -> Column:
    """Sort spans and merge those that overlap or are adjacent.

    A span may have bounds in several units, such as words and bytes. The first pair of fields determines overlap.
    """
    field_names = [name for pair in zip(start_fields, end_fields) for name in pair]

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, index - 1)[end_fields[0]]
                < F.get(sorted_spans, index)[start_fields[0]],
                F.lit(True),
            )

        def combine_bounds(first: Column, last: Column) -> Column:
            return F.struct(
                *(
                    (first if name in start_fields else last)[name].alias(name)
                    for name in field_names
                )
            )

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        return F.zip_with(
            first_spans,
            F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1)),
            combine_bounds,
        )

    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    return let(
        F.arrays_zip(*(F.sort_array(spans[name]).alias(name) for name in field_names)),
        merge_sorted,
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps around sorted, disjoint spans in the range from 0 to ``length``. Gaps may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of a text with the given sorted, disjoint byte spans removed."""

    def concat_gaps(text_bytes: Column) -> Column:
        parts = F.transform(
            complement_spans(spans, F.length(text_bytes)),
            lambda gap: F.substring(
                text_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string"),
        )
        return F.array_join(parts, "").cast("binary")

    return let(text.cast("binary"), concat_gaps)
