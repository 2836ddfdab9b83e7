"""Line-level deduplication: remove later occurrences of repeated runs of lines using a suffix array over line ids.

Each document is encoded as a sequence of line ids. In the corpus-wide suffix array, the occurrences of a repeated run
are adjacent and form a longest-common-prefix (LCP) interval. Only the earliest occurrence in each interval is kept.
Texts are shuffled once, to apply the removals; all other steps work on ids. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    digest,
    complement_spans,
    doc_key_columns,
    let,
    merge_spans,
    span,
    total_span_length,
    unpack_row,
    pack_row,
)
from wardlight.llm.suffix_array import suffix_array
from wardlight.llm.tables import materialise
from wardlight.operators.ordering import running_totals

MIN_LINES = 2
LONG_LINE_CHARS = 50


def remove_repeated_lines(
    docs_df: DataFrame, min_lines: int = MIN_LINES, long_line: int = LONG_LINE_CHARS
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the corpus.

    A run qualifies if it has at least ``min_lines`` lines; a line of at least ``long_line`` characters qualifies on
    its own. Lines are split on line feeds and must match exactly. Blank lines neither count towards a run nor break
    it, and are removed only from inside one. Earlier means a lower ``doc_id`` or a lower line number in the same
    text, so the first occurrence of every line is kept.

    Adds ``removed_runs``, as ranges of the original line numbers, and ``n_removed_lines``. Null and empty texts are
    unchanged. Null ids sort last, and different texts with the same id are ordered by their hash. Rows with the same
    id and text are treated as one document and all get the same result.
    """
    lines_df = _find_repeated_lines(docs_df, long_line)
    removals_df = _find_ranges_to_remove(
        _mark_duplicate_runs(
            suffix_array(lines_df).join(lines_df.drop("symbol"), "position"), min_lines
        )
    )
    joined_df = docs_df.select(pack_row(), *doc_key_columns()).join(
        removals_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    runs = F.coalesce("runs", F.array())
    text = F.when(F.isnull("runs"), F.col("row.text")).otherwise(
        _remove_line_ranges(F.col("row.text"), F.col("runs"))
    )
    output_fields = F.struct(
        text.alias("text"),
        runs.alias("removed_runs"),
        total_span_length(runs).alias("n_removed_lines"),
    )
    return unpack_row(joined_df, output_fields)


def _find_repeated_lines(docs_df: DataFrame, long_line: int) -> DataFrame:
    """Return the duplicated lines as sequences. A unique line ends a sequence, since no repeated run can cross it."""
    lines_df = docs_df.select(*doc_key_columns(), F.split("text", "\n").alias("lines"))
    lines_df = lines_df.select(
        *DOC_KEY_COLUMNS, F.posexplode_outer("lines").alias("number", "line")
    )
    lines_df = materialise(
        lines_df.filter(F.col("line").rlike(r"\S")).select(
            *DOC_KEY_COLUMNS,
            "number",
            # Materialising makes these ids stable. They are consecutive over a document's non-blank lines.
            F.monotonically_increasing_id().alias("position"),
            digest("line").alias("symbol"),
            (F.length("line") >= long_line).alias("is_long"),
        )
    )

    duplicate_hashes_df = (
        lines_df.groupBy(F.col("symbol.low").alias("low"))
        .count()
        .filter(F.col("count") > 1)
    )
    repeated_df = lines_df.join(
        materialise(duplicate_hashes_df.select("low")),
        F.col("symbol.low") == F.col("low"),
        "left_semi",
    )
    deduped_df = repeated_df.groupBy(
        *DOC_KEY_COLUMNS, "number", "symbol", "is_long"
    ).agg(F.min("position").alias("position"))

    reverse_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(F.desc("position"))
    next_position = F.col("position") + 1
    ends_df = deduped_df.withColumn(
        "end",
        F.when(
            ~F.lag("position").over(reverse_window).eqNullSafe(next_position),
            next_position,
        ),
    )
    return materialise(
        ends_df.withColumn("end", F.last("end", ignorenulls=True).over(reverse_window))
    )


def _mark_duplicate_runs(suffixes_df: DataFrame, min_lines: int) -> DataFrame:
    """Add ``copied``: the length of the run that starts at this line and also occurs earlier, or 0 if there is none.

    An interval is a maximal range of ranks whose suffixes share a prefix of at least ``min_lines`` lines, or one long
    line. The minimum LCP in the interval is the length of the longest run that all its suffixes start with.
    """
    match_conditions = {
        "by_run": F.col("lcp") >= min_lines,
        "by_line": (F.col("lcp") >= 1) & F.col("is_long"),
    }
    interval_starts = {
        kind: (~is_match).cast("int") for kind, is_match in match_conditions.items()
    }
    lines_df = members_df = materialise(
        running_totals(suffixes_df, [], ["rank"], interval_starts)
    )
    occurrence = F.struct(*DOC_KEY_COLUMNS, "number")
    duplicate_lengths = []
    for kind, is_match in match_conditions.items():
        earliest_col = f"{kind}_earliest"
        length_col = f"{kind}_length"
        intervals_df = members_df.groupBy(kind).agg(
            F.min(occurrence).alias(earliest_col),
            F.min(F.when(is_match, F.col("lcp"))).alias(length_col),
        )
        lines_df = lines_df.join(
            materialise(intervals_df.filter(F.col(length_col).isNotNull())),
            kind,
            "left",
        )
        duplicate_lengths.append(
            F.when(occurrence != F.col(earliest_col), F.col(length_col))
        )
    return lines_df.select(
        *DOC_KEY_COLUMNS,
        "number",
        "position",
        F.greatest(*duplicate_lengths, F.lit(0)).alias("copied"),
    )


def _find_ranges_to_remove(lines_df: DataFrame) -> DataFrame:
    """Return the line number ranges covered by duplicate runs, for each document that has any."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("position")
    remaining = F.max(F.col("position") + F.col("copied")).over(doc_window) - F.col(
        "position"
    )
    end = F.when(remaining > 1, F.lead("number").over(doc_window)).otherwise(
        F.col("number") + 1
    )
    spans_df = lines_df.select(
        *DOC_KEY_COLUMNS, F.when(remaining > 0, span(F.col("number"), end)).alias("run")
    ).dropna()
    return materialise(
        spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
            merge_spans(F.collect_list("run")).alias("runs")
        )
    )


def _remove_line_ranges(text: Column, runs: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_slices = F.transform(
            complement_spans(runs, F.size(lines)),
            lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.array_join(F.flatten(retained_slices), "\n")

    return let(F.split(text, "\n"), join_retained_lines)
