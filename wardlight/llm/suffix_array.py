"""A distributed suffix array over multiple sequences, with its longest common prefix (LCP) array.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). LCP values are computed directly only where they cannot
be derived from the previous suffix, which bounds that work by n log n (Kärkkäinen, Manzini and Puglisi, 2009). A task
holds at most one whole sequence, regardless of symbol skew. Only built-in Spark functions are used.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlight.llm.tables import materialise
from wardlight.operators.ordering import running_totals

# Maximum number of equal-rank suffixes to sort in a single window partition.
MAX_WINDOW_ROWS = 256


def suffix_array(
    symbols: DataFrame, largest_window: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return the zero-based ``rank`` of the suffix at each ``position``, and its ``lcp`` with the previous rank.

    ``symbols`` is a materialised table of ``position``, ``end`` and an orderable ``symbol``. Each sequence occupies its
    own range of consecutive, non-negative positions, and ``end`` is its exclusive upper bound. The end of a sequence
    sorts before every symbol and matches nothing.
    """
    prev_symbols = symbols.select(
        "position", F.lag("symbol").over(_sequence_window()).alias("before")
    )
    return _compute_lcp(
        materialise(
            _sort_suffixes(symbols, largest_window).join(prev_symbols, "position")
        ),
        symbols,
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("end").orderBy("position")


def _sort_suffixes(symbols: DataFrame, largest_window: int) -> DataFrame:
    """Rank suffixes by prefixes of length 1, 2, 4 and so on. A sequence is finished once its suffixes have no ties.

    A rank is the number of suffixes known to be smaller, so it is final as soon as it is unique. ``matched`` records
    the depth at which a suffix last diverged from those ranked before it. Its final LCP with its predecessor is
    therefore at least ``matched`` and less than twice that.
    """
    initial = {"rank": F.lit(0).cast("bigint"), "matched": F.lit(0)}
    counts = _count_in_slices(
        symbols.select("position", "end", F.col("symbol").alias("next")).withColumns(
            initial
        )
    )
    whole_sequence = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_count = F.col("tied")
    finished_dfs = []
    depth = 0
    while True:
        matched = F.when(F.col("smaller") > 0, depth).otherwise(F.col("matched"))
        ranks = counts.withColumns(
            {"rank": F.col("rank") + F.col("smaller"), "matched": matched}
        ).drop("smaller")
        depth = max(1, 2 * depth)
        next_rank = F.coalesce(
            F.lead("rank", depth).over(_sequence_window()), -F.col("end")
        )
        state = materialise(
            ranks.withColumns(
                {"next": next_rank, "done": F.max(tie_count).over(whole_sequence) == 1}
            )
        )
        finished_dfs.append(
            state.filter("done").select("position", "end", "rank", "matched")
        )

        max_tie_count = state.agg(F.max(tie_count)).first()[0] or 1
        if max_tie_count == 1:
            return reduce(DataFrame.union, finished_dfs)
        counts = _count_in_windows(
            state.filter(~F.col("done") & (tie_count <= largest_window))
        )
        if max_tie_count > largest_window:
            counts = counts.unionByName(
                _count_in_slices(state.filter(tie_count > largest_window))
            )


def _count_in_windows(suffixes: DataFrame) -> DataFrame:
    """For each suffix, count the suffixes of the same rank that are ``smaller`` or ``tied`` on ``next``."""
    rank_window = Window.partitionBy("rank").orderBy("next")
    peer_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    return suffixes.withColumns(
        {
            "smaller": F.rank().over(rank_window) - 1,
            "tied": F.count("*").over(peer_window),
        }
    )


def _count_in_slices(suffixes: DataFrame) -> DataFrame:
    """Compute the same counts as ``_count_in_windows`` for skewed ranks, shared by any number of suffixes."""
    ties = suffixes.groupBy("rank", "next").agg(F.count("*").alias("tied"))
    ties = running_totals(ties, ["rank"], ["next"], {"through": F.col("tied")})
    ties = ties.select(
        "rank", "next", "tied", (F.col("through") - F.col("tied")).alias("smaller")
    )
    return suffixes.drop("tied").join(ties, ["rank", "next"])


def _compute_lcp(ranks: DataFrame, symbols: DataFrame) -> DataFrame:
    position = F.col("position")
    matched = F.col("matched")
    previous_df = ranks.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct("position", "end", "before").alias("other"),
    )
    max_lcp = F.least(
        2 * matched - 1,
        F.col("end") - position,
        F.col("other.end") - F.col("other.position"),
    )
    neighbours = materialise(
        ranks.join(previous_df, "rank", "left").select(
            "position",
            "end",
            "rank",
            "matched",
            F.col("other.position").alias("other"),
            F.greatest(matched, max_lcp).alias("longest"),
            # If the preceding symbols are equal, the two suffixes that start one position earlier are also adjacent.
            F.coalesce(F.col("before") == F.col("other.before"), F.lit(False)).alias(
                "inherited"
            ),
        )
    )

    unresolved_df = neighbours.filter(
        ~F.col("inherited") & (F.col("longest") > matched)
    )
    offsets = unresolved_df.withColumn(
        "offset", F.explode(F.sequence(matched, F.col("longest") - 1))
    )
    for side in ("position", "other"):
        lookup = symbols.select(
            position.alias("at"), F.col("symbol").alias(f"symbol_at_{side}")
        )
        offsets = offsets.join(
            lookup, F.col(side) + F.col("offset") == F.col("at")
        ).drop("at")
    mismatches = offsets.filter(F.col("symbol_at_position") != F.col("symbol_at_other"))
    first_mismatches = mismatches.groupBy("position").agg(
        F.min("offset").alias("mismatch")
    )

    match_end = F.when(
        ~F.col("inherited"), position + F.coalesce("mismatch", "longest")
    )
    lcp = F.last(match_end, ignorenulls=True).over(_sequence_window()) - position
    return neighbours.join(first_mismatches, "position", "left").select(
        "position", "rank", lcp.alias("lcp")
    )
