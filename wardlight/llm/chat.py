"""Format logged conversations as training text, dropping those that are a prefix of a longer conversation.

A chat service that logs every request stores a new snapshot of the conversation after each turn. A rolling hash
identifies every prefix of every conversation. A conversation whose full hash matches a proper prefix of another is such
a snapshot, and an anti-join drops it. Deduplication runs on hashes, so the texts are shuffled only once. Only built-in
Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.columns import digest, span
from wardlight.llm.tables import materialise
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import number_rows, running_totals

TURNS_PER_PART = 1024

_PREFIX_KEY_COLUMNS = ["place", "low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``begin``, the role, a newline, the text, ``end`` and a newline."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def defuse(self, text: Column) -> Column:
        """Escape turn markers in a text by inserting a space, so that a message cannot inject extra turns."""
        for marker in (self.begin, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, keeping the lowest id among duplicates.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Only roles and texts are
    compared, not turn numbers. The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (the number of identical
    conversations), ``text`` and ``loss_spans`` (the character spans of the trained role's messages, including their end
    markers). Each conversation starts in part 0 and gets a further row after every ``turns_per_part`` turns, so that no
    task has to collect a conversation of unbounded length.

    Duplicate rows count once. Turns with a null number sort last, and ties are broken by a content hash. A null text is
    treated as empty and a null role as ``missing_role``. Rows with a null id form one conversation with a null id.
    """
    role = F.coalesce("role", F.lit(template.missing_role))
    text = F.coalesce("text", F.lit(""))
    # Wrapping the join keys in structs makes the joins null-safe.
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("last"), "turn", digest(role, text).alias("content")
        ).alias("step"),
        role.alias("role"),
        text.alias("text"),
    )
    prefixes_df = _compute_prefix_hashes(keyed_df).withColumn(
        "part", F.expr(f"CAST((place - 1) DIV {turns_per_part:d} AS INT)")
    )

    later_parts_df = materialise(
        prefixes_df.filter(F.col("part") > 0).select("conversation", "step", "part")
    )
    with_part_df = join_lookup(
        keyed_df, later_parts_df, ["conversation", "step"], "left"
    ).fillna({"part": 0})
    grouped_df = with_part_df.groupBy("conversation", "part").agg(
        F.sort_array(F.collect_set(F.struct("step", "role", "text"))).alias("turns")
    )
    maximal_df = _find_maximal_conversations(prefixes_df).withColumn(
        "part", F.explode(F.sequence(F.lit(0), "part"))
    )
    return grouped_df.join(
        maximal_df.hint("shuffle_hash"), ["conversation", "part"]
    ).select(
        "conversation.conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        "n_copies",
        *_render(F.col("turns"), template),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each turn's position (``place``) and the hash (``low``, ``high``) of the prefix ending at that turn.

    The hash is a running sum of the turn hashes, each salted with its position, so it can be computed in chunks.
    """
    numbered_df = number_rows(
        turns_df.select("conversation", "step").distinct(), ["conversation"], ["step"]
    )
    turn_hashes = {
        half: F.xxhash64("place", f"step.content.{half}").cast("decimal(20, 0)")
        for half in ("low", "high")
    }
    cumulative_df = running_totals(
        numbered_df, ["conversation"], ["place"], turn_hashes
    )
    is_last_turn = F.col("place") == F.col("place_total")
    return materialise(
        cumulative_df.select(
            "conversation", "step", *_PREFIX_KEY_COLUMNS, is_last_turn.alias("is_whole")
        )
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return one ``conversation``, with its last ``part``, for each full hash that is not also a proper prefix."""
    lowest_id = F.struct(F.min("conversation.conv_id").alias("conv_id")).alias(
        "conversation"
    )
    full_df = prefixes_df.filter("is_whole").groupBy(*_PREFIX_KEY_COLUMNS)
    full_df = full_df.agg(
        lowest_id, F.max("part").alias("part"), F.count("*").alias("n_copies")
    )
    proper_prefixes_df = (
        prefixes_df.filter(~F.col("is_whole")).select(*_PREFIX_KEY_COLUMNS).distinct()
    )
    return full_df.join(proper_prefixes_df, _PREFIX_KEY_COLUMNS, "left_anti").select(
        "conversation", "part", "n_copies"
    )


def _render(turns: Column, template: ChatTemplate) -> list[Column]:
    def format_turn(turn: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.begin), template.defuse(turn["role"]), F.lit("\n")
            ).alias("head"),
            F.concat(template.defuse(turn["text"]), F.lit(template.end)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        spans = F.when(
            turn["trained"], F.array_append(acc["spans"], span(start, end))
        ).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    turns = F.transform(turns, format_turn)
    initial = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    text = F.array_join(
        F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
        ),
        "",
    )
    return [
        text.alias("text"),
        F.aggregate(turns, initial, accumulate_spans)["spans"].alias("loss_spans"),
    ]
