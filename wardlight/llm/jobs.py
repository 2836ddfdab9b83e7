"""Jobs that run each corpus operator on its full table with production settings and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.chat import format_conversations
from wardlight.llm.decontamination import find_contamination
from wardlight.llm.language_id import identify_language, train_language_model
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.packing import pack_documents
from wardlight.llm.quality import fit_bands, evaluate_quality, compute_text_metrics
from wardlight.llm.sharding import assign_shards
from wardlight.llm.simhash import near_duplicate_groups
from wardlight.llm.substring_dedup import remove_repeated_substrings
from wardlight.llm.tables import read_corpus, materialise
from wardlight.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rules_df
from wardlight.llm.vocabularies import resolve_tokenizer_path
from wardlight.session import repartition_if_small

# The crawl's URL policy as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 8


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, with a count and digest of the matched items."""
    matches_df = find_contamination(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL policy verdict and matching rule. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"),
        build_rules_df(spark, URL_RULES),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's text metrics and tokeniser fertility, and whether they are in range for its language."""
    tokenizer_paths = [
        resolve_tokenizer_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    metrics_df = materialise(
        compute_text_metrics(
            _read_documents(spark, data_dir, "lang"), tokenizer_paths
        ).drop("text")
    )
    evaluated_df = evaluate_quality(metrics_df, fit_bands(metrics_df)).drop("lang")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(
        *leading_cols,
        *(name for name in evaluated_df.columns if name not in leading_cols)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` quarter of the documents."""
    model = train_language_model(
        read_corpus(spark, data_dir, "documents").filter(~_held_out())
    )
    predictions_df = identify_language(_read_documents(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from each document, and report which were removed."""
    return remove_repeated_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Return each document's shard and slot after a deterministic shuffle, with its size and checksum.

    Shards are balanced by row count. Adding a shard redistributes all documents, so ``grown_shard`` is always null.
    """
    text_bytes = F.col("text").cast("binary")
    doc_stats_df = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.coalesce(F.crc32(text_bytes), F.lit(0)).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(doc_stats_df, shards, seed).select(
        *doc_stats_df.columns, strategy, "shard", "slot", grown_shard, "row_number"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the logged conversations that are not a prefix of a longer one as training text with loss spans."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces_df = pack_documents(
        _read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint, in hexadecimal, and its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_if_small(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text", *more),
        "doc_id",
    )


def _held_out() -> Column:
    """Return a predicate selecting a deterministic quarter of the ids. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
