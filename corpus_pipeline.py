"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.columns import unpack_row, pack_row
from wardlight.llm.decontamination import drop_contaminated
from wardlight.llm.jobs import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from wardlight.llm.language_id import identify_language, train_language_model
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.packing import pack_documents
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.llm.tables import read_corpus
from wardlight.llm.vocabularies import resolve_tokenizer_path
from wardlight.sources.storage import resolve_job_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop the documents it rejects.

    Documents whose text is null or has no letters are always dropped. If there are no labels, all other documents are
    kept. Duplicate rows get the same result.
    """
    predictions_df = identify_language(
        docs.select(pack_row(), "text"), train_language_model(docs)
    )
    return predictions_df.filter(~F.col("rejected")).select("row.*")


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed for modified documents. The rest, including null and empty texts, pass through unchanged.
    Rows with the same id and text are treated as one document, and documents with a null id are ordered last.
    """
    row_without_text = pack_row().withField("text", F.lit("")).alias("row")
    deduped_df = remove_repeated_lines(docs.select(row_without_text, "doc_id", "text"))
    is_modified = F.col("n_removed_lines") > 0
    updates = [F.col("text")]
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates.append(
            F.when(is_modified, length).otherwise(F.col("row.n_chars")).alias("n_chars")
        )
    return unpack_row(
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")), F.struct(*updates)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. This also deduplicates identical rows and blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and return its pieces packed into 2,048-token sequences. Null text is treated as empty."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is published as Parquet and read back by the next."""
    job_dir = resolve_job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = job_dir / f"{name}.parquet"
        stage_output.publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(stage_output.path)
    return docs
