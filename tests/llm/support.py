"""Synthetic corpora and table helpers for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Doc = tuple[int | None, str | None]

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "north": "sk ja vik rom en tor lund ste gar ol".split(),
    "south": "pa ci lo me zu a ni qué to ña".split(),
    "east": "ри на ко вет ло ми ста до ж ук".split(),
}

# Synthetic edge cases: nulls, blanks, a duplicate row, an id with two texts, and characters of every UTF-8 length.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "one row, sent twice"),
    (9004, "one row, sent twice"),
    (9005, "first text of an id"),
    (9005, "Second text under that id"),
    (-9006, "ÉTÉ İ Σ 漢字 🙂\u00a0no\u2003break\x00nul \x1c <|endoftext|> it's 12"),
]


def generate_text(
    seed: int, n_words: int, language: str = "north", words_per_line: int = 12
) -> str:
    """Generate synthetic text. Texts from different seeds share no long passages."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Doc], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding each of ``conflicting_columns`` with the value "mine"."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in names}) if names else df


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = count_by_columns(
        df.select(F.spark_partition_id().alias("task")), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def write_table(folder: Path, name: str, **columns: Sequence) -> None:
    """Write an input table as Parquet, with id and count columns as int64 and all other columns as strings."""
    types = {
        column: (
            pa.int64() if column.endswith(("_id", "_chars", "turn")) else pa.string()
        )
        for column in columns
    }
    pq.write_table(pa.table(columns, pa.schema(types)), folder / f"{name}.parquet")


def write_documents(
    folder: Path, rows: Sequence[Doc], languages: Sequence[str | None] | None = None
) -> str:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    write_table(
        folder,
        "documents",
        doc_id=ids,
        text=texts,
        lang=languages or ["north"] * len(rows),
        source=[None] * len(rows),
        n_chars=[None if text is None else len(text) for text in texts],
    )
    return str(folder)


def run_sql(sql: str, folder: str | Path) -> list[dict]:
    """Run a DuckDB query against the corpus tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            if (path := Path(folder) / f"{table}.parquet").exists():
                connection.execute(f"CREATE VIEW {table} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
