"""Shared test helpers for comparing results, writing small tables and computing brute-force reference metrics."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.clinical import FEATURES, MISSING_SUFFIX
from wardlight.operators.bundles import Bundle
from wardlight.sources.tables import SCHEMAS, create_local_df

BASE_TIME = datetime(2024, 3, 4, 8)


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from BASE_TIME, the start of the synthetic stays."""
    return BASE_TIME + timedelta(hours=hours, **timedelta_kwargs)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet part file. Omitted columns are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a small DataFrame with the given number of partitions."""
    return create_local_df(spark, rows, schema).repartition(partitions)


def make_stay_row(stay_id: int, label: int = 0, **features: object) -> dict:
    """Build a feature extract row with `intime` set to `stay_id` hours after BASE_TIME.

    Missing-value indicators default to 0; other omitted features are null when written.
    """
    indicators = {name: 0 for name in FEATURES if name.endswith(MISSING_SUFFIX)}
    return {
        "stay_id": stay_id,
        "intime": timestamp_at(stay_id),
        "label": label,
        **indicators,
        **features,
    }


def make_version_row(
    model_name: str, version: str, artifact: Bundle | str = "{}", **columns: object
) -> dict:
    """Build a model registry row."""
    artifact_json = (
        artifact
        if isinstance(artifact, str)
        else json.dumps(artifact.to_artifact(), indent=1)
    )
    return {
        "model_name": model_name,
        "version": version,
        "artifact": artifact_json,
        **columns,
    }


def read_json(path: Path) -> dict | list:
    return json.loads(path.read_text())


def read_text_lines(table_dir: Path) -> list[str]:
    """Read the lines from all part files of a CSV or JSON table."""
    return [
        line
        for part_file in sorted(table_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)}, expected {list(wanted)}"
        assert _is_close(got, wanted), f"got {got}, expected {wanted}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        round(value, 7) for value in row.values() if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, dict):
        return got.keys() == wanted.keys() and all(
            _is_close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def reference_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(score_diffs) + 1) / 2))


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision by brute force, using each positive's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )
