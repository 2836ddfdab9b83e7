"""Write output tables as Parquet, CSV or JSON Lines and read them back losslessly."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.session import run_concurrently
from wardlight.sources.storage import Location, OutputTracker, generate_run_id
from wardlight.sources.tables import create_local_df

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIMESTAMP_OPTIONS,
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def validate_formats(*file_formats: str) -> None:
    """Raise ``ValueError`` if any file format is unsupported."""
    for file_format in file_formats:
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
            )


def write_table(
    df: DataFrame, target: Location, file_format: str = "parquet"
) -> DataFrame:
    """Write a table atomically and read it back from storage, which also truncates its lineage."""
    validate_formats(file_format)
    target.publish(
        df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save
    )
    return read_output(target, df.schema, file_format)


def write_csv_report(df: DataFrame, target: Location, *sort_columns: str) -> None:
    """Write a small report, such as one row per feature, as a single sorted CSV part file."""
    write_table(df.repartition(1).sortWithinPartitions(*sort_columns), target, "csv")


def read_output(
    source: Location,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by ``write_table``. The schema is optional only for Parquet."""
    validate_formats(file_format)
    reader = source.spark.read.format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    )
    if file_format == "csv":
        # Use a null marker that matches no real value, so empty fields are null but quoted empty fields stay strings.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(source.path, schema=schema)


def create_feature_list_df(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Create a DataFrame of feature names with a single partition, so their order is preserved on write."""
    return create_local_df(
        spark, [(feature,) for feature in features], "feature string"
    ).coalesce(1)


class RunOutputs:
    """Outputs of one run, stored permanently in ``runs/<run_id>/`` and copied to ``current/`` until the next run.

    Only ``make_current`` updates ``current/``. It replaces the whole folder, so tables from different runs never mix.
    """

    def __init__(self, folder: Location):
        self.stamped = folder / "runs" / generate_run_id()
        self.current = folder / "current"
        self._copies: dict[str, Callable[[Location], object]] = {}

    def save(self, df: DataFrame, name: str, file_format: str = "parquet") -> DataFrame:
        """Write a table to this run's folder and return the stored copy, which later runs never modify."""
        stored_df = write_table(df, self.stamped / f"{name}.{file_format}", file_format)
        self._copies[f"{name}.{file_format}"] = partial(
            write_table, stored_df, file_format=file_format
        )
        return stored_df

    def save_document(self, document: object, name: str) -> None:
        """Write a small JSON document to this run's folder."""
        (self.stamped / f"{name}.json").write_json(document)
        self._copies[f"{name}.json"] = partial(Location.write_json, document=document)

    def make_current(self) -> None:
        """Copy all of this run's outputs to a staging folder and publish it as ``current/``."""
        spark = self.current.spark

        def copy_outputs(path: str) -> None:
            run_concurrently(
                spark,
                (
                    partial(copy_fn, Location(spark, path) / name)
                    for name, copy_fn in self._copies.items()
                ),
            )

        self.current.publish(copy_outputs)

    def read_current(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the current copy of a table."""
        return read_output(self.current / f"{name}.{file_format}", schema, file_format)


class VersionedTable:
    """A small table stored as numbered full snapshots, where the highest version is current.

    An interrupted write therefore leaves either the old or the new snapshot. If ``retained_versions`` is set, older
    versions written by this instance are deleted.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        retained_versions: int | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.kept_versions = retained_versions
        self._own_versions = OutputTracker()

    def read(self) -> DataFrame | None:
        """Read the latest version, or return ``None`` before the first write."""
        versions = self.folder.children()
        return read_output(versions[-1], self.schema) if versions else None

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and read it back from storage."""
        versions = self.folder.children()
        next_version = int(versions[-1].name) + 1 if versions else 1
        self._own_versions.publish(
            self.folder / f"{next_version:010d}", df.write.parquet
        )
        if self.kept_versions:
            self._own_versions.keep_only(
                [
                    version.name
                    for version in self.folder.children()[-self.kept_versions :]
                ]
            )
        return self.read()
