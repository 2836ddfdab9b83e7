"""Parquet tables with exactly-once appends and upserts from streaming micro-batches.

Each batch publishes one part named after its batch ID, so a replayed batch overwrites its own part. Rows are bucketed,
and each part has a manifest listing the parts that make up every bucket. A batch writes only its own rows, except that
it compacts any bucket that has reached the part limit. Readers scan only the buckets they request.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlight.operators.joins import join_lookup
from wardlight.sources.storage import Location, OutputTracker
from wardlight.streaming.feeds import process_available

MAX_PARTS = 20
# Number of recent batch snapshots that stay readable, for replays and in-flight readers.
_RETAINED_SNAPSHOTS = 3
_BUCKET_MANIFEST_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning of rows into ``count`` buckets by one column."""

    column: str | None = None
    count: int = 1

    def of_row(self) -> Column:
        return (
            F.pmod(F.xxhash64(self.column), F.lit(self.count))
            if self.column
            else F.lit(0)
        )

    def touched_by(self, df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the rows of ``df`` hash to."""
        return set(df.agg(F.collect_set(self.of_row())).first()[0])


class AppendOnlyTable:
    """An append-only table."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        most_parts: int = MAX_PARTS,
        buckets: BucketSpec = BucketSpec(),
    ):
        self.folder = folder
        self.columns = schema.names
        self.stored_schema = StructType(list(schema.fields)).add("batch_id", "long")
        self.most_parts = most_parts
        self.buckets = buckets
        self._own_parts = OutputTracker()

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, optionally limited to ``buckets``."""
        return self._scan(before, buckets).select(*self.columns)

    def due_for_rewrite(self, batch_id: int) -> list[int]:
        """Return the buckets that the given batch will compact."""
        return [
            bucket
            for bucket, parts in self._listing(batch_id).items()
            if len(parts) >= self.most_parts
        ]

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch's rows. ``compact_fn`` may drop obsolete rows from the buckets being compacted."""
        df = df.select(*self.columns, F.lit(batch_id).cast("long").alias("batch_id"))
        if to_compact := self.due_for_rewrite(batch_id):
            needs_compaction = self.buckets.of_row().isin(to_compact)
            compacted_df = compact_fn(
                self._scan(batch_id, to_compact).unionByName(
                    df.filter(needs_compaction)
                )
            )
            df = df.filter(~needs_compaction).unionByName(compacted_df)
        df = df.withColumn("bucket", self.buckets.of_row())
        if self.buckets.count > 1:
            df = df.hint("rebalance", "bucket")
        part = self.folder / f"{batch_id:010d}"

        def write_part(path: str) -> None:
            staging_dir = Location(self.folder.spark, path)
            df.write.partitionBy("bucket").parquet(path)
            bucket_parts = {
                bucket: parts
                for bucket, parts in self._listing(batch_id).items()
                if bucket not in to_compact
            }
            for bucket_dir in staging_dir.children():
                bucket_parts.setdefault(
                    int(bucket_dir.name.removeprefix("bucket=")), []
                ).append(part.name)
            (staging_dir / _BUCKET_MANIFEST_FILE).write_json(
                {"count": self.buckets.count, "parts": bucket_parts}
            )

        self._own_parts.publish(part, write_part)
        retained_snapshots = [
            snapshot.name for snapshot in self.folder.children()[-_RETAINED_SNAPSHOTS:]
        ]
        referenced_parts = (
            parts
            for name in retained_snapshots
            for parts in self._listing(int(name) + 1).values()
        )
        self._own_parts.keep_only(set(retained_snapshots).union(*referenced_parts))

    def _listing(self, before: int | None) -> dict[int, list[str]]:
        parts = [
            part
            for part in self.folder.children()
            if before is None or int(part.name) < before
        ]
        if not parts:
            return {}
        manifest = (parts[-1] / _BUCKET_MANIFEST_FILE).read_json()
        if manifest["count"] != self.buckets.count:
            raise ValueError(
                f"{self.folder.path} has {manifest['count']} buckets, not {self.buckets.count}"
            )
        return {
            int(bucket): part_names for bucket, part_names in manifest["parts"].items()
        }

    def _scan(self, before: int | None, buckets: Collection[int] | None) -> DataFrame:
        paths = [
            (self.folder / part / f"bucket={bucket}").path
            for bucket, parts in self._listing(before).items()
            if buckets is None or bucket in buckets
            for part in parts
        ]
        df = self.folder.spark.read.schema(self.stored_schema).parquet(*paths)
        return df if paths else df.limit(0)


class UpsertTable(AppendOnlyTable):
    """A table that keeps the row from the latest batch for each key. The bucket column must be part of the key."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        most_parts: int = MAX_PARTS,
        buckets: BucketSpec = BucketSpec(),
    ):
        super().__init__(folder, schema, most_parts, buckets)
        self.key = key

    def read(
        self, before: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        return self._latest(self._scan(before, buckets)).select(*self.columns)

    def rows_for(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to batch ``before`` for each key in ``keys_df``.

        ``keys_df`` must be materialized. Only the buckets for its keys are scanned.
        """
        history = self._scan(before, self.buckets.touched_by(keys_df))
        return self._latest(
            join_lookup(history, keys_df.select(*self.key), self.key, "left_semi")
        ).select(*self.columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self.append(df, batch_id, self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(column for column in df.columns if column not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(values, "batch_id").alias("row"))
            .select(*self.key, "row.*")
        )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], folder: Location, name: str
) -> DataFrame:
    """Upsert a streaming aggregate's updates into a table until all available input is processed; return the table."""
    table = UpsertTable(folder / name, aggregate_df.schema, key)
    process_available(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        folder / "checkpoint",
    )
    return table.read()
