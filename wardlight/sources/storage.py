"""Paths and atomic writes on shared storage.

Output is written to a hidden staging path and renamed into place once complete, so readers never see partial writes.
Like Spark's streaming checkpoints, this relies on the file system's atomic rename. A run deletes only
data it created: its scratch tables and superseded streaming state.
"""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_TABLE_SUFFIXES = (".parquet", ".csv", ".json")


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Location:
    """A file or folder on any file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> "Location":
        return Location(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def file_count(self) -> int:
        """Count the files at this location recursively."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getFileCount()

    def size_and_time(self) -> list[int]:
        """Return the file's size in bytes and its modification time."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        return [status.getLen(), status.getModificationTime()]

    def children(self) -> list["Location"]:
        """List this folder's non-hidden entries sorted by name, or return an empty list if it does not exist."""
        if not self.is_folder():
            return []
        fs, path = self._resolve()
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def find(self, patterns: Sequence[str]) -> "Location | None":
        """Search breadth-first for an entry whose name matches a glob pattern, without descending into tables."""
        level = self.children()
        while level:
            for pattern in patterns:
                for entry in level:
                    if fnmatchcase(entry.name, pattern):
                        return entry
            folders = (
                entry for entry in level if not entry.name.endswith(_TABLE_SUFFIXES)
            )
            level = [child for folder in folders for child in folder.children()]
        return None

    def publish(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on a staging path and rename it to this location. Existing data moves to ``_replaced``."""
        unique_name = f"{generate_run_id()}-{self.name}"
        staged = self.parent / "_staging" / unique_name
        write_fn(staged.path)
        if self.exists():
            self._rename(self.parent / "_replaced" / unique_name)
        staged._rename(self)

    def write_json(self, document: object) -> None:
        """Atomically write a small document, such as a report or fitted state, as a single JSON file."""
        content = json.dumps(
            document, indent=2, ensure_ascii=False, allow_nan=False
        ).encode()
        self.publish(lambda path: Location(self.spark, path)._create(content))

    def read_json(self) -> Any:
        """Read a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _create(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _rename(self, target: "Location") -> None:
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OutputTracker:
    """Track the outputs published through this instance so it can safely delete them later."""

    def __init__(self) -> None:
        self._published: dict[str, Location] = {}

    def publish(self, target: Location, write_fn: Callable[[str], object]) -> None:
        target.publish(write_fn)
        self._published[target.name] = target

    def keep_only(self, names: Collection[str]) -> None:
        """Delete tracked outputs that are not listed in ``names``."""
        for name in self._published.keys() - names:
            fs, path = self._published.pop(name)._resolve()
            fs.delete(path, True)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wardlight-"))
    return Location(spark, configured_dir or sc.getCheckpointDir())


def resolve_job_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> Location:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new path under the shared folder."""
    if output_dir:
        return Location(spark, str(output_dir))
    return get_shared_folder(spark) / "wardlight" / job_name / generate_run_id()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = get_shared_folder(spark) / "wardlight" / "scratch" / generate_run_id()
    fs, path = folder._resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
