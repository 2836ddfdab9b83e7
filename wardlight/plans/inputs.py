"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.bundles import Bundle
from wardlight.operators.splits import TimeSplit
from wardlight.sources.models import load_champion
from wardlight.sources.outputs import VersionedTable
from wardlight.sources.storage import Location
from wardlight.sources.tables import SCHEMAS, read_table

# Default model names in the registry.
LINEAR_MODEL = "risk_linear"
TREE_MODEL = "risk_trees"
REBUILT_MODEL = "risk_rebuilt"


def stays_by_time(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Read the feature extract and split it chronologically."""
    return TimeSplit.of(read_table(spark, data_dir, "stay_features"))


def get_registry_table(folder: Location) -> VersionedTable:
    """Return the working copy of the model registry in a job's folder. The input registry is never modified."""
    return VersionedTable(folder / "registry", SCHEMAS["model_versions"])


def read_registry(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Read the registry in ``registry_dir`` (a promotion job's output folder), or the input registry if unset."""
    if not registry_dir:
        return read_table(spark, data_dir, "model_versions")
    versions = get_registry_table(Location(spark, str(registry_dir))).read()
    if versions is None:
        raise FileNotFoundError(f"No job has written a registry into {registry_dir}")
    return versions


def champion(
    spark: SparkSession, data_dir: str, model_name: str, registry_dir: str | None = None
) -> Bundle:
    """Load the champion for ``model_name``, whether stored inline in the registry or referenced by artifact path."""
    return load_champion(read_registry(spark, data_dir, registry_dir), model_name)
