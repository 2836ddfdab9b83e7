"""Track completed stages so a long pipeline can resume after an interruption and skip up-to-date stages."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import functions as F

from wardlight.sources.storage import Location, generate_run_id

log = logging.getLogger(__name__)


def compute_fingerprint(location: Location) -> str | None:
    """Hash the paths, sizes and modification times of all files at a location without opening them."""
    if not location.exists():
        return None
    files_df = (
        location.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location.path)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def run_stage(
    folder: Location,
    name: str,
    inputs: Sequence[Location],
    settings: Mapping,
    work: Callable[[Location], object],
) -> Location:
    """Run ``work`` with a new output folder, unless the inputs, settings and previous output are all unchanged.

    The manifest is written last, so an interrupted stage is treated as incomplete.
    """
    manifest_file = folder / "stages" / f"{name}.json"
    cache_key = {
        "inputs": {source.path: compute_fingerprint(source) for source in inputs},
        "settings": settings,
    }
    if manifest_file.exists():
        manifest = manifest_file.read_json()
        output = Location(folder.spark, manifest["output"])
        if manifest["cause"] == json.loads(json.dumps(cache_key)) and manifest[
            "fingerprint"
        ] == compute_fingerprint(output):
            log.info("Stage %s is up to date", name)
            return output

    log.info("Running stage %s", name)
    output = folder / name / generate_run_id()
    work(output)
    manifest_file.write_json(
        {
            "cause": cache_key,
            "output": output.path,
            "fingerprint": compute_fingerprint(output),
        }
    )
    return output
