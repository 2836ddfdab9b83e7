"""Read input tables as streams and run streaming queries until all available data is processed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlight.sources.outputs import write_table
from wardlight.sources.storage import Location
from wardlight.sources.tables import SCHEMAS, read_table, get_table_location

DEFAULT_NUM_BATCHES = 3
# Limits reprocessing when a micro-batch fails while reading a large backlog.
_MAX_FILES_PER_BATCH = 10_000
_BYTES_PER_FILE = 128 << 20


def stream_table(
    folder: Location,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream selected columns of an input table in about ``num_batches`` micro-batches, using its declared schema.

    A folder of files is streamed in place, and files added later are picked up. A single-file table is first split
    into multiple files in the job's ``folder``. If that file is later replaced, its new rows cannot be identified, so
    resuming the stream raises an error.
    """
    spark = folder.spark
    source = get_table_location(spark, data_dir, table_name)
    if not source.is_folder():
        source_df = read_table(spark, data_dir, table_name).select(*columns)
        source = _split_into_files(
            source, source_df, folder / "input" / table_name, num_batches
        )
    # One of the files is usually the _SUCCESS marker.
    files_per_batch = min(
        _MAX_FILES_PER_BATCH, max(1, math.ceil((source.file_count() - 1) / num_batches))
    )
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip files much older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(source.path).select(*columns)


def process_available(writer: DataStreamWriter, checkpoint: Location) -> None:
    """Resume from the checkpoint, process all available data and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _split_into_files(
    source: Location, df: DataFrame, target: Location, num_batches: int
) -> Location:
    metadata_file = target.parent / f"{target.name}.json"
    file_stats = source.size_and_time()
    if not target.exists():
        metadata_file.write_json(file_stats)
        write_table(
            df.repartition(
                num_batches * math.ceil(file_stats[0] / num_batches / _BYTES_PER_FILE)
            ),
            target,
        )
    elif metadata_file.read_json() != file_stats:
        raise RuntimeError(
            f"{source.path} has changed since this stream began. Start again with a new output folder, or deliver the "
            "table as a folder to which files are only added."
        )
    return target
