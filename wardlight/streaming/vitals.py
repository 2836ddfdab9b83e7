"""Incremental vital-sign statistics over streams of stays and readings that may arrive in any order.

A stream-stream join without a watermark would keep every reading in state indefinitely and send all readings of a
monitored stay to one task. Instead, each reading is merged into its stay's moments as soon as the stay is known, and
only readings that arrive before their stay are buffered.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import vitals
from wardlight.operators.cohort import StudyDesign
from wardlight.operators.joins import join_lookup
from wardlight.session import run_concurrently
from wardlight.sources.storage import materialize, resolve_job_folder
from wardlight.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available,
    stream_table,
)
from wardlight.streaming.tables import (
    MAX_PARTS,
    AppendOnlyTable,
    BucketSpec,
    UpsertTable,
)


def stream_vital_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    observation_hours: float = StudyDesign.observation_hours,
    most_parts: int = MAX_PARTS,
    buckets: int = 8,
) -> DataFrame:
    """Incrementally update the eight statistics of each stay's vital signs over its observation window.

    State is bucketed by stay, and each batch reads only the buckets for its own stays. Before the first run, set
    ``buckets`` to several times the typical number of stays per batch.
    """
    folder = resolve_job_folder(spark, "stream_vital_summary", output_dir)
    obs_end = StudyDesign(observation_hours).window_bounds()["obs_end"]
    stays = stream_table(
        folder, data_dir, "icustays", ["stay_id", "intime"], batches
    ).withColumn("obs_end", obs_end)
    chart_events = stream_table(
        folder,
        data_dir,
        "chartevents",
        ["stay_id", "itemid", "charttime", "valuenum"],
        batches,
    )
    readings = vitals.clean_readings(chart_events)

    bucket_spec = BucketSpec("stay_id", buckets)
    known_stays = AppendOnlyTable(
        folder / "stays", stays.schema, most_parts, bucket_spec
    )
    early_readings = AppendOnlyTable(
        folder / "early_readings", readings.schema, most_parts, bucket_spec
    )
    moment_schema = vitals.compute_reading_moments(readings).schema
    moments = UpsertTable(
        folder / "moments", moment_schema, ["stay_id", "vital"], most_parts, bucket_spec
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_stays = batch_df.filter("is_stay").select(*stays.columns)
        new_readings = batch_df.filter("NOT is_stay").select(*readings.columns)
        lookups = (
            partial(bucket_spec.touched_by, df) for df in (new_stays, new_readings)
        )
        stay_buckets, reading_buckets, _ = run_concurrently(
            spark, [*lookups, partial(known_stays.append, new_stays, batch_id)]
        )
        stay_lookup = known_stays.read(batch_id + 1, reading_buckets)

        def buffer_early_readings() -> None:
            arrived_stays = known_stays.read(
                batch_id + 1, early_readings.due_for_rewrite(batch_id)
            )
            drop_matched = partial(
                join_lookup, lookup=arrived_stays, keys=["stay_id"], how="left_anti"
            )
            unmatched_readings = join_lookup(
                new_readings, stay_lookup, ["stay_id"], "left_anti"
            )
            early_readings.append(unmatched_readings, batch_id, drop_matched)

        def update_moments() -> None:
            matched_new = join_lookup(new_readings, stay_lookup, ["stay_id"])
            # Each stay arrives once, so each buffered reading is matched in exactly one batch.
            matched_buffered = join_lookup(
                early_readings.read(batch_id, stay_buckets), new_stays, ["stay_id"]
            )
            window_readings = matched_new.unionByName(matched_buffered).filter(
                "charttime BETWEEN intime AND obs_end"
            )
            new_moments = materialize(vitals.compute_reading_moments(window_readings))
            moments.upsert(
                vitals.merge_moments(
                    new_moments, moments.rows_for(new_moments, before=batch_id)
                ),
                batch_id,
            )

        run_concurrently(spark, [buffer_early_readings, update_moments])

    combined_stream = stays.withColumn("is_stay", F.lit(True)).unionByName(
        readings.withColumn("is_stay", F.lit(False)), allowMissingColumns=True
    )
    process_available(
        combined_stream.writeStream.foreachBatch(process_batch), folder / "checkpoint"
    )
    return vitals.summarise_moments(moments.read())
