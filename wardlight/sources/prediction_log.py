"""Write, parse and apply retention to the JSON Lines prediction log."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.sqltext import constant
from wardlight.functions.strict_json import is_absent, is_text, with_json_object
from wardlight.functions.times import epoch_seconds, instant_to_ntz
from wardlight.sources.outputs import VersionedTable
from wardlight.sources.storage import Location, materialize
from wardlight.sources.tables import create_local_df

PREDICTION_LOG = "prediction_log"
MAX_LOG_ROWS = 10_000
LOG_LINE_COLUMNS = ("call_id", "ts", "log_line")
ENTRY_SCHEMA = (
    "call_id bigint, ts timestamp_ntz, logged_at double, risk_level string, risk_score double, "
    "feature_vector array<double>"
)
_LOG_LINE_SCHEMA = (
    "ts double, risk_level variant, risk_score double, feature_vector array<double>"
)
_LOGGED_DECIMALS = 5
# The end of the year 9999, in Unix epoch seconds.
_MAX_EPOCH_SECONDS = 253_402_300_799
_RETAINED_VERSIONS = 2
# Other programs also append to the log files, which invalidates the checksums Spark stores alongside local files.
_NO_LOCAL_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def build_log_records(responses_df: DataFrame) -> DataFrame:
    """Build a log record for each successful response. Each row becomes one line when written as JSON."""
    ts = epoch_seconds(F.col("ts")).alias("ts")
    score = F.round("score", _LOGGED_DECIMALS).alias("risk_score")
    return responses_df.filter(~F.col("failed")).select(
        "call_id", ts, "risk_level", score, "feature_vector"
    )


def read_log_files(folder: Location) -> DataFrame:
    """Read JSON Lines logs, skipping blank, malformed or incomplete lines. A missing folder yields no rows."""
    if folder.exists():
        lines_df = folder.spark.read.options(**_NO_LOCAL_CHECKSUM_OPTIONS).text(
            folder.path
        )
    else:
        lines_df = create_local_df(folder.spark, [], "value string")
    parsed_df = with_json_object(
        lines_df, "value", f"call_id bigint, {_LOG_LINE_SCHEMA}", "entry"
    ).select("entry.*")
    valid_df = parsed_df.filter(
        is_text(F.col("risk_level")) & F.col("ts").between(0, _MAX_EPOCH_SECONDS)
    )
    ts = instant_to_ntz(
        F.timestamp_micros(F.round(F.col("ts") * 1e6).try_cast("bigint"))
    )
    risk_level = F.col("risk_level").cast("string")
    return valid_df.select(
        "call_id", ts.alias("ts"), risk_level, "risk_score", "feature_vector"
    ).dropna()


def append_to_log(responses_df: DataFrame, folder: Location) -> None:
    """Append successful responses whose ``call_id`` is not yet in the log, so reruns are idempotent."""
    records_df = build_log_records(responses_df)
    if folder.exists():
        records_df = records_df.join(read_log_files(folder), "call_id", "left_anti")
    records_df.write.mode("append").json(folder.path)


def parse_log(lines_df: DataFrame) -> DataFrame:
    """Parse rows of ``call_id``, ``ts`` and ``log_line`` into typed entries, dropping blank or malformed lines."""
    risk_level = F.col("entry.risk_level")
    return (
        with_json_object(lines_df, "log_line", _LOG_LINE_SCHEMA, "entry")
        .filter(
            F.col("entry").isNotNull() & (is_absent(risk_level) | is_text(risk_level))
        )
        .select(
            "call_id",
            "ts",
            F.col("entry.ts").alias("logged_at"),
            risk_level.cast("string").alias("risk_level"),
            "entry.risk_score",
            "entry.feature_vector",
        )
    )


def get_latest_entries(df: DataFrame, rows: int) -> DataFrame:
    """Return the latest ``rows`` entries by ``ts``, breaking ties by highest ``call_id``.

    The cutoff is computed from those two columns alone, with a top-N per partition merged in a single task.
    The full entries are only filtered, which lets the scan skip older files.
    """
    ts, call_id = F.col("ts"), F.col("call_id")
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    keys_df = (
        df.select(ts, call_id)
        .repartition(num_partitions, call_id)
        .orderBy(ts.desc(), call_id.desc())
    )
    cutoff = keys_df.limit(rows).agg(F.min(F.struct(ts, call_id))).first()[0]
    if cutoff is None:
        return df.limit(0)
    return df.filter(
        (ts >= constant(cutoff.ts))
        & ((ts > constant(cutoff.ts)) | (call_id >= cutoff.call_id))
    )


def parse_latest_entries(
    lines_df: DataFrame,
    rows: int,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return materialized entries that include the latest ``rows`` entries passing ``filter_fn``.

    Only the tail of the log is parsed if it contains enough matching entries.
    """
    tail_df = get_latest_entries(lines_df, 2 * rows)
    recent_df = materialize(filter_fn(parse_log(tail_df)))
    if recent_df.count() >= rows or tail_df.count() < 2 * rows:
        return recent_df
    return materialize(get_latest_entries(filter_fn(parse_log(lines_df)), rows))


class RollingLog:
    """A persistent log that retains only the latest entries, regardless of append order."""

    def __init__(self, folder: Location, rows: int = MAX_LOG_ROWS):
        self.table = VersionedTable(folder, ENTRY_SCHEMA, _RETAINED_VERSIONS)
        self.rows = rows

    def read(self) -> DataFrame:
        """Return the retained entries."""
        stored_df = self.table.read()
        return (
            create_local_df(self.table.folder.spark, [], ENTRY_SCHEMA)
            if stored_df is None
            else stored_df
        )

    def append(self, entries_df: DataFrame) -> DataFrame:
        """Append entries not already in the log, trim it and return the retained entries.

        ``entries_df`` must be materialized and unique on ``call_id``.
        """
        retained_df = self.read()
        # Safe to broadcast: at most ``rows`` IDs are retained.
        new_df = entries_df.join(
            F.broadcast(retained_df.select("call_id")), "call_id", "left_anti"
        )
        return self.table.write(
            get_latest_entries(retained_df.unionByName(new_df), self.rows).hint(
                "rebalance"
            )
        )
