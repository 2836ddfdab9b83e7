"""Feature drift between training and serving data, measured by the population stability index (PSI)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.sqltext import array_sql, constant_element_at, constant_sql
from wardlight.operators.binning import equal_width_edges, with_bin
from wardlight.operators.scoring import is_valid_vector
from wardlight.sources.tables import create_local_df

BINS = 10
WARNING_PSI = 0.10
DRIFT_PSI = 0.25
MIN_LIVE_ROWS = 50
LIVE_ROWS = 2000
PSI_DECIMALS = 5
# Pads the training range at both ends, and replaces the zero proportion of an empty bin.
_EPSILON = 1e-8


@dataclass(frozen=True)
class Baseline:
    """Reference distribution of the training data. ``table`` has one row per feature, with its bin edges and counts."""

    features: Sequence[str]
    rows: int
    table: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Baseline":
        """Build per-feature histograms from the ``standardised`` training vectors in two scans."""
        spark = train.sparkSession
        values = train.select(
            F.posexplode_outer("standardised").alias("position", "value")
        )
        ranges = (
            values.groupBy("position").agg(F.min("value"), F.max("value")).collect()
        )
        edges = {
            position: equal_width_edges(low - _EPSILON, high + _EPSILON, BINS)
            for position, low, high in ranges
        }
        histograms = _bin_counts(
            values,
            create_local_df(spark, edges.items(), "position int, edges array<double>"),
        ).collect()
        rows = [(row.position, edges[row.position], row.counts) for row in histograms]
        table = create_local_df(
            spark,
            rows,
            "position int, edges array<double>, expected_counts array<bigint>",
        )
        return cls(features, max((row.n for row in histograms), default=0), table)

    def stability(self, live: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute ``live_rows``, ``psi`` and ``status`` per group and feature from valid log entries.

        ``psi`` is null for groups with fewer than ``MIN_LIVE_ROWS`` rows.
        """
        values = live.select(
            *group_cols, F.posexplode_outer("feature_vector").alias("position", "value")
        )
        counts = _bin_counts(values, self.table.select("position", "edges"), group_cols)
        actual = _share_sql("seen", "n")
        expected = _share_sql("expected", str(self.rows))
        terms = f"zip_with(counts, expected_counts, (seen, expected) -> ({actual} - {expected}) * ln({actual} / {expected}))"
        psi_expr = F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
        psi = F.col("psi")
        status = (
            F.when(psi.isNull(), "insufficient_data")
            .when(psi < WARNING_PSI, "stable")
            .when(psi < DRIFT_PSI, "warning")
            .otherwise("drift")
        )
        return (
            counts.join(F.broadcast(self.table), "position")
            .withColumn("psi", F.when(F.col("n") >= MIN_LIVE_ROWS, psi_expr))
            .select(
                *group_cols,
                "position",
                constant_element_at(self.features).alias("feature"),
                F.col("n").alias("live_rows"),
                F.round(psi, PSI_DECIMALS).alias("psi"),
                status.alias("status"),
            )
        )

    def daily_stability(self, entries: DataFrame) -> DataFrame:
        """Compute ``stability`` per calendar day. ``place`` ranks each day's features by descending PSI."""
        valid_entries = usable_entries(entries, len(self.features))
        daily_psi = self.stability(
            valid_entries.withColumn("day", F.col("ts").cast("date")), ["day"]
        )
        rank = F.row_number().over(
            Window.partitionBy("day").orderBy(F.desc("psi"), "position")
        )
        return daily_psi.withColumn(
            "place", F.when(F.col("psi").isNotNull(), rank)
        ).drop("position")

    def report(self, live: DataFrame) -> dict:
        """Build a drift report from valid log entries, with an overall status and features sorted by descending PSI."""
        psi_rows = self.stability(live).filter(F.col("psi").isNotNull()).collect()
        ranked_rows = sorted(psi_rows, key=lambda row: (-row.psi, row.position))
        drifted, warned = (
            [row.feature for row in ranked_rows if row.status == level]
            for level in ("drift", "warning")
        )
        if not self.rows:
            status = "error"
        elif not psi_rows:
            status = "insufficient_data"
        else:
            status = "drift" if drifted else "warning" if warned else "ok"
        return {
            "status": status,
            "live_rows": ranked_rows[0].live_rows if psi_rows else 0,
            "reference_rows": self.rows,
            "max_psi": ranked_rows[0].psi if psi_rows else 0.0,
            "drifted_features": drifted,
            "warning_features": warned,
            "features": [
                {"feature": row.feature, "psi": row.psi, "status": row.status}
                for row in ranked_rows
            ],
        }


def usable_entries(entries: DataFrame, width: int) -> DataFrame:
    """Filter to log entries whose ``feature_vector`` is valid for a baseline with ``width`` features."""
    return entries.filter(is_valid_vector(F.col("feature_vector"), width))


def needs_retraining(status: str) -> bool:
    """Return whether to retrain: on drift, or as a precaution when no report is available."""
    return status in ("drift", "unknown")


def _bin_counts(
    values: DataFrame, edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's total ``n`` and per-bin ``counts``. Out-of-range values count only towards ``n``."""
    counts = F.expr(
        array_sql(f"count_if(bin = {bin_index})" for bin_index in range(BINS))
    )
    binned = with_bin(values.join(F.broadcast(edges), "position"), BINS)
    return binned.groupBy(*group_cols, "position").agg(
        F.count("*").alias("n"), counts.alias("counts")
    )


def _share_sql(count: str, total: str) -> str:
    return f"if({count} = 0, {constant_sql(_EPSILON)}, {count} / {total})"
