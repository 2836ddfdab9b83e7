"""DuckDB SQL equivalents of the monitoring jobs."""

from wardlight.plans.preparation_sql import CHRONOLOGICAL_SPLIT
from wardlight.plans.scoring_sql import (
    LINEAR_TERMS,
    USABLE_VECTORS,
    VECTOR_UNNEST_COLUMNS,
    build_standardised_sql,
)
from wardlight.plans.shared_sql import risk_level_sql

SERVED_CALLS = f"""
SELECT * REPLACE (coalesce(model_version, 'None') AS model_version), {risk_level_sql("served_score")} AS risk_level
FROM service_calls WHERE served_score IS NOT NULL
"""

RISK_DISTRIBUTION = f"""
SELECT model_version, level AS risk_level, count(*) FILTER (risk_level = level) AS n, n / count(*) AS share,
    avg(served_score) FILTER (risk_level = level) AS mean_score,
    (sum(count(*) FILTER (risk_level = level)) OVER (PARTITION BY level))::BIGINT AS level_total
FROM (SELECT *, unnest(['HIGH', 'MEDIUM', 'LOW']) AS level FROM ({SERVED_CALLS})) GROUP BY model_version, level
"""

BUCKETS = """
SELECT measure, unnest(range(len(bounds)))::INT AS bucket, unnest(bounds)::DOUBLE AS upper_bound
FROM (
    VALUES ('latency', [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, NULL]),
        ('score', [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 1, NULL])
) AS measures (measure, bounds)
"""

HISTOGRAM_VALUES = f"""
SELECT ts, 'latency' AS measure, latency_s AS value FROM ({SERVED_CALLS}) WHERE latency_s IS NOT NULL
UNION ALL SELECT ts, 'score', served_score FROM ({SERVED_CALLS})
"""

BUCKET_HISTOGRAMS = f"""
SELECT measure, bucket, upper_bound, count(value) FILTER (upper_bound IS NULL OR value <= upper_bound) AS n,
    coalesce(sum(value), 0) AS value_sum
FROM ({BUCKETS}) LEFT JOIN ({HISTOGRAM_VALUES}) USING (measure) GROUP BY measure, bucket, upper_bound
"""

RUNNING_KPIS = f"""
SELECT call_id, client, ts, risk_level, count(*) OVER so_far AS n_calls,
    count(*) FILTER (risk_level = 'HIGH') OVER so_far AS n_high,
    count(*) FILTER (risk_level = 'MEDIUM') OVER so_far AS n_medium,
    count(*) FILTER (risk_level = 'LOW') OVER so_far AS n_low, avg(served_score) OVER so_far AS mean_score
FROM ({SERVED_CALLS}) WINDOW so_far AS (PARTITION BY client ORDER BY ts, call_id)
"""

_TRAIN_STAY_IDS = f"SELECT stay_id FROM ({CHRONOLOGICAL_SPLIT}) WHERE split = 'train'"
LIVE_VECTORS = (
    f"SELECT * FROM ({USABLE_VECTORS}) ORDER BY ts DESC, call_id DESC LIMIT 2000"
)


def build_psi_sql(vectors_sql: str, day_expr: str) -> str:
    """Build a query for the population stability index (PSI) of logged vectors, grouped by feature and ``day_expr``."""
    bin_fraction_expr = "count(*) FILTER (z >= bin_start AND (z < bin_end OR (bin = 9 AND z = bin_end))) / count(*)"
    return f"""
    WITH train AS (SELECT * FROM ({build_standardised_sql(LINEAR_TERMS)}) SEMI JOIN ({_TRAIN_STAY_IDS}) USING (stay_id)),
    ranges AS (SELECT position, feature, min(z) - 1e-8 AS lo, max(z) + 1e-8 AS hi FROM train GROUP BY ALL),
    bins AS (
        SELECT position, feature, bin, lo + bin * ((hi - lo) / 10) AS bin_start,
            if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS bin_end
        FROM (SELECT *, unnest(range(10)) AS bin FROM ranges)
    ),
    trained AS (
        SELECT position, bin, coalesce(nullif({bin_fraction_expr}, 0), 1e-8) AS expected
        FROM bins JOIN train USING (position) GROUP BY position, bin
    ),
    served AS (
        SELECT day, position, feature, bin, count(*) AS live_rows, coalesce(nullif({bin_fraction_expr}, 0), 1e-8) AS seen
        FROM bins JOIN (SELECT {day_expr} AS day, {VECTOR_UNNEST_COLUMNS} FROM ({vectors_sql})) USING (position)
        GROUP BY day, position, feature, bin
    )
    SELECT day, position, feature, live_rows,
        if(live_rows < 50, NULL, sum((seen - expected) * ln(seen / expected))) AS unrounded, round(unrounded, 5) AS psi,
        CASE WHEN unrounded < 0.1 THEN 'stable' WHEN unrounded < 0.25 THEN 'warning' WHEN unrounded >= 0.25 THEN 'drift'
            ELSE 'insufficient_data' END AS status
    FROM served JOIN trained USING (position, bin) GROUP BY day, position, feature, live_rows
    """


LIVE_PSI = f"SELECT * FROM ({build_psi_sql(LIVE_VECTORS, '0')}) WHERE psi IS NOT NULL"
FEATURE_DRIFT = f"SELECT feature, psi, status FROM ({LIVE_PSI})"

DAILY_FEATURE_DRIFT = f"""
SELECT day, feature, live_rows, psi, status,
    if(psi IS NULL, NULL, row_number() OVER (PARTITION BY day ORDER BY psi DESC, position))::INT AS place
FROM ({build_psi_sql(USABLE_VECTORS, "ts::DATE")})
"""

DRIFT_REPORT = f"""
SELECT CASE WHEN reference_rows = 0 THEN 'error' WHEN live_rows = 0 THEN 'insufficient_data'
    WHEN len(drifted_features) > 0 THEN 'drift' WHEN len(warning_features) > 0 THEN 'warning' ELSE 'ok' END AS status, *
FROM (
    SELECT coalesce(max(live_rows), 0) AS live_rows, (SELECT count(*) FROM ({_TRAIN_STAY_IDS})) AS reference_rows,
        coalesce(max(psi), 0) AS max_psi,
        coalesce(list(feature ORDER BY psi DESC, position) FILTER (status = 'drift'), []) AS drifted_features,
        coalesce(list(feature ORDER BY psi DESC, position) FILTER (status = 'warning'), []) AS warning_features
    FROM ({LIVE_PSI})
)
"""
