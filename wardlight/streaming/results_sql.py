"""DuckDB reference queries for the streaming jobs' results after all input is processed."""

from wardlight.plans.monitoring_sql import (
    BUCKETS,
    LIVE_PSI,
    LIVE_VECTORS,
    HISTOGRAM_VALUES,
    SERVED_CALLS,
)
from wardlight.plans.scoring_sql import PREDICTION_LOG, REQUEST_RESPONSES

STREAMED_ANSWERS = f"""
SELECT call_id, ts, a.stay_ref, failed, a.model_version, risk_score, risk_level, alert,
    top_features[1].feature AS top_feature
FROM ({REQUEST_RESPONSES}) a JOIN service_calls USING (call_id)
"""

PREDICTION_RATE = f"""
SELECT date_trunc('minute', ts) AS window_start, risk_level, model_version, count(*) AS n
FROM ({SERVED_CALLS}) GROUP BY ALL
"""

WINDOW_QUANTILES = f"""
WITH cumulative AS (
    SELECT window_start, measure, bucket, upper_bound, count(*) AS n,
        count(*) FILTER (upper_bound IS NULL OR value <= upper_bound) AS reached
    FROM (SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM ({HISTOGRAM_VALUES}))
    JOIN ({BUCKETS}) USING (measure) GROUP BY window_start, measure, bucket, upper_bound
),
steps AS (
    SELECT *, lag(reached, 1, 0) OVER buckets AS earlier, lag(upper_bound, 1, 0) OVER buckets AS lower_bound
    FROM cumulative WINDOW buckets AS (PARTITION BY window_start, measure ORDER BY bucket)
),
quantiles AS (
    SELECT *, coalesce(
        lower_bound + (upper_bound - lower_bound) * (q * n - earlier) / (reached - earlier), lower_bound
    ) AS quantile
    FROM (SELECT *, unnest([0.5, 0.95])::DOUBLE AS q FROM steps) WHERE earlier < q * n AND reached >= q * n
)
SELECT window_start, measure, n, arg_min(quantile, q) AS p50, arg_max(quantile, q) AS p95 FROM quantiles GROUP BY ALL
"""

SESSION_KPIS = f"""
SELECT client, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_calls,
    count(*) FILTER (risk_level = 'HIGH') AS n_high, count(*) FILTER (risk_level = 'MEDIUM') AS n_medium,
    count(*) FILTER (risk_level = 'LOW') AS n_low, avg(served_score) AS mean_score
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY client ORDER BY ts) AS session
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY client ORDER BY ts) + INTERVAL 30 MINUTE AS after_break
        FROM ({SERVED_CALLS})
    )
)
GROUP BY client, session
"""

RETAINED_LOG = (
    f"SELECT * FROM ({PREDICTION_LOG}) ORDER BY ts DESC, call_id DESC LIMIT 10000"
)

LAST_DRIFT_REPORT = f"""
SELECT feature, psi, status, live_rows, (SELECT max(ts) FROM ({LIVE_VECTORS})) AS latest_ts,
    bool_or(status = 'drift') OVER () AS retrain
FROM ({LIVE_PSI})
"""
