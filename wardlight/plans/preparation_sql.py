"""DuckDB SQL equivalents of the splitting and preprocessing jobs."""

from wardlight.clinical import FEATURES
from wardlight.plans.cohort_sql import SPLIT_BY_TIME
from wardlight.plans.shared_sql import FEATURE_VALUES, FEATURE_LIST_AGG, unpivot_sql

CHRONOLOGICAL_SPLIT = (
    f"SELECT stay_id, intime, label, {SPLIT_BY_TIME} FROM stay_features"
)

IMPUTED_FEATURES = f"""
SELECT stay_id, label, split, {FEATURE_LIST_AGG}
FROM (
    SELECT * REPLACE (coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value)
    FROM ({FEATURE_VALUES}) JOIN ({CHRONOLOGICAL_SPLIT}) USING (stay_id, label)
)
GROUP BY ALL
"""

_ENGINEERED_COLUMNS = [
    name for name in FEATURES if not name.startswith(("temp_c_", "gcs_"))
]
_ENGINEERED_COLUMNS += ["admit_hour", "admit_weekday", "admit_month", "gcs_total_mean"]

_ENGINEERED_VALUES = f"""
SELECT stay_id, label, split, {unpivot_sql(_ENGINEERED_COLUMNS)}
FROM (
    SELECT * REPLACE (
        ln(1 + if(pre_icu_hours < 0, 0, pre_icu_hours)) AS pre_icu_hours,
        ln(1 + if(los_days < 0, 0, los_days)) AS los_days,
        ln(1 + if(capped_rate < 0, 0, capped_rate)) AS vaso_max_rate
    )
    FROM (
        SELECT *, hour(intime) AS admit_hour, isodow(intime) - 1 AS admit_weekday, month(intime) AS admit_month,
            gcs_motor_mean + gcs_verb_mean + gcs_eye_mean AS gcs_total_mean,
            quantile_cont(vaso_max_rate, 0.99) FILTER (split = 'train') OVER () AS cap,
            if(vaso_max_rate > cap, cap, vaso_max_rate) AS capped_rate
        FROM (SELECT *, {SPLIT_BY_TIME} FROM stay_features)
    )
)
"""

ENGINEERED_FEATURES = f"SELECT stay_id, label, split, {FEATURE_LIST_AGG} FROM ({_ENGINEERED_VALUES}) GROUP BY ALL"

_PREPROCESSING_CTES = f"""
WITH engineered AS MATERIALIZED ({_ENGINEERED_VALUES}),
kinds AS (
    SELECT feature, any_value(position) AS column_order, count(value) AS n_values,
        CASE WHEN suffix(feature, '_was_missing') THEN 'indicator'
            WHEN feature IN ('pre_icu_hours', 'los_days', 'vaso_max_rate') THEN 'skewed'
            WHEN bool_and(value IN (0, 1)) AND count(DISTINCT value) = 2 THEN 'binary'
            ELSE 'continuous' END AS kind,
        CASE kind WHEN 'indicator' THEN NULL WHEN 'binary' THEN (avg(value) > 0.5)::INT ELSE median(value) END AS fill
    FROM engineered WHERE split = 'train' GROUP BY feature
),
grouped AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position(['continuous', 'skewed', 'binary', 'indicator'], kind), column_order
    )::INT - 1 AS position
    FROM kinds
),
filled AS (
    SELECT stay_id, split, label, feature, kind, grouped.position, fill, coalesce(value, fill) AS value
    FROM engineered JOIN grouped USING (feature) WHERE n_values > 0
),
fitted AS (
    SELECT feature, kind, position, fill,
        CASE WHEN kind IN ('binary', 'indicator') THEN 0 WHEN min(value) = max(value) THEN min(value)
            ELSE avg(value) END AS mean,
        if(kind IN ('binary', 'indicator') OR min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM filled WHERE split = 'train' GROUP BY feature, kind, position, fill
),
prepared AS MATERIALIZED (
    SELECT stay_id, feature, position, split, label, (value - mean) / scale AS value
    FROM filled JOIN fitted USING (feature, position)
),
spreads AS (SELECT feature, position, var_pop(value) AS variance FROM prepared WHERE split = 'train' GROUP BY ALL),
varied AS (SELECT * FROM prepared JOIN spreads USING (feature, position) WHERE split = 'train' AND variance > 0.01),
repeats AS (
    SELECT feature, arg_min(partner, partner_position) AS partner, arg_min(r, partner_position) AS r
    FROM (
        SELECT b.feature, a.feature AS partner, a.position AS partner_position, corr(a.value, b.value) AS r
        FROM varied a JOIN varied b ON a.stay_id = b.stay_id AND a.position < b.position GROUP BY ALL
    )
    WHERE abs(r) > 0.95 GROUP BY ALL
),
selection AS (
    SELECT feature, position, variance,
        CASE WHEN variance <= 0.01 THEN 'low_variance' WHEN partner IS NULL THEN 'kept' ELSE 'correlated' END AS status,
        partner, r
    FROM spreads LEFT JOIN repeats USING (feature)
),
kept AS (SELECT * FROM prepared WHERE feature IN (SELECT feature FROM selection WHERE status = 'kept'))
"""

COLUMN_GROUPS = (
    f"{_PREPROCESSING_CTES} SELECT feature, kind, position, n_values FROM grouped"
)
FITTED_SCALING = f"{_PREPROCESSING_CTES} SELECT * FROM fitted"
FEATURE_SELECTION = f"{_PREPROCESSING_CTES} SELECT * FROM selection"
PREPARED_VALUES = (
    f"{_PREPROCESSING_CTES} SELECT stay_id, feature, split, label, value FROM kept"
)

PREPROCESSING_SANITY = f"""{_PREPROCESSING_CTES}
SELECT split, count(DISTINCT stay_id) AS n_stays, count(DISTINCT stay_id) FILTER (label = 1) AS positives,
    n_stays - positives AS negatives, count(DISTINCT feature)::INT AS n_features,
    count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing, round(avg(value), 6) AS mean,
    round(stddev_pop(value), 6) AS std
FROM kept GROUP BY split
"""

MINORITY_NEIGHBOURS = f"""{_PREPROCESSING_CTES},
train AS (SELECT stay_id, label, list(value ORDER BY position) AS point FROM kept WHERE split = 'train' GROUP BY ALL),
points AS (SELECT * FROM train WHERE label = (SELECT (avg(label) <= 0.5)::INT FROM train))
SELECT stay_id, row_number() OVER (PARTITION BY stay_id ORDER BY distance, neighbour_id)::INT AS place, neighbour_id,
    distance
FROM (
    SELECT a.stay_id, b.stay_id AS neighbour_id, list_distance(a.point, b.point) AS distance
    FROM points a JOIN points b ON a.stay_id <> b.stay_id
)
QUALIFY place <= 5
"""
