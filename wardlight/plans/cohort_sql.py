"""DuckDB SQL reference queries for the cohort and feature jobs, using the default study design."""

from wardlight import clinical
from wardlight.plans.shared_sql import FEATURE_LIST_AGG, unpivot_sql

STAY_COHORT = """
SELECT stay_id, s.subject_id, s.hadm_id, intime, outtime, first_careunit, round(los, 4) AS los_days,
    anchor_age AS age, gender, dod, deathtime, admittime, admission_type, race, hospital_expire_flag,
    round(date_sub('minute', admittime, intime) / 60, 2) AS pre_icu_hours, intime + INTERVAL 24 HOUR AS obs_end,
    intime + INTERVAL 26 HOUR AS pred_start, intime + INTERVAL 50 HOUR AS pred_end
FROM icustays s JOIN patients p ON p.subject_id = s.subject_id JOIN admissions a ON a.hadm_id = s.hadm_id
WHERE los >= 1
"""

_VASOPRESSOR_DOSES = f"SELECT * FROM inputevents WHERE itemid IN {list(clinical.VASOPRESSOR_ITEMS)} AND amount > 0"
_VENTILATION_EVENTS = (
    f"SELECT * FROM procedureevents WHERE itemid IN {list(clinical.VENTILATION_ITEMS)}"
)
_DIALYSIS_EVENTS = (
    f"SELECT * FROM procedureevents WHERE itemid IN {list(clinical.DIALYSIS_ITEMS)}"
)

COHORT_LABELS = f"""
SELECT stay_id, hadm_id, intime, deathtime, vaso_start, intub_start, rrt_start,
    (len([t FOR t IN times IF t > pred_start AND t <= pred_end]) > 0)::INT AS label
FROM (
    SELECT *, [deathtime, vaso_start, intub_start, rrt_start] AS times
    FROM ({STAY_COHORT})
    LEFT JOIN (SELECT stay_id, min(starttime) AS vaso_start FROM ({_VASOPRESSOR_DOSES}) GROUP BY ALL) USING (stay_id)
    LEFT JOIN (SELECT stay_id, min(starttime) AS intub_start FROM ({_VENTILATION_EVENTS}) GROUP BY ALL) USING (stay_id)
    LEFT JOIN (SELECT stay_id, min(starttime) AS rrt_start FROM ({_DIALYSIS_EVENTS}) GROUP BY ALL) USING (stay_id)
)
WHERE len([t FOR t IN times IF t > intime AND t <= obs_end]) = 0
"""

COHORT_LABELS_ANY_EVENT = f"""
WITH cohort AS ({STAY_COHORT}),
events AS (
    SELECT stay_id, deathtime AS t FROM cohort
    UNION ALL SELECT stay_id, starttime FROM ({_VASOPRESSOR_DOSES})
    UNION ALL SELECT stay_id, starttime FROM ({_VENTILATION_EVENTS})
    UNION ALL SELECT stay_id, starttime FROM ({_DIALYSIS_EVENTS})
),
seen AS (
    SELECT stay_id, count(*) FILTER (t > intime AND t <= obs_end) > 0 AS early,
        min(t) FILTER (t > pred_start AND t <= pred_end) AS first_outcome
    FROM cohort JOIN events USING (stay_id) GROUP BY ALL
)
SELECT stay_id, CASE label WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' ELSE 'excluded' END AS status_first,
    CASE WHEN early THEN 'excluded' WHEN first_outcome IS NULL THEN 'negative' ELSE 'positive' END AS status_any,
    CASE WHEN NOT early THEN first_outcome END AS outcome_time, status_first <> status_any AS changed
FROM seen LEFT JOIN ({COHORT_LABELS}) USING (stay_id)
"""

COHORT_ATTRITION = f"""
WITH counted (step, stage, n_stays, n_patients) AS (
    SELECT 1, 'all_stays', count(*), count(DISTINCT subject_id) FROM icustays
    UNION ALL SELECT 2, 'linked', count(*), count(DISTINCT subject_id) FROM icustays
        SEMI JOIN patients USING (subject_id) SEMI JOIN admissions USING (hadm_id)
    UNION ALL SELECT 3, 'long_enough', count(*), count(DISTINCT subject_id) FROM ({STAY_COHORT})
    UNION ALL SELECT 4, 'event_free', count(*), count(DISTINCT subject_id)
        FROM icustays JOIN ({COHORT_LABELS}) USING (stay_id)
    UNION ALL SELECT 5, 'positive', count(*), count(DISTINCT subject_id)
        FROM icustays JOIN ({COHORT_LABELS}) USING (stay_id) WHERE label = 1
)
SELECT *, lag(n_stays) OVER steps - n_stays AS n_removed, n_stays / nullif(lag(n_stays) OVER steps, 0) AS share_kept
FROM counted WINDOW steps AS (ORDER BY step)
"""

_VITALS = ", ".join(
    str((item, name, *clinical.VITAL_BOUNDS[name]))
    for item, name in clinical.VITAL_ITEMS.items()
)

CLEAN_VITALS = f"""
SELECT stay_id, charttime, vital,
    least(greatest(if(itemid = 678, (valuenum - 32) * 5 / 9, valuenum), low::DOUBLE), high::DOUBLE) AS value
FROM chartevents JOIN (VALUES {_VITALS}) AS vitals (itemid, vital, low, high) USING (itemid)
WHERE valuenum IS NOT NULL
"""

VITAL_SUMMARY_ALL_STAYS = f"""
SELECT stay_id, vital, count(*) AS n_obs, avg(value) AS mean, min(value) AS min_value, max(value) AS max_value,
    stddev_samp(value) AS std, first(value ORDER BY charttime, value) AS first_reading,
    last(value ORDER BY charttime, value) AS last_reading, last_reading - first_reading AS delta
FROM ({CLEAN_VITALS}) JOIN icustays USING (stay_id)
WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOUR
GROUP BY stay_id, vital
"""

VITAL_SUMMARY = f"SELECT * FROM ({VITAL_SUMMARY_ALL_STAYS}) SEMI JOIN ({COHORT_LABELS}) USING (stay_id)"

_VITAL_VALUES = f"""
SELECT stay_id,
    vital || unnest(['_mean', '_min', '_max', '_std', '_first', '_last', '_delta', '_n_obs', '_was_missing'])
        AS feature,
    unnest([mean, min_value, max_value, std, first_reading, last_reading, delta, n_obs, (n_obs IS NULL)::INT]) AS value
FROM (SELECT stay_id, unnest({list(clinical.VITALS)}) AS vital FROM ({COHORT_LABELS}))
LEFT JOIN ({VITAL_SUMMARY}) USING (stay_id, vital)
"""
_POSITION = f"list_position({list(clinical.FEATURES)}, feature) AS position"

VITAL_FEATURES = f"SELECT stay_id, {FEATURE_LIST_AGG} FROM (SELECT *, {_POSITION} FROM ({_VITAL_VALUES})) GROUP BY ALL"

_LAB_RESULTS = f"""
SELECT * FROM labevents JOIN (VALUES {", ".join(map(str, clinical.LAB_ITEMS.items()))}) AS labs (itemid, lab)
USING (itemid) WHERE valuenum IS NOT NULL
"""

LATEST_LABS_PER_STAY = f"""
SELECT stay_id, lab, last(valuenum ORDER BY charttime, labevent_id) AS value, max(charttime) AS charttime,
    count(*) AS n_results
FROM ({STAY_COHORT}) JOIN ({_LAB_RESULTS}) USING (hadm_id) WHERE charttime BETWEEN intime AND obs_end GROUP BY ALL
"""

_LAB_COLUMNS = ", ".join(
    [
        f"max(valuenum) FILTER (lab = '{lab}') AS lab_{lab}"
        for lab in sorted(clinical.LABS)
    ]
    + [f"(lab_{lab} IS NULL)::INT AS lab_{lab}_was_missing" for lab in clinical.LABS]
)

LAB_FEATURES = f"""
SELECT stay_id, {_LAB_COLUMNS}
FROM ({COHORT_LABELS}) LEFT JOIN (
    SELECT hadm_id, lab, last(valuenum ORDER BY charttime, labevent_id) AS valuenum
    FROM ({COHORT_LABELS}) JOIN ({_LAB_RESULTS}) USING (hadm_id)
    WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOUR GROUP BY ALL
) USING (hadm_id)
GROUP BY stay_id
"""

FLUID_FEATURES = f"""
WITH stays AS ({COHORT_LABELS}),
intake AS (
    SELECT stay_id, sum(amount) AS total_input_ml FROM stays JOIN inputevents USING (stay_id)
    WHERE amountuom = 'mL' AND starttime BETWEEN intime AND intime + INTERVAL 24 HOUR GROUP BY ALL
),
urine AS (
    SELECT stay_id, sum(value) AS total_urine_ml, count(*) AS urine_n_obs FROM stays JOIN outputevents USING (stay_id)
    WHERE itemid IN {clinical.URINE_ITEMS} AND charttime BETWEEN intime AND intime + INTERVAL 24 HOUR GROUP BY ALL
)
SELECT stay_id, total_input_ml, total_urine_ml, urine_n_obs,
    coalesce(total_input_ml, 0) - coalesce(total_urine_ml, 0) AS fluid_balance_ml,
    total_urine_ml / 24 AS urine_rate_ml_hr, (fluid_balance_ml < 0)::INT AS fluid_negative_flag,
    coalesce(urine_rate_ml_hr < 35, false)::INT AS oliguria_flag
FROM stays LEFT JOIN intake USING (stay_id) LEFT JOIN urine USING (stay_id)
"""

VASOPRESSOR_FEATURES = f"""
SELECT s.stay_id, (count(d.stay_id) > 0)::INT AS vaso_flag, coalesce(max(rate), 0) AS vaso_max_rate
FROM ({COHORT_LABELS}) s
LEFT JOIN ({_VASOPRESSOR_DOSES}) d ON d.stay_id = s.stay_id AND starttime BETWEEN intime AND intime + INTERVAL 24 HOUR
GROUP BY ALL
"""

_UNIT_COLUMNS = ", ".join(
    f"(first_careunit IS NOT DISTINCT FROM '{unit}')::INT AS {flag}"
    for unit, flag in clinical.UNIT_FLAGS.items()
)

STATIC_FEATURES = f"""
SELECT stay_id, age, pre_icu_hours, los_days, (gender IS NOT DISTINCT FROM 'M')::INT AS gender_male,
    coalesce(admission_type ILIKE '%emergency%' OR admission_type ILIKE '%urgent%', false)::INT AS emergency_flag,
    {_UNIT_COLUMNS}
FROM ({STAY_COHORT}) SEMI JOIN ({COHORT_LABELS}) USING (stay_id)
"""

MATRIX_VALUES = f"""
SELECT stay_id, intime, label, {_POSITION}, feature, value
FROM (
    ({_VITAL_VALUES})
    UNION ALL BY NAME SELECT stay_id, {unpivot_sql(clinical.STATIC_FEATURES)} FROM ({STATIC_FEATURES})
    UNION ALL BY NAME SELECT stay_id, {unpivot_sql(clinical.LAB_FEATURES)} FROM ({LAB_FEATURES})
    UNION ALL BY NAME SELECT stay_id, {unpivot_sql(clinical.FLUID_FEATURES)} FROM ({FLUID_FEATURES})
    UNION ALL BY NAME SELECT stay_id, {unpivot_sql(clinical.VASOPRESSOR_FEATURES)} FROM ({VASOPRESSOR_FEATURES})
) JOIN ({COHORT_LABELS}) USING (stay_id)
"""

FEATURE_MATRIX = f"SELECT stay_id, intime, label, {FEATURE_LIST_AGG} FROM ({MATRIX_VALUES}) GROUP BY ALL"

SPLIT_BY_TIME = """
CASE WHEN row_number() OVER (ORDER BY intime, stay_id) <= floor(0.70::DOUBLE * count(*) OVER ()) THEN 'train'
    WHEN row_number() OVER (ORDER BY intime, stay_id) <= floor(0.85::DOUBLE * count(*) OVER ()) THEN 'validation'
    ELSE 'test' END AS split
"""

TRAINING_DATASET = f"""
SELECT stay_id, intime, label, split, {FEATURE_LIST_AGG}
FROM (
    SELECT * REPLACE (coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature)) AS value)
    FROM ({MATRIX_VALUES}) JOIN (SELECT stay_id, {SPLIT_BY_TIME} FROM ({COHORT_LABELS})) USING (stay_id)
)
GROUP BY ALL
"""

COHORT_IN_EVERY_FORMAT = (
    f"SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM ({STAY_COHORT})"
)
