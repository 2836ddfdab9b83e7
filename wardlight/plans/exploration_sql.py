"""DuckDB SQL equivalents of the data profiling jobs."""

from wardlight.clinical import FEATURES
from wardlight.plans.preparation_sql import CHRONOLOGICAL_SPLIT
from wardlight.plans.shared_sql import FEATURE_VALUES, unpivot_sql

_LABEL_AND_FEATURES = (
    f"SELECT stay_id, {unpivot_sql(['label', *FEATURES])} FROM stay_features"
)

FEATURE_SUMMARY = f"""
SELECT feature AS column_name, count(value) AS n, count(*) - n AS n_missing, count(DISTINCT value) AS n_distinct,
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
    median(value) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM ({_LABEL_AND_FEATURES}) GROUP BY feature
"""

MISSINGNESS = """
SELECT column_name, total - filled AS missing_count, 100 * missing_count / nullif(total, 0) AS missing_pct,
    row_number() OVER (ORDER BY filled, column_name)::INT AS place, coalesce(missing_pct >= 90, false) AS is_sparse
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM stay_features)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE total)))
"""

MISSINGNESS_CORRELATION = f"""
WITH partly_filled AS (
    SELECT stay_id, feature, (value IS NULL)::INT AS missing FROM ({FEATURE_VALUES})
    QUALIFY avg(missing) OVER (PARTITION BY feature) NOT IN (0, 1)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, sum(a.missing * b.missing)::BIGINT AS both_missing,
    round(corr(a.missing, b.missing), 6) AS r
FROM partly_filled a JOIN partly_filled b ON a.stay_id = b.stay_id AND a.feature < b.feature GROUP BY ALL
"""

CATEGORY_COUNTS = """
SELECT column_name, value, n, n / sum(n) OVER same_column AS share, count(value) OVER same_column AS n_distinct,
    value IS NOT NULL AND row_number() OVER (same_column ORDER BY value IS NULL, n DESC, value) = 1 AS is_top
FROM (
    SELECT 'gender' AS column_name, gender AS value, count(*) AS n FROM patients GROUP BY ALL
    UNION ALL SELECT 'admission_type', admission_type, count(*) FROM admissions GROUP BY ALL
    UNION ALL SELECT 'race', race, count(*) FROM admissions GROUP BY ALL
    UNION ALL SELECT 'first_careunit', first_careunit, count(*) FROM icustays GROUP BY ALL
)
WINDOW same_column AS (PARTITION BY column_name)
"""

LABEL_CANDIDATES = f"""
SELECT feature AS column_name, value, count(*) AS n, count(value) OVER (PARTITION BY feature) AS n_distinct,
    lower(feature) IN ('target', 'label', 'outcome', 'event', 'deteriorated') AS named_like_label
FROM ({_LABEL_AND_FEATURES}) GROUP BY feature, value QUALIFY n_distinct BETWEEN 1 AND 5
"""

FEATURE_HISTOGRAMS = f"""
WITH filled AS (SELECT * FROM ({FEATURE_VALUES}) WHERE value IS NOT NULL),
ranges AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM filled GROUP BY feature
),
bins AS (
    SELECT feature, bin, lo + bin * ((hi - lo) / 40) AS bin_start,
        if(bin = 39, hi, lo + (bin + 1) * ((hi - lo) / 40)) AS bin_end
    FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges)
)
SELECT feature, bin, bin_start, bin_end, count(*) FILTER (value >= bin_start AND (value < bin_end OR bin = 39)) AS n
FROM bins JOIN filled USING (feature) GROUP BY feature, bin, bin_start, bin_end
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({_LABEL_AND_FEATURES}),
pairs AS MATERIALIZED (
    SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS n,
        nullif(round(corr(a.value, b.value), 6), 'NaN'::DOUBLE) AS r
    FROM cells a JOIN cells b ON a.stay_id = b.stay_id AND a.feature < b.feature GROUP BY ALL
),
strongest AS (
    SELECT name FROM (SELECT unnest([column_a, column_b]) AS name, r FROM pairs)
    GROUP BY name ORDER BY round(sum(abs(coalesce(r, 0))), 6) DESC, name LIMIT 25
)
SELECT *, column_a IN (FROM strongest) AND column_b IN (FROM strongest) AS in_top_25 FROM pairs
"""

LEAKAGE_AUDIT = f"""
SELECT feature, feature ILIKE '%los%' AND feature ILIKE '%day%' AS stay_length_name,
    regexp_matches(feature, 'future|after|next|post|until', 'i') AS future_name,
    regexp_matches(feature, '_(max|min|mean)|(max|min|mean)_', 'i') AS aggregate_name,
    count(DISTINCT value) AS n_distinct, n_distinct = 1 AS is_constant,
    count(*) FILTER (value = label) AS n_equal_label, n_equal_label = count(*) AS equals_label
FROM ({FEATURE_VALUES}) GROUP BY feature
"""

EXPLORATORY_FEATURES = """
SELECT stay_id, coalesce(s.lab_lactate, median(s.lab_lactate) OVER ()) AS lab_lactate,
    coalesce(s.lab_bilirubin, median(s.lab_bilirubin) OVER ()) AS lab_bilirubin,
    coalesce(s.lab_pao2, median(s.lab_pao2) OVER ()) AS lab_pao2, s.lab_lactate IS NULL AS lab_lactate_was_missing,
    s.lab_bilirubin IS NULL AS lab_bilirubin_was_missing, s.lab_pao2 IS NULL AS lab_pao2_was_missing,
    if(pre_icu_hours <= -1, NULL, ln(1 + coalesce(pre_icu_hours, 0))) AS pre_icu_hours_log1p,
    if(los_days <= -1, NULL, ln(1 + coalesce(los_days, 0))) AS los_days_log1p,
    ln(1 + abs(coalesce(vaso_max_rate, 0))) AS vaso_max_rate_log1p, isodow(intime) >= 6 AS is_weekend,
    hour(intime) NOT BETWEEN 7 AND 22 AS is_night,
    coalesce(list_sum([gcs_eye_first, gcs_verb_first, gcs_motor_first]), 0) AS gcs_total_first,
    list_avg([gcs_eye_mean, gcs_verb_mean, gcs_motor_mean]) AS gcs_component_mean
FROM stay_features s
"""

CLASS_BALANCE = f"""
SELECT name AS split, count(stay_id) AS n, count(*) FILTER (label = 1) AS positives, n - positives AS negatives,
    positives / nullif(n, 0) AS prevalence, n / nullif(2 * positives, 0) AS weight_positive,
    n / nullif(2 * negatives, 0) AS weight_negative, negatives / nullif(positives, 0) AS imbalance,
    [f FOR f IN {list(FEATURES)} IF regexp_matches(f, 'vaso|intub|dialysis|death|vent|peep|fio2', 'i')]
        AS suspect_features
FROM (SELECT unnest(['train', 'validation', 'test', 'all']) AS name)
LEFT JOIN ({CHRONOLOGICAL_SPLIT}) stays ON name IN (stays.split, 'all') GROUP BY name
"""
