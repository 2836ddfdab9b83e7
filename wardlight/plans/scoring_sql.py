"""DuckDB SQL equivalents of the scoring and explanation jobs."""

from wardlight.clinical import REQUEST_RANGES
from wardlight.plans.cohort_sql import MATRIX_VALUES
from wardlight.plans.shared_sql import FEATURE_VALUES, risk_level_sql, parse_number_sql

BUNDLE_TERMS = """
SELECT model_name, version, bias, unnest(range(len(names)))::INT AS position, unnest(names) AS feature,
    unnest(means) AS mean, unnest(scales) AS scale, unnest(weights) AS weight
FROM (
    SELECT model_name, version, try_cast(doc -> '$.model.bias' AS DOUBLE) AS bias,
        try_cast(doc -> '$.feature_names' AS VARCHAR[]) AS names,
        try_cast(doc -> '$.standardizer.mean' AS DOUBLE[]) AS means,
        try_cast(doc -> '$.standardizer.scale' AS DOUBLE[]) AS scales,
        try_cast(doc -> '$.model.weights' AS DOUBLE[]) AS weights
    FROM (SELECT *, try_cast(artifact AS JSON) AS doc FROM model_versions)
)
"""

_CHAMPIONS = """
SELECT * FROM model_versions QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY alias IS NOT DISTINCT FROM 'champion' DESC, version::HUGEINT DESC
) = 1
"""
_CHAMPION_TERMS = f"SELECT * FROM ({BUNDLE_TERMS}) SEMI JOIN ({_CHAMPIONS}) USING (model_name, version)"
LINEAR_TERMS = f"{_CHAMPION_TERMS} WHERE model_name = 'risk_linear'"

_STANDARDISED = "coalesce((value - mean) / if(scale = 0, 1, scale), 0)"
LINEAR_SCORE = "1 / (1 + exp(-(any_value(bias) + sum(weight * z ORDER BY position))))"
_DIRECTION = "if(contribution > 0, '↑ risk', '↓ risk')"


def build_standardised_sql(terms_sql: str, values_sql: str = FEATURE_VALUES) -> str:
    """Build SQL that joins long-format feature values to a bundle's terms and adds the standardised value ``z``."""
    return f"SELECT stay_id, label, value, t.*, {_STANDARDISED} AS z FROM ({values_sql}) JOIN ({terms_sql}) t USING (feature)"


COHORT_SCORES = f"""
SELECT stay_id, label, version AS model_version, {LINEAR_SCORE} AS risk_score, {risk_level_sql("risk_score")} AS risk_level,
    risk_score >= 0.2 AS alert, (count(*) - count(value))::INT AS n_defaulted
FROM ({build_standardised_sql(LINEAR_TERMS, MATRIX_VALUES)}) GROUP BY stay_id, label, version
"""

REQUEST_RESPONSES = f"""
WITH terms AS (
    SELECT *, {_STANDARDISED} AS z, weight * z AS contribution
    FROM (
        SELECT call_id, t.*, features[feature] AS text, {parse_number_sql("text")} AS value
        FROM service_calls JOIN ({LINEAR_TERMS}) t ON features IS NOT NULL
    )
),
scored AS (
    SELECT call_id, version, {LINEAR_SCORE} AS score,
        string_agg(feature, ', ' ORDER BY position) FILTER (text IS NOT NULL AND value IS NULL) AS faulty,
        list(
            struct_pack(feature, contribution := round(contribution, 4), direction := {_DIRECTION})
            ORDER BY abs(contribution) DESC, position
        )[1:3] AS top_features
    FROM terms GROUP BY call_id, version
)
SELECT c.call_id, stay_ref, ok.call_id IS NULL AS failed,
    if(features IS NULL, 'The request has no features', 'Not a finite number: ' || s.faulty) AS error,
    ok.version AS model_version, round(ok.score, 4) AS risk_score, {risk_level_sql("ok.score")} AS risk_level,
    ok.score >= 0.2 AS alert, ok.top_features
FROM service_calls c LEFT JOIN scored s ON s.call_id = c.call_id
LEFT JOIN scored ok ON ok.call_id = c.call_id AND ok.faulty IS NULL
"""

_NUMBER_TYPES = "['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL']"

PREDICTION_LOG = f"""
SELECT call_id, ts, try_cast(doc ->> 'ts' AS DOUBLE) AS logged_at, doc ->> 'risk_level' AS risk_level,
    try_cast(doc ->> 'risk_score' AS DOUBLE) AS risk_score,
    try_cast(doc -> 'feature_vector' AS DOUBLE[]) AS feature_vector
FROM (SELECT call_id, ts, try_cast(log_line AS JSON) AS doc FROM service_calls)
WHERE json_type(doc) = 'OBJECT'
    AND coalesce(json_type(doc, 'ts'), 'NULL') IN {_NUMBER_TYPES}
    AND coalesce(json_type(doc, 'risk_score'), 'NULL') IN {_NUMBER_TYPES}
    AND coalesce(json_type(doc, 'risk_level'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(doc, 'feature_vector'), 'NULL') IN ('ARRAY', 'NULL')
    AND list_has_all({_NUMBER_TYPES}, json_type(doc, '$.feature_vector[*]'))
"""

USABLE_VECTORS = f"""
SELECT * FROM ({PREDICTION_LOG})
WHERE len(feature_vector) = (SELECT count(*) FROM ({LINEAR_TERMS})) AND len(feature_vector) = list_count(feature_vector)
"""
VECTOR_UNNEST_COLUMNS = (
    "unnest(range(len(feature_vector))) AS position, unnest(feature_vector) AS z"
)

PREPARED_VECTOR_SCORES = f"""
SELECT call_id, score IS NULL AS failed, round(score, 4) AS risk_score, {risk_level_sql("score")} AS risk_level,
    score >= 0.2 AS alert, logged.risk_level AS logged_level,
    if(failed, NULL, {risk_level_sql("score")} IS DISTINCT FROM logged.risk_level) AS level_changed
FROM ({PREDICTION_LOG}) logged LEFT JOIN (
    SELECT call_id, {LINEAR_SCORE} AS score
    FROM (SELECT call_id, {VECTOR_UNNEST_COLUMNS} FROM ({USABLE_VECTORS})) JOIN ({LINEAR_TERMS}) USING (position) GROUP BY ALL
) USING (call_id)
"""

TREE_SCORES = f"""
WITH RECURSIVE stays AS MATERIALIZED ({build_standardised_sql(f"{_CHAMPION_TERMS} WHERE model_name = 'risk_trees'")}),
trees AS (
    SELECT unnest(range(len(docs))) AS tree, unnest(docs) AS doc
    FROM (SELECT artifact -> '$.model.trees[*]' AS docs FROM ({_CHAMPIONS}) WHERE model_name = 'risk_trees')
),
nodes AS MATERIALIZED (
    SELECT tree, unnest(range(json_array_length(doc, 'feature')::BIGINT))::INT AS node,
        unnest((doc -> 'feature')::INT[]) AS position, unnest((doc -> 'threshold')::DOUBLE[]) AS threshold,
        unnest((doc -> 'left')::INT[]) AS left_child, unnest((doc -> 'right')::INT[]) AS right_child,
        unnest((doc -> 'value')::DOUBLE[]) AS output
    FROM trees
),
walk AS (
    SELECT stay_id, unnest((SELECT list(tree) FROM trees)) AS tree, 0 AS node FROM stay_features
    UNION ALL
    SELECT stay_id, tree, if(z <= threshold, left_child, right_child)
    FROM walk JOIN nodes USING (tree, node) JOIN stays USING (stay_id, position)
)
SELECT stay_id, version AS model_version, bias + total AS margin, 1 / (1 + exp(-margin)) AS risk_score,
    {risk_level_sql("risk_score")} AS risk_level, risk_score >= 0.2 AS alert
FROM (SELECT stay_id, sum(output) AS total FROM walk JOIN nodes USING (tree, node) WHERE position = -1 GROUP BY ALL)
JOIN (SELECT DISTINCT stay_id, version, bias FROM stays) USING (stay_id)
"""

_RANKED_CONTRIBUTIONS = f"""
SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY abs(contribution) DESC, position)::INT AS place,
    max(abs(contribution)) OVER (PARTITION BY stay_id) AS largest
FROM (
    SELECT *, weight * (z - avg(z) OVER (PARTITION BY position)) AS contribution FROM ({build_standardised_sql(LINEAR_TERMS)})
)
"""

LINEAR_CONTRIBUTIONS = f"""
SELECT stay_id, place, feature, contribution, {_DIRECTION} AS direction,
    if(largest = 0, 0, round(100 * abs(contribution) / largest))::INT AS share
FROM ({_RANKED_CONTRIBUTIONS}) WHERE place <= 10
"""

GLOBAL_IMPORTANCE = f"""
SELECT feature, weight, avg(abs(contribution)) AS mean_abs_contribution, count(*) FILTER (place = 1) AS n_top,
    row_number() OVER (ORDER BY abs(weight) DESC, position)::INT AS weight_place,
    row_number() OVER (ORDER BY avg(abs(contribution)) DESC, position)::INT AS contribution_place
FROM ({_RANKED_CONTRIBUTIONS}) GROUP BY feature, weight, position
"""

_RANGES = ", ".join(
    str((feature, *bounds)) for feature, bounds in REQUEST_RANGES.items()
)

RANGE_VIOLATIONS = f"""
SELECT call_id, feature, raw_value,
    CASE WHEN number IS NULL THEN 'not_a_number' WHEN number < low THEN 'below' ELSE 'above' END AS problem
FROM (
    SELECT *, {parse_number_sql("raw_value")} AS number
    FROM (
        SELECT call_id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS raw_value
        FROM service_calls
    )
) JOIN (VALUES {_RANGES}) AS ranges (feature, low, high) USING (feature)
WHERE raw_value IS NOT NULL AND (number IS NULL OR number NOT BETWEEN low AND high)
"""

REQUEST_TIME_FEATURES = """
SELECT call_id,
    try_strptime(trim(features['intime']), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) AS intime,
    hour(intime)::INT AS admit_hour, (isodow(intime) - 1)::INT AS admit_weekday, month(intime)::INT AS admit_month,
    isodow(intime) >= 6 AS is_weekend, hour(intime) NOT BETWEEN 7 AND 22 AS is_night
FROM service_calls
"""
