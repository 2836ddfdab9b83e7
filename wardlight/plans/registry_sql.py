"""DuckDB SQL equivalents of the registry jobs."""

from wardlight.plans.evaluation_sql import build_metrics_sql
from wardlight.plans.preparation_sql import CHRONOLOGICAL_SPLIT
from wardlight.plans.scoring_sql import (
    BUNDLE_TERMS,
    LINEAR_SCORE,
    LINEAR_TERMS,
    build_standardised_sql,
)
from wardlight.plans.shared_sql import parse_number_sql

PROMOTION_DECISIONS = f"""
WITH versions AS (
    SELECT *, version::HUGEINT AS number, coalesce({parse_number_sql("tags['pr_auc']")}, run_metrics['pr_auc']) AS metric
    FROM model_versions
),
names AS (
    SELECT model_name, arg_max(version, number) AS candidate, coalesce(
        arg_max(version, number) FILTER (alias = 'champion'), arg_max(version, number) FILTER (stage = 'Production')
    ) AS incumbent
    FROM versions GROUP BY ALL
)
SELECT n.model_name, candidate, incumbent, c.metric AS candidate_metric, i.metric AS incumbent_metric,
    CASE WHEN candidate = incumbent THEN 'already_champion' WHEN c.metric IS NULL THEN 'no_metric'
        WHEN incumbent IS NULL OR c.metric > coalesce(i.metric, 0) THEN 'promote' ELSE 'keep' END AS decision,
    if(decision = 'promote', candidate, incumbent) AS champion
FROM names n JOIN versions c ON c.model_name = n.model_name AND c.version = candidate
LEFT JOIN versions i ON i.model_name = n.model_name AND i.version = incumbent
"""

_VERSION_SCORES = f"""
SELECT version AS model, 'all' AS split, stay_id, label, {LINEAR_SCORE} AS score
FROM ({build_standardised_sql(f"{BUNDLE_TERMS} WHERE model_name = 'risk_linear'")}) GROUP BY version, stay_id, label
"""

VERSION_BACKTEST = f"""
SELECT *, coalesce(pr_auc > max(pr_auc) FILTER (is_champion) OVER (), false) AS beats_champion
FROM (
    SELECT model AS version, n, positives, auc_roc, pr_auc, brier, n_alerts,
        model IN (SELECT version FROM ({LINEAR_TERMS})) AS is_champion
    FROM ({build_metrics_sql(_VERSION_SCORES)})
    JOIN (SELECT model, count(*) FILTER (score >= 0.2) AS n_alerts FROM ({_VERSION_SCORES}) GROUP BY ALL) USING (model)
)
"""

CHAMPION_TEST_SCORES = f"""
SELECT stay_id, label, version AS model_version, {LINEAR_SCORE} AS pred_proba
FROM ({build_standardised_sql(LINEAR_TERMS)}) JOIN ({CHRONOLOGICAL_SPLIT}) USING (stay_id, label)
WHERE split = 'test' GROUP BY ALL
"""

COEFFICIENTS = f"""
SELECT model_name, version, position, feature, mean, scale, weight, bias,
    1 / (1 + exp(-bias - sum(weight * (0 - mean) / if(scale = 0, 1, scale)) OVER bundle)) AS zero_score
FROM ({BUNDLE_TERMS})
WINDOW bundle AS (PARTITION BY model_name, version)
QUALIFY bool_and(feature IS NOT NULL AND mean + scale + weight + bias IS NOT NULL) OVER bundle
"""
