"""DuckDB SQL reference queries for the evaluation jobs."""

from wardlight.plans.shared_sql import safe_divide_sql

_SCORES = "SELECT model, split, label, risk_score AS score FROM model_scores WHERE label + risk_score IS NOT NULL"

_CONFUSION = """
count(*) FILTER (score >= threshold AND label = 1) AS tp, count(*) FILTER (score >= threshold AND label = 0) AS fp,
count(*) FILTER (score < threshold AND label = 0) AS tn, count(*) FILTER (score < threshold AND label = 1) AS fn
"""
_RATIOS = f"""
{safe_divide_sql("tp", "tp + fn")} AS recall, {safe_divide_sql("tp", "tp + fp")} AS precision,
{safe_divide_sql("2 * precision * recall", "precision + recall")} AS f1, {safe_divide_sql("tn", "tn + fp")} AS specificity
"""


def build_metrics_sql(scores_sql: str) -> str:
    """Build a query for metrics per ``model`` and ``split``, computing ROC AUC from the rank sum of the positives."""
    return f"""
    WITH ranked AS (
        SELECT *, sum(label) OVER same_group AS all_positives, sum(label) OVER from_top AS found,
            count(*) OVER from_top AS called, (rank() OVER from_bottom + count(*) OVER from_bottom) / 2 AS mid_rank
        FROM ({scores_sql})
        WINDOW same_group AS (PARTITION BY model, split), from_top AS (PARTITION BY model, split ORDER BY score DESC),
            from_bottom AS (PARTITION BY model, split ORDER BY score)
    ),
    cut AS (
        SELECT *, coalesce(
            max(score) FILTER (label = 1 AND 5 * found >= 4 * all_positives) OVER (PARTITION BY model, split), 0.5
        ) AS threshold
        FROM ranked
    )
    SELECT model, split, count(*) AS n, count(*) FILTER (label = 1) AS positives,
        (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc_roc,
        avg(found / called) FILTER (label = 1) AS pr_auc, avg((score - label) ** 2) AS brier, threshold,
        {_CONFUSION}, {_RATIOS}
    FROM cut GROUP BY model, split, threshold
    """


MODEL_METRICS = build_metrics_sql(_SCORES)

_CURVE = f"""
SELECT DISTINCT model, split, score AS threshold, sum(label) OVER from_top::BIGINT AS tp,
    sum(1 - label) OVER from_top::BIGINT AS fp, sum(label) OVER same_group AS positives,
    sum(1 - label) OVER same_group AS negatives
FROM ({_SCORES})
WINDOW same_group AS (PARTITION BY model, split), from_top AS (PARTITION BY model, split ORDER BY score DESC)
"""

ROC_POINTS = f"""
SELECT model, split, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM ({_CURVE})
"""

THRESHOLD_SWEEP = f"""
SELECT *, threshold IS NOT DISTINCT FROM max(threshold) FILTER (recall >= 0.8) OVER (PARTITION BY model, split)
    AS is_chosen
FROM (
    SELECT model, split, threshold, tp + fp AS n_alerts, tp / n_alerts AS precision,
        {safe_divide_sql("tp", "positives")} AS recall, {safe_divide_sql("2 * precision * recall", "precision + recall")} AS f1,
        positives / (positives + negatives) AS prevalence
    FROM ({_CURVE})
)
"""

_WITH_VALIDATION_THRESHOLD = f"""
SELECT s.*, coalesce(v.threshold, 0.5) AS threshold, coalesce(v.positives, 0) = 0 AS is_fallback
FROM ({_SCORES}) s LEFT JOIN ({MODEL_METRICS}) v ON v.model = s.model AND v.split = 'validation'
"""

VALIDATION_THRESHOLD_METRICS = f"""
SELECT model, threshold, is_fallback, {_CONFUSION}, {_RATIOS}, (tp + tn) / count(*) AS accuracy,
    recall >= 0.8 AS meets_target
FROM ({_WITH_VALIDATION_THRESHOLD}) WHERE split = 'test' GROUP BY model, threshold, is_fallback
"""

CALIBRATION_BINS = f"""
SELECT model, split, len([edge FOR edge IN range(1, 10) IF score > edge / 10])::INT AS bin, count(*) AS n,
    avg(score) AS mean_pred, avg(label) AS mean_true
FROM ({_SCORES}) GROUP BY ALL
"""

METRICS_DOCUMENT = f"""
WITH bands AS (
    SELECT model, split, bin, count(*) FILTER (inside) AS n, avg(score) FILTER (inside) AS mean_pred,
        avg(label) FILTER (inside) AS mean_true
    FROM (
        SELECT *, score >= bin / 10 AND (score < (bin + 1) / 10 OR bin = 9) AS inside
        FROM (SELECT *, unnest(range(10)) AS bin FROM ({_SCORES}))
    )
    GROUP BY ALL
),
curves AS (
    SELECT model, split,
        list(struct_pack(bin_start := bin / 10, bin_end := (bin + 1) / 10, n, mean_pred, mean_true) ORDER BY bin)
        AS calibration_curve
    FROM bands GROUP BY ALL
),
ratios AS (
    SELECT model, split, threshold, {_CONFUSION}, {_RATIOS}, (tp + tn) / count(*) AS accuracy
    FROM ({_WITH_VALIDATION_THRESHOLD}) GROUP BY model, split, threshold
)
SELECT model, split, r.threshold, auc_roc AS auroc, pr_auc AS auprc, brier, r.precision, r.recall, r.specificity,
    accuracy, r.f1, calibration_curve
FROM ratios r JOIN curves USING (model, split) JOIN ({MODEL_METRICS}) USING (model, split)
"""

DECISION_CURVE = f"""
SELECT model, step, threshold, tp, fp, tp / n - odds * fp / n AS net_benefit, p - odds * (1 - p) AS treat_all,
    0::DOUBLE AS treat_none
FROM (
    SELECT model, step, threshold, {_CONFUSION}, count(*) AS n, avg(label) AS p,
        threshold / (1 - threshold + 1e-9) AS odds
    FROM (
        SELECT *, if(step = 199, 0.5, 0.01::DOUBLE + step * (0.49::DOUBLE / 199)) AS threshold
        FROM (SELECT *, unnest(range(200))::INT AS step FROM ({_SCORES}) WHERE split = 'test')
    )
    GROUP BY model, step, threshold
)
"""

MODEL_LEADERBOARD = f"""
WITH measures AS (
    SELECT model, unnest(['auc_roc', 'pr_auc', 'recall', 'precision', 'f1', 'brier', 'fp']) AS measure,
        unnest([auc_roc, pr_auc, recall, precision, f1, brier, fp]) AS value
    FROM ({MODEL_METRICS}) WHERE split = 'test'
),
placed AS (
    SELECT model, measure, replace(lower(model), ' ', '_') || '_' || measure AS flat_key, value,
        if(value IS NULL, NULL, rank() OVER (
            PARTITION BY measure ORDER BY round(value, 4) * if(measure IN ('brier', 'fp'), 1, -1) NULLS LAST
        ))::INT AS place
    FROM measures
)
SELECT *, model IS NOT DISTINCT FROM min(model) FILTER (measure = 'pr_auc' AND place = 1) OVER () AS is_best FROM placed
"""

ALERT_CONFUSION = f"""
SELECT model, split, {_CONFUSION}, tp / (tp + fp + 1e-9) AS precision, tp / (tp + fn + 1e-9) AS recall,
    2 * precision * recall / (precision + recall + 1e-9) AS f1, (tp + tn) / (count(*) + 1e-9) AS accuracy
FROM (SELECT *, 0.2::DOUBLE AS threshold FROM ({_SCORES})) GROUP BY model, split
"""
