"""Check every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from wardlight.plans import (
    cohort,
    cohort_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    monitoring,
    monitoring_sql,
    preparation,
    preparation_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
)
from wardlight.streaming import drift, results_sql, service, vitals

REFERENCE_SQL_BY_JOB = {
    cohort.stay_cohort: cohort_sql.STAY_COHORT,
    cohort.cohort_labels: cohort_sql.COHORT_LABELS,
    cohort.cohort_labels_any_event: cohort_sql.COHORT_LABELS_ANY_EVENT,
    cohort.cohort_attrition: cohort_sql.COHORT_ATTRITION,
    cohort.clean_vitals: cohort_sql.CLEAN_VITALS,
    cohort.vital_summary: cohort_sql.VITAL_SUMMARY,
    cohort.vital_features: cohort_sql.VITAL_FEATURES,
    cohort.lab_features: cohort_sql.LAB_FEATURES,
    cohort.latest_labs_per_stay: cohort_sql.LATEST_LABS_PER_STAY,
    cohort.fluid_features: cohort_sql.FLUID_FEATURES,
    cohort.vasopressor_features: cohort_sql.VASOPRESSOR_FEATURES,
    cohort.static_features: cohort_sql.STATIC_FEATURES,
    cohort.feature_matrix: cohort_sql.FEATURE_MATRIX,
    cohort.build_training_dataset: cohort_sql.TRAINING_DATASET,
    cohort.save_cohort_formats: cohort_sql.COHORT_IN_EVERY_FORMAT,
    exploration.explore_features: exploration_sql.FEATURE_SUMMARY,
    exploration.missingness_report: exploration_sql.MISSINGNESS,
    exploration.missingness_correlation: exploration_sql.MISSINGNESS_CORRELATION,
    exploration.category_counts: exploration_sql.CATEGORY_COUNTS,
    exploration.label_candidates: exploration_sql.LABEL_CANDIDATES,
    exploration.feature_histograms: exploration_sql.FEATURE_HISTOGRAMS,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.leakage_audit: exploration_sql.LEAKAGE_AUDIT,
    exploration.exploratory_features: exploration_sql.EXPLORATORY_FEATURES,
    exploration.audit_labels_and_features: exploration_sql.CLASS_BALANCE,
    preparation.chronological_split: preparation_sql.CHRONOLOGICAL_SPLIT,
    preparation.impute_train_medians: preparation_sql.IMPUTED_FEATURES,
    preparation.engineer_features: preparation_sql.ENGINEERED_FEATURES,
    preparation.column_groups: preparation_sql.COLUMN_GROUPS,
    preparation.fit_preprocessor: preparation_sql.FITTED_SCALING,
    preparation.select_features: preparation_sql.FEATURE_SELECTION,
    preparation.apply_preprocessor: preparation_sql.PREPARED_VALUES,
    preparation.preprocessing_sanity: preparation_sql.PREPROCESSING_SANITY,
    preparation.minority_neighbours: preparation_sql.MINORITY_NEIGHBOURS,
    evaluation.model_metrics: evaluation_sql.MODEL_METRICS,
    evaluation.roc_points: evaluation_sql.ROC_POINTS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.decision_curve: evaluation_sql.DECISION_CURVE,
    evaluation.validation_threshold_metrics: evaluation_sql.VALIDATION_THRESHOLD_METRICS,
    evaluation.metrics_document: evaluation_sql.METRICS_DOCUMENT,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    scoring.score_requests: scoring_sql.REQUEST_RESPONSES,
    scoring.score_prepared_vectors: scoring_sql.PREPARED_VECTOR_SCORES,
    scoring.score_tree_ensemble: scoring_sql.TREE_SCORES,
    scoring.score_cohort_from_events: scoring_sql.COHORT_SCORES,
    scoring.linear_contributions: scoring_sql.LINEAR_CONTRIBUTIONS,
    scoring.global_importance: scoring_sql.GLOBAL_IMPORTANCE,
    scoring.validate_request_ranges: scoring_sql.RANGE_VIOLATIONS,
    scoring.request_time_features: scoring_sql.REQUEST_TIME_FEATURES,
    monitoring.read_prediction_log: scoring_sql.PREDICTION_LOG,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.daily_feature_drift: monitoring_sql.DAILY_FEATURE_DRIFT,
    monitoring.drift_report: monitoring_sql.DRIFT_REPORT,
    monitoring.risk_distribution: monitoring_sql.RISK_DISTRIBUTION,
    monitoring.bucket_histograms: monitoring_sql.BUCKET_HISTOGRAMS,
    monitoring.running_kpis: monitoring_sql.RUNNING_KPIS,
    registry.promote_champion: registry_sql.PROMOTION_DECISIONS,
    registry.backtest_model_versions: registry_sql.VERSION_BACKTEST,
    registry.export_champion_scores: registry_sql.CHAMPION_TEST_SCORES,
    registry.build_dashboard_artifacts: registry_sql.COEFFICIENTS,
    service.stream_score_requests: results_sql.STREAMED_ANSWERS,
    service.stream_prediction_rate: results_sql.PREDICTION_RATE,
    service.stream_window_quantiles: results_sql.WINDOW_QUANTILES,
    service.stream_session_kpis: results_sql.SESSION_KPIS,
    service.stream_alert_confusion: evaluation_sql.ALERT_CONFUSION,
    drift.retain_prediction_log: results_sql.RETAINED_LOG,
    drift.stream_drift_monitor: results_sql.LAST_DRIFT_REPORT,
    vitals.stream_vital_summary: cohort_sql.VITAL_SUMMARY_ALL_STAYS,
}


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Map each selected job to a future of its rows. Jobs run concurrently because small tables leave most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(lambda job: collect_rows(job(spark, data_dir)), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running, data_dir, job):
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    assert expected
    assert_same_rows(running.pop(job).result(), expected)
