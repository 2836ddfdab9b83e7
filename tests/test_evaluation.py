import json

import numpy as np
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    reference_average_precision,
    collect_by_key,
    make_df,
    read_json,
    collect_rows,
    reference_roc_auc,
    run_sql,
    read_text_lines,
)
from wardlight.operators.evaluation import (
    approx_ranking_curve,
    curve_metrics,
    ranking_metrics,
)
from wardlight.plans import evaluation, evaluation_sql


@pytest.fixture(scope="module")
def awkward_scores(tmp_path_factory):
    scores_by_group = {
        ("Perfect One", "test"): [(1, 1.0), (1, 0.9), (0, 0.1), (0, 0.0)],
        ("Also Perfect", "test"): [(1, 0.3), (0, 0.2), (None, 0.9), (0, None)],
        ("Also Perfect", "validation"): [(0, 0.4)],
        ("reversed", "test"): [(1, 0.0), (0, 1.0)],
        ("constant", "test"): [(1, 0.5), (0, 0.5), (0, 0.5), (0, 0.5)],
        ("one class", "test"): [(0, 0.5), (0, 0.005)],
        ("one class", "train"): [(1, 0.7), (1, 0.7)],
        ("edges", "validation"): [(1, i / 10) for i in range(1, 6)],
        ("edges", "test"): [(i % 2, i / 10) for i in range(11)]
        + [(1, 0.01 + 57 * (0.49 / 199))],
        ("unusable", "test"): [(None, None)],
    }
    folder = tmp_path_factory.mktemp("scores")
    for (model, split), scores in scores_by_group.items():
        base_row = {"stay_id": 1, "model": model, "split": split}
        add_rows(
            folder,
            "model_scores",
            (
                {**base_row, "label": label, "risk_score": score}
                for label, score in scores
            ),
        )
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (evaluation.model_metrics, evaluation_sql.MODEL_METRICS),
        (evaluation.roc_points, evaluation_sql.ROC_POINTS),
        (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
        (evaluation.calibration_bins, evaluation_sql.CALIBRATION_BINS),
        (evaluation.decision_curve, evaluation_sql.DECISION_CURVE),
        (
            evaluation.validation_threshold_metrics,
            evaluation_sql.VALIDATION_THRESHOLD_METRICS,
        ),
        (evaluation.metrics_document, evaluation_sql.METRICS_DOCUMENT),
        (evaluation.model_leaderboard, evaluation_sql.MODEL_LEADERBOARD),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_on_edge_case_scores(
    spark, like_a_cluster, awkward_scores, job, sql
):
    assert_same_rows(
        collect_rows(job(spark, awkward_scores)), run_sql(sql, awkward_scores)
    )


def test_metrics_for_degenerate_models(spark, awkward_scores):
    metrics = collect_by_key(
        evaluation.model_metrics(spark, awkward_scores), "model", "split"
    )
    actual = {
        key: [row[name] for name in ("auc_roc", "pr_auc", "threshold", "tp", "fp")]
        for key, row in metrics.items()
    }
    assert actual["Perfect One", "test"] == [1, 1, 0.9, 2, 0]
    assert actual["reversed", "test"] == [0, 0.5, 0, 1, 1]
    assert actual["constant", "test"] == [0.5, 0.25, 0.5, 1, 3]
    assert actual["one class", "test"] == [None, None, 0.5, 0, 1]
    assert actual["edges", "validation"] == [None, 1, 0.2, 4, 0]
    assert ("unusable", "test") not in actual


def test_ranking_metrics_match_brute_force_reference(spark, like_a_cluster):
    rng = np.random.default_rng(0)
    labels = (rng.random(1500) < 0.2).astype(int).tolist()
    scores = np.round(rng.random(1500) * 0.7 + 0.2 * np.array(labels), 2).tolist()
    (actual,) = collect_rows(
        ranking_metrics(
            make_df(spark, zip(labels, scores), "label int, score double"), []
        )
    )
    assert actual["auc_roc"] == pytest.approx(reference_roc_auc(labels, scores))
    assert actual["pr_auc"] == pytest.approx(
        reference_average_precision(labels, scores)
    )


def assert_metrics_close(estimates, exact):
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert (estimate["n"], estimate["positives"]) == (
            exact[key]["n"],
            exact[key]["positives"],
        )
        assert estimate["auc_roc"] == pytest.approx(exact[key]["auc_roc"], abs=0.001)
        assert estimate["pr_auc"] == pytest.approx(exact[key]["pr_auc"], abs=0.005)


def test_approx_metrics_are_accurate_on_stored_scores(spark, data_dir, awkward_scores):
    for folder in (data_dir, awkward_scores):
        jobs = (evaluation.ranking_metrics_approx, evaluation.model_metrics)
        assert_metrics_close(
            *(collect_by_key(job(spark, folder), "model", "split") for job in jobs)
        )


def test_approx_metrics_are_accurate_on_concentrated_scores(spark):
    scores_df = (
        spark.range(0, 120_000, numPartitions=6)
        .selectExpr(
            "int(id % 3 = 0) AS label",
            "pmod(xxhash64(id), 1000000) / 1.3e6 + if(id % 3 = 0, 0.2, 0) AS x",
        )
        .selectExpr(
            "label",
            "stack(3, 'near zero', pow(x, 40), 'narrow', 0.5 + x / 1e9, 'tied', least(x, 0.3))",
        )
        .toDF("label", "model", "score")
    )
    estimates = collect_by_key(
        curve_metrics(approx_ranking_curve(scores_df, ["model"]), ["model"]), "model"
    )
    assert_metrics_close(
        estimates, collect_by_key(ranking_metrics(scores_df, ["model"]), "model")
    )
    for model, positive_scores in (
        scores_df.where("label = 1").toArrow().to_pandas().groupby("model")["score"]
    ):
        assert (positive_scores >= estimates[model]["threshold"]).mean() >= 0.8
        assert (positive_scores > estimates[model]["threshold"]).mean() <= 0.81


def test_writes_leaderboard_and_metrics_files(spark, awkward_scores, tmp_path):
    leaderboard = collect_rows(
        evaluation.model_leaderboard(
            spark, awkward_scores, output_dir=str(tmp_path / "board")
        )
    )
    assert {row["model"] for row in leaderboard if row["is_best"]} == {"Also Perfect"}
    flat_metrics = read_json(tmp_path / "board" / "metrics.json")
    assert (
        flat_metrics["perfect_one_brier"],
        flat_metrics["one_class_pr_auc"],
        len(flat_metrics),
    ) == (0.005, None, len(leaderboard))
    assert (
        read_text_lines(tmp_path / "board" / "comparison.csv")[0]
        == "model,auc_roc,pr_auc,recall,precision,f1,brier,fp"
    )

    evaluation.metrics_document(spark, awkward_scores, output_dir=str(tmp_path))
    documents = {
        entry["model"]: entry["splits"]
        for entry in map(json.loads, read_text_lines(tmp_path / "metrics.json"))
    }
    assert {
        split: metrics["threshold"] for split, metrics in documents["edges"].items()
    } == {"test": 0.2, "validation": 0.2}
    assert [
        score_bin["n"] for score_bin in documents["edges"]["test"]["calibration_curve"]
    ] == [1, 2, 1, 1, 1, 1, 1, 1, 1, 2]
