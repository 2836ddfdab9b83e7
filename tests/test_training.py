from collections import Counter
from dataclasses import asdict, replace
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_rows,
    timestamp_at,
    reference_average_precision,
    collect_by_key,
    read_json,
    collect_rows,
    reference_roc_auc,
    read_table_rows,
    read_text_lines,
    make_version_row,
)
from wardlight.clinical import FEATURES
from wardlight.functions.numbers import sigmoid, uniform
from wardlight.operators.scoring import margin
from wardlight.operators.training import Boosting, Forest, LearningSet
from wardlight.plans import preparation, training
from wardlight.plans.inputs import champion
from wardlight.plans.training import ComparisonConfig
from wardlight.sources.models import load_bundle, load_predictor
from wardlight.sources.storage import Location
from wardlight.sources.tables import read_table


def column(rows, name):
    return np.array([row[name] for row in rows])


def compute_test_auc(rows):
    test_rows = [row for row in rows if row["split"] == "test"]
    return reference_roc_auc(column(test_rows, "label"), column(test_rows, "score"))


def balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_logistic_newton(x, labels, weights, penalty):
    """Return the (coefficients, bias) minimising weighted log loss plus ``penalty / 2`` times the squared L2 norm."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weights * (p - labels)) + ridge @ beta
        beta -= np.linalg.solve(x.T * (weights * p * (1 - p)) @ x + ridge, gradient)
    return beta[:-1], beta[-1]


@pytest.fixture(scope="module")
def logistic(spark, data_dir, tmp_path_factory):
    """Train a logistic model and return its scores keyed by stay ID and its saved model directory."""
    output_dir = tmp_path_factory.mktemp("logistic")
    return collect_by_key(
        training.train_logistic(spark, data_dir, output_dir=str(output_dir)), "stay_id"
    ), str(output_dir / "model")


def test_logistic_scores_match_newton_reference(spark, data_dir, logistic):
    scores, model_dir = logistic
    preprocessor = load_predictor(Location(spark, model_dir)).preprocessor
    vectors = collect_by_key(
        preprocessor.transform(
            read_table(spark, data_dir, "stay_features"), ["stay_id"]
        ),
        "stay_id",
    )
    rows = list(scores.values())
    x = column(map(vectors.get, scores), "features")
    train_mask = column(rows, "split") == "train"
    labels = column(rows, "label")[train_mask]
    coefficients, bias = fit_logistic_newton(
        x[train_mask], labels, balanced_weights(labels), 1.0
    )
    assert column(rows, "score") == pytest.approx(
        1 / (1 + np.exp(-x @ coefficients - bias)), abs=0.005
    )
    assert compute_test_auc(rows) >= 0.6


def test_request_scores_match_training_scores(spark, data_dir, logistic, tmp_path):
    scores, model_dir = logistic
    stays = read_table_rows(data_dir, "stay_features")[:40]
    requests = {
        stay["stay_id"]: {
            name: str(value) for name, value in stay.items() if value is not None
        }
        for stay in stays
    }
    requests |= {1: {"age": "old"}, 2: {"temp_c_max": "not needed"}, 3: None}
    add_rows(
        tmp_path,
        "service_calls",
        (
            {"call_id": n, "ts": timestamp_at(), "features": payload}
            for n, payload in requests.items()
        ),
    )
    responses = collect_by_key(
        training.score_requests_trained(spark, str(tmp_path), model_dir=model_dir),
        "call_id",
    )
    assert [responses.pop(call_id)["failed"] for call_id in (1, 2, 3)] == [
        True,
        False,
        True,
    ]
    for stay_id, response in responses.items():
        assert response["risk_score"] == pytest.approx(
            scores[stay_id]["score"], abs=5e-5
        )
        assert len(response["top_features"]) == 3


def test_requests_accept_gcs_total_and_infer_missing_indicators(
    spark, data_dir, logistic, tmp_path
):
    gcs_components = {"gcs_eye_mean": "1", "gcs_verb_mean": "1", "gcs_motor_mean": "1"}
    payloads = [{"gcs_total_mean": total} for total in ("3", "15", "n/a")] + [
        gcs_components,
        {**gcs_components, "gcs_total_mean": "15"},
    ]
    payloads += [{}, {"lab_lactate_was_missing": "1"}, {"lab_lactate_was_missing": "0"}]
    payloads += [
        {"lab_lactate": "2"},
        {"lab_lactate": "2", "lab_lactate_was_missing": "0"},
    ]
    add_rows(
        tmp_path,
        "service_calls",
        (
            {"call_id": -n, "ts": timestamp_at(), "features": payload}
            for n, payload in enumerate(payloads, 1)
        ),
    )
    add_rows(tmp_path, "service_calls", read_table_rows(data_dir, "service_calls"))
    settings = {"output_dir": str(tmp_path), "model_dir": logistic[1]}
    responses = collect_by_key(
        training.score_requests_trained(spark, str(tmp_path), **settings), "call_id"
    )

    scores = [responses[-n]["risk_score"] for n in range(1, len(payloads) + 1)]
    (
        comatose,
        awake,
        invalid,
        from_components,
        from_both,
        empty,
        flagged,
        unflagged,
        measured,
        measured_and_unflagged,
    ) = scores
    assert comatose == from_components == from_both > awake and invalid is None
    assert empty == flagged != unflagged and measured == measured_and_unflagged
    n_scored = sum(not response["failed"] for response in responses.values())
    assert (
        len(read_text_lines(tmp_path / "prediction_log"))
        == n_scored
        > 0.9 * len(responses)
    )


def test_linear_bundle_minimises_objective_and_loads_from_registry(
    spark, data_dir, tmp_path
):
    terms = collect_rows(
        training.fit_linear_bundle(spark, data_dir, output_dir=str(tmp_path)).orderBy(
            "position"
        )
    )
    train_rows = collect_rows(
        preparation.impute_train_medians(spark, data_dir).filter("split = 'train'")
    )
    raw = np.array(
        [[entry["value"] or 0.0 for entry in row["features"]] for row in train_rows]
    )
    labels = column(train_rows, "label")
    is_constant = np.ptp(raw, axis=0) == 0
    assert column(terms, "mean") == pytest.approx(raw.mean(axis=0))
    assert column(terms, "scale") == pytest.approx(
        np.where(is_constant, 1, raw.std(axis=0))
    )
    assert is_constant.any() and not column(terms, "weight")[is_constant].any()

    x = (raw - column(terms, "mean")) / column(terms, "scale")
    sample_weights = balanced_weights(labels) / len(labels)

    def objective(weights, bias):
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (x @ weights + bias))
            + 0.001 / 2 * weights @ weights
        )

    assert terms[0]["objective"] == pytest.approx(
        objective(column(terms, "weight"), terms[0]["bias"]), rel=1e-8
    )
    assert terms[0]["objective"] <= 1.001 * objective(
        *fit_logistic_newton(x, labels, sample_weights, 0.001)
    )
    add_rows(
        tmp_path,
        "model_versions",
        [make_version_row("fresh", "1", (tmp_path / "model_bundle.json").read_text())],
    )
    loaded = champion(spark, str(tmp_path), "fresh")
    assert (tuple(loaded.features), loaded.weights) == (
        FEATURES,
        column(terms, "weight").tolist(),
    )


def test_forest_meets_minimum_test_auc_and_scores_match_after_reload(
    spark, data_dir, tmp_path
):
    scores = collect_by_key(
        training.train_random_forest(spark, data_dir, output_dir=str(tmp_path)),
        "stay_id",
    )
    assert compute_test_auc(scores.values()) >= 0.6
    loaded = load_predictor(Location(spark, str(tmp_path / "model")))
    assert (loaded.model.n_trees, loaded.model.settings) == (500, asdict(Forest()))
    for row in collect_rows(
        loaded.score_stays(read_table(spark, data_dir, "stay_features"), ["stay_id"])
    ):
        assert 0 <= row["score"] == pytest.approx(scores[row["stay_id"]]["score"])


def test_boosting_stops_early_and_converts_to_equivalent_bundle(
    spark, data_dir, tmp_path
):
    scores = collect_by_key(
        training.train_boosted_trees(spark, data_dir, output_dir=str(tmp_path)),
        "stay_id",
    )
    (n_trees,) = {row["n_trees"] for row in scores.values()}
    assert 10 < n_trees == read_json(tmp_path / "model" / "model.json")["n_trees"] < 500
    assert compute_test_auc(scores.values()) >= 0.6

    model_location = Location(spark, str(tmp_path / "model"))
    stays = load_predictor(model_location).preprocessor.transform(
        read_table(spark, data_dir, "stay_features"), ["stay_id"]
    )
    bundle_scores = stays.toDF("stay_id", "standardised").select(
        "stay_id", sigmoid(margin(load_bundle(model_location)))
    )
    assert dict(bundle_scores.collect()) == pytest.approx(
        {stay_id: row["score"] for stay_id, row in scores.items()}
    )


def make_synthetic_stays(spark):
    stays = spark.range(400).selectExpr("id AS stay_id", "int(id % 5 = 0) AS label")
    noise = uniform(1, "noise", "stay_id")
    signal = F.col("label") + 2 * uniform(1, "signal", "stay_id")
    return stays.withColumn("features", F.array(noise, signal))


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="both labels, but has 0 positive"):
        LearningSet.of(
            make_synthetic_stays(spark).withColumn("label", F.lit(0)),
            ["noise", "signal"],
        )


@pytest.mark.parametrize(
    ("patience", "kept", "grown"), [(1, 1, 2), (3, 3, 6), (4, 7, 8)]
)
def test_early_stopping_respects_patience(spark, monkeypatch, patience, kept, grown):
    losses = [1.0, 1.1, 0.9, 0.9, 0.95, 0.91, 0.1, 0.2]
    monkeypatch.setattr(
        "wardlight.operators.training._loss_and_curvature",
        lambda df: (losses.pop(0), 100.0),
    )
    stays = make_synthetic_stays(spark)
    model = Boosting(max_trees=8, step_rate=0, patience=patience).fit(
        LearningSet.of(stays, ["noise", "signal"], stays)
    )
    assert (model.n_trees, 8 - len(losses)) == (kept, grown)


def test_each_tree_takes_newton_step_scaled_by_learning_rate(spark):
    stays = spark.range(100).selectExpr(
        "id AS stay_id", "int(id % 5 = 0) AS label", "array(double(label)) AS features"
    )
    dataset = LearningSet.of(stays, ["telling"], stays.filter("stay_id < 6"))
    assert dict(
        dataset.rows.filter("_held_out").groupBy("label").sum("_weight").collect()
    ) == {0: 3, 1: 3}
    model = Boosting(
        max_trees=5, learning_rate=0.1, step_rate=0.2, min_leaf_weight=1
    ).fit(dataset)
    probability, log_odds = 0.5, 0.0
    for n_trees in (2, 2, 1):
        log_odds += 0.1 * n_trees / probability
        probability = 1 / (1 + np.exp(-log_odds))
    assert dict(model.score(stays).select("label", "score").collect()) == pytest.approx(
        {0: 1 - probability, 1: probability}
    )


def test_each_tuned_hyperparameter_changes_scores(spark):
    stays = make_synthetic_stays(spark)
    dataset = LearningSet.of(stays, ["noise", "signal"])
    base = Boosting(max_trees=3, max_depth=4, min_leaf_weight=1)
    overrides = {
        "max_trees": 4,
        "learning_rate": 0.1,
        "max_depth": 3,
        "min_leaf_weight": 20,
        "row_share": 0.6,
    }
    estimators = [
        base,
        replace(base, feature_share=1),
        *(replace(base, **{name: overrides[name]}) for name in overrides),
    ]
    scores = {
        frozenset(
            estimator.fit(dataset).score(stays).select("stay_id", "score").collect()
        )
        for estimator in estimators
    }
    assert len(scores) == len(estimators)


def test_saved_preprocessor_is_reused_without_refitting(
    spark, data_dir, logistic, monkeypatch
):
    scores, model_dir = logistic
    monkeypatch.delattr(preparation.preprocessing, "fit_preprocessor")
    assert (
        collect_by_key(
            training.train_logistic(spark, data_dir, state_dir=model_dir), "stay_id"
        )
        == scores
    )


def test_seeded_forest_is_independent_of_partitioning_and_held_out_rows(spark):
    stays = make_synthetic_stays(spark)
    feature_names = ["noise", "signal"]
    flipped = stays.withColumn("label", 1 - F.col("label"))
    datasets = LearningSet.of(stays, feature_names), LearningSet.of(
        stays.repartition(5), feature_names, flipped
    )
    first, second = (
        collect_by_key(Forest(trees=10).fit(dataset).score(stays), "stay_id")
        for dataset in datasets
    )
    assert first == second


def test_tree_importances_rank_all_selected_features(spark, tiny_dir, tmp_path):
    rows = collect_rows(
        training.trained_tree_importance(
            spark, tiny_dir, output_dir=str(tmp_path), forest=Forest(trees=16)
        )
    )
    for model in ("forest", "boosted"):
        ranking = sorted(
            (row for row in rows if row["model"] == model), key=lambda row: row["place"]
        )
        importances = column(ranking, "importance").tolist()
        assert sum(importances) == pytest.approx(1) and importances == sorted(
            importances, reverse=True
        )
        csv_features = [
            line.split(",")[0]
            for line in read_text_lines(tmp_path / f"{model}_importance.csv")
        ]
        assert csv_features == ["feature", *column(ranking, "feature")]


def test_boosted_tree_explanations_are_nonzero_only_for_split_features(
    spark, tiny_dir, tmp_path
):
    explanations = collect_by_key(
        training.explain_boosted_trees(spark, tiny_dir, output_dir=str(tmp_path)),
        "feature",
    )
    bundle = load_bundle(Location(spark, str(tmp_path / "model")))
    split_features = {bundle.features[index] for index in bundle.used_positions()}
    assert set(explanations) == set(bundle.features)
    assert {
        feature for feature, row in explanations.items() if row["mean_abs_contribution"]
    } == split_features
    assert {
        feature for feature, row in explanations.items() if row["mean_drop"]
    } <= split_features


def test_cross_validation_scores_each_original_stay_once(spark, data_dir):
    rows = list(
        collect_by_key(
            training.cross_validate_oversampled(spark, data_dir), "stay_id"
        ).values()
    )
    assert (
        len(rows)
        == preparation.chronological_split(spark, data_dir)
        .filter("split = 'train'")
        .count()
    )
    labels, scores, folds = (column(rows, name) for name in ("label", "score", "fold"))
    fold_pr_aucs = [
        reference_average_precision(labels[folds == fold], scores[folds == fold])
        for fold in range(5)
    ]
    assert column(rows, "fold_pr_auc") == pytest.approx(np.take(fold_pr_aucs, folds))
    assert column(rows, "cv_pr_auc") == pytest.approx(fmean(fold_pr_aucs))
    assert reference_roc_auc(labels, scores) >= 0.62 and fmean(fold_pr_aucs) < 0.7


def test_comparison_continues_when_one_model_fails(spark, data_dir, tmp_path):
    invalid_forest_config = ComparisonConfig(forest=Forest(max_depth=99))
    comparison_df = training.train_compare_models(
        spark, data_dir, output_dir=str(tmp_path), comparison=invalid_forest_config
    )
    metrics = collect_by_key(comparison_df, "model")
    assert (set(metrics), set(read_json(tmp_path / "failures.json"))) == (
        {"logistic", "boosted"},
        {"forest"},
    )
    assert read_json(tmp_path / "model_comparison.json") == metrics
    assert [
        row["is_best"]
        for row in sorted(metrics.values(), key=lambda row: row["pr_auc"])
    ] == [False, True]

    label_counts = Counter(
        stay["label"] for stay in read_table_rows(data_dir, "stay_features")
    )
    for model, row in metrics.items():
        scores = pq.read_table(
            tmp_path / "test_scores" / f"{model}.parquet"
        ).to_pydict()
        assert Counter(scores["label"]) == {
            label: round(0.2 * count) for label, count in label_counts.items()
        }
        assert row["auc_roc"] == pytest.approx(
            reference_roc_auc(scores["label"], scores["score"])
        )
        assert row["auc_roc"] >= 0.6 and row["recall"] >= 0.8
        assert read_json(tmp_path / "metrics.json")[f"{model}_pr_auc"] == round(
            row["pr_auc"], 4
        )
        assert (
            read_json(tmp_path / "models" / model / "model.json")["measures"]["brier"]
            == row["brier"]
        )
