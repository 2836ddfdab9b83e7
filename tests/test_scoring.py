import json
import math
from datetime import UTC, datetime
from itertools import permutations
from statistics import fmean, pstdev

import numpy as np
import pytest

from tests.support import (
    add_rows,
    timestamp_at,
    reference_average_precision,
    collect_by_key,
    read_json,
    collect_rows,
    make_stay_row,
    read_text_lines,
    make_version_row,
)
from wardlight.operators.bundles import Bundle
from wardlight.plans import scoring

FEATURE_NAMES = ["age", "hr_max", "lab_lactate", "vaso_flag"]
STANDARDISER = {
    "features": FEATURE_NAMES,
    "mean": [60.0, 100.0, 2.0, 0.0],
    "scale": [10.0, 20.0, 0.5, 0.0],
}
LINEAR_BUNDLE = Bundle(**STANDARDISER, bias=-2.0, weights=[0.5, -0.5, 1.0, -2.0])
# One path splits on age twice, the second tree is a single leaf, and no tree uses the vasopressor flag.
DEEP_TREE = {
    "feature": [0, 1, -1, 0, -1, 2, -1, -1, -1],
    "threshold": [1.0, 0.0, 0.0, -1.0, 0.0, 0.5, 0.0, 0.0, 0.0],
    "left": [1, 2, -1, 4, -1, 6, -1, -1, -1],
    "right": [8, 3, -1, 5, -1, 7, -1, -1, -1],
    "value": [0.0, 0.0, -1.0, 0.0, -0.4, 0.0, 0.3, 0.9, 2.0],
    "cover": [100, 80, 30, 50, 0, 50, 35, 15, 20],
}
SINGLE_LEAF_TREE = {
    "feature": [-1],
    "threshold": [0.0],
    "left": [-1],
    "right": [-1],
    "value": [0.25],
    "cover": [100],
}
TREE_BUNDLE = Bundle(**STANDARDISER, bias=-2.0, trees=[DEEP_TREE, SINGLE_LEAF_TREE])


def add_registry(input_dir):
    add_rows(
        input_dir,
        "model_versions",
        [
            make_version_row("risk_linear", "3", LINEAR_BUNDLE),
            make_version_row("risk_trees", "1", TREE_BUNDLE),
        ],
    )


def add_requests(input_dir, requests):
    add_rows(
        input_dir,
        "service_calls",
        (
            {"call_id": n, "ts": timestamp_at(), "features": payload}
            for n, payload in enumerate(requests)
        ),
    )


def expected_tree_output(vector, known_features, tree, node=0):
    """Return the expected tree output given the known features, weighting other splits by node cover."""
    feature_index = tree["feature"][node]
    children = (tree["left"][node], tree["right"][node])
    if feature_index == -1:
        return tree["value"][node]
    if feature_index in known_features:
        return expected_tree_output(
            vector,
            known_features,
            tree,
            children[int(vector[feature_index] > tree["threshold"][node])],
        )
    return (
        sum(
            tree["cover"][child]
            * expected_tree_output(vector, known_features, tree, child)
            for child in children
        )
        / tree["cover"][node]
    )


def tree_margin(vector, known_features=range(4)):
    return TREE_BUNDLE.bias + sum(
        expected_tree_output(vector, known_features, tree) for tree in TREE_BUNDLE.trees
    )


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    """Write 120 synthetic stays and both models, and return the directory, standardised vectors and labels."""
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, size=(120, 4)) / 2
    vectors[:, 3] = 1
    labels = (vectors[:, 0] + rng.normal(size=120) > 1).astype(int)
    raw = vectors * [10, 20, 0.5, 1] + STANDARDISER["mean"]
    stays = [
        make_stay_row(
            n,
            labels[n],
            age=age,
            hr_max=None if heart_rate == 100 else heart_rate,
            lab_lactate=lactate,
            vaso_flag=1,
        )
        for n, (age, heart_rate, lactate, _) in enumerate(raw)
    ]
    input_dir = tmp_path_factory.mktemp("ward")
    add_rows(input_dir, "stay_features", stays)
    add_registry(input_dir)
    return str(input_dir), vectors, labels


def test_invalid_requests_fail_without_affecting_valid_requests(spark, tmp_path):
    valid_values = ["70", " 70 ", "+7e1", "70.", ".7E+2"]
    invalid_values = [
        "n/a",
        "7,4",
        "NaN",
        "Infinity",
        "",
        " ",
        "1e999",
        "70d",
        "0x46",
        "7 0",
        "70\n",
        "٧٠",
    ]
    add_requests(
        tmp_path, [{"age": text} for text in valid_values + invalid_values] + [None]
    )
    add_registry(tmp_path)
    responses = collect_by_key(
        scoring.score_requests(spark, str(tmp_path), output_dir=str(tmp_path)),
        "call_id",
    )

    for call_id, response in responses.items():
        assert (
            response["failed"]
            == (call_id >= len(valid_values))
            == (response["error"] is not None)
        )
        actual = [
            response[name]
            for name in ("model_version", "risk_score", "risk_level", "alert")
        ]
        assert actual == (
            [None] * 4 if response["failed"] else ["3", 0.1824, "MEDIUM", False]
        )
    expected_entry = {
        "ts": timestamp_at().replace(tzinfo=UTC).timestamp(),
        "risk_level": "MEDIUM",
        "risk_score": 0.18243,
    }
    expected_entry["feature_vector"] = [1, 0, 0, 0]
    entries = sorted(
        map(json.loads, read_text_lines(tmp_path / "prediction_log")),
        key=lambda entry: entry["call_id"],
    )
    assert entries == [
        {"call_id": call_id, **expected_entry} for call_id in range(len(valid_values))
    ]
    assert read_json(tmp_path / "prediction_counts.json") == [
        {"risk_level": "MEDIUM", "model_version": "3", "n": 5}
    ]


def test_missing_values_use_defaults_and_extreme_values_saturate(spark, tmp_path):
    requests = [
        {},
        {"AGE": "99", "note": "x", "age": None},
        {"age": "70", "hr_max": "120", "vaso_flag": "1"},
    ]
    add_requests(
        tmp_path, [*requests, {"lab_lactate": "1.7e308", "vaso_flag": "1.7e308"}]
    )
    add_registry(tmp_path)
    responses = collect_by_key(scoring.score_requests(spark, str(tmp_path)), "call_id")
    assert [responses[call_id]["risk_score"] for call_id in range(4)] == [
        0.1192,
        0.1192,
        0.018,
        0,
    ]
    assert [tuple(entry.values()) for entry in responses[0]["top_features"]] == [
        (f, 0, "↓ risk") for f in FEATURE_NAMES[:3]
    ]
    assert [tuple(entry.values()) for entry in responses[2]["top_features"]] == [
        ("vaso_flag", -2, "↓ risk"),
        ("age", 0.5, "↑ risk"),
        ("hr_max", -0.5, "↓ risk"),
    ]
    tree_responses = collect_by_key(
        scoring.score_requests(spark, str(tmp_path), model_name="risk_trees"), "call_id"
    )
    assert tree_responses[2]["risk_score"] == round(
        1 / (1 + math.exp(-tree_margin([1, 1, 0, 1]))), 4
    )


def test_range_validation_bounds_are_inclusive(spark, tmp_path):
    payload = {
        "age": "18",
        "lab_ph": " 7.8",
        "hr_max": "250.01",
        "spo2_min": "-1",
        "rr_max": "7,4",
        "lab_bun": None,
    }
    add_requests(tmp_path, [{**payload, "AGE": "5", "other": "x"}, None, {}])
    violations = {
        row.feature: row.problem
        for row in scoring.validate_request_ranges(spark, str(tmp_path)).collect()
    }
    assert violations == {
        "hr_max": "above",
        "spo2_min": "below",
        "rr_max": "not_a_number",
    }


def test_parses_only_valid_timestamps_in_supported_formats(spark, tmp_path):
    cases = {
        " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-05": datetime(2024, 3, 5),
    }
    cases |= dict.fromkeys(
        [
            "2024-02-30",
            "2023-02-29 01:00:00",
            "2024-03-05 24:00:00",
            "2024-03-05 10:00:60",
            "",
        ]
    )
    cases |= dict.fromkeys(
        [
            "2024-3-5",
            "2024-03-05 14:07",
            "2024-03-05T14:07:00Z",
            "2024-03-05 14:07:00.5",
            None,
        ]
    )
    add_requests(tmp_path, [{"intime": text} for text in cases])
    actual = collect_by_key(
        scoring.request_time_features(spark, str(tmp_path)), "call_id"
    )
    assert [actual[call_id]["intime"] for call_id in range(len(cases))] == list(
        cases.values()
    )
    assert list(actual[0].values())[2:] == [2, 6, 3, True, True]
    assert list(actual[3].values())[2:] == [None] * 5


def test_tree_contributions_match_brute_force_shapley_values(spark, ward):
    input_dir, vectors, _ = ward
    margins = collect_by_key(scoring.score_tree_ensemble(spark, input_dir), "stay_id")
    contributions = collect_by_key(
        scoring.tree_contributions(spark, input_dir), "stay_id", "feature"
    )
    for stay_id, vector in enumerate(vectors):
        assert margins[stay_id]["margin"] == pytest.approx(tree_margin(vector))
        for feature_index, feature in enumerate(FEATURE_NAMES):
            coalitions = (
                order[: order.index(feature_index)] for order in permutations(range(4))
            )
            shapley_value = fmean(
                tree_margin(vector, (*coalition, feature_index))
                - tree_margin(vector, coalition)
                for coalition in coalitions
            )
            expected = [vector[feature_index], shapley_value, tree_margin(vector, ())]
            assert list(contributions[stay_id, feature].values())[2:] == pytest.approx(
                expected
            )

    for row in collect_rows(scoring.tree_global_importance(spark, input_dir)):
        abs_contributions = (
            abs(contributions[stay_id, row["feature"]]["contribution"])
            for stay_id in range(len(vectors))
        )
        assert row["mean_abs_contribution"] == pytest.approx(fmean(abs_contributions))


def test_contribution_stability_matches_bootstrap_sample_statistics(spark, ward):
    input_dir, vectors, _ = ward
    abs_contributions = np.abs((vectors - vectors.mean(axis=0)) * LINEAR_BUNDLE.weights)
    stability = collect_by_key(
        scoring.contribution_stability(spark, input_dir), "replicate", "feature"
    )
    samples = [stability[replicate, "age"]["stay_ids"] for replicate in range(3)]
    assert len({tuple(sample) for sample in samples}) == 3
    assert all(
        sample == sorted(sample) and len(set(sample)) < len(sample) == 120
        for sample in samples
    )
    for (replicate, feature), row in stability.items():
        means = [
            abs_contributions[sample, FEATURE_NAMES.index(feature)].mean()
            for sample in samples
        ]
        expected = [means[replicate], fmean(means), pstdev(means)]
        assert [
            row["mean_abs"],
            row["overall_mean"],
            row["overall_std"],
        ] == pytest.approx(expected)


def test_permutation_importance_matches_in_memory_reference(spark, ward, tmp_path):
    input_dir, vectors, labels = ward
    vectors, labels = vectors[84:102], labels[84:102]
    importance_df = scoring.permutation_importance(
        spark, input_dir, output_dir=str(tmp_path), repeats=150, top=2
    )
    importances = collect_by_key(importance_df, "feature")
    baseline = reference_average_precision(
        labels, [tree_margin(vector) for vector in vectors]
    )
    rng = np.random.default_rng(1)
    for feature_index, feature in enumerate(FEATURE_NAMES):
        drops = []
        for _ in range(400):
            shuffled = vectors.copy()
            rng.shuffle(shuffled[:, feature_index])
            drops.append(
                baseline
                - reference_average_precision(
                    labels, [tree_margin(vector) for vector in shuffled]
                )
            )
        assert importances[feature]["baseline"] == pytest.approx(baseline)
        assert importances[feature]["mean_drop"] == pytest.approx(
            fmean(drops), abs=0.4 * pstdev(drops) + 1e-9
        )
    assert importances["vaso_flag"]["drops"] == [0] * 150
    csv_lines = read_text_lines(tmp_path / "permutation_importance.csv")
    assert len(csv_lines) == 3 and csv_lines[1].startswith("age,")


def test_permutation_importance_is_empty_without_validation_positives(spark, tmp_path):
    add_rows(
        tmp_path,
        "stay_features",
        [make_stay_row(n, int(n < 5), age=float(n)) for n in range(20)],
    )
    add_registry(tmp_path)
    assert scoring.permutation_importance(spark, str(tmp_path)).count() == 0
