import numpy as np
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    read_text_lines,
)
from wardlight.plans.evaluation import calibrate_model_scores


def add_scores(data_dir, rows):
    columns = ("model", "split", "label", "risk_score")
    add_rows(
        data_dir,
        "model_scores",
        ({"stay_id": 1, **dict(zip(columns, row))} for row in rows),
    )


def reference_isotonic_regression(scores, labels):
    """Return the distinct scores and their isotonic fit, using the max-min formula over interval means."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(inverse_indices, weights).cumsum())
        for weights in (None, labels)
    )
    fitted = [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(distinct_scores))
    ]
    return distinct_scores, fitted


def test_platt_and_isotonic_fits_minimise_loss(
    spark, data_dir, like_a_cluster, tmp_path
):
    calibrated_rows = collect_rows(
        calibrate_model_scores(spark, data_dir, output_dir=str(tmp_path))
    )
    scored_rows = [
        row
        for row in read_table_rows(data_dir, "model_scores")
        if row["risk_score"] is not None
    ]
    calibrators = read_table_rows(tmp_path, "calibration")
    assert len(calibrators) >= 3
    for calibrator in calibrators:
        model_rows = [row for row in scored_rows if row["model"] == calibrator["model"]]
        validation_rows = [
            row
            for row in model_rows
            if row["split"] == "validation" and row["label"] is not None
        ]
        scores, labels = (
            np.array([row[name] for row in validation_rows])
            for name in ("risk_score", "label")
        )
        targets = np.where(
            labels,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / ((1 - labels).sum() + 2),
        )
        residuals = (
            1 / (1 + np.exp(-calibrator["a"] * scores - calibrator["b"])) - targets
        )
        assert [residuals.sum(), residuals @ scores] == pytest.approx([0, 0], abs=1e-8)

        rows = [row for row in calibrated_rows if row["model"] == calibrator["model"]]
        test_scores = np.array([row["risk_score"] for row in rows])
        assert sorted(test_scores) == sorted(
            row["risk_score"] for row in model_rows if row["split"] == "test"
        )
        assert [row["isotonic"] for row in rows] == pytest.approx(
            np.interp(test_scores, *reference_isotonic_regression(scores, labels))
        )
        assert [row["platt"] for row in rows] == pytest.approx(
            1 / (1 + np.exp(-calibrator["a"] * test_scores - calibrator["b"]))
        )


def test_separable_constant_and_single_class_models(spark, tmp_path):
    validation_rows = [
        ("apart", 0, 0.2),
        ("apart", 1, 0.6),
        ("flat", 0, 0.3),
        ("flat", 0, 0.3),
        ("flat", 1, 0.3),
    ]
    validation_rows += [
        ("one label", 1, 0.5),
        ("one label", None, 0.1),
        ("one label", 0, None),
    ]
    test_rows = [
        ("apart", None, 0.0),
        ("apart", 1, 0.5),
        ("apart", 1, 1.0),
        ("apart", 1, None),
        ("flat", 0, 0.9),
    ]
    test_rows += [("one label", 1, 0.5), ("test only", 0, 0.5)]
    add_scores(
        tmp_path, [(model, "validation", *rest) for model, *rest in validation_rows]
    )
    for input_dir in (tmp_path, tmp_path / "later"):
        add_scores(input_dir, [(model, "test", *rest) for model, *rest in test_rows])

    rows = collect_rows(
        calibrate_model_scores(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    )
    actual = sorted((row["risk_score"], row["isotonic"], row["platt"]) for row in rows)
    expected = [
        (0, 0, 0.2),
        (0.5, 0.75, 2**0.5 / (1 + 2**0.5)),
        (0.9, 1 / 3, (2 / 3 + 2 / 4) / 3),
        (1, 1, 8 / 9),
    ]
    assert np.array(actual) == pytest.approx(np.array(expected))
    assert read_text_lines(tmp_path / "out" / "uncalibrated.csv") == [
        "model",
        "one label",
        "test only",
    ]
    reapplied_df = calibrate_model_scores(
        spark, str(tmp_path / "later"), calibration_dir=str(tmp_path / "out")
    )
    assert_same_rows(collect_rows(reapplied_df), rows)
    assert calibrate_model_scores(spark, str(tmp_path / "later")).count() == 0
