import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    collect_by_key,
    make_df,
    read_json,
    collect_rows,
    make_stay_row,
    read_table_rows,
    read_text_lines,
)
from wardlight.operators import preprocessing
from wardlight.operators.preprocessing import Preprocessor
from wardlight.plans import preparation
from wardlight.sources.models import load_preprocessor
from wardlight.sources.storage import Location, materialize
from wardlight.sources.tables import read_table


@pytest.fixture(scope="module")
def train(spark, tmp_path_factory):
    """Return 40 synthetic stays with three heart rate features, where only adjacent features are highly correlated."""
    angle = np.arange(40) * np.pi / 20
    heart_rates = {
        name: np.cos(angle + 0.25 * step)
        for step, name in enumerate(["hr_first", "hr_last", "hr_max"])
    }
    stays = [
        make_stay_row(
            n,
            **{name: values[n] for name, values in heart_rates.items()},
            age=[1.0, 2.0, 3.0, 10.0][n] if n < 4 else None,
            gender_male=n % 2 if n < 10 else None,
            unit_micu=1,
            lab_ph=7.4 if n % 3 else None,
            vaso_max_rate=1000.0 if n == 7 else -float(n % 2),
        )
        for n in range(40)
    ]
    extract_dir = tmp_path_factory.mktemp("extract")
    add_rows(extract_dir, "stay_features", stays)
    return read_table(spark, str(extract_dir), "stay_features")


@pytest.fixture(scope="module")
def fitted(train):
    return preprocessing.fit_scaling(train)


def test_imputation_and_scaling_depend_on_feature_type(fitted):
    params = {
        scaling.feature: (scaling.kind, scaling.fill, scaling.mean, scaling.scale)
        for scaling in fitted.scalings
    }
    ages = np.array([1, 2, 3, 10] + [2.5] * 36)
    assert params["age"] == (
        "continuous",
        2.5,
        pytest.approx(ages.mean()),
        pytest.approx(ages.std()),
    )
    assert params["gender_male"] == ("binary", 0, 0, 1)
    assert params["unit_micu"] == ("continuous", 1, 1, 1)
    assert params["lab_ph"] == ("continuous", 7.4, 7.4, 1)
    assert params["hr_was_missing"] == ("indicator", None, 0, 1)
    assert "sbp_min" not in params
    assert fitted.rate_cap == pytest.approx(610)
    assert params["vaso_max_rate"][:3] == (
        "skewed",
        0,
        pytest.approx(np.log1p(610) / 40),
    )
    assert {"temp_c_was_missing", "gcs_eye_min"} <= set(fitted.dropped_columns)


def test_correlation_filter_also_compares_against_dropped_features(train, fitted):
    decisions = {
        d.feature: (d.status, d.partner)
        for d in preprocessing.judge_features(train, fitted)
    }
    assert decisions["hr_first"] == ("kept", None)
    assert decisions["hr_last"] == ("correlated", "hr_first")
    assert decisions["hr_max"] == ("correlated", "hr_last")
    assert decisions["lab_ph"] == decisions["hr_was_missing"] == ("low_variance", None)


def test_preprocessor_round_trips_through_json(fitted):
    assert (
        Preprocessor.from_document(json.loads(json.dumps(fitted.to_document())))
        == fitted
    )


def test_saved_preprocessor_reproduces_output_splits(spark, tiny_dir, tmp_path):
    rows = collect_by_key(
        preparation.preprocess_features(
            spark, tiny_dir, output_dir=str(tmp_path / "out")
        ),
        "stay_id",
    )
    for label in (0, 1):
        sizes = Counter(row["split"] for row in rows.values() if row["label"] == label)
        assert sizes == {
            "test": round(0.2 * sizes.total()),
            "train": sizes.total() - sizes["test"],
        }

    preprocessor = load_preprocessor(Location(spark, str(tmp_path / "out")))
    assert read_text_lines(tmp_path / "out" / "feature_names.csv") == [
        "feature",
        *preprocessor.kept,
    ]
    for row in collect_rows(
        preprocessor.transform(
            read_table(spark, tiny_dir, "stay_features"), ["stay_id"]
        )
    ):
        feature_entries = rows[row["stay_id"]]["features"]
        assert [tuple(entry.values()) for entry in feature_entries] == list(
            zip(preprocessor.kept, row["features"])
        )
    report = {
        entry["split"]: entry for entry in read_json(tmp_path / "out" / "report.json")
    }
    assert {entry["n_missing"] for entry in report.values()} == {0}
    assert report["train_balanced"]["positives"] == report["train"]["negatives"]
    assert (
        pq.read_table(tmp_path / "out" / "train_balanced.parquet").num_rows
        == 2 * report["train"]["negatives"]
    )

    stays = read_table_rows(tiny_dir, "stay_features")
    for stay in stays:
        if rows[stay["stay_id"]]["split"] == "test":
            stay.update(age=999.0, vaso_max_rate=1e6, hr_mean=None)
    add_rows(tmp_path / "altered", "stay_features", reversed(stays))
    for row in collect_rows(
        preparation.preprocess_features(spark, str(tmp_path / "altered")).filter(
            "split = 'train'"
        )
    ):
        expected = [entry["value"] for entry in rows[row["stay_id"]]["features"]]
        assert [entry["value"] for entry in row["features"]] == pytest.approx(
            expected, abs=1e-9
        )


def make_synthetic_points(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(5)
    if distribution == "noise":
        return rng.normal(size=(700, 30))
    if distribution == "clusters":
        return rng.normal(size=(700, 4)) + 12 * rng.integers(3, size=(700, 4))
    grid = rng.integers(6, size=(700, 3)).astype(float)
    grid[::3] = 2.0
    return grid


def make_points_df(spark, points):
    return materialize(
        make_df(
            spark, enumerate(points.tolist()), "stay_id bigint, features array<double>"
        )
    )


def pairwise_distances(points):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_oversampling_uses_only_training_stays(spark, tiny_dir):
    train_ids = {
        row.stay_id
        for row in preparation.chronological_split(spark, tiny_dir)
        .filter("split = 'train'")
        .collect()
    }
    rows = collect_rows(preparation.oversample_minority(spark, tiny_dir))
    assert {row["base_id"] for row in rows} == train_ids
    assert {row["neighbour_id"] for row in rows if row["synthetic"]} <= train_ids
    assert 2 * sum(row["label"] for row in rows) == len(rows)
