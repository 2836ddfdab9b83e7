"""Tests for cohort rules and features, using synthetic hospital data with events on every window boundary."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    read_json,
    collect_rows,
    run_sql,
    read_text_lines,
    make_version_row,
)
from wardlight.clinical import FEATURES
from wardlight.operators.bundles import Bundle
from wardlight.operators.cohort import StudyDesign
from wardlight.operators.labs import latest_per_stay
from wardlight.plans import cohort, cohort_sql, scoring
from wardlight.sources.storage import materialize
from wardlight.sources.tables import read_extract, read_table

VASOPRESSOR = 221906
SALINE = 225158
VENTILATION = 225792
DIALYSIS = 225805
URINE = 226559
HEART_RATE = 220045
FAHRENHEIT = 678
FIO2 = 223835
LACTATE = 50813
EVENT_TABLES = (
    "inputevents",
    "procedureevents",
    "chartevents",
    "labevents",
    "outputevents",
)


def write(folder, table, columns, rows):
    add_rows(
        folder, table, (dict(zip(columns.split(), row, strict=True)) for row in rows)
    )


@pytest.fixture(scope="module")
def hospital(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hospital")
    stays = [(n, 1, n, "MICU/SICU", timestamp_at(), 2.0) for n in range(1, 10)]
    stays += [
        (10, 2, 1, "micu", timestamp_at(100), 1.0),
        (11, 1, 2, None, timestamp_at(), 0.99999),
        (12, 1, 2, None, timestamp_at(), None),
    ]
    stays += [
        (13, 99, 2, None, timestamp_at(), 3.0),
        (14, 1, 99, None, timestamp_at(), 3.0),
    ]
    write(
        folder,
        "icustays",
        "stay_id subject_id hadm_id first_careunit intime los",
        stays,
    )
    write(
        folder,
        "patients",
        "subject_id gender anchor_age",
        [(1, "M", 70), (2, "m", None)],
    )
    death_times = {8: timestamp_at(30), 9: timestamp_at(1)}
    admissions = [
        (
            n,
            1,
            timestamp_at(seconds=-119),
            death_times.get(n),
            "Non-urgent" if n == 1 else "EMER.",
        )
        for n in range(1, 10)
    ]
    write(
        folder,
        "admissions",
        "hadm_id subject_id admittime deathtime admission_type",
        admissions,
    )

    input_events = [
        (2, VASOPRESSOR, timestamp_at(), 1.0, "mg", None),
        (2, VASOPRESSOR, timestamp_at(30), 1.0, "mg", 9.0),
    ]
    input_events += [
        (1, VASOPRESSOR, timestamp_at(2), 0.0, "mg", 5.0),
        (1, VASOPRESSOR, timestamp_at(2), None, "mg", 5.0),
    ]
    input_events += [(1, SALINE, timestamp_at(24), 250.0, "mL", None)] * 2 + [
        (1, SALINE, timestamp_at(3), 999.0, "ml", None)
    ]
    write(
        folder,
        "inputevents",
        "stay_id itemid starttime amount amountuom rate",
        input_events,
    )
    procedure_events = [
        (3, VENTILATION, timestamp_at(24)),
        (4, VENTILATION, timestamp_at(26)),
        (5, DIALYSIS, timestamp_at(26, microseconds=1)),
    ]
    procedure_events += [
        (6, DIALYSIS, timestamp_at(50)),
        (7, VENTILATION, timestamp_at(50, microseconds=1)),
        (1, 1234, timestamp_at(30)),
    ]
    write(folder, "procedureevents", "stay_id itemid starttime", procedure_events)

    chart_events = [
        (1, HEART_RATE, timestamp_at(), value) for value in (90.0, 70.0, None)
    ]
    chart_events += [
        (1, HEART_RATE, timestamp_at(24), value) for value in (9999.0, 80.0)
    ]
    chart_events += [
        (1, HEART_RATE, timestamp_at(24, microseconds=1), 1.0),
        (1, HEART_RATE, timestamp_at(microseconds=-1), 1.0),
    ]
    chart_events += [
        (1, FAHRENHEIT, timestamp_at(1), 98.6),
        (1, 2**40, timestamp_at(1), 5.0),
        *[(1, FIO2, timestamp_at(1), 40.0)] * 3,
    ]
    write(folder, "chartevents", "stay_id itemid charttime valuenum", chart_events)
    lab_events = [
        (1, timestamp_at(), 1.0),
        (1, timestamp_at(24), 2.0),
        (1, timestamp_at(24), 3.0),
        (1, timestamp_at(60), 4.0),
        (1, timestamp_at(124), 5.0),
        (1, timestamp_at(125), 6.0),
    ]
    lab_events += [
        (None, timestamp_at(1), 7.0),
        (2, None, 8.0),
        (2, timestamp_at(1), None),
    ]
    lab_events = [
        (labevent_id, 1, LACTATE, *result)
        for labevent_id, result in enumerate(lab_events)
    ]
    write(
        folder,
        "labevents",
        "labevent_id subject_id itemid hadm_id charttime valuenum",
        lab_events,
    )
    output_events = [
        (1, URINE, timestamp_at(), 900.0),
        (1, URINE, timestamp_at(5), -60.0),
        (2, URINE, timestamp_at(5), None),
        (4, URINE, timestamp_at(5), 839.0),
    ]
    write(folder, "outputevents", "stay_id itemid charttime value", output_events)
    return str(folder)


def test_cohort_requires_matching_patient_and_admission_and_one_day_stay(
    spark, hospital
):
    stays = collect_by_key(cohort.stay_cohort(spark, hospital), "stay_id")
    assert sorted(stays) == list(range(1, 11))
    assert stays[1]["pre_icu_hours"] == 0.02
    assert [stays[1][bound] for bound in ("obs_end", "pred_start", "pred_end")] == [
        timestamp_at(24),
        timestamp_at(26),
        timestamp_at(50),
    ]


def test_label_windows_exclude_start_and_include_end(spark, hospital):
    labels = {
        row["stay_id"]: row["label"]
        for row in collect_rows(cohort.cohort_labels(spark, hospital))
    }
    assert labels == {1: 0, 2: 0, 4: 0, 5: 1, 6: 1, 7: 0, 8: 1, 10: 0}


def test_any_event_labels_count_events_after_an_early_first_event(spark, hospital):
    changed_rows = collect_rows(
        cohort.cohort_labels_any_event(spark, hospital).filter("changed")
    )
    assert [
        (row["stay_id"], row["status_any"], row["outcome_time"]) for row in changed_rows
    ] == [(2, "positive", timestamp_at(30))]


def test_study_design_configures_label_windows(spark, hospital):
    design = StudyDesign(
        observation_hours=12, gap_hours=0.5, prediction_hours=13.5, min_stay_days=1.5
    )
    labels = {
        row["stay_id"]: row["label"]
        for row in collect_rows(cohort.cohort_labels(spark, hospital, design=design))
    }
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0, 6: 0, 7: 0, 8: 0}
    with pytest.raises(ValueError):
        StudyDesign(observation_hours=0)


def test_attrition_counts_stays_and_patients_per_step(spark, hospital):
    steps = sorted(cohort.cohort_attrition(spark, hospital).collect())
    assert [(step.n_stays, step.n_patients) for step in steps] == [
        (14, 3),
        (12, 2),
        (10, 2),
        (8, 2),
        (3, 1),
    ]


def values_by_stay(matrix_df):
    return {
        row["stay_id"]: {entry["feature"]: entry["value"] for entry in row["features"]}
        for row in collect_rows(matrix_df)
    }


def test_feature_matrix_applies_strict_study_design(spark, hospital):
    strict_design = StudyDesign(
        every_start_counts=True, labs_per_stay=True, fio2_in_percent=True
    )
    matrix_df = cohort.feature_matrix(spark, hospital, design=strict_design)
    assert {row.stay_id for row in matrix_df.filter("label = 1").collect()} == {
        2,
        5,
        6,
        8,
    }
    values = values_by_stay(matrix_df)
    assert (
        values[1]["lab_lactate"],
        values[10]["lab_lactate"],
        values[1]["fio2_max"],
    ) == (3, 5, 0.4)
    assert (
        cohort.cohort_attrition(spark, hospital, design=strict_design)
        .filter("step = 5")
        .first()
        .n_stays
        == 4
    )


def test_feature_matrix_contains_cleaned_first_day_values(spark, hospital):
    values = values_by_stay(cohort.feature_matrix(spark, hospital))
    assert tuple(values[1]) == FEATURES
    expected = {
        1: {
            "hr_first": 70,
            "hr_last": 300,
            "hr_n_obs": 4,
            "temp_c_mean": 37,
            "temp_c_std": None,
            "fio2_max": 1,
        },
        2: {
            "vaso_flag": 1,
            "vaso_max_rate": 0,
            "total_urine_ml": None,
            "urine_n_obs": 1,
            "oliguria_flag": 0,
        },
        4: {
            "oliguria_flag": 1,
            "fluid_negative_flag": 1,
            "emergency_flag": 0,
            "unit_micu_sicu": 1,
        },
        7: {
            "hr_n_obs": None,
            "hr_was_missing": 1,
            "lab_lactate_was_missing": 1,
            "fluid_balance_ml": 0,
        },
        10: {
            "lab_lactate": 5,
            "age": None,
            "gender_male": 0,
            "unit_micu": 0,
            "emergency_flag": 1,
        },
    }
    expected[1] |= {
        "fio2_std": 0,
        "lab_lactate": 5,
        "total_input_ml": 500,
        "oliguria_flag": 0,
        "vaso_flag": 0,
    }
    for stay_id, expected_values in expected.items():
        assert {
            feature: values[stay_id][feature] for feature in expected_values
        } == pytest.approx(expected_values)


def test_labs_from_later_stay_do_not_leak_into_earlier_stay(spark, hospital):
    labs = collect_rows(cohort.latest_labs_per_stay(spark, hospital))
    assert {row["stay_id"]: (row["value"], row["n_results"]) for row in labs} == {
        1: (3.0, 3),
        10: (5.0, 1),
    }


@pytest.mark.parametrize("most_overlapping", [0, 1])
def test_latest_labs_match_sql_when_stays_exceed_overlap_limit(
    spark, hospital, data_dir, most_overlapping
):
    for folder in (hospital, data_dir):
        stays_df = cohort.stay_cohort(spark, folder)
        labs_df = read_table(spark, folder, "labevents")
        actual_df = latest_per_stay(
            materialize(stays_df), labs_df, most_overlapping=most_overlapping
        )
        assert_same_rows(
            collect_rows(actual_df), run_sql(cohort_sql.LATEST_LABS_PER_STAY, folder)
        )


def test_feature_matrix_matches_sql_when_cohort_is_not_broadcast(
    spark, data_dir, like_a_cluster
):
    assert_same_rows(
        collect_rows(cohort.feature_matrix(spark, data_dir)),
        run_sql(cohort_sql.FEATURE_MATRIX, data_dir),
    )


def test_empty_input_tables_produce_empty_results(spark, tmp_path):
    for table in ("icustays", "patients", "admissions", *EVENT_TABLES):
        add_rows(tmp_path, table, [])
    assert cohort.build_training_dataset(spark, str(tmp_path)).count() == 0
    attrition = collect_rows(cohort.cohort_attrition(spark, str(tmp_path)))
    assert [(row["n_stays"], row["share_kept"]) for row in attrition] == [(0, None)] * 5


def test_training_dataset_writes_every_stage_to_current_and_run_dirs(
    spark, tiny_dir, tmp_path
):
    rows = collect_rows(
        cohort.build_training_dataset(spark, tiny_dir, output_dir=str(tmp_path))
    )
    current_dir, (run_dir,) = tmp_path / "current", (tmp_path / "runs").iterdir()
    expected_tables = {
        "cohort",
        "cohort_labelled",
        "feature_matrix_raw",
        "train",
        "validation",
        "test",
    }
    expected_tables |= {
        f"{kind}_features"
        for kind in ("static", "vital", "lab", "fluid", "vasopressor")
    }
    for output_dir in (current_dir, run_dir):
        assert {path.stem for path in output_dir.glob("*.parquet")} == expected_tables
        assert read_text_lines(output_dir / "feature_list.csv") == [
            "feature",
            *FEATURES,
        ]

    for split, reported_counts in read_json(current_dir / "report.json").items():
        split_rows = [row for row in rows if row["split"] == split]
        null_count = sum(
            entry["value"] is None for row in split_rows for entry in row["features"]
        )
        assert reported_counts == {
            "rows": len(split_rows),
            "positives": sum(row["label"] for row in split_rows),
            "nulls": null_count,
        }
        assert pq.read_table(
            current_dir / f"{split}.parquet", columns=list(FEATURES)
        ).num_rows == len(split_rows)
    assert (
        read_extract(spark, str(tmp_path)).dtypes
        == read_table(spark, tiny_dir, "stay_features").dtypes
    )
    assert_same_rows(
        collect_rows(
            cohort.build_training_dataset(spark, tiny_dir, output_dir=str(tmp_path))
        ),
        rows,
    )


def test_scores_cohort_from_raw_events(spark, hospital):
    bundle = Bundle(
        ["age", "hr_min"], [60.0, 90.0], [10.0, 10.0], bias=-3.0, weights=[1.0, -1.0]
    )
    add_rows(
        Path(hospital), "model_versions", [make_version_row("risk_linear", "4", bundle)]
    )
    scored_stays = collect_by_key(
        scoring.score_cohort_from_events(spark, str(hospital)), "stay_id"
    )
    actual = {
        stay_id: (round(row["risk_score"], 4), row["risk_level"], row["n_defaulted"])
        for stay_id, row in scored_stays.items()
    }
    assert [actual[stay_id] for stay_id in (1, 5, 10)] == [
        (0.5, "HIGH", 0),
        (0.1192, "MEDIUM", 1),
        (0.0474, "LOW", 2),
    ]
