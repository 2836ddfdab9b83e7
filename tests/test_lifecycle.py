import os
import shutil
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    timestamp_at,
    reference_average_precision,
    read_json,
    collect_rows,
    reference_roc_auc,
    read_table_rows,
)
from wardlight.operators.training import Boosting, Forest, Logistic
from wardlight.plans import lifecycle, registry
from wardlight.plans.inputs import get_registry_table
from wardlight.plans.monitoring import score_and_report_drift
from wardlight.plans.training import ComparisonConfig
from wardlight.sources.storage import Location, get_shared_folder

# Small models are enough: these tests cover pipeline orchestration, not model quality.
SMALL_MODELS = ComparisonConfig(
    logistic=Logistic(max_iterations=10),
    forest=Forest(trees=2),
    boosted=Boosting(max_trees=2),
)


def get_aliases_by_version(spark, folder, model_name):
    versions_df = get_registry_table(Location(spark, str(folder))).read()
    return {
        row.version: row.alias
        for row in versions_df.collect()
        if row.model_name == model_name
    }


def read_stage_outputs(folder):
    return {
        path.stem: read_json(path)["output"]
        for path in (folder / "stages").glob("*.json")
    }


def fail(*_, **__):
    raise OSError("stopped for the test")


def test_pipeline_resumes_after_failure_and_skips_unchanged_stages(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def rebuild(**settings):
        settings = {"output_dir": str(tmp_path), "comparison": SMALL_MODELS, **settings}
        return collect_rows(lifecycle.rebuild_model_stages(spark, tiny_dir, **settings))

    assert {row["pred_proba"] for row in rebuild(stages=["preprocess"])} == {None}
    preprocess_outputs = read_stage_outputs(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lifecycle, "write_table", fail)
        rebuild()
    partial_outputs = read_stage_outputs(tmp_path)
    assert (
        set(partial_outputs) == {"preprocess", "train"}
        and preprocess_outputs.items() < partial_outputs.items()
    )

    rows = rebuild()
    final_outputs = read_stage_outputs(tmp_path)
    assert partial_outputs.items() < final_outputs.items()
    assert {
        (row["split"], row["model_version"], row["pred_proba"] is None) for row in rows
    } == {
        ("train", "1", True),
        ("test", "1", False),
    }
    labels, scores = zip(
        *((row["label"], row["pred_proba"]) for row in rows if row["split"] == "test")
    )
    model_card = Location(spark, final_outputs["export"]) / "model" / "model.json"
    assert model_card.read_json()["measures"]["pr_auc"] == pytest.approx(
        reference_average_precision(labels, scores)
    )

    assert_same_rows(rebuild(), rows)
    assert read_stage_outputs(tmp_path) == final_outputs
    assert get_aliases_by_version(spark, tmp_path, "risk_rebuilt") == {"1": "champion"}


def test_promoted_champions_serve_requests_and_are_monitored_for_drift(
    spark, data_dir, tmp_path
):
    settings = {"output_dir": str(tmp_path), "comparison": SMALL_MODELS}
    predictions = collect_rows(
        lifecycle.serve_promoted_champion(spark, data_dir, **settings)
    )
    promoted_versions = {
        row.model_name: row.champion
        for row in registry.promote_champion(spark, data_dir).collect()
    }
    champions = {
        "risk_rebuilt": "1",
        "risk_linear": promoted_versions["risk_linear"],
        "risk_trees": promoted_versions["risk_trees"],
    }
    assert {(row["model_name"], row["model_version"]) for row in predictions} == set(
        champions.items()
    )
    scores = pd.DataFrame(predictions).pivot(
        index="call_id", columns="model_name", values="risk_score"
    )
    assert (
        scores.size
        == len(predictions)
        == 3 * len(read_table_rows(data_dir, "service_calls"))
    )
    assert scores.dropna().rank().corr().loc["risk_rebuilt", "risk_linear"] >= 0.25

    stays = collect_rows(lifecycle.rebuild_model_stages(spark, data_dir, **settings))
    assert (
        reference_roc_auc(
            *zip(
                *(
                    (row["label"], row["pred_proba"])
                    for row in stays
                    if row["split"] == "test"
                )
            )
        )
        >= 0.6
    )
    assert get_aliases_by_version(spark, tmp_path, "risk_rebuilt") == {"1": "champion"}
    registry_predictions_df = lifecycle.serve_promoted_champion(
        spark, data_dir, output_dir=str(tmp_path), registry_dir=str(tmp_path)
    )
    assert_same_rows(collect_rows(registry_predictions_df), predictions)

    log_dir = tmp_path / "served" / "risk_rebuilt" / "1" / "prediction_log"
    drift_settings = {
        "log_dir": str(log_dir),
        "registry_dir": str(tmp_path),
        "model_name": "risk_rebuilt",
    }
    report = score_and_report_drift(spark, data_dir, **drift_settings).first()
    assert report.logged_rows == scores["risk_rebuilt"].count()
    assert report.reference_rows == sum(row["split"] == "train" for row in stays)
    with pytest.raises(ValueError, match="'risk_service' holds no usable model"):
        lifecycle.serve_promoted_champion(
            spark, data_dir, registry_dir=str(tmp_path), model_names=["risk_service"]
        )


def test_second_spark_application_reuses_completed_stages(spark, tiny_dir):
    lifecycle.rebuild_model_stages(spark, tiny_dir, stages=["preprocess"])
    folder = Path(
        lifecycle._get_rebuild_folder(spark, tiny_dir, None).path.removeprefix("file:")
    )
    stage_outputs = read_stage_outputs(folder)
    submit_args = f"--master local[1] --conf spark.checkpoint.dir={get_shared_folder(spark).path} pyspark-shell"
    second_run = subprocess.run(
        [
            sys.executable,
            "-m",
            "wardlight",
            "rebuild_model_stages",
            tiny_dir,
            "--stages",
            "preprocess",
        ],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": submit_args},
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert (
        "Stage preprocess is up to date" in second_run.stderr
        and read_stage_outputs(folder) == stage_outputs
    )


def test_rejects_unknown_stages(spark, tiny_dir):
    with pytest.raises(ValueError, match="preprocess, train, promote, export"):
        lifecycle.rebuild_model_stages(spark, tiny_dir, stages=["deploy"])


@pytest.fixture
def without_calls(tiny_dir, tmp_path):
    for table in ("stay_features", "model_versions"):
        shutil.copyfile(f"{tiny_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    return tmp_path


def run_drift_check(spark, folder):
    settings = {
        "output_dir": str(folder / "out"),
        "run_date": "2024-03-15",
        "comparison": SMALL_MODELS,
    }
    return lifecycle.retrain_on_drift(spark, str(folder), **settings).first()


def test_insufficient_traffic_skips_retraining(spark, tiny_dir, without_calls):
    add_rows(
        without_calls, "service_calls", read_table_rows(tiny_dir, "service_calls")[:49]
    )
    assert tuple(run_drift_check(spark, without_calls)) == (
        "insufficient_data",
        0,
        [],
        "skip",
        None,
        None,
        None,
        "10",
    )
    assert (
        read_json(without_calls / "out" / "2024-03-15" / "summary.json")["action"]
        == "skip"
    )
    assert not (without_calls / "out" / "registry").exists()


def test_drift_triggers_retraining_and_registers_new_version(spark, without_calls):
    line = f'{{"feature_vector": {[2.5] * 32}}}'
    add_rows(
        without_calls,
        "service_calls",
        ({"call_id": n, "ts": timestamp_at(n), "log_line": line} for n in range(50)),
    )
    result = run_drift_check(spark, without_calls)
    assert (result.drift_status, result.action, result.candidate_version) == (
        "drift",
        "retrain",
        "11",
    )
    assert result.max_psi > 0.25 and "age" in result.drifted_features
    assert "11" in get_aliases_by_version(spark, without_calls / "out", "risk_service")


def test_missing_drift_report_retrains_and_registers_once_across_retries(
    spark, without_calls, monkeypatch
):
    attempts = []
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            lifecycle, "write_table", lambda *args: fail(attempts.append(args))
        )
        run_drift_check(spark, without_calls)
    assert len(attempts) == 2
    assert (
        read_json(without_calls / "out" / "2024-03-15" / "summary.json")["error"]
        == "stopped for the test"
    )

    result = run_drift_check(spark, without_calls)
    assert result[:5] == ("unknown", 0, [], "retrain", "11")
    assert result[6:] == (
        ("promote", "11") if result.candidate_metric > 0.1512 else ("keep", "10")
    )
    assert run_drift_check(spark, without_calls) == result
    aliases_by_version = get_aliases_by_version(
        spark, without_calls / "out", "risk_service"
    )
    assert aliases_by_version == {
        **dict.fromkeys(["8", "9", "10", "11"]),
        result.champion_version: "champion",
    }
