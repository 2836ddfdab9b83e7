"""Restartable pipelines that retrain, register, promote, export and serve a model."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import registry
from wardlight.operators.drift import needs_retraining
from wardlight.operators.joins import join_lookup
from wardlight.operators.reshape import union_all
from wardlight.operators.splits import filter_split
from wardlight.plans.inputs import (
    LINEAR_MODEL,
    REBUILT_MODEL,
    TREE_MODEL,
    champion,
    get_registry_table,
)
from wardlight.plans.monitoring import drift_report
from wardlight.plans.preparation import (
    PreparedStays,
    prepare_stratified,
    preprocess_features,
)
from wardlight.plans.registry import ORIGIN_FILE, PREDICTIONS_TABLE, export_scores
from wardlight.plans.scoring import score_and_log_requests
from wardlight.plans.training import COMPARISON_FILE, ComparisonConfig, compare_models
from wardlight.session import run_concurrently
from wardlight.sources.outputs import read_output, write_table
from wardlight.sources.stages import run_stage
from wardlight.sources.storage import (
    Location,
    materialize,
    resolve_job_folder,
    get_shared_folder,
)
from wardlight.sources.tables import (
    SCHEMAS,
    find_extract,
    read_extract,
    read_table,
    create_df_from_records,
    get_table_location,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

STAGES = ("preprocess", "train", "promote", "export")
_DECISION_FILE = "decision.json"
_REGISTRY_SNAPSHOT = "model_versions.parquet"
_UNKNOWN_DRIFT_REPORT = {
    "drift_status": "unknown",
    "max_psi": 0.0,
    "drifted_features": [],
}
_SUMMARY_SCHEMA = (
    "drift_status string, max_psi double, drifted_features array<string>, action string, candidate_version string, "
    "candidate_metric double, decision string, champion_version string"
)


def rebuild_model_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    model_name: str = REBUILT_MODEL,
    comparison: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Run the preprocess, train, promote and export stages, and return every stay with its exported score, if any.

    The requested stages run along with their upstream stages. A stage whose inputs and settings are unchanged is
    skipped, so a rerun resumes at the first incomplete stage. ``output_dir`` defaults to a directory in the shared
    folder derived from ``data_dir``.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(
            f"Name at least one of the stages {', '.join(STAGES)}, and no others"
        )
    stages_to_run = STAGES[: max(map(STAGES.index, stages)) + 1]
    folder = _get_rebuild_folder(spark, data_dir, output_dir)
    execute_stage = partial(run_stage, folder)

    split_settings = {"test_share": comparison.test_share, "seed": comparison.seed}
    prepared = execute_stage(
        "preprocess",
        [find_extract(spark, data_dir)],
        split_settings,
        lambda output: preprocess_features(
            spark, data_dir, output_dir=output.path, **split_settings
        ),
    )
    stays = PreparedStays.load(prepared)
    if "train" in stages_to_run:
        trained = execute_stage(
            "train",
            [prepared],
            asdict(comparison),
            partial(compare_models, stays, comparison=comparison),
        )
    if "promote" in stages_to_run:
        candidate_args = (
            _read_working_registry(data_dir, folder, model_name),
            folder,
            model_name,
            trained.name,
        )
        promote = partial(
            _register_and_promote, *candidate_args, prepared, trained, every_name=True
        )
        sources = [trained, get_table_location(spark, data_dir, "model_versions")]
        promoted = execute_stage(
            "promote", sources, {"model_name": model_name}, promote
        )

    unscored_df = stays.rows.selectExpr(
        "stay_id", "label", "split", "double(NULL) AS pred_proba"
    )
    result_df, version = unscored_df, None
    if "export" in stages_to_run:
        exported = execute_stage(
            "export",
            [prepared, promoted],
            {},
            partial(_export_champion, data_dir, model_name, stays, promoted),
        )
        scored_df = (
            read_output(exported / PREDICTIONS_TABLE)
            .drop("model_version")
            .withColumn("split", F.lit("test"))
        )
        result_df = filter_split(unscored_df, "train").unionByName(scored_df)
        version = (exported / ORIGIN_FILE).read_json()["version"]
    model_version = F.lit(version).cast("string").alias("model_version")
    return result_df.select("stay_id", "label", "split", model_version, "pred_proba")


def serve_promoted_champion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_names: Sequence[str] = (REBUILT_MODEL, LINEAR_MODEL, TREE_MODEL),
    comparison: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Rebuild and promote, then score every request with each model's champion, whether newly trained or stored.

    Pass the ``registry_dir`` of an earlier run to skip the rebuild. Each champion's responses and prediction log are
    written to ``served/<name>/<version>``, because feature vectors are only comparable within a model version.
    """
    if not registry_dir:
        registry_dir = _get_rebuild_folder(spark, data_dir, output_dir).path
        rebuild_model_stages(
            spark, data_dir, output_dir=registry_dir, comparison=comparison
        )
    champions = {
        name: champion(spark, data_dir, name, registry_dir) for name in model_names
    }
    served_folder = (
        resolve_job_folder(spark, "serve_promoted_champion", output_dir) / "served"
    )

    def score_with_champion(name: str) -> DataFrame:
        version = champions[name].version
        responses_df = score_and_log_requests(
            data_dir, champions[name], served_folder / name / version
        )
        model_columns = F.lit(name).alias("model_name"), F.lit(version).alias(
            "model_version"
        )
        return responses_df.select(
            "call_id",
            *model_columns,
            *responses_df.drop("call_id", "model_version").columns,
        )

    return union_all(
        run_concurrently(
            spark, (partial(score_with_champion, name) for name in champions)
        )
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: str | None = None,
    model_name: str = "risk_service",
    comparison: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Run the daily drift check, retrain and promote if needed, and write a summary even on failure.

    Each failed step is retried once. Registration is idempotent: a ``run_date`` (today by default) registers at most
    one version per ``output_dir`` across retries and restarts.
    """
    day = (
        date.fromisoformat(run_date) if run_date else datetime.now(UTC).date()
    ).isoformat()
    folder = resolve_job_folder(spark, "retrain_on_drift", output_dir)
    summary = {"run_date": day}
    try:
        summary |= _check_drift(data_dir, folder / day)
        summary["action"] = (
            "retrain" if needs_retraining(summary["drift_status"]) else "skip"
        )
        if summary["action"] == "retrain":
            summary |= _retrain(data_dir, folder, day, model_name, comparison)
        else:
            decision_row = _get_promotion_decision(
                _read_working_registry(data_dir, folder, model_name), model_name
            ).first()
            summary["champion_version"] = (
                decision_row.incumbent if decision_row else None
            )
    except Exception as error:
        summary["error"] = str(error)
        raise
    finally:
        log.info("Daily check: %s", summary)
        (folder / day / "summary.json").write_json(summary)
    return create_df_from_records(spark, [summary], _SUMMARY_SCHEMA)


def _check_drift(data_dir: str, folder: Location) -> dict:
    try:
        report = _retry_once(
            "drift",
            partial(drift_report, folder.spark, data_dir, output_dir=folder.path),
        ).first()
    except Exception:
        log.exception("No drift report could be obtained")
        return _UNKNOWN_DRIFT_REPORT
    return {
        "drift_status": report.status,
        "max_psi": report.max_psi,
        "drifted_features": report.drifted_features,
    }


def _retrain(
    data_dir: str,
    folder: Location,
    day: str,
    model_name: str,
    comparison: ComparisonConfig,
) -> dict:
    spark = folder.spark

    def run_stage_with_retry(
        name: str, source: Location, stage_fn: Callable[[Location], object]
    ) -> Location:
        settings = {"model_name": model_name, **asdict(comparison)}
        return _retry_once(
            name, lambda: run_stage(folder / day, name, [source], settings, stage_fn)
        )

    prepared = run_stage_with_retry(
        "preprocess",
        find_extract(spark, data_dir),
        lambda output: prepare_stratified(
            spark, data_dir, comparison.test_share, comparison.seed
        ).save(output),
    )
    trained = run_stage_with_retry(
        "train",
        prepared,
        lambda output: compare_models(PreparedStays.load(prepared), output, comparison),
    )

    def promote(output: Location) -> None:
        versions = _read_working_registry(data_dir, folder, model_name)
        _register_and_promote(
            versions, folder, model_name, day, prepared, trained, output
        )

    decision = (
        run_stage_with_retry("promote", trained, promote) / _DECISION_FILE
    ).read_json()
    return {
        "candidate_version": decision["candidate"],
        "candidate_metric": decision["candidate_metric"],
        "decision": decision["decision"],
        "champion_version": decision["champion"],
    }


def _register_and_promote(
    versions: DataFrame,
    folder: Location,
    model_name: str,
    run: str,
    prepared: Location,
    trained: Location,
    output: Location,
    every_name: bool = False,
) -> None:
    """Add the best trained model to the working registry and apply its promotion decision in one atomic write.

    If ``every_name`` is set, apply the promotion decisions for all registered model names.
    """
    best_metrics = next(
        metrics
        for metrics in (trained / COMPARISON_FILE).read_json().values()
        if metrics["is_best"]
    )
    artifact = {
        "predictor": (trained / "models" / best_metrics["model"]).path,
        "training_stays": (prepared / "train.parquet").path,
    }
    versions = materialize(
        registry.with_new_version(
            versions, model_name, run, best_metrics["pr_auc"], artifact
        )
    )
    decision_df = _get_promotion_decision(versions, model_name)
    # Persist the decision before applying it, because a retry would see the candidate as already promoted.
    decision_file = folder / "decisions" / model_name / f"{run}.json"
    decision_row = decision_df.first()
    if decision_row.decision != "already_champion" or not decision_file.exists():
        decision_file.write_json(decision_row.asDict())
    (output / _DECISION_FILE).write_json(decision_file.read_json())
    decisions_to_apply = (
        registry.promotion_decisions(versions) if every_name else decision_df
    )
    write_table(
        get_registry_table(folder).write(
            registry.apply_decisions(versions, decisions_to_apply)
        ),
        output / _REGISTRY_SNAPSHOT,
    )


def _export_champion(
    data_dir: str,
    model_name: str,
    stays: PreparedStays,
    promoted: Location,
    output: Location,
) -> None:
    """Export the champion's scores for the test set.

    The champion may come from an earlier run, so it applies its own preprocessing to the raw test stays.
    """
    entry = registry.get_champion_entry(
        read_output(promoted / _REGISTRY_SNAPSHOT, SCHEMAS["model_versions"]),
        model_name,
    )
    test_ids = filter_split(stays.rows, "test").select("stay_id")
    export_scores(
        entry,
        join_lookup(
            read_extract(output.spark, data_dir), test_ids, ["stay_id"], "left_semi"
        ),
        output,
    )


def _read_working_registry(
    data_dir: str, folder: Location, model_name: str
) -> DataFrame:
    """Return the input registry upserted with the ``model_name`` versions from earlier runs in this folder."""
    input_versions = read_table(folder.spark, data_dir, "model_versions")
    working_versions = get_registry_table(folder).read()
    if working_versions is None:
        return input_versions
    model_versions = working_versions.filter(F.col("model_name") == model_name)
    return input_versions.join(
        model_versions, ["model_name", "version"], "left_anti"
    ).unionByName(model_versions)


def _get_promotion_decision(versions: DataFrame, model_name: str) -> DataFrame:
    return registry.promotion_decisions(
        versions.filter(F.col("model_name") == model_name)
    )


def _get_rebuild_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Location:
    if output_dir:
        return Location(spark, str(output_dir))
    data_dir_hash = uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir)).hex
    return (
        get_shared_folder(spark) / "wardlight" / "rebuild_model_stages" / data_dir_hash
    )


def _retry_once(step_name: str, step_fn: Callable[[], T]) -> T:
    try:
        return step_fn()
    except Exception:
        log.exception("Step %r failed; trying once more", step_name)
        return step_fn()
