"""Jobs that fit, cross-validate, tune and compare models.

Jobs that accept ``state_dir`` reuse the fitted preprocessor saved there (by ``apply_preprocessor`` or with any model),
which avoids the passes over the data needed to refit it.
"""

import logging
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.clinical import FEATURES
from wardlight.functions.numbers import DEFAULT_SEED
from wardlight.functions.sqltext import constant_element_at
from wardlight.operators import evaluation, explanation, tuning
from wardlight.operators.bundle_fitting import fit_bundle
from wardlight.operators.evaluation import RECALL_TARGET
from wardlight.operators.explanation import PERMUTATION_REPEATS, places
from wardlight.operators.oversampling import oversample
from wardlight.operators.predictor import Predictor
from wardlight.operators.reshape import union_all
from wardlight.operators.splits import filter_split, split_stratified
from wardlight.operators.training import (
    Boosting,
    Forest,
    Learner,
    LearningSet,
    Logistic,
    TrainedModel,
)
from wardlight.operators.tuning import FOLDS, TRIAL_PATIENCE, TRIALS
from wardlight.plans.inputs import stays_by_time
from wardlight.plans.preparation import (
    PreparedStays,
    prepare_stratified,
    prepare_by_time,
)
from wardlight.plans.scoring import score_and_log_requests
from wardlight.session import run_concurrently, repartition_if_small
from wardlight.sources.models import load_bundle, save_predictor
from wardlight.sources.outputs import write_csv_report, write_table
from wardlight.sources.storage import Location, materialize, resolve_job_folder
from wardlight.sources.tables import create_df_from_records, create_local_df

log = logging.getLogger(__name__)

COMPARISON_FILE = "model_comparison.json"
HELD_OUT_TABLE = "held_out.parquet"
SCORES_TABLE = "model_scores.parquet"
_TRIAL_SCHEMA = (
    "trial int, max_trees int, learning_rate double, max_depth int, min_leaf_weight int, row_share double, "
    "feature_share double, fold_pr_auc array<double>, cv_pr_auc double, is_best boolean"
)


@dataclass(frozen=True)
class ComparisonConfig:
    """Model comparison settings. ``search`` tunes the boosted model with ``trials`` random search iterations."""

    recall_target: float = RECALL_TARGET
    test_share: float = 0.2
    validation_share: float = 0.2
    search: bool = False
    trials: int = TRIALS
    folds: int = FOLDS
    seed: int = DEFAULT_SEED
    logistic: Logistic = Logistic()
    forest: Forest = Forest()
    boosted: Boosting = Boosting()


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state_dir: str | None = None,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Fit a class-balanced logistic regression on the preprocessed training set, save it and score every stay."""
    return _train_and_score(
        data_dir,
        state_dir,
        learner,
        resolve_job_folder(spark, "train_logistic", output_dir),
    )[1]


def train_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state_dir: str | None = None,
    learner: Forest = Forest(),
) -> DataFrame:
    """Fit a class-balanced random forest on the preprocessed training set, save it and score every stay."""
    return _train_and_score(
        data_dir,
        state_dir,
        learner,
        resolve_job_folder(spark, "train_random_forest", output_dir),
    )[1]


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state_dir: str | None = None,
    learner: Boosting = Boosting(),
    settings_file: str | None = None,
) -> DataFrame:
    """Fit boosted trees with early stopping on validation loss, save the model and score every stay.

    ``settings_file`` points to the hyperparameters saved by ``tune_boosted_trees``; they override those of ``learner``.
    """
    if settings_file:
        learner = replace(
            learner, **Location(spark, str(settings_file)).read_json()["settings"]
        )
    model, scores = _train_and_score(
        data_dir,
        state_dir,
        learner,
        resolve_job_folder(spark, "train_boosted_trees", output_dir),
    )
    return scores.withColumn("n_trees", F.lit(model.n_trees))


def fit_linear_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    penalty: float = 0.001,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a portable linear bundle on all raw features, and write it in the registry's artifact format."""
    bundle, model = fit_bundle(
        stays_by_time(spark, data_dir).only("train"), FEATURES, penalty, max_iterations
    )
    (
        resolve_job_folder(spark, "fit_linear_bundle", output_dir) / "model_bundle.json"
    ).write_json(bundle.to_artifact())
    fit_summary = (model.bias, model.objective, model.iterations)
    terms = zip(
        FEATURES, range(len(FEATURES)), bundle.mean, bundle.scale, bundle.weights
    )
    return create_local_df(
        spark,
        ((*term, *fit_summary) for term in terms),
        "feature string, position int, mean double, scale double, weight double, bias double, objective double, "
        "rounds int",
    )


def cross_validate_oversampled(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
    learner: Logistic = Logistic(),
) -> DataFrame:
    """Compute out-of-fold logistic regression scores for the training stays, oversampling only within each fold."""
    (result,) = tuning.cross_validate(
        [learner], _build_training_folds(spark, data_dir, folds, seed)
    )
    metric_cols = {
        "fold_pr_auc": constant_element_at(result.fold_pr_auc, "fold"),
        "cv_pr_auc": F.lit(result.cv_pr_auc),
    }
    return result.scores.withColumns(metric_cols)


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    trials: int = TRIALS,
    folds: int = FOLDS,
    patience: int = TRIAL_PATIENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a random search on shared oversampled folds, and save the hyperparameters with the best average precision."""
    candidates = tuning.boosting_trials(trials, seed, patience)
    results = tuning.cross_validate(
        candidates, _build_training_folds(spark, data_dir, folds, seed)
    )
    best = tuning.best_of(results)
    (
        resolve_job_folder(spark, "tune_boosted_trees", output_dir)
        / "best_settings.json"
    ).write_json({"settings": asdict(best.learner), "cv_pr_auc": best.cv_pr_auc})
    records = (
        {
            "trial": trial,
            **asdict(result.learner),
            "fold_pr_auc": result.fold_pr_auc,
            "cv_pr_auc": result.cv_pr_auc,
            "is_best": result is best,
        }
        for trial, result in enumerate(results)
    )
    return create_df_from_records(spark, records, _TRIAL_SCHEMA)


def trained_tree_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    forest: Forest = Forest(),
    boosted: Boosting = Boosting(),
) -> DataFrame:
    """Train a random forest and a boosted model, and write each model's impurity-based feature ranking to CSV."""
    folder = resolve_job_folder(spark, "trained_tree_importance", output_dir)
    learners = (forest, boosted)

    def rank_features(learner: Learner, dataset: LearningSet) -> DataFrame:
        importances = learner.fit(dataset).importances()
        ranked = zip(importances.items(), places(list(importances.values())))
        rows = [
            (learner.kind, feature, importance, rank)
            for (feature, importance), rank in ranked
        ]
        ranking = create_local_df(
            spark, rows, "model string, feature string, importance double, place int"
        )
        write_csv_report(
            ranking.drop("model"), folder / f"{learner.kind}_importance.csv", "place"
        )
        return ranking

    with _build_learning_set(prepare_by_time(spark, data_dir).frozen()).binned_for(
        learners
    ) as dataset:
        return union_all(
            run_concurrently(
                spark,
                (partial(rank_features, learner, dataset) for learner in learners),
            )
        )


def explain_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    learner: Boosting = Boosting(),
    repeats: int = PERMUTATION_REPEATS,
) -> DataFrame:
    """Train boosted trees and rank their features by Shapley values and permutation importance.

    Contributions are averaged over the test stays, and the drop in average precision is measured on the validation
    stays. Unlike impurity gain, neither metric rewards overfitting.
    """
    folder = resolve_job_folder(spark, "explain_boosted_trees", output_dir)
    prepared = prepare_by_time(spark, data_dir).frozen()
    _train(prepared, learner, folder)
    bundle = load_bundle(folder / "model")
    stays = prepared.rows.withColumnRenamed("features", "standardised")
    shapley_df = filter_split(stays, "test").withColumn(
        "contributions", explanation.contributions(bundle)
    )
    permutation_df = explanation.permutation_importance(
        filter_split(stays, "validation"), bundle, repeats, learner.seed
    )
    ranking = explanation.overall_importance(shapley_df, bundle).join(
        permutation_df.selectExpr(
            "feature", "mean_drop", "std_drop", "place AS drop_place"
        ),
        "feature",
        "left",
    )
    write_csv_report(ranking, folder / "feature_reliance.csv", "contribution_place")
    return ranking


def score_requests_trained(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score and log raw requests with a trained model, applying the same preprocessing as in training.

    ``model_dir`` is a model directory saved by any training job. If omitted, a logistic model is trained first.
    A coma-scale total may replace its components, and omitted indicators are derived from their source values.
    """
    folder = resolve_job_folder(spark, "score_requests_trained", output_dir)
    if not model_dir:
        _train(prepare_by_time(spark, data_dir).frozen(), Logistic(), folder)
    bundle = load_bundle(
        Location(spark, str(model_dir)) if model_dir else folder / "model"
    )
    return score_and_log_requests(data_dir, bundle, folder)


def train_compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    comparison: ComparisonConfig = ComparisonConfig(),
) -> DataFrame:
    """Train logistic, forest and boosted models on oversampled data, and flag the best one on the test set."""
    prepared = prepare_stratified(
        spark, data_dir, comparison.test_share, comparison.seed
    ).frozen()
    return compare_models(
        prepared,
        resolve_job_folder(spark, "train_compare_models", output_dir),
        comparison,
    )


def compare_models(
    prepared: PreparedStays, folder: Location, comparison: ComparisonConfig
) -> DataFrame:
    """Train and evaluate the three models on stored or materialized stays, and write models, test scores and metrics.

    Validation stays are held out before oversampling so they cannot leak into synthetic rows. A model that fails is
    recorded in ``failures.json`` and does not stop the others. The held-out stays and their scores (``model_scores``)
    are also written to ``folder``, so it can be used as input to the evaluation jobs.
    """
    spark = folder.spark
    features = prepared.preprocessor.kept
    seed = comparison.seed
    train_df = filter_split(prepared.rows, "train")
    test_df = filter_split(prepared.rows, "test")
    train_val_df = split_stratified(train_df, 0.0, comparison.validation_share, seed)
    balanced_df = materialize(
        oversample(filter_split(train_val_df, "train"), seed=seed)
    )
    held_out_df = write_table(
        filter_split(train_val_df, "validation").unionByName(test_df),
        folder / HELD_OUT_TABLE,
    )
    dataset = LearningSet.of(
        balanced_df, features, filter_split(held_out_df, "validation")
    )
    failures = {}

    def train_and_test(learner: Learner) -> tuple[TrainedModel, DataFrame] | None:
        try:
            if comparison.search and isinstance(learner, Boosting):
                folds = tuning.oversampled_folds(
                    train_df, features, comparison.folds, seed
                )
                trials = tuning.boosting_trials(comparison.trials, seed)
                learner = tuning.best_of(tuning.cross_validate(trials, folds)).learner
            model = learner.fit(dataset)
            scored = model.score(repartition_if_small(held_out_df, "stay_id"))
            scores = materialize(
                scored.select(
                    "stay_id",
                    F.lit(model.kind).alias("model"),
                    "split",
                    "label",
                    "score",
                )
            )
            write_table(
                filter_split(scores, "test").drop("split"),
                folder / "test_scores" / f"{model.kind}.parquet",
            )
            return model, scores
        except Exception as error:
            log.exception("The %s model failed", learner.kind)
            failures[learner.kind] = str(error)
            return None

    learners = (comparison.logistic, comparison.forest, comparison.boosted)
    with ExitStack() as stack:
        try:
            dataset = stack.enter_context(dataset.binned_for(learners))
        except Exception:
            log.exception(
                "The rows could not be binned for all models at once; each model will try on its own"
            )
        results = list(
            filter(
                None,
                run_concurrently(
                    spark, (partial(train_and_test, learner) for learner in learners)
                ),
            )
        )
    (folder / "failures.json").write_json(failures)
    if not results:
        raise RuntimeError(f"Every model failed: {failures}")
    models = [model for model, _ in results]
    scores = union_all(scores for _, scores in results)
    write_table(scores.withColumnRenamed("score", "risk_score"), folder / SCORES_TABLE)
    metrics = materialize(
        evaluation.ranking_metrics(
            filter_split(scores, "test"), ["model"], comparison.recall_target
        )
    )
    best_kind = _write_comparison(
        [Predictor(prepared.preprocessor, model) for model in models], metrics, folder
    )
    return metrics.withColumn("is_best", F.col("model") == best_kind)


def _write_comparison(
    predictors: list[Predictor], metrics: DataFrame, folder: Location
) -> str:
    """Save the models and their metrics, and return the kind with the highest PR AUC. Ties go to the earlier model."""
    metrics_by_kind = {row.model: row.asDict() for row in metrics.collect()}
    if not metrics_by_kind:
        raise ValueError("There are no test stays to compare the models on")
    best_kind = max(
        (predictor.model.kind for predictor in predictors),
        key=lambda kind: metrics_by_kind[kind]["pr_auc"] or 0.0,
    )

    def save(predictor: Predictor) -> None:
        save_predictor(
            predictor,
            folder / "models" / predictor.model.kind,
            measures=metrics_by_kind[predictor.model.kind],
        )

    run_concurrently(
        folder.spark, (partial(save, predictor) for predictor in predictors)
    )
    (folder / "metrics.json").write_json(
        evaluation.flatten_leaderboard(evaluation.leaderboard(metrics))
    )
    (folder / COMPARISON_FILE).write_json(
        {
            kind: {**values, "is_best": kind == best_kind}
            for kind, values in metrics_by_kind.items()
        }
    )
    return best_kind


def _build_learning_set(prepared: PreparedStays) -> LearningSet:
    df = prepared.rows
    return LearningSet.of(
        filter_split(df, "train"),
        prepared.preprocessor.kept,
        filter_split(df, "validation"),
    )


def _build_training_folds(
    spark: SparkSession, data_dir: str, folds: int, seed: int
) -> list[tuning.Fold]:
    prepared = prepare_by_time(spark, data_dir, split="train").frozen()
    return tuning.oversampled_folds(
        prepared.rows, prepared.preprocessor.kept, folds, seed
    )


def _train(prepared: PreparedStays, learner: Learner, folder: Location) -> Predictor:
    predictor = Predictor(
        prepared.preprocessor, learner.fit(_build_learning_set(prepared))
    )
    save_predictor(predictor, folder / "model")
    return predictor


def _train_and_score(
    data_dir: str, state_dir: str | None, learner: Learner, folder: Location
) -> tuple[TrainedModel, DataFrame]:
    prepared = prepare_by_time(folder.spark, data_dir, state_dir).frozen()
    model = _train(prepared, learner, folder).model
    return model, model.score(repartition_if_small(prepared.rows, "stay_id")).select(
        "stay_id", "split", "label", "score"
    )
