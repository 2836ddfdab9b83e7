"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from wardlight.operators.scoring import score_with_bundles
from wardlight.plans import cohort, evaluation, monitoring, preparation, scoring
from wardlight.plans.inputs import champion, stays_by_time
from wardlight.sources.prediction_log import get_latest_entries
from wardlight.sources.tables import read_table


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_vital_summary_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    plan_of,
):
    plan = plan_of(cohort.vital_summary)
    assert re.search(r"PushedFilters: .*In\(itemid", plan)
    assert (
        "ReadSchema: struct<stay_id:bigint,itemid:bigint,charttime:timestamp_ntz,valuenum:double>"
        in plan
    )
    assert "partial_min(" in plan and plan.count("hashpartitioning") == 1


def test_uses_salted_join_when_cohort_is_not_broadcast(plan_of, like_a_cluster):
    assert re.search(
        r"hashpartitioning\(stay_id#\w+, _salt", plan_of(cohort.vital_summary)
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.chronological_split,
        preparation.stratified_split,
        scoring.score_tree_ensemble,
    ],
    ids=lambda job: job.__name__,
)
def test_splitting_and_scoring_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.roc_points,
        monitoring.running_kpis,
        monitoring.search_predictions,
        preparation.stratified_folds,
    ],
    ids=lambda job: job.__name__,
)
def test_ordered_jobs_avoid_single_partition_and_cartesian_or_nested_loop_joins(
    plan_of, job
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", plan_of(job)
    )


def test_log_lines_are_parsed_once_without_python_udfs(plan_of):
    plan = plan_of(scoring.score_prepared_vectors)
    assert plan.count("from_json(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("split", "bound"), [("train", "Less"), ("validation", "Less"), ("test", "Greater")]
)
def test_time_split_filter_is_pushed_down(plan_of, split, bound):
    plan = plan_of(lambda spark, folder: stays_by_time(spark, folder).only(split))
    assert re.search(rf"PushedFilters: .*{bound}ThanOrEqual\(intime", plan)


def test_linear_model_versions_are_scored_in_one_scan_without_python_udfs(plan_of):
    def score_versions(spark, folder):
        versions = [champion(spark, folder, "risk_linear")] * 3
        return score_with_bundles(
            read_table(spark, folder, "stay_features"), versions, ["label"]
        )

    plan = plan_of(score_versions)
    assert plan.count("ReadSchema") == 1 and "Python" not in plan


def test_latest_log_entries_use_predicate_pushdown(plan_of):
    plan = plan_of(
        lambda spark, folder: get_latest_entries(
            read_table(spark, folder, "service_calls"), 10
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts", plan
    ) and not re.search("Exchange|Ordered", plan)
