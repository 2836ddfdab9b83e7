"""Tests that a model rebuild avoids redundant computation and shuffles. All stays are synthetic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.test_binned_trees import FEATURE_NAMES, make_synthetic_stays
from wardlight.operators import training
from wardlight.operators.preprocessing import Preprocessor
from wardlight.operators.training import Boosting, Forest, Logistic
from wardlight.plans import lifecycle
from wardlight.plans.preparation import PreparedStays
from wardlight.plans.training import ComparisonConfig, compare_models
from wardlight.sources.storage import Location


@pytest.fixture
def prepared(spark):
    stays_df = make_synthetic_stays(spark).filter("stay_id % 5 < 2")
    split_df = stays_df.withColumn(
        "split", F.expr("if(stay_id < 200, 'test', 'train')")
    )
    return PreparedStays(split_df, Preprocessor(None, [], [], FEATURE_NAMES)).frozen()


def test_model_comparison_bins_rows_once_for_all_tree_models(
    spark, prepared, monkeypatch, tmp_path
):
    calls = []
    original_binned_rows = training.binned_rows
    monkeypatch.setattr(training, "ROWS_PER_TASK", 150)
    monkeypatch.setattr(
        training,
        "binned_rows",
        lambda *args: calls.append(args) or original_binned_rows(*args),
    )
    tree_configs = {
        "forest": Forest(trees=2, max_depth=2),
        "boosted": Boosting(max_trees=2, max_depth=2),
    }
    config = ComparisonConfig(logistic=Logistic(max_iterations=3), **tree_configs)
    metrics = compare_models(prepared, Location(spark, str(tmp_path)), config).collect()
    assert {row.model for row in metrics} == {"logistic", "forest", "boosted"}
    assert len(calls) == 1


def test_export_selects_test_stays_without_shuffling_extract(
    spark, prepared, monkeypatch, tmp_path
):
    exported_dfs = []
    location = Location(spark, str(tmp_path))
    make_synthetic_stays(spark).write.parquet((location / "stay_features.parquet").path)
    monkeypatch.setattr(lifecycle, "read_output", lambda *_: None)
    monkeypatch.setattr(
        lifecycle, "registry", SimpleNamespace(get_champion_entry=lambda *_: None)
    )
    monkeypatch.setattr(
        lifecycle,
        "export_scores",
        lambda entry, stays, output: exported_dfs.append(stays),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        lifecycle._export_champion(
            location.path, "risk_rebuilt", prepared, location, location
        )
        assert sorted(row.stay_id for row in exported_dfs[0].collect()) == [
            n for n in range(200) if n % 5 < 2
        ]
        assert (
            "hashpartitioning"
            not in exported_dfs[0]._jdf.queryExecution().executedPlan().toString()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
