import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    collect_by_key,
    read_json,
    collect_rows,
    make_version_row,
)
from wardlight.operators.bundles import Bundle
from wardlight.operators.registry import (
    apply_decisions,
    promotion_decisions,
    with_new_version,
)
from wardlight.plans import registry
from wardlight.plans.inputs import champion
from wardlight.sources.storage import Location
from wardlight.sources.tables import read_table

BUNDLE = Bundle(["age", "vaso_flag"], [60.0, 1.0], [10.0, 0.0], 4.0, [0.5, 1.0])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    def make_row(name, version, tag_metric=None, run_metric=None, **columns):
        return make_version_row(
            name,
            version,
            BUNDLE,
            tags={"pr_auc": tag_metric},
            run_metrics={"pr_auc": run_metric},
            **columns,
        )

    rows = [
        make_row("better", "9", "0.2", alias="champion"),
        make_row("better", "10", " 3e-1 ", 0.1, alias="challenger"),
    ]
    rows += [
        make_row("tied", "1", "0.250", alias="champion"),
        make_row("tied", "2", "pending", 0.25),
    ]
    rows += [
        make_row("legacy", "1", "0.9", stage="Production"),
        make_row("legacy", "2", "NaN", alias="Champion"),
    ]
    rows += [
        make_row("twice", "1", alias="champion"),
        make_row("twice", "2", alias="champion"),
    ]
    rows += [
        make_row("unmeasured", "1", alias="champion"),
        make_row("unmeasured", "2", run_metric=0.01),
    ]
    rows += [make_row("first", "1", "0"), make_version_row("First", "1")]
    path = tmp_path_factory.mktemp("registry")
    add_rows(path, "model_versions", rows)
    return str(path)


def test_promotion_updates_only_champion_alias_and_is_idempotent(
    spark, folder, tmp_path
):
    decisions = collect_by_key(
        registry.promote_champion(spark, folder, output_dir=str(tmp_path)), "model_name"
    )
    assert {
        name: (row["decision"], row["champion"]) for name, row in decisions.items()
    } == {
        "better": ("promote", "10"),
        "tied": ("keep", "1"),
        "legacy": ("no_metric", "1"),
        "twice": ("already_champion", "2"),
        "unmeasured": ("promote", "2"),
        "first": ("promote", "1"),
        "First": ("no_metric", None),
    }
    registry_df = registry.get_registry_table(Location(spark, str(tmp_path))).read()
    before = collect_by_key(
        read_table(spark, folder, "model_versions"), "model_name", "version"
    )
    after = collect_by_key(registry_df, "model_name", "version")
    for (name, version), row in before.items():
        retained_alias = None if row["alias"] == "champion" else row["alias"]
        expected_alias = (
            "champion" if version == decisions[name]["champion"] else retained_alias
        )
        assert after[name, version] == {**row, "alias": expected_alias}
    assert (
        collect_by_key(
            apply_decisions(registry_df, promotion_decisions(registry_df)),
            "model_name",
            "version",
        )
        == after
    )


def test_promotion_skips_improvements_below_margin(spark, folder):
    decisions = collect_by_key(
        registry.promote_champion(spark, folder, margin=0.05), "model_name"
    )
    assert (decisions["better"]["decision"], decisions["unmeasured"]["decision"]) == (
        "promote",
        "keep",
    )


def test_loads_champion_or_raises_if_unavailable(spark, folder):
    assert champion(spark, folder, "better") == replace(BUNDLE, version="9")
    assert [champion(spark, folder, name).version for name in ("legacy", "twice")] == [
        "2",
        "2",
    ]
    with pytest.raises(LookupError, match="no version of 'absent'"):
        champion(spark, folder, "absent")
    with pytest.raises(ValueError, match="no usable model"):
        champion(spark, folder, "First")


def test_registers_one_version_per_run(spark, folder):
    versions_df = read_table(spark, folder, "model_versions")
    for run_id in ("monday", "monday", "tuesday"):
        versions_df = with_new_version(versions_df, "better", run_id, 0.5, {})
    assert sorted(
        int(row.version)
        for row in versions_df.filter("model_name = 'better'").collect()
    ) == [9, 10, 11, 12]


def test_dashboard_artifacts_skip_invalid_bundles(spark, tmp_path):
    valid_json = json.dumps(BUNDLE.to_artifact())
    # Synthetic artifacts, deliberately corrupted for the test.
    invalid_artifacts = [
        valid_json[:-1],
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace("4.0", '"4"'),
        valid_json.replace('"age"', "7"),
    ]
    invalid_artifacts += [
        replace(BUNDLE, mean=[1.0]),
        replace(BUNDLE, weights=[1.0, None]),
        Bundle([], [], [], 0.0, []),
    ]
    invalid_artifacts += [
        replace(BUNDLE, bias=None),
        replace(BUNDLE, features=["age", None]),
    ]
    add_rows(
        tmp_path,
        "model_versions",
        (
            make_version_row("m", str(n), artifact)
            for n, artifact in enumerate([valid_json, *invalid_artifacts])
        ),
    )
    scores = {"label": [1, 0], "split": ["test", "train"], "y_pred_proba": [0.7, 0.1]}
    pq.write_table(pa.table(scores), tmp_path / "model_scores.parquet")

    rows = collect_rows(
        registry.build_dashboard_artifacts(
            spark, str(tmp_path), output_dir=str(tmp_path)
        )
    )
    assert sorted(tuple(row.values()) for row in rows) == [
        ("m", "0", 0, "age", 60, 10, 0.5, 4, 0.5),
        ("m", "0", 1, "vaso_flag", 1, 0, 1, 4, 0.5),
    ]
    assert len(read_json(tmp_path / "skipped_artifacts.json")) == len(invalid_artifacts)
    predictions = pq.read_table(tmp_path / "test_predictions.parquet").to_pylist()
    assert predictions == [{"label": 1, "split": "test", "pred_proba": 0.7}]
    with pytest.raises(ValueError, match="none of the columns"):
        registry.build_dashboard_artifacts(spark, str(tmp_path), score_names=["score"])


def test_export_writes_model_bundle_and_predictions(spark, tiny_dir, tmp_path):
    exported_df = registry.export_champion_scores(
        spark, tiny_dir, output_dir=str(tmp_path)
    )
    assert pq.read_table(
        tmp_path / "test_predictions.parquet"
    ).to_pylist() == collect_rows(exported_df)
    bundle = champion(spark, tiny_dir, "risk_linear")
    metadata = {"model_name": "risk_linear", "version": bundle.version}
    assert read_json(tmp_path / "model_bundle.json") == {
        **metadata,
        **bundle.to_artifact(),
    }
