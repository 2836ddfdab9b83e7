import pyarrow.parquet as pq
import pytest

from tests.support import read_table_rows
from wardlight import cli


def test_job_discovery_excludes_helpers():
    job_names = cli.discover_jobs()
    assert {
        "build_training_dataset",
        "retrain_on_drift",
        "stream_vital_summary",
    } <= set(job_names)
    assert not {"compare_models", "stays_by_time", "training_baseline"} & set(job_names)


def test_every_job_supports_help_flag(capsys):
    parser = cli.build_parser()
    for argv in (
        ["--help"],
        *([job_name, "--help"] for job_name in cli.discover_jobs()),
    ):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(argv)
        assert exc_info.value.code == 0
    assert "--comparison.forest.trees" in capsys.readouterr().out


def test_nested_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    argv = [
        "stay_cohort",
        tiny_dir,
        "--design.min-stay-days",
        "3",
        "--result",
        str(tmp_path / "cohort"),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    output_stay_ids = pq.read_table(tmp_path / "cohort")["stay_id"].to_pylist()
    assert output_stay_ids
    assert set(output_stay_ids) <= {
        stay["stay_id"]
        for stay in read_table_rows(tiny_dir, "icustays")
        if (stay["los"] or 0) >= 3
    }


def test_existing_result_path_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(FileExistsError):
        cli.run(
            spark,
            cli.build_parser().parse_args(
                ["stay_cohort", tiny_dir, "--result", str(tmp_path)]
            ),
        )
