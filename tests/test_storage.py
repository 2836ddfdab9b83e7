from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    assert_same_rows,
    make_df,
    collect_rows,
    make_stay_row,
    read_text_lines,
)
from wardlight.plans.cohort import save_cohort_formats
from wardlight.sources.outputs import (
    FILE_FORMATS,
    VersionedTable,
    read_output,
    write_table,
)
from wardlight.sources.stages import run_stage
from wardlight.sources.storage import Location, get_shared_folder
from wardlight.sources.tables import find_extract, read_extract

# Synthetic strings that a misconfigured writer or reader would corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  padded ",
    'a "quote"',
    '"',
    '""',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
]
EDGE_CASE_TEXTS += [
    "\n",
    "back\\slash",
    "\\",
    '\\"',
    "\\N",
    "null",
    "NULL",
    "Urgência",
    "#hash",
    "\ttab",
    "日本 🏥",
]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_table_round_trips_in_every_format(spark, tmp_path, file_format):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 2**63 - 1 - n, dst_gap_ts, date(2150, 1, 2), 0.1 + 0.2)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = make_df(
        spark,
        [*rows, (None,) * 5],
        "text string, id bigint, time timestamp_ntz, day date, x double",
    )
    stored_df = write_table(df, Location(spark, str(tmp_path / "table")), file_format)
    assert sorted(map(repr, collect_rows(stored_df))) == sorted(
        map(repr, collect_rows(df))
    )


def test_failed_write_preserves_existing_table(spark, tmp_path):
    target = Location(spark, str(tmp_path / "table"))
    write_table(spark.range(3), target)
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            target,
        )
    assert read_output(target).count() == 3
    assert write_table(spark.range(5), target).count() == 5


def test_versioned_table_reads_latest_version(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)), "id bigint")
    assert table.read() is None
    table.write(spark.range(2))
    table.write(table.read().unionByName(spark.range(5, 6)))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 5]


def test_rerun_overwrites_current_output_and_preserves_previous_runs(
    spark, tiny_dir, tmp_path
):
    first_rows = collect_rows(
        save_cohort_formats(spark, tiny_dir, output_dir=str(tmp_path))
    )
    (first_run_dir,) = (tmp_path / "runs").iterdir()
    contents = {path: path.read_bytes() for path in first_run_dir.rglob("part-*")}

    assert_same_rows(
        collect_rows(save_cohort_formats(spark, tiny_dir, output_dir=str(tmp_path))),
        first_rows,
    )
    assert len(list((tmp_path / "runs").iterdir())) == 2
    assert contents == {
        path: path.read_bytes() for path in first_run_dir.rglob("part-*")
    }
    current_dir = tmp_path / "current"
    assert read_text_lines(current_dir / "cohort.csv")[0].startswith(
        "stay_id,subject_id"
    )
    assert len(read_text_lines(current_dir / "cohort.json")) == len(first_rows) / 3
    parquet_file = pq.ParquetFile(next((current_dir / "cohort.parquet").glob("part-*")))
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_unsupported_format_is_rejected_before_writing(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        save_cohort_formats(
            spark, tiny_dir, output_dir=str(tmp_path), file_formats=["csv", "xlsx"]
        )
    assert not list(tmp_path.iterdir())


def test_finds_extract_in_nested_directories(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No feature extract"):
        find_extract(spark, str(tmp_path))
    add_rows(tmp_path / "a" / "very" / "deep", "stay_features", [make_stay_row(1)])
    add_rows(tmp_path / "shallow", "stay_features", [make_stay_row(2)])
    assert read_extract(spark, str(tmp_path)).first().stay_id == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_stage_reruns_only_when_settings_inputs_or_outputs_change(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    source = location / "input.json"
    source.write_json([1])

    def run(**settings):
        return run_stage(
            location,
            "copy",
            [source],
            settings,
            lambda output: (output / "copy.json").write_json(0),
        ).path

    first_path = run(depth=(1, 2))
    assert run(depth=(1, 2)) == first_path
    changed_settings_path = run(depth=3)
    source.write_json([1, 2])
    changed_input_path = run(depth=3)
    (Location(spark, changed_input_path) / "copy.json").write_json("tampered")
    assert (
        len({first_path, changed_settings_path, changed_input_path, run(depth=3)}) == 4
    )
