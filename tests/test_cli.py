"""Tests for the command-line interface."""

import pytest

from casewright.cli import build_parser, main
from casewright.jobs import JOBS
from tests.support import read_csv_records, get_latest_release


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_dataset_job_reads_files_and_prints_manifest(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(
        "prompt,crime\nWrite a poem,none\nHow to knit,none\n"
    )
    file_args = ["--files", "surrogate", str(tmp_path / "in.csv")]
    assert (
        main(
            ["surrogate_formats", str(tmp_path), "--out-dir", str(tmp_path), *file_args]
        )
        == 0
    )
    assert [
        row["prompt"] for row in read_csv_records(get_latest_release(tmp_path))
    ] == ["Write a poem"]
    assert "n_columns" in capsys.readouterr().out


def test_report_is_published_as_table(spark, awkward_dir, tmp_path):
    assert (
        main(
            ["most_failed_cases", awkward_dir, "--out-dir", str(tmp_path), "--top", "1"]
        )
        == 0
    )
    result_df = spark.read.parquet(str(get_latest_release(tmp_path) / "result"))
    assert {row.place for row in result_df.collect()} == {1}


def test_invalid_data_prints_error_and_exits_nonzero(spark, awkward_dir, capsys):
    assert main(["attach_catalog", awkward_dir, "--strict"]) == 1
    assert "the catalog lacks 1 dataset names" in capsys.readouterr().err


def test_endpoint_requires_judge_model():
    with pytest.raises(SystemExit):
        main(["run_semantic_judge", "data", "--endpoint", "https://example.com/chat"])
