"""Tests for the command-line interface."""

import pytest

from cohortkit import cli
from cohortkit.sources.workspace import Workspace


def test_list_prints_every_job_with_summary(capsys):
    cli.main(["list"])
    job_summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "clean_and_audit",
        "match_from_raw_files",
        "stream_vocabulary",
    } < job_summaries.keys()
    assert "startup_documents" not in job_summaries
    assert all(summary.endswith(".") for summary in job_summaries.values())


def test_run_applies_settings_and_publishes_result(
    spark, sample_dir, output_dir, capsys
):
    cli.main(
        [
            "run",
            "preview_rows",
            "--data",
            sample_dir,
            "--output",
            output_dir,
            "--set",
            "n=3",
        ]
    )
    assert "company_name" in capsys.readouterr().out
    assert Workspace.open(spark, output_dir).table("result").count() == 3


@pytest.mark.parametrize(
    "arguments",
    [["no_job"], ["preview_rows", "--set", "m=3"], ["row_counts", "--set", "x"]],
)
def test_invalid_arguments_exit_before_job_runs(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", "unused"])
