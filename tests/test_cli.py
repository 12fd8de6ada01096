"""Tests for the command-line interface."""

import pytest

from deskmetrics import cli
from deskmetrics.jobs import all_jobs
from tests.helpers import at, collect_sorted_rows, ticket


def test_runs_job_with_options_and_saves_output(
    spark, make_desk, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = make_desk(tickets=[ticket("t", recipient_role_id="r")])
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "participating_roles",
            data_dir,
            "--as-of",
            "2025-01-01T01:00+01:00",
            "--save-to",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("t", at("2025-01-01"), "r")
    ]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
