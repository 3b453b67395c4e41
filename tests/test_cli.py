"""Tests for the command-line interface."""

import pytest

from tests.tables import make_seasonal_bills, write_table
from tests.written import read_csv_rows
from tillcast.cli import get_jobs, main


def test_every_job_prints_help(capsys):
    for job_name in get_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([job_name, "--help"])
        assert job_name in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_options_are_passed_to_job(awkward, out, capsys):
    main(
        [
            "staffing_plan",
            "--input",
            awkward,
            "--output",
            out,
            "--only",
            "busy",
            "--horizon",
            "2",
        ]
    )
    assert [row["client_id"] for row in read_csv_rows(f"{out}/exports")] == ["busy"] * 6
    assert "required_staff" in capsys.readouterr().out


def test_estimator_is_loaded_from_import_path(spark, awkward, out):
    options = [
        "--estimator",
        "tillcast.models.estimators:NearestNeighbours",
        "--only",
        "busy",
    ]
    main(
        [
            "sales_training",
            "--input",
            awkward,
            "--output",
            out,
            "--result",
            f"{out}/r",
            *options,
        ]
    )
    assert spark.read.parquet(f"{out}/r").count() == 7


def test_streaming_job_processes_inbox_files(spark, tmp_path_factory, out):
    inbox_dir = tmp_path_factory.mktemp("inbox")
    write_table(inbox_dir / "first.parquet", "bills", make_seasonal_bills("a", 4))
    main(
        [
            "stream_daily_sales",
            "--inbox",
            str(inbox_dir),
            "--output",
            out,
            "--result",
            f"{out}/r",
        ]
    )
    assert spark.read.parquet(f"{out}/r").count() == 4
