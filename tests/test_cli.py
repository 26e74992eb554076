"""Tests for the command-line interface."""

import pytest

from clientlens.cli import main
from clientlens.plans.catalog import JOBS
from clientlens.settings import CONF_PREFIX
from tests.support.compare import collect_sorted_rows


@pytest.fixture(autouse=True)
def forget_settings(spark):
    yield
    for key in spark.conf.getAll:
        if key.startswith(CONF_PREFIX):
            spark.conf.unset(key)


def test_flags_set_input_model_and_destination(spark, awkward_dir, tmp_path):
    scores_path = f"{awkward_dir}/scored_data.parquet"
    flags = [
        "--scored-data-location",
        scores_path,
        "--model-id",
        "1",
        "--output",
        str(tmp_path),
    ]
    assert main(["churn_data", *flags, "--show", "0"]) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/Churn_Data"), "model_id")
    ) == {(1,)}


def test_report_is_printed_and_saved(spark, awkward_dir, tmp_path, capsys):
    flags = ["--data", awkward_dir, "--output", str(tmp_path), "--save-as", "Dates"]
    assert main(["clv_split_dates", *flags]) == 0
    assert "2023-12-31" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/Dates").count() == 1


@pytest.mark.parametrize(
    ("condition", "status"), [("time_zero IS NULL", 0), ("true", 1)]
)
def test_fail_if_condition_sets_exit_status(awkward_dir, condition, status):
    assert (
        main(["clv_split_dates", "--data", awkward_dir, "--fail-if", condition])
        == status
    )


def test_missing_input_logs_error_and_exits_with_status_1(tmp_path, caplog):
    assert main(["rev_data", "--data", str(tmp_path)]) == 1
    assert "client_revenue: cannot read" in caplog.text


@pytest.mark.parametrize(
    "flags",
    [
        ["--model-id", "two"],
        ["--database-password", "x"],
        ["--save-as", "../elsewhere"],
    ],
)
def test_rejects_invalid_values_and_secrets(flags):
    with pytest.raises(SystemExit, match="2"):
        main(["churn_data", *flags])


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__.splitlines()[0] in help_text
        for name, job in JOBS.items()
    )
