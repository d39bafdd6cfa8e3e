from pathlib import Path

import pytest

from closeline import cli
from closeline.sources.stored import StoredTable
from tests.comparing import collect_values


def test_report_is_printed_and_written_for_given_close_date(
    spark, source, tmp_path, capsys
):
    source_dir = source(ledger=[{"month_start": "2025-02-01", "amount_usd": 42}])
    cli.main(
        f"variance_ranking --source {source_dir} --close 2025-03-31 --output {tmp_path} --format csv".split()
    )
    assert "42.00" in capsys.readouterr().out
    assert 42 in collect_values(
        StoredTable(spark, f"{tmp_path}/variance_ranking").read(), "actual_ytd_usd"
    )


def test_job_writes_to_output_directory(spark, source, tmp_path):
    source_dir = source(plan=[{"amount_usd": 200}])
    cli.main(
        f"build_forecast --source {source_dir} --close 2026-03-31 --output {tmp_path}".split()
    )
    forecasts_df = StoredTable(spark, f"{tmp_path}/forecasts").read()
    assert collect_values(forecasts_df, "plan_version", "amount_usd") == [
        ("Q1 Forecast", 191)
    ]


def test_help_lists_reports_and_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"month_end_review", "ar_aging"} <= set(capsys.readouterr().out.split())


def test_rejects_mid_month_close_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["variance_ytd", "--source", "unused", "--close", "2026-06-15"])
    assert "last day of a month" in capsys.readouterr().err


def test_readme_documents_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    commands = [
        name
        for name in {**cli.JOBS, **cli.REPORTS}
        if not name.startswith(("check_", "control_"))
    ]
    assert [name for name in commands if f"`{name}`" not in readme] == []
