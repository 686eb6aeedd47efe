"""Test end-to-end batch runs, interruptions and restarts through the Python API and the CLI."""

import inspect
from datetime import date
from pathlib import Path

import pytest

from cardlake import cli
from cardlake.defaults import BUSINESS_DATE
from cardlake.plans import jobs, sql, stages
from cardlake.plans.daily_batch import DailyBatch
from cardlake.sources.tables import read_table
from tests.support import assert_matches_sql, get_part_file_mtimes, stop_at_call


def test_analytics_rerun_overwrites_previous_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    for data_dir in (awkward_dir, empty_dir):
        assert_matches_sql(
            jobs.analytics_run(spark, data_dir, str(tmp_path)),
            sql.ANALYTICS_RUN,
            data_dir,
        )


def test_restart_resumes_from_failed_stage(spark, awkward_dir, tmp_path):
    def create_batch() -> DailyBatch:
        return DailyBatch(spark, awkward_dir, str(tmp_path), BUSINESS_DATE)

    with stop_at_call(stages, "write_report", 1), pytest.raises(InterruptedError):
        create_batch().run()
    assert create_batch().finished_stages() == ["analytics"]
    assert not (tmp_path / "loaded_transactions").exists()

    master_mtimes = get_part_file_mtimes(tmp_path / "cards_financial_master")
    create_batch().run()
    assert get_part_file_mtimes(tmp_path / "cards_financial_master") == master_mtimes
    assert_matches_sql(create_batch().row_counts(), sql.FULL_BATCH_RUN, awkward_dir)


def test_run_is_not_resumed_after_another_date_modifies_its_outputs(
    spark, empty_dir, tmp_path
):
    first, second = (
        DailyBatch(spark, empty_dir, str(tmp_path), date(2026, 6, day))
        for day in (1, 2)
    )
    first.run(stop_after="analytics")
    assert (first.finished_stages(), second.finished_stages()) == (["analytics"], [])
    with stop_at_call(stages, "store", 3), pytest.raises(InterruptedError):
        second.run()
    assert first.finished_stages() == []


def test_missing_input_writes_no_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.full_batch_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_passes_typed_options_and_saves_result(
    spark, awkward_dir, tmp_path, capsys
):
    options = [
        "--data-dir",
        awkward_dir,
        "--as-of",
        "2026-06-16",
        "--save",
        str(tmp_path),
        "--show",
        "1",
    ]
    cli.main(["future_dates", *options])
    assert "extra_column" in capsys.readouterr().out
    assert {row["tx_date"] for row in read_table(spark, str(tmp_path)).collect()} == {
        "2026-06-17",
        "2026-06-18",
    }


def test_cli_as_of_defaults_to_today():
    options = cli.build_parser().parse_args(
        ["quality_gate", "--data-dir", "in", "--max-share", "0.1"]
    )
    assert (options.as_of, options.max_share, options.output_dir) == (
        date.today(),
        0.1,
        None,
    )


def test_cli_supports_boolean_flags():
    parse = cli.build_parser().parse_args
    assert parse(["master_upsert", "--data-dir", "in"]).rebuild
    assert not parse(["master_upsert", "--data-dir", "in", "--no-rebuild"]).rebuild


def test_all_jobs_are_documented_and_share_leading_parameters():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for job in (job for area in cli.AREAS for job in cli.discover_jobs(area).values()):
        assert f"`{job.__name__}` | {inspect.getdoc(job).splitlines()[0]}" in job_docs
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
