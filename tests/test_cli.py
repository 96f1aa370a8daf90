"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from certloom import cli
from certloom.catalog import JOBS
from certloom.sources.tables import read_table
from certloom.streaming.arrivals import REPLAY, Intake
from tests.builders import june, make_record, collect_sorted_rows


def parse_cli_args(*args):
    return vars(cli.build_parser().parse_args(args))


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__ in help_text and job.__doc__ for job in JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [job.__name__ for job in JOBS if f"`{job.__name__}`" not in readme] == []


def test_options_are_parsed_as_job_parameter_types():
    matrix_args = parse_cli_args(
        *"matrix_to_records in --output-dir out --title-rows 0 --feed --conf a=b=c".split()
    )
    assert matrix_args.items() >= {
        ("data_dir", "in"),
        ("title_rows", 0),
        ("feed", True),
        ("fill_within_product", False),
    }
    assert matrix_args["conf"] == [("a", "b=c")]
    assert (
        parse_cli_args(
            "scheduled_matrix_run", "in", "--output-dir", "out", "--no-feed"
        )["feed"]
        is False
    )
    assert parse_cli_args(
        "combined_record_sources", "in", "--output-dir", "out", "--origins", "csv"
    )["origins"] == ["csv"]
    retention_args = parse_cli_args(
        "snapshot_retention",
        "in",
        "--output-dir",
        "out",
        "--sweep-time",
        "2026-08-01T12:00",
    )
    assert retention_args["sweep_time"] == datetime(2026, 8, 1, 12)


def test_parses_sheet_and_sync_options():
    matrix_args = parse_cli_args(
        *"matrix_to_records in --output-dir out --aliases A=B C=D --run-time 2026-06-01".split()
    )
    assert (matrix_args["aliases"], matrix_args["run_time"]) == (
        ["A=B", "C=D"],
        datetime(2026, 6, 1),
    )
    sync_args = parse_cli_args(
        *"sync_tracked_workbooks i --output-dir o --library l --tab T --title-rows 1 --upload-name n".split()
    )
    assert sync_args.items() >= {("tab", "T"), ("title_rows", 1), ("upload_name", "n")}


def test_dataclass_parameter_is_built_from_field_options(monkeypatch):
    def live_job(spark, data_dir: str, intake: Intake = REPLAY):
        """Stub streaming job that raises with the source options it receives."""
        raise InterruptedError(intake)

    monkeypatch.setattr(cli, "JOBS", [live_job])
    monkeypatch.setattr(cli, "build_session", lambda name, settings: None)
    with pytest.raises(InterruptedError) as exc_info:
        cli.main(["live_job", "in", "--follow", "--files-per-batch", "7"])
    assert exc_info.value.args == (Intake(follow=True, files_per_batch=7),)


def test_job_that_writes_files_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("matrix_to_records", "in")
    assert "--output-dir" in capsys.readouterr().err


def test_main_runs_job_and_writes_or_prints_result(
    spark, tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    data_dir = tables(
        inventory_records=[make_record(1, june(1), 0, "P", "On Roadmap", "Q1FY27")]
    )
    cli.main(
        [
            "roadmap_items",
            data_dir,
            "--present-quarter",
            "Q2FY27",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "quarters_left", "timing"
    ) == [(-1, "overdue")]

    cli.main(["install_standard_mapping", data_dir])
    assert "ISO 27001" in capsys.readouterr().out
    mappings_df = read_table(spark, data_dir, "cert_mappings", checked=True)
    assert collect_sorted_rows(mappings_df, "sort_order") == [(i,) for i in range(28)]
