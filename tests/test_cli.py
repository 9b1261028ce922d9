from pathlib import Path

import pytest

from playhead import cli
from playhead.catalog import JOBS
from tests.builders import write_landed_tables, play
from tests.comparison import collect_rows


def test_help_and_documentation_list_every_job():
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for listing in (cli.build_parser().format_help(), documentation):
        assert [name for name in JOBS if name not in listing] == []


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_landed_tables(tmp_path, plays=[play(0), play(15)])
    output_path = str(tmp_path / "result")
    argv = [
        "rebuild_sessions",
        data_dir,
        "--gap-minutes",
        "20",
        "--work-dir",
        f"{data_dir}/work",
        "--output",
        output_path,
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert collect_rows(spark.read.parquet(output_path), "num_entries") == [(2,)]


def test_ad_hoc_sql_result_is_printed(spark, tmp_path, capsys):
    sql = "SELECT count(*) + 41 AS answer FROM now_playing JOIN viewing_sessions USING (title)"
    argv = [
        "sql_newest_sessions",
        write_landed_tables(tmp_path, plays=[play(0)]),
        "--sql",
        sql,
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert "42" in capsys.readouterr().out


def test_as_of_defaults_to_now_and_rejects_invalid_dates():
    parse = cli.build_parser().parse_args
    assert (
        parse(["daily_usage", "tables", "--as-of", "now"]).as_of
        is parse(["daily_usage", "tables"]).as_of
        is None
    )
    with pytest.raises(SystemExit):
        parse(["daily_usage", "tables", "--as-of", "soon"])
