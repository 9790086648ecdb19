import os

import pytest

from tests.support import collect_sorted_rows, write_rows
from tremorlake import cli
from tremorlake.sources.scratch import unique_name
from tremorlake.sources.tables import AppendTable


@pytest.fixture
def run(spark, monkeypatch, capsys, tmp_path):
    """Provide a function that runs a CLI command and returns its stdout with spaces removed.

    Each "@" in the command expands to the relative path of the test's temporary directory.
    """
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str) -> str:
        cli.main(
            [
                arg.replace("@", f"{os.path.relpath(tmp_path)}/")
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_cli_runs_all_layers_end_to_end(spark, run, tmp_path):
    (tmp_path / "downloads").mkdir()
    lines = [
        f'2019-01-01T00:00:00.000Z,,,,{mag},,,,,,,,,"Town, Arda"' for mag in (2, 4, 5)
    ]
    (tmp_path / "downloads" / "a.csv").write_text("\n".join(["time", *lines]))
    forms = [("Arda", "2019", "6"), ("Arda", "", "6")]
    schema = "region string, year string, magnitude string"
    write_rows(tmp_path / "forms" / "a.parquet", forms, schema)

    run("extract @downloads @raw")
    batch_output = run(
        f"batch @raw --table {unique_name('stats')} --table-path @view --serving @serving"
    )
    assert "|Arda|2019|2|4.5|5.0|1|" in batch_output
    for _ in range(2):
        run("submit @forms --topic-folder @topic --rejects @rejects --run-id march")
    run(
        "speed --topic-folder @topic --speed @speed --quarantine @bad --trigger available-now"
    )
    assert "|Arda|2019|3|4.50|5.0|2|" in run(
        "lookup Arda 2019 --serving @serving --speed @speed"
    )
    run("reports @forms --serving @serving --speed @speed --output @reports")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports").select("num_quakes")
    ) == [(3,)]


def test_expired_command_lists_directories_without_deleting_them(spark, run, tmp_path):
    for _ in range(2):
        AppendTable(spark, str(tmp_path / "table")).replace(spark.range(1))
    assert run("expired @table") == ""
    (expired_dir,) = run("expired @table --retention-minutes 0").split()
    assert "step=0-" in expired_dir and os.path.isdir(expired_dir)


def test_cli_lists_and_runs_plans(run, data_dir):
    assert "top_region_years:Listthe20busiest" in run("plans")
    assert "|kept|" in run(f"run catalog_drop_reasons {data_dir}")
