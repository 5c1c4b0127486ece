"""Tests for the command-line interface."""

import inspect

import pytest

from cratebook import cli
from cratebook.jobs import all_jobs
from tests.builders import row
from tests.comparing import to_sorted_tuples


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_default_command_prints_and_saves_queue(delivery, capsys):
    delivery.add(sheet_rows=[row(1, album_name="Tide"), row(2, album_name="Dune")])
    assert cli.main([delivery.data_dir, "--count", "1", "--out", delivery.out_dir]) == 0
    stdout = capsys.readouterr().out
    assert "Tide" in stdout and "Dune" not in stdout
    assert to_sorted_tuples(delivery.output("results/next_unlistened"), "row_id") == [
        (1,)
    ]


def test_invalid_input_exits_with_error_message(delivery, capsys):
    delivery.add(sheet_rows=[row(1, score="7")])
    assert cli.main(["export_catalog", delivery.data_dir, "--on-reject", "raise"]) == 1
    assert "score_without_date" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("table", "message"),
    [("nothing", "nothing has been written"), ("sheet_rows", "no commit 7")],
)
def test_unknown_table_or_commit_exits_with_error_message(
    delivery, capsys, table, message
):
    path_args = [delivery.data_dir, "--out", delivery.out_dir]
    assert (
        cli.main(["restore_table", *path_args, "--table", table, "--commit", "7"]) == 1
    )
    assert message in capsys.readouterr().err
