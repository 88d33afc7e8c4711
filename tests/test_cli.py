from __future__ import annotations

import pytest

from tallyhouse import cli


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_lists_queries_and_writes_query_output(run, spark, odd_dir, tmp_path):
    assert "latest_settings: The current version" in run("queries")
    run("query", "latest_settings", odd_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_warehouse_commands_end_to_end(run, odd_dir, tmp_path):
    root = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.csv").write_text("header\n424242,,,,\n")

    assert "rows_loaded" in run("load", odd_dir, root, "--format", "dump")
    run("watch", inbox, root)
    run("compact", root, "retail.visits")
    run("refresh-marts", root)
    assert "424242" in run(
        "sql", root, "SELECT * FROM retail_visits WHERE origin = 'increment'"
    )
    assert "total_count" in run("lookup", root, "2023-01-01", "2025-01-01", "Сахар")
    with pytest.raises(SystemExit, match="no table retail.nothing"):
        run("compact", root, "retail.nothing")


def test_invalid_directory_fails_instead_of_returning_empty_result(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("lookup", tmp_path, "2023-01-01", "2025-01-01", "Сахар")
    with pytest.raises(SystemExit, match="visits cannot be read"):
        run("run", tmp_path, tmp_path / "warehouse", "night")
