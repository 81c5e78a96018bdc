"""Tests for the command-line interface."""

import pytest

from farelake import cli
from farelake.sources.versioned import VersionedTable
from tests.support.tables import make_flight, make_offer, make_snapshot, write_tables


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert cli.COMMANDS[command].__doc__.split()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, output_dir):
    cli.main(
        [
            "crawl_frontier",
            awkward_dir,
            "--start",
            "2025-03-01",
            "--days",
            "2",
            "--save",
            output_dir,
        ]
    )
    assert VersionedTable(spark, output_dir).read().count() == 4


def test_streaming_command_accepts_files_per_batch(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, fare_snapshots=[make_snapshot(4711, make_offer())]
    )
    cli.main(["stream_dedup_snapshots", data_dir, "--files-per-batch", "1"])
    assert "4711" in capsys.readouterr().out


def test_backup_can_be_listed_restored_and_shown(spark, tmp_path, output_dir, capsys):
    data_dir = write_tables(tmp_path, combined_flights=[make_flight(1), make_flight(2)])
    table_path = f"{output_dir}/combined_flights"
    cli.main(["dedupe_with_backup", data_dir, "--output-dir", output_dir])
    cli.main(["restore", table_path, "1"])
    assert "restore-1" in capsys.readouterr().out
    assert (
        cli.show(spark, table_path).count(),
        cli.show(spark, table_path, version=2).count(),
    ) == (2, 1)
