"""Test that versioned outputs commit atomically and without data loss."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from farelake.operators.frames import create_local_df
from farelake.sources import versioned
from farelake.sources.versioned import VersionedTable, VersionLog


@pytest.fixture
def table(spark, output_dir):
    return VersionedTable(spark, output_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_df(spark, pairs, "key string, value int")


def read_sorted_rows(table, *args, **kwargs) -> list[tuple]:
    return sorted(map(tuple, table.read(*args, **kwargs).collect()), key=repr)


def test_replace_keys_does_not_rewrite_existing_files(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(table.root).rglob("*.parquet")
    }
    table.replace_keys(
        rows(("a", 6), (None, 7)), ["key"], keys=rows(("a", 0), ("c", 0), (None, 0))
    )

    assert read_sorted_rows(table) == [("a", 6), ("b", 3), (None, 7)]
    assert read_sorted_rows(table, where=col("key") == "a") == [("a", 6)]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


def test_failed_write_or_check_does_not_commit(table, rows):
    def fail_check(_):
        raise ValueError("refused")

    first_version = table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            rows(("a", 2))
            .repartition(2)
            .withColumn("value", raise_error(lit("broken")).cast("int"))
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace_keys(rows(("a", 3)), ["key"], check=fail_check)
    assert (table.current(), read_sorted_rows(table)) == (first_version, [("a", 1)])


def test_labelled_commit_is_idempotent_until_rolled_back(table, rows):
    first_version = table.replace(rows(("a", 1)))
    for _ in range(2):
        second_version = table.append(rows(("b", 2)), label="extra")
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]

    table.restore(first_version.number)
    assert read_sorted_rows(table) == [("a", 1)]
    assert read_sorted_rows(table, second_version) == [("a", 1), ("b", 2)]
    table.append(rows(("c", 3)), label="extra")
    assert read_sorted_rows(table) == [("a", 1), ("c", 3)]
    assert [version.label for version in table.history()] == [
        "change",
        "extra",
        "restore-1",
        "extra",
    ]


def test_concurrent_write_is_rejected(spark, table, rows):
    def commit_conflicting_write(_):
        VersionedTable(spark, table.root).replace(rows(("other", 1)))

    with pytest.raises(RuntimeError, match="Another writer"):
        table.replace(rows(("mine", 2)), check=commit_conflicting_write)
    assert read_sorted_rows(table) == [("other", 1)]


def test_compaction_preserves_rows_and_skips_large_base_folder(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 4)
    rng = random.Random(5)
    expected = [(rng.choice("abcdef"), rng.randrange(2**30)) for _ in range(30_000)]
    base_version = table.replace(rows(*expected))
    for step in range(12):
        key, num_added = rng.choice("abc"), rng.randrange(3)
        if step % 3:
            table.replace_keys(
                rows(*[(key, step)] * num_added), ["key"], keys=rows((key, 0))
            )
            expected = [row for row in expected if row[0] != key]
        else:
            table.append(rows(*[(key, step)] * num_added))
        expected += [(key, step)] * num_added
    assert read_sorted_rows(table) == sorted(expected, key=repr)
    assert len(table.current().folders) <= 4
    assert table.current().folders[0] == base_version.folders[0]


def test_publish_is_atomic(spark, output_dir):
    def fail_mid_write(path: str) -> None:
        Path(path).mkdir(parents=True)
        raise OSError("disk full")

    log = VersionLog(spark, output_dir)
    published_path = log.publish(lambda path: Path(path).mkdir(parents=True))
    with pytest.raises(OSError, match="disk full"):
        log.publish(fail_mid_write)
    assert log.location() == published_path
