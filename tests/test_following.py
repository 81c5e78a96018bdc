"""Tests for streaming landing files that get overwritten. The malformed files are synthetic."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from farelake.ingest.metrics import process_metrics
from farelake.plans.combine import combine_landing_folders
from farelake.schemas import FLIGHT_TABLE
from farelake.sources.versioned import VersionedTable
from farelake.streaming.arrivals import stream_ingest_landing
from farelake.streaming.monitors import stream_route_features
from farelake.streaming.runner import TriggerConfig
from farelake.streaming.sync import stream_sync_landing
from farelake.warehouse.compaction import compact_flight_store
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows
from tests.support.stops import SimulatedCrash, stopping_before_commit_to
from tests.support.tables import (
    NOON,
    append_file,
    make_document,
    make_flight,
    make_landing_file,
    load,
    make_offer,
    write_tables,
    write_file_tree,
)


def test_synced_flights_match_latest_file_versions(
    spark, data_dir, tmp_path, output_dir
):
    lookup_tables = {
        name: load(data_dir, name) for name in ("city_countries", "geocodes")
    }
    landing_files = load(data_dir, "landing_files")
    source_dir = tmp_path / "source"
    random.Random(4).shuffle(landing_files)
    landing_files = [
        make_landing_file(-1, "", landed_at=NOON + timedelta(days=1)),
        *landing_files,
        make_landing_file(-2, make_document(make_offer())),
    ]
    for name, rows in lookup_tables.items():
        append_file(source_dir, name, rows)

    append_file(source_dir, "landing_files", landing_files[:300])
    stream_sync_landing(spark, str(source_dir), output_dir)
    append_file(source_dir, "landing_files", landing_files[300:])
    with stopping_before_commit_to("synced_flights"), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        stream_sync_landing(spark, str(source_dir), output_dir)
    synced_df = stream_sync_landing(spark, str(source_dir), output_dir).drop(
        "file_name"
    )

    sorted_files = sorted(
        landing_files, key=lambda file: (file["landed_at"], file["file_id"])
    )
    latest_files = [
        versions[-1]
        for versions in group_rows(sorted_files, "folder", "file_name").values()
    ]
    expected_df = combine_landing_folders(
        spark,
        write_tables(tmp_path / "latest", landing_files=latest_files, **lookup_tables),
    )
    assert_same_rows(synced_df, expected_df.select(*synced_df.columns))
    assert set(FLIGHT_TABLE.names) <= set(
        VersionedTable(spark, output_dir, "synced_flights").read().columns
    )


def test_directory_streams_detect_new_overwritten_and_emptied_files(
    spark, empty_dir, tmp_path, output_dir
):
    landing_path = tmp_path / "landing area"
    initial_files = {
        "AAA/a.json": make_document(make_offer(price="1")),
        "AAA/b 1%.json": make_document(make_offer(price="2")),
    }
    landing_dir = write_file_tree(landing_path, initial_files)
    for name in initial_files:
        os.utime(landing_path / name, (1e9, 1e9))

    def run_and_collect_prices(job, **options) -> list[float]:
        result_df = job(
            spark, empty_dir, output_dir, landing_dir=landing_dir, **options
        )
        return sorted(row.price for row in result_df.collect())

    assert (
        run_and_collect_prices(stream_sync_landing)
        == run_and_collect_prices(
            stream_ingest_landing, pace=TriggerConfig(files_per_batch=1)
        )
        == [1, 2]
    )
    write_file_tree(
        landing_path,
        {"AAA/a.json": make_document(make_offer(price="3")), "AAA/b 1%.json": b""},
    )
    write_file_tree(landing_path, {"NEW/c.json": make_document(make_offer(price="4"))})
    with stopping_before_commit_to("seen"), pytest.raises(SimulatedCrash):
        run_and_collect_prices(stream_ingest_landing)
    assert run_and_collect_prices(stream_ingest_landing) == [1, 2, 3, 4]
    assert (
        run_and_collect_prices(stream_sync_landing)
        == run_and_collect_prices(stream_sync_landing)
        == [3, 4]
    )

    quarantine_df = VersionedTable(spark, output_dir, "sync_quarantine").read()
    assert quarantine_df.select("folder", "file_name", "reason").collect() == [
        ("AAA", "b 1%.json", "empty")
    ]
    assert (
        max(
            row.error_count
            for row in process_metrics(
                spark, empty_dir, landing_dir=landing_dir
            ).collect()
        )
        == 1
    )


def test_stream_handles_empty_source_and_rejects_versioned_table(
    spark, tmp_path, output_dir
):
    (tmp_path / "combined_flights.parquet").mkdir()
    assert stream_route_features(spark, str(tmp_path), output_dir).collect() == []
    append_file(tmp_path, "combined_flights", [make_flight(1)])
    assert (
        stream_route_features(spark, str(tmp_path), output_dir).first().route_frequency
        == 1
    )

    compact_flight_store(spark, str(tmp_path), str(tmp_path))
    with pytest.raises(ValueError, match="versioned table"):
        stream_route_features(spark, str(tmp_path), output_dir)
