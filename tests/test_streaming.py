"""Test that streaming results are independent of input order, batching and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from farelake.catalog import JOBS
from farelake.sources.versioned import VersionedTable, VersionLog
from farelake.sql_definitions import sql_definitions
from farelake.streaming.alerts import stream_price_drops, stream_score_offers
from farelake.streaming.runner import TriggerConfig
from tests.support.compare import assert_same_rows, run_sql
from tests.support.stops import stopping_before_commit_to, unreadable
from tests.support.tables import (
    append_file,
    make_flight,
    load,
    make_offer,
    make_snapshot,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Maps each job to its source table and the last output it commits in a micro-batch.
STREAMS = {
    "stream_ingest_landing": ("landing_files", "landing_quarantine"),
    "stream_upsert_flights": ("fare_snapshots", "latest_flights"),
    "stream_dedup_snapshots": ("fare_snapshots", None),
    "stream_price_trend": ("fare_snapshots", "price_trend"),
    "stream_price_drops": ("fare_snapshots", "price_drops"),
    "stream_relative_prices": ("fare_snapshots", "rated_offers"),
    "stream_route_features": ("combined_flights", "route_features"),
    "stream_block_rate": ("result_pages", "block_rate"),
}


def remove_last_commit(output_dir: str) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    (commits_dir,) = Path(output_dir).glob("_progress/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_reordering_restart_and_replay(
    spark, awkward_dir, tmp_path, output_dir, name
):
    table, last_output = STREAMS[name]
    source_dir = tmp_path / "source"
    rows = load(awkward_dir, table)
    random.Random(2).shuffle(rows)
    if name == "stream_relative_prices":
        append_file(
            source_dir, "combined_flights", load(awkward_dir, "combined_flights")
        )

    def run_stream():
        return JOBS[name](spark, str(source_dir), output_dir, ONE_FILE_PER_BATCH)

    append_file(source_dir, table, rows[0::3])
    append_file(source_dir, table, rows[1::3])
    if last_output:
        with stopping_before_commit_to(last_output, after=1), pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            run_stream()
    run_stream()
    remove_last_commit(output_dir)
    append_file(source_dir, table, rows[2::3])

    expected = run_sql(awkward_dir, sql_definitions()[name])
    assert_same_rows(run_stream(), expected)
    assert_same_rows(run_stream(), expected)
    if name == "stream_ingest_landing":
        quarantine_df = (
            VersionedTable(spark, output_dir, "landing_quarantine")
            .read()
            .drop("landed_at", "raw_text")
        )
        assert_same_rows(
            quarantine_df,
            run_sql(awkward_dir, sql_definitions()["quarantine_landing_files"]),
        )


def test_late_snapshot_retracts_alert(spark, tmp_path, output_dir):
    def append_and_get_alerts(*searches: tuple[int, int]) -> list[tuple]:
        rows = [
            make_snapshot(
                day, make_offer(price=str(price)), search_date=f"2024-10-0{day}"
            )
            for day, price in searches
        ]
        append_file(tmp_path, "fare_snapshots", rows)
        alerts_df = stream_price_drops(spark, str(tmp_path), output_dir)
        return alerts_df.select("snapshot_id", "previous_snapshot_id").collect()

    assert append_and_get_alerts((1, 100), (5, 90)) == [(5, 1)]
    assert append_and_get_alerts((3, 95)) == []
    assert append_and_get_alerts((4, 200)) == [(5, 4)]


def test_offers_are_scored_once_and_model_retrains_as_history_grows(
    spark, tmp_path, output_dir
):
    def append_and_score(*snapshots: dict) -> dict:
        append_file(tmp_path, "fare_snapshots", list(snapshots))
        scored = stream_score_offers(
            spark, str(tmp_path), output_dir, retrain_growth=0.5
        ).collect()
        assert len({(row.snapshot_id, row.offer_no) for row in scored}) == len(scored)
        return {row.snapshot_id: row for row in scored}

    append_file(
        tmp_path,
        "combined_flights",
        [make_flight(i, price=90.0 + i) for i in range(20)],
    )
    cheap = make_snapshot(1, make_offer(price="40 €"))
    typical = make_snapshot(2, make_offer(price="100 €"))
    scored = append_and_score(
        cheap, cheap, typical, make_snapshot(3, make_offer(price="N/A"))
    )
    assert {snapshot_id: row.is_bargain for snapshot_id, row in scored.items()} == {
        1: True,
        2: False,
    }

    scored = append_and_score(
        cheap, make_snapshot(4, *[make_offer(price="900 €")] * 20, destination="FAR")
    )
    assert (scored[4].model_version, round(scored[4].predicted_price, -1)) == (1, 100)

    scored = append_and_score(
        make_snapshot(5, make_offer(price="300 €"), destination="FAR")
    )
    assert (scored[5].model_version, scored[5].is_bargain) == (2, True)
    assert len(VersionLog(spark, output_dir, "fare_model").history()) == 2


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_upsert_flights", "latest_flights"),
        ("stream_price_drops", "trip_searches"),
    ],
)
def test_batch_reads_only_files_for_affected_dates(
    spark, tmp_path, output_dir, name, table
):
    append_file(tmp_path, "fare_snapshots", [make_snapshot(1, make_offer())])
    JOBS[name](spark, str(tmp_path), output_dir)
    append_file(
        tmp_path,
        "fare_snapshots",
        [
            make_snapshot(
                2, make_offer(), search_date="2024-11-05", flight_date="2025-03-01"
            )
        ],
    )
    with unreadable(Path(output_dir, table).rglob("*.parquet")):
        JOBS[name](spark, str(tmp_path), output_dir)
    assert VersionedTable(spark, output_dir, table).read().count() == 2
