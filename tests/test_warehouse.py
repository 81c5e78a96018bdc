"""Test warehouse merges, loads, corrections and refreshes, including crash recovery."""

from datetime import timedelta
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farelake.analysis.levels import describe_by_carrier
from farelake.ingest.csv_exports import count_export_rows
from farelake.operators.frames import create_local_df
from farelake.plans import refresh
from farelake.plans.report import (
    REPORT_TABLES,
    price_analysis_report,
    read_report_table,
)
from farelake.quality.data_tests import DataTest, DataTestError, failing_flight_rows
from farelake.sources.tables import read_flights
from farelake.sources.versioned import VersionedTable, VersionLog
from farelake.sql_definitions import sql_definitions
from farelake.warehouse import load as loading
from farelake.warehouse import staging
from farelake.warehouse.compaction import compact_flight_store
from farelake.warehouse.coordinates import correct_coordinates
from farelake.warehouse.store import dedupe_with_backup, merge_into_combined
from tests.support.brute_force import ellipsoid_distance_km, group_rows, read_csv
from tests.support.compare import assert_same_rows, to_records, run_sql
from tests.support.stops import SimulatedCrash, stopping_before_commit_to
from tests.support.tables import (
    NOON,
    as_snapshots,
    make_document,
    make_export,
    make_flight,
    make_landing_file,
    load,
    make_offer,
    make_snapshot,
    write_tables,
)

LOCATION_TABLES = {
    "city_countries": [{"city": "Alpha", "country": "Farland"}],
    "geocodes": [{"place": "Alpha, Farland", "lat": 50.0, "lon": 5.0}],
}
STORED_FLIGHTS = [
    make_flight(1),
    make_flight(2, departure_time="09:00"),
    make_flight(3, folder="OLD"),
    make_flight(4, folder="OLD"),
]


@pytest.fixture
def small_dir(tmp_path) -> str:
    snapshots = [
        make_snapshot(9, make_offer(price="70 €")),
        make_snapshot(
            8,
            make_offer(price="80 €"),
            make_offer(price="90 €"),
            landed_at=NOON + timedelta(hours=1),
        ),
        make_snapshot(7, make_offer(), make_offer(), folder="NEW"),
    ]
    landing_files = [
        make_landing_file(
            1,
            make_document(
                make_offer(price="70 €"), make_offer(departure_time="11:00 – 12:00")
            ),
        )
    ]
    tables = {
        "combined_flights": STORED_FLIGHTS,
        "fare_snapshots": snapshots,
        "landing_files": landing_files,
    }
    return write_tables(tmp_path / "data", **tables, **LOCATION_TABLES)


def test_merge_enriches_new_rows_and_preserves_other_folders(
    spark, small_dir, output_dir
):
    merge_into_combined(spark, small_dir, output_dir)
    store = VersionedTable(spark, output_dir, "combined_flights")
    rows_by_folder = group_rows(to_records(store.read().orderBy("row_id")), "folder")

    existing_row, new_row = rows_by_folder["AAA",]
    assert (existing_row["row_id"], len(existing_row["flight_id"])) == (2, 32)
    assert (
        new_row["price"],
        new_row["duration"],
        new_row["destination_coordinates"],
        new_row["row_id"],
    ) == (90, 120, "50.0, 5.0", 9)
    assert [row["flight_id"] for row in rows_by_folder["OLD",]] == ["3", "4"]
    assert [row["row_id"] for row in rows_by_folder["NEW",]] == [5, 6]

    report_df = VersionedTable(spark, output_dir, "merge_report").read()
    assert sorted(report_df.collect()) == [
        ("AAA", 2, 3, 2, 1),
        ("NEW", 0, 2, 2, 1),
        ("OLD", 2, 0, 2, 1),
    ]
    assert sorted(row.row_id for row in store.read(store.version(1)).collect()) == [
        1,
        2,
        3,
        4,
    ]
    assert describe_by_carrier(spark, output_dir).first().n == 6


@pytest.mark.parametrize(
    ("output", "after"), [("combined_flights", 1), ("merge_report", 0)]
)
def test_restarted_merge_matches_uninterrupted_merge(
    spark, small_dir, tmp_path, output, after
):
    baseline_dir = str(tmp_path / "calm")
    restarted_dir = str(tmp_path / "disturbed")
    with stopping_before_commit_to(output, after), pytest.raises(SimulatedCrash):
        merge_into_combined(spark, small_dir, restarted_dir)
    if output == "combined_flights":
        assert read_flights(spark, restarted_dir).count() == len(STORED_FLIGHTS)

    assert_same_rows(
        merge_into_combined(spark, small_dir, restarted_dir),
        merge_into_combined(spark, small_dir, baseline_dir),
    )
    for table in ("combined_flights", "merge_report"):
        assert_same_rows(
            *(
                VersionedTable(spark, run_dir, table).read()
                for run_dir in (restarted_dir, baseline_dir)
            )
        )


def test_deduplication_is_idempotent_and_can_be_rolled_back(
    spark, awkward_dir, output_dir
):
    deduped_count = dedupe_with_backup(spark, awkward_dir, output_dir).count()
    rerun_df = dedupe_with_backup(spark, awkward_dir, output_dir)
    assert rerun_df.agg(count("*"), F.sum("superseded")).first() == (deduped_count, 0)

    VersionedTable(spark, output_dir, "combined_flights").restore(1)
    assert_same_rows(
        read_flights(spark, output_dir), load(awkward_dir, "combined_flights")
    )


def test_load_matches_sequential_file_replay(spark, any_dir, output_dir):
    load_results, tables = [], {}
    for file in sorted(
        load(any_dir, "csv_exports"),
        key=lambda file: (file["written_at"], file["export_id"]),
    ):
        if not file["file_name"].endswith(".csv"):
            continue
        name, rows = file["file_name"].removesuffix(".csv"), read_csv(file["body"])
        is_empty = not (file["body"] or "").split("\n")[0].strip()
        status = "skipped" if is_empty else "failed" if rows is None else "loaded"
        result = {"export_id": file["export_id"], "table_name": name, "status": status}
        load_results.append(
            result | {"rows_loaded": len(rows) if status == "loaded" else 0}
        )
        if status == "loaded":
            tables[name] = load_results[-1]

    for _ in range(2):
        report_df = loading.load_warehouse(spark, any_dir, output_dir)
        assert_same_rows(
            report_df,
            [
                result | {"is_current": result in tables.values()}
                for result in load_results
            ],
        )
        row_counts = (
            loading.open_warehouse(spark, output_dir)
            .read()
            .groupBy("table_name")
            .count()
            .collect()
        )
        assert dict(row_counts) == {
            name: result["rows_loaded"]
            for name, result in tables.items()
            if result["rows_loaded"]
        }


def test_load_replaces_only_tables_with_valid_files(spark, tmp_path, output_dir):
    first_exports = [
        make_export(i, "price\n1\n2", f"{name}.csv") for i, name in enumerate("abcd")
    ]
    # The third file is intentionally truncated.
    second_exports = [
        make_export(5, "price\n3", "a.csv"),
        make_export(6, "price", "b.csv"),
        make_export(7, 'price\n"4', "c.csv"),
    ]
    loading.load_warehouse(
        spark, write_tables(tmp_path / "first", csv_exports=first_exports), output_dir
    )
    with pytest.raises(loading.LoadError, match="1 files"):
        second_dir = write_tables(tmp_path / "second", csv_exports=second_exports)
        loading.load_warehouse(spark, second_dir, output_dir, fail_on_error=True)

    tables = (
        loading.read_warehouse_table(spark, output_dir, name).collect()
        for name in "abcd"
    )
    assert [sorted(row.price for row in rows) for rows in tables] == [
        [3],
        [],
        [1, 2],
        [1, 2],
    ]


def test_row_count_mismatch_aborts_load(spark, output_dir):
    warehouse = loading.open_warehouse(spark, output_dir)
    expected_df = create_local_df(
        spark, [("a", 2)], "table_name string, rows_loaded bigint"
    )
    with pytest.raises(loading.LoadError, match="off by 1"):
        loading.replace_tables(warehouse, expected_df.select("table_name"), expected_df)
    assert warehouse.current() is None


def test_refresh_reports_row_counts(spark, any_dir, tmp_path):
    stored_flights, snapshots = load(any_dir, "combined_flights"), as_snapshots(
        load(any_dir, "landing_files")
    )
    merge_dir = write_tables(
        tmp_path, combined_flights=stored_flights, fare_snapshots=snapshots
    )
    merged_by_folder = group_rows(
        run_sql(merge_dir, sql_definitions()["merge_into_combined"]), "folder"
    )
    stored_flights, snapshots = group_rows(stored_flights, "folder"), group_rows(
        snapshots, "folder"
    )
    expected = [
        {
            "folder": folder,
            "table_name": f"vols_{folder.lower()}_combines",
            "stored_rows": len(stored_flights[folder,]),
            "new_rows": sum(
                offer is not None
                for row in snapshots[folder,]
                for offer in row["flights"]
            ),
            "rows_loaded": len(rows),
        }
        for (folder,), rows in merged_by_folder.items()
    ]
    assert_same_rows(refresh.refresh_warehouse(spark, any_dir), expected)


def test_refresh_recovers_from_crash_at_each_stage_then_loads_incrementally(
    spark, small_dir, tmp_path, output_dir
):
    warehouse = loading.open_warehouse(spark, output_dir)
    for stage in (
        "quarantine",
        "combined_flights",
        "merge_report",
        "exports",
        "warehouse",
    ):
        with stopping_before_commit_to(stage), pytest.raises(SimulatedCrash):
            refresh.refresh_warehouse(spark, small_dir, output_dir)
        assert warehouse.current() is None
    counts_df = refresh.refresh_warehouse(spark, small_dir, output_dir).drop(
        "table_name"
    )
    assert sorted(counts_df.collect()) == [("AAA", 2, 2, 3), ("OLD", 2, 0, 2)]

    incremental_dir = write_tables(
        tmp_path / "later",
        landing_files=[make_landing_file(2, make_document(make_offer(price="5 €")))],
        **LOCATION_TABLES,
    )
    counts_df = refresh.refresh_warehouse(spark, incremental_dir, output_dir).drop(
        "table_name"
    )
    assert sorted(counts_df.collect()) == [("AAA", 3, 1, 3), ("OLD", 2, 0, 2)]
    assert sorted(row.price for row in warehouse.read().collect()) == [
        5,
        100,
        100,
        100,
        100,
    ]
    export_counts_df = count_export_rows(
        spark, incremental_dir, csv_dir=f"{output_dir}/exports"
    )
    assert dict(export_counts_df.collect()) == {
        "vols_aaa_combines.csv": 3,
        "vols_old_combines.csv": 2,
        "TOTAL": 5,
    }


def test_refresh_rewrites_only_changed_folders(spark, tmp_path, output_dir):
    def run_refresh(name: str, landing_files: list[dict]) -> tuple[list, list]:
        data_dir = write_tables(
            tmp_path / name,
            combined_flights=STORED_FLIGHTS,
            landing_files=landing_files,
            **LOCATION_TABLES,
        )
        counts = (
            refresh.refresh_warehouse(spark, data_dir, output_dir)
            .drop("table_name")
            .collect()
        )
        latest_export_dir = Path(VersionLog(spark, output_dir, "exports").location())
        return sorted(counts), sorted(
            path.name.split("_")[1] for path in latest_export_dir.glob("name=*")
        )

    unchanged_files = [
        make_landing_file(1, make_document(make_offer())),
        make_landing_file(2, make_document(make_offer(), make_offer()), folder="TWO"),
    ]
    run_refresh(
        "first",
        [
            *unchanged_files,
            make_landing_file(3, make_document(make_offer()), folder="FIX"),
        ],
    )
    corrected_file = make_landing_file(
        3, make_document(make_offer(airlines=["Air Two"])), folder="FIX"
    )
    counts, rewritten_folders = run_refresh(
        "second",
        [
            *unchanged_files,
            corrected_file,
            make_landing_file(4, make_document(make_offer()), folder="NEW"),
        ],
    )

    assert counts == [
        ("AAA", 2, 1, 2),
        ("FIX", 1, 1, 1),
        ("NEW", 0, 1, 1),
        ("OLD", 2, 0, 2),
        ("TWO", 2, 2, 1),
    ]
    assert rewritten_folders == ["fix", "new", "two"]
    loaded_df = loading.open_warehouse(spark, output_dir).read()
    assert dict(loaded_df.groupBy("folder").count().collect()) == {
        row.folder: row.rows_loaded for row in counts
    }
    assert loaded_df.filter("folder = 'FIX'").first().airlines == "Air Two"


def test_reads_and_merges_skip_unrelated_destination_buckets(
    spark, tmp_path, output_dir
):
    stored_flights = [
        make_flight(1),
        make_flight(2, folder="OLD"),
        make_flight(3, folder="FAR", destination="FAR"),
    ]
    stored_flights.append(make_flight(4, destination=None))
    data_dir = write_tables(
        tmp_path / "data",
        combined_flights=stored_flights,
        fare_snapshots=[make_snapshot(1, make_offer())],
    )
    compact_flight_store(spark, data_dir, output_dir)
    with stopping_before_commit_to("combined_flights"), pytest.raises(SimulatedCrash):
        compact_flight_store(spark, data_dir, output_dir, buckets=2)
    assert_same_rows(
        read_flights(spark, output_dir), load(data_dir, "combined_flights")
    )
    destination_df = read_flights(spark, output_dir, "AAA")
    assert (
        sorted(row.row_id for row in destination_df.collect()),
        len(destination_df.inputFiles()),
    ) == ([1, 2], 1)

    merge_into_combined(spark, data_dir, output_dir)
    store = VersionedTable(spark, output_dir, "combined_flights")
    files_before, files_after = (
        set(store.read(version).inputFiles()) for version in store.history()[-2:]
    )
    assert files_before & files_after == set(
        read_flights(spark, output_dir, "FAR").inputFiles()
    )
    assert spark.read.parquet(*files_after).count() == store.read().count() == 4


def test_invalid_settings_are_reported_before_any_write(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    with pytest.raises(
        refresh.SettingsError, match="geocodes.*does not exist.*inside the landing"
    ):
        refresh.refresh_warehouse(
            spark, str(tmp_path), str(landing_dir / "output"), str(landing_dir)
        )
    assert not list(tmp_path.iterdir())


def test_stale_coordinates_are_corrected_and_logged(spark, any_dir, output_dir):
    def validate_coordinates(*coords) -> tuple | None:
        return (
            coords
            if None not in coords and abs(coords[0]) <= 90 and abs(coords[1]) <= 180
            else None
        )

    def parse_coordinates(text: str | None) -> tuple | None:
        try:
            lat, lon = map(float, (text or "").split(","))
        except ValueError:
            return None
        return validate_coordinates(lat, lon)

    countries = {row["city"]: row["country"] for row in load(any_dir, "city_countries")}
    geocodes = {
        row["place"]: validate_coordinates(row["lat"], row["lon"])
        for row in load(any_dir, "geocodes")
    }
    flights = sorted(load(any_dir, "combined_flights"), key=lambda row: row["row_id"])
    actual_by_id = {
        row.row_id: row
        for row in correct_coordinates(spark, any_dir, output_dir).collect()
    }
    assert len(actual_by_id) == len(flights)

    cached_distance_km = cache(ellipsoid_distance_km)
    stale_cities = set()
    for (city,), rows in group_rows(flights, "destination_city").items():
        new_coords = geocodes.get(f"{city}, {countries.get(city, 'France')}")
        is_stale = city not in (None, "", "N/A") and new_coords != parse_coordinates(
            rows[0]["destination_coordinates"]
        )
        stale_cities |= {city} if is_stale else set()
        for row in rows:
            actual = actual_by_id[row["row_id"]]
            origin_coords = parse_coordinates(row["origin_coordinates"])
            distance = row["distance_km"]
            expected_coords = (
                new_coords
                if is_stale
                else parse_coordinates(row["destination_coordinates"])
            )
            if is_stale and new_coords:
                distance = origin_coords and cached_distance_km(
                    origin_coords, new_coords
                )
            assert (actual.destination_lat, actual.destination_lon) == (
                expected_coords or (None, None)
            )
            assert actual.corrected == is_stale
            assert actual.distance_km == pytest.approx(distance, abs=0.006, nan_ok=True)
    log_rows = VersionedTable(spark, output_dir, "correction_log").read().collect()
    assert sorted(row.destination_city for row in log_rows) == sorted(stale_cities)


def test_staging_table_matches_view_and_staging_is_idempotent(spark, awkward_dir):
    view_df = staging.build_staging_flights(spark, awkward_dir)
    staging.build_staging_flights(spark, awkward_dir, as_table=True)
    assert_same_rows(spark.sql("SELECT * FROM stg_flights"), view_df)
    assert_same_rows(staging.stage_flights(view_df), view_df)


@pytest.mark.parametrize("as_table", [False, True])
def test_data_test_failure_aborts_staging_build(
    spark, awkward_dir, output_dir, monkeypatch, as_table
):
    monkeypatch.setattr(staging, "stage_flights", lambda flights: flights)
    with pytest.raises(DataTestError, match=r"unique\(flight_id\)"):
        staging.build_staging_flights(spark, awkward_dir, output_dir, as_table)
    assert VersionedTable(spark, output_dir, "stg_flights").current() is None


def test_failing_rows_are_quarantined_with_all_columns(spark, awkward_dir, output_dir):
    failing_ids = {
        row.row_id
        for row in failing_flight_rows(spark, awkward_dir, output_dir).collect()
    }
    quarantine_df = (
        VersionedTable(spark, output_dir, "failing_flights")
        .read()
        .drop("failed_tests", "rows_with_flight_id")
    )
    assert_same_rows(
        quarantine_df,
        [
            row
            for row in load(awkward_dir, "combined_flights")
            if row["row_id"] in failing_ids
        ],
    )
    with pytest.raises(ValueError, match="Unknown data test"):
        DataTest("odd", "price")


def test_rerun_overwrites_all_report_tables(spark, awkward_dir, output_dir):
    for destination in ("AAA", "BBB"):
        price_analysis_report(spark, awkward_dir, output_dir, destination)
    for name in ("features", *REPORT_TABLES):
        assert read_report_table(spark, output_dir, name).select(
            "destination"
        ).distinct().collect() == [("BBB",)]
