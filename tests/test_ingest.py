"""Tests for ingesting landing files and CSV exports as typed rows. The malformed files are synthetic."""

import csv
import math
import random
import re
from datetime import date
from functools import cache
from pathlib import Path

import pandas as pd
import pytest

from farelake.catalog import JOBS
from farelake.ingest import csv_exports, landing
from farelake.ingest.metrics import process_metrics
from farelake.ingest.places import snapshot_distances
from farelake.ingest.terciles import with_price_category
from farelake.operators.frames import create_local_df
from farelake.plans.combine import combine_landing_folders
from farelake.schemas import FLIGHT_TABLE
from farelake.sources.versioned import VersionedTable, VersionLog
from farelake.sql_definitions import sql_definitions
from tests.support.brute_force import ellipsoid_distance_km, group_rows, read_csv
from tests.support.compare import assert_same_rows, to_records, run_sql
from tests.support.tables import (
    as_snapshots,
    make_document,
    make_landing_file,
    load,
    make_offer,
    write_tables,
    write_file_tree,
)

NULL_TEXTS = (
    None,
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def test_combine_landing_folders_writes_expected_csv(spark, tmp_path, output_dir):
    def make_search_document(search_date: str, flight_date: str, *prices: int) -> dict:
        offer_fields = {
            "departure_time": "15:25 – 16:25",
            "arrival_time": "direct",
            "destination_airport": "DUB",
        }
        offers = (
            make_offer(
                price=f"{price}\N{NO-BREAK SPACE}€",
                airlines=["Aer Lingus"],
                **offer_fields,
            )
            for price in prices
        )
        return make_document(
            *offers,
            search_date=search_date,
            flight_date=flight_date,
            destination="DUB",
            destination_city="Dublin",
        )

    files = {
        "DUB_19_11/first.json": make_search_document(
            "2024-11-19 23:56:35", "2024-11-20", 100, 93
        ),
        "DUB_19_11/second.json": make_search_document(
            "2024-11-19 23:57:55", "2024-11-22", 183, 156
        ),
        "DUB_19_11/cut.json": b'{"flights": [',
        "LIS/latin.json": b'{"flights": [{"price": "\xe9"}]}',
        "LIS/crashed.json": b"",
        "2024/stray.json": make_document(make_offer()),
    }
    lookup_dir = write_tables(
        tmp_path / "data",
        city_countries=[{"city": "Dublin", "country": "Ireland"}],
        geocodes=[{"place": "Dublin, Ireland", "lat": 53.3493795, "lon": -6.2605593}],
    )
    landing_dir = write_file_tree(tmp_path / "landing", files)
    for _ in range(2):
        combine_landing_folders(spark, lookup_dir, output_dir, landing_dir)

    (csv_path,) = Path(VersionLog(spark, output_dir, "combined").location()).glob(
        "*/*.csv"
    )
    header, *lines = csv_path.read_text(encoding="utf-8").splitlines()
    assert csv_path.parent.name == "name=vols_dub_19_11_combines"
    assert header == ",".join(f'"{name}"' for name in FLIGHT_TABLE.names)
    format_line = (
        '"2024-11-19","{0}","BOD","DUB","Dublin","N/A","15:25","16:25","120","{1}","True","BOD","DUB","N/A","N/A",'
        '"N/A","","Aer Lingus","N/A","N/A","44.837789, -0.57918","53.3493795, -6.2605593","1032.73",'
        '"2024-11-19 {2}","{0} 15:25:00","{0} 16:25:00","","{3}","{4}","afternoon","court","{5}"'
    ).format
    assert sorted(line.rpartition(",")[0] for line in lines) == [
        format_line("2024-11-20", 100.0, "23:56:35", 1, "Wednesday", "cheap"),
        format_line("2024-11-20", 93.0, "23:56:35", 1, "Wednesday", "cheap"),
        format_line("2024-11-22", 156.0, "23:57:55", 3, "Friday", "high"),
        format_line("2024-11-22", 183.0, "23:57:55", 3, "Friday", "high"),
    ]
    assert len({(fields[1], fields[-1]) for fields in csv.reader(lines)}) == 2
    quarantine_df = (
        VersionedTable(spark, output_dir, "quarantine")
        .read()
        .select("file_name", "reason")
    )
    assert dict(quarantine_df.collect()) == {
        "cut.json": "invalid_json",
        "latin.json": "empty",
        "crashed.json": "empty",
    }


def test_full_transform_matches_individual_steps(spark, any_dir, tmp_path):
    lookup_tables = {
        name: load(any_dir, name) for name in ("city_countries", "geocodes")
    }
    steps_dir = write_tables(
        tmp_path,
        fare_snapshots=as_snapshots(load(any_dir, "landing_files")),
        **lookup_tables,
    )
    steps = [
        "flatten_offers",
        "parse_offer_durations",
        "parse_offer_times",
        "price_terciles",
        "flight_keys",
    ]
    step_rows = [
        row for step in steps for row in run_sql(steps_dir, sql_definitions()[step])
    ]
    date_rows = run_sql(steps_dir, sql_definitions()["parse_offer_dates"])
    rows_by_snapshot = group_rows(
        date_rows + to_records(snapshot_distances(spark, steps_dir)), "snapshot_id"
    )

    result_df = combine_landing_folders(spark, any_dir).drop("is_direct")
    expected = []
    for (file_id, _), offer_rows in group_rows(
        step_rows, "snapshot_id", "offer_no"
    ).items():
        row = {
            name: value
            for partial_row in offer_rows + rows_by_snapshot[file_id,]
            for name, value in partial_row.items()
        }
        row |= {
            "file_id": file_id,
            "price": row["price"]
            and float(pd.Series(row["price"], dtype="float32")[0]),
        }
        expected.append({name: row[name] for name in result_df.columns})
    assert_same_rows(result_df, expected)


def test_snapshot_distances(spark, any_dir):
    countries = {row["city"]: row["country"] for row in load(any_dir, "city_countries")}
    coordinates = {
        row["place"]: (row["lat"], row["lon"]) for row in load(any_dir, "geocodes")
    }
    cities = {
        row["snapshot_id"]: row["destination_city"]
        for row in load(any_dir, "fare_snapshots")
    }
    cached_distance_km = cache(ellipsoid_distance_km)

    result = snapshot_distances(spark, any_dir).collect()
    assert sorted(row.snapshot_id for row in result) == sorted(cities)
    for row in result:
        city = cities[row.snapshot_id]
        country = None if city in (None, "", "N/A") else countries.get(city, "France")
        assert (row.country, row.country_is_default) == (
            country,
            country and city not in countries,
        )
        lat, lon = coordinates.get(f"{city}, {country}", (None, None))
        if None in (lat, lon) or abs(lat) > 90:
            assert (row.destination_coordinates, row.distance_km) == (None, None)
        else:
            assert row.destination_coordinates == f"{lat}, {lon}"
            assert row.distance_km == pytest.approx(
                cached_distance_km((44.837789, -0.57918), (lat, lon)), abs=0.006
            )


def test_terciles_match_pandas_qcut(spark):
    rng = random.Random(1)
    prices_by_folder = {
        str(i): [rng.choice([None, *range(90, 130)]) for _ in range(rng.randint(1, 13))]
        for i in range(300)
    }
    expected = []
    for folder, prices in prices_by_folder.items():
        try:
            labels = list(
                pd.qcut(
                    pd.Series(prices, dtype=float).fillna(-1),
                    3,
                    labels=["cheap", "standard", "high"],
                )
            )
        except ValueError:
            labels = [None] * len(prices)
        pairs = zip(prices, labels, strict=True)
        expected += [
            {"folder": folder, "price": p and float(p), "price_category": label}
            for p, label in pairs
        ]
    offers_df = create_local_df(
        spark,
        [(row["folder"], row["price"]) for row in expected],
        "folder string, price double",
    )
    assert_same_rows(with_price_category(offers_df), expected)


def test_numeric_prices_preserve_raw_text(spark, tmp_path):
    body = '{"flights": [{"price": 120.50}, {"price":1E3}, {"\\u0070rice" : -0}, {"price": "a \\"price\\": 1.0"}]}'
    offers_df = landing.read_landing_offers(
        spark, write_tables(tmp_path, landing_files=[make_landing_file(1, body)])
    )
    assert [row.price for row in offers_df.orderBy("offer_no").collect()] == [
        "120.50",
        "1E3",
        "-0",
        'a "price": 1.0',
    ]


@pytest.fixture
def mixed_landing(tmp_path) -> str:
    bodies = [
        make_document(make_offer()),
        make_document(make_offer(), [1], None),
        make_document(make_offer(), origin=None),
        '{"cut',
    ]
    files = [
        make_landing_file(i, body, folder="BBB" if i else "AAA")
        for i, body in enumerate(bodies)
    ]
    return write_tables(tmp_path / "data", landing_files=files)


def test_quarantine_preserves_raw_text_and_is_idempotent(
    spark, mixed_landing, output_dir
):
    for _ in range(2):
        landing.quarantine_landing_files(spark, mixed_landing, output_dir)
    quarantine_df = (
        VersionedTable(spark, output_dir, "quarantine")
        .read()
        .select("file_id", "offer_no", "raw_text")
    )
    assert sorted(quarantine_df.collect()) == [
        (1, 2, "[1]"),
        (1, 3, None),
        (3, 0, '{"cut'),
    ]
    assert VersionedTable(spark, output_dir, "accepted_offers").read().count() == 3


def test_strict_load_records_rejected_files_and_optionally_fails(
    spark, mixed_landing, output_dir
):
    assert (
        landing.load_files_strict(
            spark, mixed_landing, folder="AAA", fail_on_reject=True
        ).count()
        == 1
    )
    with pytest.raises(landing.RejectedFilesError, match="3 files"):
        landing.load_files_strict(spark, mixed_landing, output_dir, fail_on_reject=True)
    rejected_df = (
        VersionedTable(spark, output_dir, "rejected_files")
        .read()
        .select("file_id", "reason")
    )
    assert dict(rejected_df.collect()) == {
        1: "bad_offer",
        2: "missing_metadata",
        3: "invalid_json",
    }


def test_metrics_from_previous_runs_are_retained(spark, mixed_landing, output_dir):
    for _ in range(2):
        process_metrics(spark, mixed_landing, output_dir)
    log = VersionLog(spark, output_dir, "metrics")
    totals = [
        spark.read.json(f"{log.location(run)}/counters").where("is_total").first()
        for run in log.history()
    ]
    assert [(row.error_count, row.seconds > 0) for row in totals] == [(3, True)] * 2
    assert totals[0].started_at < totals[1].started_at
    messages = sorted(
        row.message for row in spark.read.json(f"{log.location()}/errors").collect()
    )
    assert messages == [
        "file skipped: invalid_json",
        "offer 2 is not an object",
        "offer 3 is not an object",
    ]


def cast_value(text: str | None, dtype: str):
    if text in NULL_TEXTS:
        return None
    if dtype in ("int", "bigint") and re.fullmatch(r"[+-]?\d+(\.0)?", text):
        number = int(text.removesuffix(".0"))
        return number if abs(number) < 2 ** (31 if dtype == "int" else 63) else None
    if dtype == "boolean":
        return {"True": True, "False": False}.get(text)
    try:
        value = {"date": date.fromisoformat, "double": float, "string": str}.get(
            dtype, lambda _: None
        )(text)
    except ValueError:
        return None
    return None if value == math.inf else value


def test_parsed_exports_match_csv_module(spark, any_dir):
    result_df = csv_exports.read_csv_exports(spark, any_dir)
    dtypes = result_df.drop("export_id", "record_no").dtypes
    expected = [
        {"export_id": file["export_id"], "record_no": record_no}
        | {name: cast_value(record.get(name), dtype) for name, dtype in dtypes}
        for file in load(any_dir, "csv_exports")
        if file["file_name"].endswith(".csv")
        for record_no, record in enumerate(read_csv(file["body"]) or [], 1)
    ]
    assert_same_rows(result_df, expected)


def test_export_row_counts(spark, any_dir, output_dir):
    sorted_exports = sorted(
        load(any_dir, "csv_exports"),
        key=lambda file: (file["written_at"], file["export_id"]),
    )
    latest_exports = {
        file["file_name"]: read_csv(file["body"])
        for file in sorted_exports
        if file["file_name"].endswith(".csv")
    }
    counts = {
        name: len(rows) for name, rows in latest_exports.items() if rows is not None
    }

    result = csv_exports.count_export_rows(spark, any_dir, output_dir).collect()
    assert sorted(result) == sorted([*counts.items(), ("TOTAL", sum(counts.values()))])
    unreadable_files = (
        VersionedTable(spark, output_dir, "unreadable_files").read().collect()
    )
    assert {
        row.file_name for row in unreadable_files
    } == latest_exports.keys() - counts.keys()


def test_csv_files_are_unioned_by_column_name(spark, tmp_path, empty_dir):
    files = {
        "a.csv": b"price,origin\n1.5,BOD\n",
        "b.csv": b'"seat","price"\r\n"12A","2"',
        "c.txt": b"price\n3",
    }
    result_df = JOBS["read_csv_exports"](
        spark, empty_dir, write_file_tree(tmp_path, files), all_columns=True
    )
    assert result_df.columns == [
        "export_id",
        "record_no",
        *FLIGHT_TABLE.names,
        "other_columns",
    ]
    actual = (
        result_df.select("price", "origin", "other_columns").orderBy("price").collect()
    )
    assert actual == [(1.5, "BOD", {}), (2.0, None, {"seat": "12A"})]


def test_csv_round_trip(spark, any_dir, tmp_path):
    def get_expected_value(name: str, value):
        if name == "search_date_with_hour":
            return value and value.replace(microsecond=0)
        return (
            None
            if name != "folder" and (value in NULL_TEXTS or value != value)
            else value
        )

    restored_rows = to_records(csv_exports.csv_roundtrip(spark, any_dir))
    flights = load(any_dir, "combined_flights")
    assert_same_rows(
        restored_rows,
        [
            {name: get_expected_value(name, row[name]) for name in restored_rows[0]}
            for row in flights
        ],
    )
    assert_same_rows(
        csv_exports.csv_roundtrip(
            spark, write_tables(tmp_path, combined_flights=restored_rows)
        ),
        restored_rows,
    )


@pytest.mark.parametrize(
    ("options", "suffix"), [({}, ".csv.gz"), ({"uncompressed": True}, ".csv")]
)
def test_csv_round_trip_is_compressed_by_default(spark, tmp_path, options, suffix):
    rows = [{"row_id": 1, "folder": "AAA", "airlines": 'Aéro "Sud",\r\n& Co'}]
    data_dir = write_tables(tmp_path / "data", combined_flights=rows)
    restored_df = csv_exports.csv_roundtrip(spark, data_dir, str(tmp_path), **options)
    assert to_records(restored_df.select(*rows[0])) == rows
    (part_file,) = tmp_path.glob("flights_csv/*/name=AAA/part-*")
    assert part_file.name.endswith(suffix)
