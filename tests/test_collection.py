"""Tests for search planning, result page parsing and snapshot writes."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode

from farelake.collection import cards
from farelake.collection.documents import drop_empty_offers, nest_snapshots
from farelake.collection.frontier import crawl_frontier, resolve_planning_period
from farelake.ingest.landing import read_landing_offers
from farelake.plans.backfill import backfill_from_pages
from farelake.plans.collect import collect_snapshots
from farelake.plans.combine import combine_landing_folders
from farelake.schemas import INPUT_TABLES
from farelake.sources.json_documents import read_documents
from farelake.sources.versioned import VersionedTable, VersionLog
from tests.support.brute_force import group_rows, read_cards
from tests.support.compare import assert_same_rows, to_records
from tests.support.tables import (
    make_flight,
    make_landing_file,
    load,
    make_offer,
    make_page,
    make_snapshot,
    write_tables,
)
from tests.support.writes import count_column_shuffles, written_as


@pytest.mark.parametrize(
    "job",
    [cards.extract_flight_cards, cards.card_fares_and_baggage, cards.card_layovers],
)
def test_cards_match_reference_parser(spark, any_dir, job):
    result_df = job(spark, any_dir)
    expected = [
        {
            name: ({"page_id": page["page_id"], "card_no": card_no} | card)[name]
            for name in result_df.columns
        }
        for page in load(any_dir, "result_pages")
        for card_no, card in enumerate(read_cards(page["html"])[:25], 1)
    ]
    assert_same_rows(result_df, expected)


def build_expected_documents(data_dir: str) -> tuple[list[dict], list[dict]]:
    """Return the expected snapshot documents and the searches that have no valid page."""
    cities = {row["code"]: row["city"] for row in load(data_dir, "destinations")}
    existing_files = {
        (row["folder"], row["file_name"]) for row in load(data_dir, "landing_files")
    }
    pages = sorted(
        load(data_dir, "result_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    documents, failed_searches = [], []
    for (code, day), search_pages in group_rows(
        pages, "destination", "flight_date"
    ).items():
        if code not in cities or (code, f"flights_{day}.json") in existing_files:
            continue
        for page in search_pages:
            offers, text = read_cards(page["html"])[:25], (page["html"] or "").lower()
            if offers and "captcha" not in text and "verify you're a human" not in text:
                default_fields = dict.fromkeys(("flight_number", "equipment_type")) | {
                    "origin_airport": "BOD"
                }
                documents.append(
                    {
                        "search_date": f"{page['fetched_at']:%Y-%m-%d %H:%M:%S}",
                        "flight_date": str(day),
                        "origin": "BOD",
                        "destination": code,
                        "destination_city": cities[code],
                        "url": page["url"],
                        "flights": [offer | default_fields for offer in offers],
                    }
                )
                break
        else:
            failed_searches.append({"destination": code, "flight_date": day})
    return documents, failed_searches


def test_collected_snapshots_match_reference(spark, any_dir, output_dir):
    documents, failed_searches = build_expected_documents(any_dir)
    result_df = collect_snapshots(spark, any_dir, output_dir)

    assert_same_rows(read_documents(spark, f"{output_dir}/snapshots"), documents)
    uncollected_df = VersionedTable(spark, output_dir, "uncollected_searches").read()
    assert_same_rows(
        uncollected_df.select("destination", "flight_date"), failed_searches
    )
    for document in documents:
        document["prices"] = [offer["price"] for offer in document.pop("flights")]
    assert_same_rows(result_df, documents)


def test_resumed_collection_writes_only_missing_snapshots(
    spark, awkward_dir, output_dir, tmp_path
):
    tables = {
        name: load(awkward_dir, name)
        for name in ("result_pages", "landing_files", "destinations")
    }
    early_pages = [
        page for page in tables["result_pages"] if page["flight_date"].day < 16
    ]
    collect_snapshots(
        spark,
        write_tables(tmp_path / "part", **tables | {"result_pages": early_pages}),
        output_dir,
    )
    original_contents = {
        path: path.read_bytes()
        for path in Path(output_dir, "snapshots").rglob("*.json")
    }

    assert_same_rows(
        collect_snapshots(spark, awkward_dir, output_dir),
        collect_snapshots(spark, awkward_dir),
    )
    assert original_contents and original_contents == {
        path: path.read_bytes() for path in original_contents
    }


def test_collected_snapshots_can_be_ingested(spark, awkward_dir, output_dir):
    collected_df = collect_snapshots(spark, awkward_dir, output_dir)
    offers_df = read_landing_offers(
        spark, awkward_dir, landing_dir=f"{output_dir}/snapshots"
    )
    expected_df = collected_df.select(
        col("destination").alias("folder"),
        "flight_date",
        explode("prices").alias("price"),
    )
    assert_same_rows(offers_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("day_folders", [False, True])
def test_documents_can_be_filtered_by_destination_and_date(
    spark, tmp_path, output_dir, day_folders
):
    days = date(2024, 12, 20), date(2024, 12, 21)
    rows = [
        make_flight(i, destination=code, flight_date=days[i % 2])
        for i, code in enumerate(["A/1", "A/1", "B", "B"])
    ]
    nest_snapshots(
        spark, write_tables(tmp_path, combined_flights=rows), output_dir, day_folders
    )

    path = VersionLog(spark, output_dir, "snapshots").location()
    actual = read_documents(
        spark, path, destination="A/1", flight_date=days[1]
    ).collect()
    assert [(row.destination, row.flight_date) for row in actual] == [
        ("A/1", "2024-12-21")
    ]
    assert len(list(Path(path).glob("*/day=*"))) == (4 if day_folders else 2)
    with pytest.raises(ValueError, match="already cleaned"):
        read_landing_offers(spark, str(tmp_path), landing_dir=path)


def test_nested_documents_are_shuffled_once_and_compressed(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        combined_flights=[
            make_flight(2, airlines="Aéro"),
            make_flight(1, airlines="One"),
        ],
    )
    with written_as("json") as written_dfs:
        nest_snapshots(spark, data_dir, output_dir)
    assert count_column_shuffles("destination", written_dfs) == 1
    (part_file,) = Path(VersionLog(spark, output_dir, "snapshots").location()).glob(
        "to=AAA/*/*.json.gz"
    )
    assert [
        offer["airlines"]
        for offer in json.loads(gzip.decompress(part_file.read_bytes()))["flights"]
    ] == ["One", "Aéro"]


def test_backfill_keeps_all_valid_pages_and_matches_document_ingestion(
    spark, data_dir, tmp_path, output_dir
):
    make_line = '<div class="vmXl">{}</div>'.format
    paragraph = f"<p>{make_line('1 escale')}<br><b>{make_line(' inner ')}</b>{make_line('b')}</p>"
    nested_html = f'<div class="nrc6">{make_line("a")}{paragraph}{make_line("c")}</div>'
    tables = {
        name: load(data_dir, name)
        for name in ("result_pages", "destinations", "city_countries", "geocodes")
    }
    tables["result_pages"] += [
        make_page(-1, nested_html, destination="GONE"),
        make_page(-2, nested_html, destination="GONE"),
    ]
    pages_dir = write_tables(tmp_path / "data", **tables)
    result_df = backfill_from_pages(spark, pages_dir, output_dir)

    captcha_markers = ("captcha", "verify you're a human")
    expected_cards = [
        {
            "page_id": page["page_id"],
            "card_no": card_no,
            "raw_arrival_time": card["arrival_time"],
        }
        for page in tables["result_pages"]
        if not any(marker in (page["html"] or "").lower() for marker in captcha_markers)
        for card_no, card in enumerate(read_cards(page["html"])[:25], 1)
    ]
    assert_same_rows(result_df.select(*expected_cards[0]), expected_cards)
    assert result_df.filter("page_id = -1").select(
        "destination_city", "raw_arrival_time"
    ).collect() == [("N/A", "inner")]
    skipped_ids = {
        row.page_id
        for row in VersionedTable(spark, output_dir, "pages_left_out").read().collect()
    }
    assert skipped_ids == {page["page_id"] for page in tables["result_pages"]} - {
        card["page_id"] for card in expected_cards
    }

    cleaned_df = result_df.drop(*expected_cards[0])
    ingested_df = combine_landing_folders(
        spark, pages_dir, landing_dir=f"{output_dir}/backfilled_snapshots"
    )
    assert_same_rows(cleaned_df, ingested_df.select(*cleaned_df.columns))


def test_pruned_snapshots_preserve_schema(spark, tmp_path, output_dir):
    rows = [
        make_snapshot(
            1, None, make_offer(price="1 €"), {"price": " "}, make_offer(price="2 €")
        ),
        make_snapshot(2, {}),
    ] * 2
    drop_empty_offers(spark, write_tables(tmp_path, fare_snapshots=rows), output_dir)
    pruned_df = VersionedTable(spark, output_dir, "pruned_snapshots").read()
    assert pruned_df.schema == INPUT_TABLES["fare_snapshots"]
    assert to_records(pruned_df.select("snapshot_id", "flights.price")) == [
        {"snapshot_id": 1, "price": ["1 €", "2 €"]}
    ]


def test_frontier_excludes_only_searches_with_matching_landing_file(spark, tmp_path):
    file_names = [
        "flights_2025-01-02.json",
        "flights_2025-1-3.json",
        "fare_data_2025-01-01.json",
    ]
    landing_files = [
        make_landing_file(i, None, file_name=name) for i, name in enumerate(file_names)
    ]
    landing_files.append(
        make_landing_file(
            9, None, folder="AAA_01_01", file_name="flights_2025-01-01.json"
        )
    )
    data_dir = write_tables(
        tmp_path,
        landing_files=landing_files,
        destinations=[{"code": "AAA", "city": "Alpha"}],
    )
    frontier_df = crawl_frontier(spark, data_dir, start=date(2025, 1, 1), days=3)
    assert sorted(row.flight_date.day for row in frontier_df.collect()) == [1, 3]


def test_resolves_and_validates_planning_period():
    start = date(2025, 1, 1)
    assert resolve_planning_period(start, None, None) == (start, date(2025, 1, 30))
    assert (
        resolve_planning_period(start, start, None)
        == resolve_planning_period(start, None, 1)
        == (start, start)
    )
    with pytest.raises(ValueError, match="not both"):
        resolve_planning_period(start, start, 1)
    with pytest.raises(ValueError, match="before it starts"):
        resolve_planning_period(start, date(2024, 1, 1), None)
