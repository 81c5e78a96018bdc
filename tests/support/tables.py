"""Builders for small input tables. All locations, carriers and fares are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.schemas import INPUT_TABLES

NOON = datetime(2024, 11, 20, 12)


def make_flight(row_id: int, **values) -> dict:
    """Build a `combined_flights` row."""
    return {
        "row_id": row_id,
        "folder": "AAA",
        "flight_id": row_id,
        "search_date": date(2024, 10, 1),
        "search_date_with_hour": datetime(2024, 10, 1, 8),
        "flight_date": date(2024, 12, 20),
        "origin": "BOD",
        "destination": "AAA",
        "destination_city": "Alpha",
        "departure_time": "08:00",
        "arrival_time": "10:00",
        "duration": 120,
        "price": 100.0,
        "is_direct": True,
        "airlines": "Air One",
        "fare_class": "Light",
        "origin_coordinates": "44.837789, -0.57918",
        "destination_coordinates": "50.0, 5.0",
        "distance_km": 700.0,
    } | values


def make_offer(**values) -> dict:
    """Build a raw offer, formatted as on a result page."""
    return {
        "departure_time": "08:00 – 10:00",
        "duration": "2h 00min",
        "price": "100 €",
        "origin_airport": "BOD",
        "is_direct": True,
        "airlines": ["Air One"],
    } | values


def make_document(*offers, **values) -> dict:
    """Build a search document containing the given offers."""
    return {
        "search_date": "2024-10-01 08:00:00",
        "flight_date": "2024-12-20",
        "origin": "BOD",
        "destination": "AAA",
        "destination_city": "Alpha",
        "flights": list(offers),
    } | values


def make_snapshot(snapshot_id: int, *offers, **values) -> dict:
    """Build a `fare_snapshots` row."""
    return (
        {"snapshot_id": snapshot_id, "folder": "AAA", "landed_at": NOON}
        | make_document(*offers)
        | values
    )


def make_landing_file(file_id: int, body: dict | str | None, **values) -> dict:
    """Build a `landing_files` row from a document or raw text."""
    text = json.dumps(body, indent=2) if isinstance(body, dict) else body
    name = "flights_2024-12-20.json"
    return {
        "file_id": file_id,
        "folder": "AAA",
        "file_name": name,
        "landed_at": NOON,
        "body": text,
    } | values


def make_page(page_id: int, html: str | None, **values) -> dict:
    """Build a `result_pages` row."""
    search = {
        "destination": "AAA",
        "flight_date": date(2024, 12, 20),
        "url": "https://fares.example/search",
    }
    return (
        {"page_id": page_id, "fetched_at": NOON, "attempt": 1, "html": html}
        | search
        | values
    )


def make_export(
    export_id: int, body: str | None, file_name: str = "a.csv", **values
) -> dict:
    """Build a row for one version of a CSV export."""
    return {
        "export_id": export_id,
        "file_name": file_name,
        "written_at": NOON,
        "body": body,
    } | values


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table directory as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_file_tree(root: Path, files: dict[str, dict | bytes]) -> str:
    """Write JSON documents or raw bytes to paths relative to `root`."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            json.dumps(content, indent=4).encode()
            if isinstance(content, dict)
            else content
        )
    return str(root)


def load(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def as_snapshots(landing_files: list[dict]) -> list[dict]:
    """Parse valid landing files into snapshot rows without Spark."""

    def cast_is_direct(offer: dict) -> dict:
        booleans = {"true": True, "false": False}
        return offer | {
            "is_direct": booleans.get(json.dumps(offer.get("is_direct")).strip('"'))
        }

    snapshots = []
    for file in landing_files:
        try:
            content = json.loads(file["body"] or "", parse_float=str, parse_int=str)
        except ValueError:
            continue
        is_valid_path = (
            len(file["folder"]) > 2
            and file["folder"][:3].isalpha()
            and file["file_name"].endswith(".json")
        )
        if (
            is_valid_path
            and isinstance(content, dict)
            and isinstance(content.get("flights"), list)
        ):
            offers = [
                cast_is_direct(offer) if isinstance(offer, dict) else None
                for offer in content["flights"]
            ]
            snapshots.append(
                content | file | {"snapshot_id": file["file_id"], "flights": offers}
            )
    return snapshots
