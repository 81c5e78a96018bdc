"""Deterministic flight keys and IDs, and naming conventions for flight files and tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, lower, sha2, substring

from farelake.functions.binding import ColumnOrName, as_column
from farelake.functions.text import mark_missing, fill_not_found
from farelake.schemas import FLIGHT_KEY

KEY_DATES = FLIGHT_KEY[:2]
KEY_TEXTS = FLIGHT_KEY[2:]


def flight_key_parts() -> dict[str, Column]:
    """Return the six key columns that identify a flight on a search date, with missing strings set to 'N/A'."""
    return {name: col(name) for name in KEY_DATES} | {
        name: mark_missing(name) for name in KEY_TEXTS
    }


def flight_key() -> Column:
    """Concatenate the six key columns with '_'. The key excludes carrier, price and search hour."""
    return concat_ws(
        "_",
        *(fill_not_found(part.cast("string")) for part in flight_key_parts().values())
    )


def flight_id() -> Column:
    """Return a deterministic 128-bit hash of `flight_key`. Collision risk is negligible for trillions of flights."""
    return substring(sha2(flight_key(), 256), 1, 32)


def table_name(folder: ColumnOrName) -> Column:
    """Return the table name used to export and load a landing folder's flights."""
    return concat(lit("vols_"), lower(folder), lit("_combines"))


def snapshot_file_name(flight_date: ColumnOrName) -> Column:
    """Return the file name of a flight date's snapshot within its destination's landing folder."""
    return concat(lit("flights_"), as_column(flight_date).cast("string"), lit(".json"))
