"""Schema definitions and the key columns for routes, trips and flights."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT_MAP = MapType(TEXT, TEXT)

ROUTE = ("origin", "destination")
TRIP = (*ROUTE, "flight_date")
MARKET = (*TRIP, "search_date")
FLIGHT = (*TRIP, "departure_time", "arrival_time")
# Upsert key for offers: identifies a flight on a given search date.
FLIGHT_KEY = ("search_date", "flight_date", *ROUTE, "departure_time", "arrival_time")


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Map each field name to its data type."""
    return {field.name: field.dataType for field in schema}


def with_fields(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema`, overriding the types of existing `fields` and appending new ones."""
    return struct(**(types_of(schema) | fields))


# A raw offer as displayed on a result page. Older collectors omit some fields.
OFFER = struct(
    departure_time=TEXT,
    arrival_time=TEXT,
    duration=TEXT,
    price=TEXT,
    origin_airport=TEXT,
    destination_airport=TEXT,
    is_direct=FLAG,
    checked_baggage=TEXT,
    hand_baggage=TEXT,
    layover_airport=TEXT,
    layover_duration=TEXT,
    airlines=ArrayType(TEXT),
    fare_class=TEXT,
    flight_number=TEXT,
    equipment_type=TEXT,
)

# One search with its offers in page order.
DOCUMENT = struct(
    search_date=TEXT,
    flight_date=TEXT,
    origin=TEXT,
    destination=TEXT,
    destination_city=TEXT,
    url=TEXT,
    flights=ArrayType(OFFER),
)

# Compatible with all landing file versions, some of which store `is_direct` as a string.
LANDING_DOCUMENT = with_fields(
    DOCUMENT, flights=ArrayType(with_fields(OFFER, is_direct=TEXT))
)

# Cleaned offer-level fields, excluding search-level fields.
CLEAN_OFFER = struct(
    departure_time=TEXT,
    arrival_time=TEXT,
    duration=INT,
    price=FLOAT,
    is_direct=FLAG,
    origin_airport=TEXT,
    destination_airport=TEXT,
    checked_baggage=TEXT,
    hand_baggage=TEXT,
    layover_airport=TEXT,
    layover_duration=INT,
    airlines=TEXT,
    flight_connection_company=TEXT,
    fare_class=TEXT,
)

# The 33 columns of the flight table, in CSV column order.
FLIGHT_TABLE = struct(
    search_date=DATE,
    flight_date=DATE,
    origin=TEXT,
    destination=TEXT,
    destination_city=TEXT,
    url=TEXT,
    **types_of(CLEAN_OFFER),
    origin_coordinates=TEXT,
    destination_coordinates=TEXT,
    distance_km=DOUBLE,
    search_date_with_hour=TIMESTAMP,
    flight_date_with_time=TIMESTAMP,
    flight_arrival_with_time=TIMESTAMP,
    second_flight_duration=INT,
    days_until_flight=INT,
    day_of_week=TEXT,
    departure_period=TEXT,
    flight_type=TEXT,
    price_category=TEXT,
    flight_id=TEXT,
)

INPUT_TABLES = {
    "combined_flights": struct(
        row_id=LONG,
        folder=TEXT,
        flight_id=LONG,
        search_date=DATE,
        search_date_with_hour=TIMESTAMP,
        flight_date=DATE,
        origin=TEXT,
        destination=TEXT,
        destination_city=TEXT,
        url=TEXT,
        **types_of(CLEAN_OFFER),
        origin_coordinates=TEXT,
        destination_coordinates=TEXT,
        distance_km=DOUBLE,
    ),
    "fare_snapshots": struct(
        snapshot_id=LONG, folder=TEXT, landed_at=TIMESTAMP, **types_of(DOCUMENT)
    ),
    "landing_files": struct(
        file_id=LONG, folder=TEXT, file_name=TEXT, landed_at=TIMESTAMP, body=TEXT
    ),
    "result_pages": struct(
        page_id=LONG,
        fetched_at=TIMESTAMP,
        destination=TEXT,
        flight_date=DATE,
        attempt=INT,
        url=TEXT,
        html=TEXT,
    ),
    "csv_exports": struct(
        export_id=LONG, file_name=TEXT, written_at=TIMESTAMP, body=TEXT
    ),
    "destinations": struct(code=TEXT, city=TEXT),
    "city_countries": struct(city=TEXT, country=TEXT),
    "geocodes": struct(place=TEXT, lat=DOUBLE, lon=DOUBLE),
}
