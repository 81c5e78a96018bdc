"""Extract offers from the cards on result pages. Parsing runs entirely in the JVM and requires no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from farelake.functions import markup
from farelake.functions.binding import let
from farelake.functions.markup import find, find_all, extract_text
from farelake.functions.text import NOT_FOUND, mark_missing, fill_not_found, strip
from farelake.home import HOME_ORIGIN
from farelake.operators.frames import alias_columns, ensure_parallelism
from farelake.schemas import OFFER
from farelake.sources.tables import read_table

# A snapshot is the first screen of results, which the site ranks best first.
CARDS_PER_SNAPSHOT = 25

# CSS classes that identify page elements on the search site.
CARD_CLASS = "nrc6"
SCHEDULE_LINE_CLASS = "vmXl"
DURATION_CLASS = "xdW8"
PRICE_CLASS = "f8F1"
FARE_NAME_CLASS = "DOum-name"
BAGGAGE_CLASS = "ac27"
CARRIER_LOGOS_CLASS = "c5iUd-leg-carrier"
LAYOVER_CLASS = "c_cgF"
AIRPORT_CLASS = "jLhY-airport-info"
CARD_FIELD_CLASSES = (
    SCHEDULE_LINE_CLASS,
    DURATION_CLASS,
    PRICE_CLASS,
    FARE_NAME_CLASS,
    BAGGAGE_CLASS,
    CARRIER_LOGOS_CLASS,
    LAYOVER_CLASS,
    AIRPORT_CLASS,
)

# Keyword that indicates a layover in a schedule line.
STOP_KEYWORD = "escale"

# Maps each known upper-case fare name to its canonical spelling.
FARE_CLASSES = {
    "BASIC": "Basic",
    "BUSINESS": "Business",
    "ECONOMIQUE": "Economy",
    "ÉCONOMIQUE": "Economy",
    "FLEX": "Flex",
    "LIGHT": "Light",
    "PREMIÈRE": "First",
    "STANDARD": "Standard",
}


def extract_cards(visible_html: Column) -> Column:
    """Extract a snapshot's cards from `markup.strip_invisible` output, in page order, as structs of elements."""
    cards = F.slice(
        find_all(markup.annotate_visible_tag_depths(visible_html), "div", CARD_CLASS),
        1,
        CARDS_PER_SNAPSHOT,
    )
    return transform(cards, _extract_card_elements)


def _extract_card_elements(card: Column) -> Column:
    """Extract the elements that contain fields. The card is scanned once; later lookups read only small fragments."""

    def build_elements_struct(fragments: Column) -> Column:
        def find_by_class(
            finder: Callable[..., Column], css_class: str, tag: str = "div"
        ) -> Column:
            return finder(
                markup.concat_parts_with_class(fragments, css_class), tag, css_class
            )

        elements = {
            "markup": card,
            "lines": find_by_class(find_all, SCHEDULE_LINE_CLASS),
            "duration": find_by_class(find, DURATION_CLASS),
            "price": find_by_class(find, PRICE_CLASS),
            "fare_name": find_by_class(find, FARE_NAME_CLASS),
            "allowances": markup.children(find_by_class(find, BAGGAGE_CLASS), "div"),
            "logos": find_by_class(markup.only, CARRIER_LOGOS_CLASS),
            "layovers": find_by_class(markup.only, LAYOVER_CLASS),
            "airports": find_by_class(find_all, AIRPORT_CLASS, "span"),
        }
        return struct(*alias_columns(elements))

    return let(
        markup.find_outermost(card, ("div", "span"), CARD_FIELD_CLASSES),
        build_elements_struct,
    )


def extract_flight_fields(card: Column) -> dict[str, Column]:
    """Extract the departure time, duration, price, destination airport, direct flag and carriers from a card."""
    last_airport = try_element_at(card["airports"], lit(-1))
    carrier_names = markup.extract_attribute_values(card["logos"], "img", "alt")
    return {
        "departure_time": fill_not_found(extract_text(get(card["lines"], 0))),
        "duration": fill_not_found(extract_text(card["duration"])),
        "price": fill_not_found(extract_text(card["price"])),
        "destination_airport": fill_not_found(
            strip(extract_text(find(last_airport, "span")))
        ),
        "is_direct": ~_has_stop(card),
        "airlines": let(
            carrier_names,
            lambda names: when(size(names) > 0, names).otherwise(lit([NOT_FOUND])),
        ),
    }


def extract_fare_fields(card: Column) -> dict[str, Column]:
    """Extract the normalised fare class and baggage allowance from a card."""
    fare_class_map = create_map(
        *(lit(text) for pair in FARE_CLASSES.items() for text in pair)
    )
    raw_fare_name = let(strip(extract_text(card["fare_name"])), mark_missing)
    fare_name = strip(replace(raw_fare_name, lit("Tarif ")))

    def extract_allowance(index: int) -> Column:
        icon_and_count = markup.children(get(card["allowances"], index), "div")
        return let(strip(extract_text(get(icon_and_count, 1))), mark_missing)

    return {
        "fare_class": let(
            fare_name, lambda name: coalesce(fare_class_map[upper(name)], name)
        ),
        "hand_baggage": extract_allowance(0),
        "checked_baggage": extract_allowance(1),
    }


def extract_layover_fields(card: Column) -> dict[str, Column]:
    """Extract the layover airport and duration. The duration is in a title attribute: 'escale de 2h 10min à …'."""
    layover = when(_has_stop(card), markup.find_child(card["layovers"], "span", "span"))
    duration = regexp_replace(
        markup.extract_attribute(layover, "title"),
        r"(?s)^.*?escale de (.*?)(?: à.*)?\z",
        "$1",
    )
    return {
        "layover_airport": let(extract_text(layover), mark_missing),
        "layover_duration": let(duration, mark_missing),
    }


def offer_of(card: Column) -> Column:
    """Convert a card to an offer struct for a snapshot document."""
    fields = (
        extract_flight_fields(card)
        | extract_fare_fields(card)
        | extract_layover_fields(card)
    )
    fields |= {"origin_airport": lit(HOME_ORIGIN), "arrival_time": _raw_arrival(card)}
    return struct(*(fields[name].alias(name) for name in OFFER.names if name in fields))


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per `card`, with a 1-based `card_no`."""
    cards = ensure_parallelism(pages).select(
        "page_id",
        posexplode(extract_cards(markup.strip_invisible("html"))).alias(
            "position", "card"
        ),
    )
    return cards.select("page_id", (col("position") + 1).alias("card_no"), "card")


def _raw_arrival(card: Column) -> Column:
    """Return `arrival_time` as stored in landing files: a later schedule line, which is rarely an actual time."""
    last_line = strip(
        extract_text(
            markup.find_last_sibling(card["markup"], "div", SCHEDULE_LINE_CLASS)
        )
    )
    return let(
        _stops_line(card),
        lambda stops: fill_not_found(
            when(stops.contains(STOP_KEYWORD), last_line).otherwise(stops)
        ),
    )


def _stops_line(card: Column) -> Column:
    return extract_text(get(card["lines"], 1))


def _has_stop(card: Column) -> Column:
    return coalesce(_stops_line(card).contains(STOP_KEYWORD), lit(False))


def _build_card_table(
    spark: SparkSession, data_dir: str, fields: dict[str, Column]
) -> DataFrame:
    return explode_cards(read_table(spark, data_dir, "result_pages")).select(
        "page_id", "card_no", *alias_columns(fields)
    )


def extract_flight_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract times, duration, price, airport, stops and carriers from the cards of all result pages."""
    return _build_card_table(spark, data_dir, extract_flight_fields(col("card")))


def card_fares_and_baggage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and normalise the fare class and baggage allowance of each card."""
    return _build_card_table(spark, data_dir, extract_fare_fields(col("card")))


def card_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the layover airport and duration from each card."""
    return _build_card_table(spark, data_dir, extract_layover_fields(col("card")))
