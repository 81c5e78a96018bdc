"""Generate low-cardinality input tables with frequent ties, duplicates and unparseable strings.

All data, including the deliberately malformed files and pages, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support.tables import (
    NOON,
    make_document,
    make_export,
    make_flight,
    make_landing_file,
    make_offer,
    make_page,
    make_snapshot,
)

NBSP = "\N{NO-BREAK SPACE}"
MISSING = [None, "", "N/A"]
FOLDERS = ["AAA", "AAA", "AAA", "aaa", "BBB_01_10", "ÉTÉ a/b=c%"]
CODES = ["AAA"] * 8 + ["BBB"] * 4 + ["CCC", "CCC", "BOD", "aaa", " AAA", *MISSING]
CITIES = [
    "Alpha",
    "Alpha",
    "Beta",
    "Gamma",
    "Delta, Upper",
    "Home",
    "Antipode",
    "Nowhere",
    "alpha",
    *MISSING,
]
CARRIERS = ["Air One"] * 4 + [
    "Blue",
    "Blue",
    'fly "Go", ltd\\',
    "Écho",
    "Line\r\nbreak ",
    "None",
    *MISSING,
]
PRICES = [
    50.0,
    50.0,
    75.0,
    75.0,
    80.25,
    99.99,
    100.0,
    100.0,
    120.0,
    140.0,
    200.0,
    310.0,
]
EDGE_CASE_PRICES = [0.0, -30.0, 9000.0, math.nan, math.inf, -math.inf, None]

PRICE_TEXTS = [f"{n}{NBSP}€" for n in (50, 72, 80, 81, 90, 100, 100, 140)] + [
    *(
        f"1\N{NARROW NO-BREAK SPACE}480{NBSP}€",
        "75€",
        "\n63.5 €\t",
        ".5",
        "1e2",
        "+7.",
        "0 €",
        "-5 €",
    ),
    *(
        "62,50 €",
        "$80",
        "dès 80 €",
        "NaN",
        "Infinity",
        "1e999",
        "1_000",
        "10d",
        "0x10",
        "٣",
        *MISSING,
    ),
]
TIME_RANGES = ["08:00 – 10:00"] * 5 + [
    *(
        "21:15—07:40+1",
        f" 4:5{NBSP}-{NBSP}23:59\n+1 ",
        "12:00 – 13:50+2",
        "17:00+1 – 24:00",
        "22:00 – 10:60",
    ),
    *("05:00 – ", "-", "08:00", "8h00 – 9h00", "08:00 – 09:00 – 10:00", *MISSING),
]
DURATIONS = [
    *(
        "1h 30min",
        "1h31",
        "3H 00MIN",
        f"6h{NBSP}00min",
        "12h",
        "12h 01min",
        "45min",
        "0h 45min",
        "2h 5min more",
    ),
    *(
        "-1h 30min",
        "+2h -5min",
        "6h xmin",
        "1j 2h",
        "1.5h",
        "h",
        "99999999h",
        "9" * 30,
        *MISSING,
    ),
]
SEARCH_TIMES = [
    f"2024-10-0{day} 0{hour}:00:00" for day in (1, 1, 2, 3) for hour in (7, 8, 9)
] + [
    *(
        "2024-10-02T08:00:00",
        "2024-10-02",
        "2024-10-02 24:00:00",
        "2024-10-2",
        "2024-10-02\n",
        *MISSING,
    ),
]
FLIGHT_DAYS = ["2024-12-20"] * 8 + [
    "2024-12-31",
    "2024-12-21 10:00:00",
    "2025-02-30",
    "0000-01-01",
    *MISSING,
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "combined_flights": _generate_flights(rng),
        "fare_snapshots": _generate_snapshots(rng),
        "landing_files": _generate_landing_files(rng),
        "result_pages": _generate_pages(rng),
        "csv_exports": _generate_exports(rng),
        "destinations": [
            {"code": "AAA", "city": "Alpha"},
            {"code": "BBB", "city": "Gamma"},
        ],
        "city_countries": [
            {"city": city, "country": "Farland"}
            for city in ("Alpha", "Beta", "Antipode", "N/A")
        ],
        "geocodes": [
            {"place": place, "lat": lat, "lon": lon}
            for place, lat, lon in [
                ("Alpha, Farland", 50.0, 5.0),
                ("Alpha, France", 1.0, 1.0),
                ("Beta, Farland", 91.0, 5.0),
                ("Beta, France", 2.0, 2.0),
                ("Gamma, France", 0.0005, -0.00002),
                ("Delta, Upper, France", -33.8688197, 151.2092955),
                ("Home, France", 44.837789, -0.57918),
                ("Antipode, Farland", -43.7, 178.9),
                ("Nowhere, France", None, 3.0),
                ("N/A, Farland", 3.0, 3.0),
            ]
        ],
    }


def _generate_flights(rng: random.Random) -> list[dict]:
    search_dates = [
        date(2024, 10, 1) + timedelta(days)
        for days in (-40, -3, 0, 0, 1, 2, 9, 30, 31, 33, 85)
    ]
    flight_dates = [
        date(2024, 12, 20) + timedelta(days) for days in (0, 0, 0, 1, 2, 3, 7, 8, 75)
    ]
    rows = []
    for row_id in rng.sample(range(-50, 5000), 1500):
        search_date = rng.choice([*search_dates, None])
        search_timestamp = search_date and datetime(
            search_date.year, search_date.month, search_date.day, 8
        )
        rows.append(
            make_flight(
                row_id,
                folder=rng.choice([*FOLDERS, "OLD", "", "NA", "long " * 80]),
                flight_id=rng.choice(
                    [None, 1, 2**63 - 1, row_id, row_id, rng.randrange(300)]
                ),
                search_date=search_date,
                search_date_with_hour=rng.choice(
                    [search_timestamp] * 6 + [None, NOON.replace(microsecond=999_999)]
                ),
                flight_date=rng.choice([*flight_dates, None]),
                origin=rng.choice(["BOD"] * 25 + CODES),
                destination=rng.choice(CODES),
                destination_city=rng.choice(CITIES),
                url=rng.choice(
                    [
                        "https://fares.example/?a=1,2",
                        '\\"',
                        "#",
                        " ",
                        "\r",
                        '\0"',
                        "x" * 9000,
                        None,
                    ]
                ),
                departure_time=rng.choice(
                    ["08:00"] * 8 + ["8:00", "21:15", "99:00", "123:00", *MISSING]
                ),
                arrival_time=rng.choice(["10:00"] * 12 + ["07:40+1", *MISSING]),
                duration=rng.choice([90, 120, 120, 180, 181, 800, 0, -5, None]),
                price=rng.choice(PRICES * 3 + EDGE_CASE_PRICES),
                is_direct=rng.choice([True, True, False, False, None]),
                checked_baggage=rng.choice(["0", "1", "1 valise", *MISSING]),
                layover_airport=rng.choice(["HUB", "HUB", "BOD", "AAA", *MISSING]),
                layover_duration=rng.choice([None, 0, 59, 60, 500, -1]),
                airlines=rng.choice(CARRIERS),
                flight_connection_company=rng.choice(
                    MISSING * 200 + ["Blue", "Partner only", "Air One"]
                ),
                fare_class=rng.choice(["Light", "Light", "Flex", "null", *MISSING]),
                origin_coordinates=rng.choice(
                    ["44.837789, -0.57918", "10, 20", "95.0, 0.0", *MISSING]
                ),
                destination_coordinates=rng.choice(
                    ["50.0, 5.0", "50,5.00", "51.0, 5.0", "50.0", "x, y", None]
                ),
                distance_km=rng.choice(
                    [700.1, 700.1, 1234.5, 0.0, math.nan, math.inf, None]
                ),
            )
        )
    constant_price_rows = [
        make_flight(
            6000 + i, destination="EQL", folder="EQL", price=0.1, distance_km=0.1
        )
        for i in range(7)
    ]
    zero_mean_rows = [
        make_flight(6010 + i, destination="NIL", price=price)
        for i, price in enumerate((-5.0, 5.0))
    ]
    singleton_rows = [
        make_flight(6020, destination="ONE", airlines="Solo"),
        make_flight(6021, destination="NOP", folder="NOP", price=None),
    ]
    return rows + constant_price_rows + zero_mean_rows + singleton_rows


def _generate_document(rng: random.Random) -> dict:
    def generate_offer() -> dict | None:
        blank_offer = {
            "origin_airport": "BOD",
            "price": f" {NBSP}",
            "duration": "N/A",
            "airlines": ["N/A", None],
        }
        random_offer = make_offer(
            departure_time=rng.choice(TIME_RANGES),
            duration=rng.choice(DURATIONS),
            layover_duration=rng.choice(DURATIONS),
            price=rng.choice(PRICE_TEXTS),
            is_direct=rng.choice([True, False, None]),
            airlines=rng.choice(
                [None, [], rng.choices(CARRIERS, k=1), rng.choices(CARRIERS, k=3)]
            ),
            fare_class=rng.choice(["Light", "Flex", *MISSING]),
        )
        return rng.choice(
            [random_offer] * 10
            + [None, {}, blank_offer, blank_offer | {"airlines": [None, "Blue"]}]
        )

    return make_document(
        search_date=rng.choice(SEARCH_TIMES),
        flight_date=rng.choice(FLIGHT_DAYS),
        origin=rng.choice(["BOD"] * 12 + MISSING),
        destination=rng.choice(CODES),
        destination_city=rng.choice(CITIES),
        flights=rng.choice(
            [None, *[[generate_offer() for _ in range(rng.randrange(7))]] * 12]
        ),
    )


def _generate_arrival_time(rng: random.Random) -> datetime:
    return NOON + timedelta(
        minutes=rng.choice([0, 0, 59, 60, 3000]), microseconds=rng.choice([0, 0, 500])
    )


def _generate_snapshots(rng: random.Random) -> list[dict]:
    rows = [
        make_snapshot(
            snapshot_id,
            folder=rng.choice([*FOLDERS, "NEW"]),
            landed_at=_generate_arrival_time(rng),
            **_generate_document(rng),
        )
        for snapshot_id in rng.sample(range(1000), 300)
    ]
    rows += [
        make_snapshot(1001, make_offer(), make_offer(), folder="SAME"),
        make_snapshot(1002, None, folder="OLD"),
    ]
    return rows + rng.choices(rows, k=40)


def _generate_landing_files(rng: random.Random) -> list[dict]:
    valid_json = json.dumps(make_document(make_offer()))
    mixed_type_document = make_document(
        make_offer(price=120.5, is_direct="false"),
        7,
        "text",
        [],
        make_offer(price=99, is_direct=1),
        extra={"a": 1},
    )
    edge_case_bodies = [
        None,
        "",
        " \n",
        valid_json[:-20],
        valid_json + " junk",
        valid_json + valid_json,
        "<html>",
        f"[{valid_json}]",
        "null",
        "3",
    ]
    edge_case_bodies += [
        "{}",
        '{"flights": {}}',
        '{"flights": "[]"}',
        '{"Flights": [], "a.b \\u00e9": null}',
        mixed_type_document,
    ]
    return [
        make_landing_file(
            file_id,
            body,
            folder=rng.choice(
                FOLDERS * 3 + ["NEW", "BBB", "metrics", "_old", "v2_AAA", "AB"]
            ),
            file_name=rng.choice(
                ["flights_2024-12-20.json"] * 9
                + ["flights_2024-12-21 .json", "a.JSON", "b.tmp"]
            ),
            landed_at=_generate_arrival_time(rng),
        )
        for file_id, body in enumerate(
            edge_case_bodies * 3 + [_generate_document(rng) for _ in range(150)]
        )
    ]


def _generate_card(rng: random.Random) -> str:
    layover_text = rng.choice(
        [
            "escale de 2h 05min à X &amp; Y à Z",
            "Escale de 6h",
            "une escale de 1h",
            "escale de ",
            "",
        ]
    )
    fare_class = rng.choice(
        [
            " Tarif light&nbsp;",
            "Première",
            "Tarif Tarif éco",
            "tarif Flex",
            "&nbsp;",
            "&amp;lt;",
        ]
    )
    fragments = [
        '<div class="c5iUd-leg-carrier"><img src="a" alt="A &quot;1&quot;"><img alt=""><p><img alt="<B>"/></p></div>',
        '<img alt="advert"><div class="c5iUd-leg-carrier x"><img data-alt="no" src="c"></div>',
        '<div class="vmXl big"><span>07:30</span> – <span>03:00<sup>+1</sup></span><br></div>',
        f'<div id="a>b" class="x\nvmXl"><span>{rng.choice(["direct", "1 escale", "1 escale", "Escale"])}</span></div>',
        '<span class="jLhY-airport-info"><span>BOD</span></span>',
        '<span class="jLhY-airport-info"><b><span>&nbsp;AAA </span></b><span>Alpha</span></span>',
        '<div class="c_cgF"><span><b><span title="no">not a child</span></b></span></div>',
        f'<div class="c_cgF"><span><i>via</i><span title="{layover_text}">{rng.choice(["HUB", " ", ""])}</span></span></div>',
        '<div class="xdW8"><div class="vmXl"> 14h 30min</div></div>',
        '<div class="f8F1-small" data-class="f8F1">1 €</div><!-- <div class="f8F1"> -->',
        f'<div class="f8F1"><div><div>{rng.randrange(900)}</div></div>&nbsp;€ </div><div class="f8F1">2 €</div>',
        f'<div class="DOum-name">{fare_class}</div>',
        '<div class="ac27"><p><div>no</div></p><div><div><div></div></div><div> 1 </div></div>'
        f'<div><div></div><span></span><div>{rng.choice(["2 valises", "&nbsp;"])}</div></div></div>',
    ]
    inner_html = "".join(fragment for fragment in fragments if rng.random() < 0.8)
    nested_card = _generate_card(rng) if rng.random() < 0.05 else ""
    css_classes = rng.choice(["nrc6", "promo nrc6", "nrc6 best"])
    return f'<div class="{css_classes}"><div class="nrc6-wrapper">{inner_html}</div>{nested_card}</div>'


def _generate_pages(rng: random.Random) -> list[dict]:
    def generate_html() -> str | None:
        head = """<head><meta charset="utf-8"><script>if (a<b) write('<div class="nrc6">')</script></head>"""
        captcha_html = rng.choice(
            [
                "",
                "",
                "",
                "",
                "<h1>CapTcha</h1>",
                """<p title="VERIFY YOU'RE A HUMAN"></p>""",
            ]
        )
        cards = "\n".join(
            _generate_card(rng) for _ in range(rng.choice([0, 0, 1, 3, 4, 27]))
        )
        html = f'<!DOCTYPE html><html>{head}<body>{captcha_html}{cards}<div class="f8F1">9 €</div></body></html>'
        return rng.choice([html, html, html, html, None, ""])

    return [
        make_page(
            page_id,
            generate_html(),
            fetched_at=_generate_arrival_time(rng),
            destination=rng.choice(["AAA", "AAA", "BBB", "aaa"]),
            flight_date=date(2024, 12, rng.randrange(10, 24)),
            attempt=rng.randint(1, 3),
        )
        for page_id in range(100)
    ]


def _generate_exports(rng: random.Random) -> list[dict]:
    values_by_column = {
        "flight_id": [
            "9223372036854775807",
            "9007199254740993.0",
            "9223372036854775808",
            "abc",
            "",
        ],
        "flight_date": ["2024-12-20", "2025-02-30", "2024-12-20 10:00:00", "N/A"],
        "origin": ["BOD", " BOD ", "NA", "<NA>", "back\\"],
        "duration": ["120", "120.0", "-5", "120.5", "3000000000", "nan"],
        "price": ["99.99", "100", "1e2", "62,50", "inf", "None"],
        "is_direct": ["True", "False", "true", ""],
        "airlines": [
            "Blue",
            'fly "Go", ltd',
            "two\nlines",
            "two\r\n\r\nlines",
            '"',
            "null",
        ],
        "comment": ["extra", ""],
    }

    def format_csv_row(values: list[str], quote_all: bool) -> str:
        return ",".join(
            (
                '"' + value.replace('"', '""') + '"'
                if quote_all or set(value) & set(',"\r\n')
                else value
            )
            for value in values
        )

    def generate_csv_body() -> str | None:
        header = rng.sample(list(values_by_column), rng.randint(2, 8))
        quote_all = rng.random() < 0.6
        line_sep = rng.choice(["\n", "\r\n"])
        rows = [
            [rng.choice(values_by_column[column]) for column in header][
                : rng.choice([0, 1, 9, 9, 9, 9])
            ]
            for _ in range(6)
        ]
        text = line_sep.join(
            format_csv_row(row, quote_all)
            for row in [header, *rows[: rng.randrange(7)]]
        )
        edge_case_bodies = [
            None,
            "",
            line_sep,
            f" {line_sep}{text}",
            line_sep + text,
            f'{text}{line_sep}"cut""',
            f"{text}{line_sep}{',' * 9}",
        ]
        return rng.choice([text, text + line_sep] * 7 + edge_case_bodies)

    file_names = [f"{stem}.csv" for stem in "abcdefghijklmnopqrst"] + [
        "a.backup.csv",
        "A.csv",
        "b.CSV",
        "c.txt",
    ]
    return [
        make_export(
            export_id,
            generate_csv_body(),
            rng.choice(file_names),
            written_at=_generate_arrival_time(rng),
        )
        for export_id in range(120)
    ]
