"""Tests for column functions using hand-written cases. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, transform

from farelake.functions import (
    csv_text,
    dates,
    geo,
    json_text,
    markup,
    numbers,
    schedule,
)
from farelake.operators.frames import create_local_df
from tests.support.brute_force import ellipsoid_distance_km
from tests.support.compare import to_records

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, settings):
    """Assert that a column function maps each input to its expected value, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        input_df = create_local_df(
            spark, [(value,) for value in cases], f"value {dtype}"
        )
        results = to_records(
            input_df.select("value", column_fn(col("value")).alias("result"))
        )
        assert {row["value"]: row["result"] for row in results} == cases

    return assert_cases


def test_parse_price(check):
    valid = {
        f"1\N{NARROW NO-BREAK SPACE}092{NBSP}€": 1092,
        "49€": 49,
        "\n-3.5 €\t": -3.5,
        "1e2": 100,
        "0": 0,
    }
    invalid = [
        None,
        "",
        "N/A",
        "62,50 €",
        "$80",
        "NaN",
        "inf",
        "1e999",
        "1_000",
        "10d",
        "1\n0",
        ".",
    ]
    check(numbers.parse_price, valid | dict.fromkeys(invalid))


def test_parse_minutes(check):
    valid = {
        "5h 20min": 320,
        "0h 45min": 45,
        "6h": 360,
        "45min": 2700,
        f"2H{NBSP}05MIN": 125,
        "1h02 x": 62,
    }
    invalid = [
        None,
        "",
        "N/A",
        "6h xmin",
        "1j 2h",
        "Escale de 6h 05min",
        "35791395h",
        "9" * 40,
    ]
    check(schedule.parse_minutes, valid | dict.fromkeys(invalid))


def test_split_time_range(check):
    valid = {
        "06:00 – 07:45": ["06:00", "07:45"],
        f"20:00{NBSP}—05:45+1 ": ["20:00", "05:45+1"],
        "-": ["", ""],
    }
    invalid = dict.fromkeys([None, "N/A", "10:00", "1 - 2 - 3"], ["N/A", "N/A"])
    check(lambda text: array(*schedule.split_time_range(text)), valid | invalid)


def test_clock_to_timestamp_handles_year_rollover(check):
    valid = {
        "7:5": datetime(2024, 12, 31, 7, 5),
        "05:45\n+1": datetime(2025, 1, 1, 5, 45),
    }
    invalid = [
        None,
        "",
        "N/A",
        "13:50+2",
        "13:50+10",
        "24:00",
        "10:60",
        "10:00:00",
        "+1",
    ]
    check(
        lambda time_text: schedule.clock_to_timestamp(
            lit(date(2024, 12, 31)), time_text
        ),
        valid | dict.fromkeys(invalid),
    )


def test_parse_timestamp_ignores_session_time_zone(check, settings):
    settings({"spark.sql.session.timeZone": "Europe/Paris"})
    valid = {
        "2024-03-31T02:30:00": datetime(2024, 3, 31, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
    }
    invalid = [
        None,
        "2025-02-29",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 23:59:60",
        "0000-01-01",
    ]
    check(dates.parse_timestamp, valid | dict.fromkeys(invalid))


def test_flight_types(check):
    shorter_flights = {
        -1: "très_court",
        90: "très_court",
        91: "court",
        180: "court",
        181: "moyen",
        360: "moyen",
    }
    check(
        schedule.flight_type,
        shorter_flights | {361: "long", 720: "long", 721: "très_long", None: None},
        "int",
    )


def test_day_periods(check):
    periods = {
        4: "night",
        5: "morning",
        11: "morning",
        12: "afternoon",
        16: "afternoon",
        17: "evening",
        22: "night",
    }
    cases = {datetime(2024, 1, 1, hour, 59): period for hour, period in periods.items()}
    check(schedule.day_period, cases | {None: None}, "timestamp_ntz")


def test_calendar_functions(check):
    seasons = {
        12: "Winter",
        2: "Winter",
        3: "Spring",
        8: "Summer",
        9: "Fall",
        11: "Fall",
    }
    check(
        dates.season,
        {date(2024, month, 1): name for month, name in seasons.items()} | {None: None},
        "date",
    )
    check(dates.weekday_name, {date(2024, 11, 20): "Wednesday", None: None}, "date")
    check(
        dates.is_weekend,
        {date(2024, 11, 22): False, date(2024, 11, 23): True, None: False},
        "date",
    )


def test_format_point_uses_shortest_representation(check):
    unchanged = [
        "44.837789, -0.57918",
        "0.0005, -2e-05",
        "40.0, -180.0",
        "0.30000000000000004, 0.002",
    ]
    cases = {text: text for text in unchanged} | {"1.50,2": "1.5, 2.0"}
    invalid = dict.fromkeys([None, "91, 0", "0, 181", "1.0", "1, 2, 3", "nan, 1"])
    check(lambda text: geo.format_point(geo.parse_point(text)), cases | invalid)


def test_geodesic_distances(spark):
    origin = (44.837789, -0.57918)
    regular_pairs = [
        (origin, (53.3493795, -6.2605593)),
        (origin, (-33.87, 151.21)),
        (origin, origin),
        ((0, 0), (0, 170)),
    ]
    regular_pairs += [
        ((10, 179.5), (-10, -179.5)),
        ((90, 0), (-60, 33)),
        ((0, 0), (0, 1e-4)),
        (origin, (-36.85, 174.76)),
    ]
    antipodal_pairs = [
        ((0, 0), (0, 180)),
        (origin, (-44.8, 179.5)),
        ((90, 0), (-90, 0)),
    ]
    pairs_df = create_local_df(
        spark,
        [(*a, *b) for a, b in regular_pairs + antipodal_pairs],
        "a double, b double, c double, d double",
    )
    start = geo.make_point("a", "b")
    end = geo.make_point("c", "d")
    forward_km, reverse_km = zip(
        *pairs_df.select(
            geo.geodesic_km(start, end), geo.geodesic_km(end, start)
        ).collect(),
        strict=True,
    )

    assert forward_km == reverse_km
    assert forward_km[0] == 1032.73
    assert forward_km[: len(regular_pairs)] == pytest.approx(
        [ellipsoid_distance_km(*pair) for pair in regular_pairs], abs=0.006
    )
    assert forward_km[len(regular_pairs) :] == pytest.approx([20003.93] * 3, rel=0.002)


def test_strict_json_requires_exactly_one_value(check):
    valid = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        "null": "null",
        "-1e3": "number",
        '"x"': "string",
    }
    check(
        lambda text: json_text.json_type(json_text.parse_strict_json(text)),
        valid | {"true": "boolean"},
    )
    invalid = [
        None,
        "",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[1",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
    ]
    check(
        lambda text: json_text.parse_strict_json(text).isNull(),
        dict.fromkeys(invalid, True),
    )


def test_csv_record_parsing(check):
    def parse_csv(body):
        return transform(
            csv_text.split_records(body),
            lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
        )

    long_field = 'ab""\n' * 100_000
    cases = {
        '\N{BYTE ORDER MARK}"a",b\r\n\r\n,\n"x\r\n""y""",5" disk': [
            ["a", "b"],
            ["", ""],
            ['x\r\n"y"', '5" disk'],
        ],
        'a\rb\n""\n \n': [["a\rb"], [""], [" "]],
        f'"{long_field}"': [[long_field.replace('""', '"')]],
        "\n": [],
    }
    check(parse_csv, cases)
    check(
        csv_text.ends_inside_quotes,
        {'a,"b': True, '"a""': True, '"': True, '"a"""': False, 'a"b': False},
    )


def test_markup_supports_arbitrary_nesting_depth(check):
    def extract_price(html):
        return markup.extract_text(
            markup.find(markup.annotate_tag_depths(html), "div", "price")
        )

    nested_html = (
        '<div class="price">'
        + "<div><span>" * 3000
        + "9"
        + "</span></div>" * 3000
        + "&amp;lt;</div>after"
    )
    partial_match_html = '<div class="price-tag" title=" class=&quot;price&quot;">1</div><divider class="price">2</divider>'
    check(
        extract_price,
        {
            nested_html: "9&lt;",
            partial_match_html: None,
            '<DIV CLASS="price">1 < 2<br></DIV>': "1 < 2",
            None: None,
        },
    )


def test_unbalanced_markup_does_not_fail(check):
    malformed = [
        "</div></div>",
        "<div><div",
        '<div class="',
        "<",
        "<!-- open",
        "<script>",
    ]
    check(
        lambda html: markup.find(markup.annotate_tag_depths(html), "div", "price"),
        dict.fromkeys(malformed),
    )
