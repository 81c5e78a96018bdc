"""Brute-force reference implementations for logic SQL cannot express. They share no code or algorithm with the library."""

import csv
import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import numpy as np


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group rows by the given key columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tree = TreeBuilder()

    def handle_starttag(self, tag, attrs):
        self.tree.start(tag, dict(attrs))
        if tag in ("img", "br", "meta"):
            self.tree.end(tag)

    def handle_endtag(self, tag):
        if tag not in ("img", "br", "meta"):
            self.tree.end(tag)

    def handle_data(self, data):
        self.tree.data(data)


def _select(root: Element, tag: str, css_class: str | None = None) -> list[Element]:
    descendants = (element for element in root.iter(tag) if element is not root)
    return [
        element
        for element in descendants
        if css_class is None or css_class in element.get("class", "").split()
    ]


def _extract_text(
    elements: list[Element], index: int = 0, clean: Callable[[str], str] = str
) -> str:
    return (
        clean("".join(elements[index].itertext())) if len(elements) > index else "N/A"
    )


def read_cards(html: str | None) -> list[dict]:
    """Parse a page into an element tree and extract the fields of each flight card."""
    parser = _PageParser()
    parser.feed(f"<page>{html or ''}</page>")
    return [_read_card(card) for card in _select(parser.tree.close(), "div", "nrc6")]


def _read_card(card: Element) -> dict:
    lines = _select(card, "div", "vmXl")
    airports = _select(card, "span", "jLhY-airport-info")
    airlines = [
        image.get("alt")
        for div in _select(card, "div", "c5iUd-leg-carrier")
        for image in div.iter("img")
    ]
    fare = (
        (_extract_text(_select(card, "div", "DOum-name"), 0, str.strip) or "N/A")
        .replace("Tarif ", "")
        .strip()
    )
    fare_class_map = {
        "PREMIÈRE": "First",
        "ÉCONOMIQUE": "Economy",
        "ECONOMIQUE": "Economy",
    }
    fare_class_map |= {
        name.upper(): name
        for name in ("Light", "Standard", "Flex", "Business", "Basic")
    }
    baggage = [
        row.findall("div")
        for div in _select(card, "div", "ac27")[:1]
        for row in div.findall("div")
    ] + [[], []]

    has_stop = "escale" in _extract_text(lines, 1)
    stops = []
    for div in _select(card, "div", "c_cgF") if has_stop else ():
        nested_spans = [
            child for span in div.iter("span") for child in span.findall("span")
        ]
        stops += [span for span in div.iter("span") if span in nested_spans]
    title = stops[0].get("title", "") if stops else ""
    _, marker, rest = title.partition("escale de ")
    last_line_per_parent = [
        [child for child in parent if child in lines][-1:] for parent in card.iter()
    ]
    last_lines = [line for line in lines if [line] in last_line_per_parent]
    return {
        "departure_time": _extract_text(lines),
        "arrival_time": (
            _extract_text(last_lines, 0, str.strip)
            if has_stop
            else _extract_text(lines, 1)
        ),
        "duration": _extract_text(_select(card, "div", "xdW8")),
        "price": _extract_text(_select(card, "div", "f8F1")),
        "destination_airport": _extract_text(
            _select(airports[-1], "span") if airports else [], 0, str.strip
        ),
        "is_direct": not has_stop,
        "airlines": list(filter(None, airlines)) or ["N/A"],
        "fare_class": fare_class_map.get(fare.upper(), fare),
        "hand_baggage": _extract_text(baggage[0], 1, str.strip) or "N/A",
        "checked_baggage": _extract_text(baggage[1], 1, str.strip) or "N/A",
        "layover_airport": _extract_text(stops) or "N/A",
        "layover_duration": (rest.partition(" à")[0] if marker else title) or "N/A",
    }


def read_csv(body: str | None) -> list[dict] | None:
    """Parse CSV text into records keyed by column name, or return None if it is empty or malformed."""
    try:
        lines = list(
            filter(None, csv.reader(io.StringIO(body or "", newline=""), strict=True))
        )
    except csv.Error:
        return None
    if not lines or max(map(len, lines)) > len(lines[0]):
        return None
    return [dict(zip(lines[0], line, strict=False)) for line in lines[1:]]


def ellipsoid_distance_km(
    start: tuple[float, float], end: tuple[float, float]
) -> float:
    """Compute the WGS-84 geodesic distance using the shooting method with RK4 integration."""
    radii = np.array([6378.137, 6378.137, 6356.752314245])

    def to_ecef(lat: float, lon: float) -> np.ndarray:
        lat, lon = math.radians(lat), math.radians(lon)
        normal = np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )
        return radii**2 * normal / np.linalg.norm(radii * normal)

    def derivative(state: np.ndarray) -> np.ndarray:
        position, velocity = state
        normal = position / radii**2
        return np.array(
            [velocity, -normal * (velocity @ (velocity / radii**2)) / (normal @ normal)]
        )

    def integrate(velocity: np.ndarray, steps: int = 100) -> np.ndarray:
        state = np.array([a, velocity @ tangents])
        for _ in range(steps):
            k1 = derivative(state) / steps
            k2 = derivative(state + k1 / 2) / steps
            k3 = derivative(state + k2 / 2) / steps
            state = state + (k1 + 2 * k2 + 2 * k3 + derivative(state + k3) / steps) / 6
        return state[0]

    a, b = to_ecef(*start), to_ecef(*end)
    if np.allclose(a, b, rtol=0, atol=1e-9):
        return 0.0
    tangents = np.linalg.svd([a / radii**2])[2][1:]
    heading = tangents @ (b - a)
    velocity = (
        heading
        / np.linalg.norm(heading)
        * 6371
        * math.atan2(np.linalg.norm(np.cross(a, b)), a @ b)
    )
    for _ in range(20):
        endpoint = integrate(velocity)
        jacobian = np.array(
            [
                (integrate(velocity + delta) - endpoint) / 1e-3
                for delta in np.eye(2) * 1e-3
            ]
        ).T
        correction = np.linalg.lstsq(jacobian, b - endpoint)[0]
        velocity = velocity + correction
        if np.linalg.norm(correction) < 1e-2:
            break
    return float(np.linalg.norm(velocity))
