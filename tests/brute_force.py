"""Brute-force reference implementations (standard library and NumPy) of jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

from voltscout.functions.cells import MISSING_TOKENS
from voltscout.sources.layouts import Layout


def present(cell: str | None) -> str | None:
    return None if cell in MISSING_TOKENS else cell


def number(cell: str | None) -> float | None:
    if cell is None or not re.fullmatch(r"[\s\d.eE+-]+", cell, re.ASCII):
        return None
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except ValueError:
        return None


def parse_percentage(cell: str | None) -> float | None:
    return number((cell or "").strip().translate({ord("%"): None, ord(","): "."}))


def read_csv(
    text: str, layout: Layout
) -> tuple[str, list[str], list[list[str | None]]]:
    """Parse CSV text and return its load status, header and null-padded records."""
    # Append a sentinel line to detect an unterminated quote, which would absorb it into the last field.
    sentinel = "\x00end"
    lines = [
        line
        for line in csv.reader(
            io.StringIO(text.removeprefix("\N{BOM}") + "\n" + sentinel, newline="")
        )
        if line
    ]
    if lines.pop() != [sentinel] or not lines or max(map(len, lines)) > len(lines[0]):
        return "unreadable", [], []
    header = [name.strip() if layout.strip_header else name for name in lines[0]]
    if not set(layout.required) <= set(header):
        return "missing_column", [], []
    return (
        "loaded",
        header,
        [
            [*map(present, line), *[None] * (len(header) - len(line))]
            for line in lines[1:]
        ],
    )


def text_records(text: str, layout: Layout) -> list[tuple]:
    _, header, lines = read_csv(text, layout)
    return [
        (n, *(line[header.index(name)] for name in layout.required))
        for n, line in enumerate(lines, 1)
    ]


def month_places(header: list[str]) -> list[int]:
    return [
        index
        for index, name in enumerate(header)
        if name != "ano" and name.lower() != "total"
    ]


def sales_records(text: str, layout: Layout) -> list[tuple]:
    _, header, lines = read_csv(text, layout)
    records = []
    for n, line in enumerate(lines, 1):
        values = list(map(number, line))
        year, reported_total = (
            values[header.index(name)] if name in header else None
            for name in ("ano", "Total")
        )
        if year is not None:
            month_names, units = (
                [cells[index] for index in month_places(header)]
                for cells in (header, values)
            )
            total = (
                float(sum(filter(None, units)))
                if reported_total is None
                else reported_total
            )
            records.append(
                (n, int(year), month_names, units, total, reported_total is None)
            )
    return records


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def divs(self, css_class: str) -> list[Element]:
        elements = (
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.tag == "div"
        )
        return [
            element
            for element in elements
            if css_class in (element.attributes.get("class") or "").split()
        ]


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(element := Element(tag, dict(attrs)))
        if tag not in ("br", "hr", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.path[-1].children.append(data)

    def handle_comment(self, data):
        self.path[-1].children.append(Element("!", {"text": data}))


def parse_grid_rows(html: str | None) -> list[tuple[str, list[str]]]:
    """Return the serialized element tree and the cell texts of each grid row."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()

    def extract_text(cell: Element) -> str:
        return "".join(
            node.strip() for node in cell.descendants() if isinstance(node, str)
        )

    rows = (
        row
        for row in builder.path[0].divs("row")
        if row.attributes.get("role") == "row"
    )
    return [
        (repr(row), [extract_text(cell) for cell in row.divs("pivotTableCellWrap")])
        for row in rows
    ]


def filter_valid_coordinates(rows: list[dict]) -> list[dict]:
    """Return rows with in-range coordinates other than (0, 0), adding the parsed pair as ``at``."""
    parsed_rows = (
        {
            **row,
            "at": tuple(number(str(row[name])) for name in ("latitude", "longitude")),
        }
        for row in rows
    )
    located_rows = (
        row for row in parsed_rows if None not in row["at"] and any(row["at"])
    )
    return [
        row
        for row in located_rows
        if abs(row["at"][0]) <= 90 and abs(row["at"][1]) <= 180
    ]


def filter_brazilian_stations(stations: list[dict]) -> list[dict]:
    return filter_valid_coordinates(
        [row for row in stations if (row["country_code"] or "").upper() == "BR"]
    )


def haversine_distances_km(
    origin: tuple[float, float], coordinates: np.ndarray
) -> np.ndarray:
    (lat, lon), (lats, lons) = (
        np.radians(origin),
        np.radians(coordinates).reshape(-1, 2).T,
    )
    h = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1)))


def cluster_by_distance(rows: list[dict], max_km: float) -> list[list[dict]]:
    """Find the connected components of rows at most ``max_km`` apart, using breadth-first search."""
    coordinates = np.array([row["at"] for row in rows])
    clusters = []
    unvisited = np.arange(len(rows))
    while len(unvisited):
        cluster, unvisited = [unvisited[0]], unvisited[1:]
        for member in cluster:
            in_range = (
                haversine_distances_km(coordinates[member], coordinates[unvisited])
                <= max_km
            )
            cluster.extend(unvisited[in_range])
            unvisited = unvisited[~in_range]
        clusters.append([rows[member] for member in cluster])
    return clusters


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def run_lloyd_iterations(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    for _ in range(max_iterations):
        labels, _ = nearest_centres(points, centres)
        clusters = [points[labels == i] for i in range(len(centres))]
        new_centres = np.array(
            [
                cluster.mean(axis=0) if len(cluster) else centre
                for cluster, centre in zip(clusters, centres)
            ]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def best_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia over ``n_init`` standard k-means++ fits on all points."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(n_init):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k and (costs := nearest_centres(points, centres)[1]).any():
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        inertias.append(
            nearest_centres(points, run_lloyd_iterations(points, centres, 100))[1].sum()
        )
    return min(inertias)
