"""File names and required columns of the report's three CSV inputs."""

from __future__ import annotations

from typing import NamedTuple

from voltscout.operators.cleaning import STATION_COLUMNS


class Layout(NamedTuple):
    """Specification of an input file type and its target table in the data directory."""

    kind: str
    table: str
    file_name: str
    required: tuple[str, ...]
    strip_header: bool


# Every column in a sales file is a month, except the year and the total (matched case-insensitively).
YEAR_COLUMN = "ano"
TOTAL_COLUMN = "Total"

FLEET_COLUMNS = ("Modelo", "Fabricante", "Quantidade", "MarketShare")

FLEET = Layout(
    "fleet", "vehicle_fleet", "carros_eletricos.csv", FLEET_COLUMNS, strip_header=True
)
SALES = Layout(
    "sales",
    "national_sales",
    "monitoramento_vendas.csv",
    (YEAR_COLUMN,),
    strip_header=True,
)
STATIONS = Layout(
    "stations",
    "charging_stations",
    "charging_stations_2025_world.csv",
    STATION_COLUMNS,
    strip_header=False,
)

LAYOUTS = (FLEET, SALES, STATIONS)
