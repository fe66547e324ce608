"""Raw input tables in a data directory, each stored as ``<name>.parquet``, and common derived views."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltscout.operators import cleaning, scoring


@dataclass(frozen=True)
class Tables:
    """Lazy access to the tables in a data directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read a table without any transformations."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def stations(self) -> DataFrame:
        """The raw worldwide station list."""
        return self.raw("charging_stations")

    @cached_property
    def brazilian_stations(self) -> DataFrame:
        """The raw stations in Brazil."""
        return cleaning.filter_by_country(self.stations)

    @cached_property
    def brazilian_tallies(self) -> DataFrame:
        """Brazilian stations aggregated by state and city."""
        cleaning.require_columns(self.stations.columns, cleaning.STATION_COLUMNS)
        return scoring.aggregate_by_location(self.brazilian_stations, self.aliases)

    @cached_property
    def aliases(self) -> DataFrame:
        """The lookup table that maps match keys to state names."""
        return self.raw("state_aliases")

    @cached_property
    def towns(self) -> DataFrame:
        """The town reference table."""
        return self.raw("towns")

    @cached_property
    def snapshots(self) -> DataFrame:
        """The HTML snapshots of scraped fleet listings."""
        return self.raw("grid_snapshots")

    @cached_property
    def landed_files(self) -> DataFrame:
        """The paths and contents of landed files."""
        return self.raw("landed_files")

    @cached_property
    def fleet(self) -> DataFrame:
        """The cleaned vehicle fleet table."""
        return cleaning.clean_fleet(self.raw("vehicle_fleet"))

    @cached_property
    def national_sales(self) -> DataFrame:
        """The cleaned national sales sheet."""
        raw_df = self.raw("national_sales")
        return cleaning.clean_sales(raw_df, months=cleaning.get_month_columns(raw_df))

    @cached_property
    def outlet_sales(self) -> DataFrame:
        """The cleaned sales sheets of all outlets."""
        return cleaning.clean_sheets(self.raw("sales_sheets"))
