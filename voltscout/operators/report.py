"""Build the published report: KPIs, chart series, narrative and the nested document."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from string import Formatter

from pyspark.sql import DataFrame

from voltscout.functions.display import to_utc
from voltscout.functions.numeric import truncate_to_bigint
from voltscout.functions.sql import literal, named_columns
from voltscout.operators import market, sales, scoring
from voltscout.operators.cleaning import (
    clean_fleet,
    clean_sales,
    filter_by_country,
    get_month_columns,
)
from voltscout.operators.groups import Keys, outer_join_aggregates, union_by_name
from voltscout.workspace import checkpoint

CHART_MANUFACTURERS = 8
NO_MONTH = "N/A"

KPI_TYPES = {
    "total_units": "bigint",
    "total_models": "bigint",
    "total_manufacturers": "bigint",
    "top_manufacturer": "string",
    "top_manufacturer_units": "bigint",
    "top_manufacturer_share": "double",
    "top_model": "string",
    "top_model_units": "bigint",
    "growth_cagr": "double",
    "best_month": "string",
    "best_month_units": "bigint",
    "br_station_count": "bigint",
    "recommended_state": "string",
}

# Schema of the document that the dashboard loads.
REPORT_SCHEMA = f"""
    meta struct<
        generated_at: string, dataset_slug: string, dataset_origin: string,
        kaggle_url: string, kaggle_download_url: string,
        source_files: struct<carros_eletricos: string, monitoramento_vendas: string, charging_stations: string>>,
    executive_summary string,
    kpis struct<{", ".join(f"{name}: {data_type}" for name, data_type in KPI_TYPES.items())}>,
    charts struct<
        manufacturer_share: struct<labels: array<string>, values: array<bigint>>,
        yearly_sales: struct<labels: array<string>, values: array<bigint>>,
        yoy_growth: struct<labels: array<string>, values: array<double>>,
        monthly_sales: struct<labels: array<string>, values: array<bigint>>,
        state_stations: struct<labels: array<string>, values: array<bigint>, fast_dc_rate: array<double>>>,
    tables struct<
        top_models: array<struct<modelo: string, fabricante: string, quantidade: bigint, market_share: double>>,
        top_states: array<struct<
            estado: string, stations: bigint, cities: bigint,
            avg_power_kw: double, fast_dc_rate: double, attractiveness_score: double>>>,
    insights array<string>,
    recommendations array<string>
"""

NARRATIVE_TEMPLATES = {
    "summary": (
        "Weighing the size of each state's network, its share of fast chargers and its mean power, "
        "the best place for new charging stations is {recommended_state}.",
    ),
    "insight": (
        "There are {total_units:units} electrified vehicles on the road, "
        "of {total_models} models from {total_manufacturers} manufacturers.",
        "The largest manufacturer is {top_manufacturer}, "
        "with {top_manufacturer_share:percent} of the fleet or {top_manufacturer_units:units} vehicles.",
        "The five largest manufacturers hold {top_5_share:percent} of the fleet between them.",
        "Yearly sales went from {first_units:units} to {last_units:units} vehicles, "
        "and compound annual growth is {growth_cagr:percent}.",
        "Brazil has {br_station_count} listed charging stations, and {recommended_state} scores highest.",
    ),
    "recommendation": (
        "Build in {recommended_state} first, starting with fast chargers.",
        "Partner with the leading manufacturers, whose customers are already on the road.",
        "Plan capacity for the peak months of sales.",
        "Watch states with many cities but few stations, where there is room to arrive first.",
    ),
}

_PLACEHOLDER_FORMATS = {
    "": "string({})",
    "units": "format_number({}, 0)",
    "percent": "format_number({}, '0.0#') || '%'",
}


@dataclass(frozen=True)
class Provenance:
    """Source metadata for a report. ``origin`` defaults to the input folder and ``generated_at`` to the current time."""

    origin: str | None = None
    generated_at: datetime | None = None
    dataset_slug: str | None = None
    dataset_url: str | None = None
    download_url: str | None = None


def compute_kpis(
    models_df: DataFrame,
    yearly_df: DataFrame,
    monthly_df: DataFrame,
    metrics_df: DataFrame,
    ranked_df: DataFrame,
    by: Keys = (),
) -> DataFrame:
    """Return one row per group with the KPIs and the additional metrics used in the narrative.

    ``models_df`` is the fleet as returned by ``market.aggregate_by_model``.
    """
    aggregate_dfs = [
        market.summary(models_df, by),
        sales.compute_compound_growth(yearly_df, by).selectExpr(
            *by, "cagr AS growth_cagr", "first_units", "last_units"
        ),
        sales.best_month(monthly_df, by).selectExpr(
            *by, "month AS best_month", "units AS best_month_units"
        ),
        metrics_df.groupBy(*by).agg(*named_columns(br_station_count="sum(n_rows)")),
        recommended_state(ranked_df, by),
    ]
    return outer_join_aggregates(aggregate_dfs, by)


def with_defaults(kpis_df: DataFrame) -> DataFrame:
    """Fill in KPI defaults for empty inputs. A null top model or growth rate computed from actual data is preserved."""
    defaults = {
        name: market.NO_DATA if data_type == "string" else 0
        for name, data_type in KPI_TYPES.items()
    }
    defaults |= {
        "best_month": NO_MONTH,
        "top_5_share": 0,
        "first_units": 0,
        "last_units": 0,
    }
    null_check_cols = {"top_model": "total_models", "growth_cagr": "first_units"}
    return kpis_df.selectExpr(
        *(name for name in kpis_df.columns if name not in defaults),
        *(
            f"IF({null_check_cols.get(name, name)} IS NULL, {literal(default)}, {name}) AS {name}"
            for name, default in defaults.items()
        ),
    )


def recommended_state(ranked_df: DataFrame, by: Keys = ()) -> DataFrame:
    """Return the name of the top-ranked state in each group."""
    top_state_sql = f"coalesce(min_by(state, rank), {literal(market.NO_DATA)})"
    return ranked_df.groupBy(*by).agg(*named_columns(recommended_state=top_state_sql))


def build_model_table(fleet_df: DataFrame) -> DataFrame:
    """Return a single row with ``top_models``, an array of the largest fleet rows in rank order."""
    fields = (
        "model AS modelo, manufacturer AS fabricante, units AS quantidade, market_share"
    )
    return market.get_largest_rows(fleet_df).agg(
        *named_columns(top_models=_collect_sorted_sql("rank", fields))
    )


def build_state_table(ranked_df: DataFrame) -> DataFrame:
    """Return a single row with ``top_states``, an array of the states in rank order."""
    fields = "state AS estado, stations, cities, avg_power_kw, fast_dc_rate, attractiveness_score"
    return ranked_df.agg(*named_columns(top_states=_collect_sorted_sql("rank", fields)))


def _collect_sorted_sql(sort_col: str, fields: str, condition: str = "true") -> str:
    """Return SQL that collects a few rows into a sorted array. Structs preserve nulls that ``collect_list`` would drop."""
    return f"sort_array(collect_list(struct({sort_col}, struct({fields}) AS item)) FILTER (WHERE {condition})).item"


def _render_templates_sql(templates: Sequence[str]) -> str:
    """Return SQL for an array of rendered templates, filling each placeholder from the column of the same name."""
    sentence_exprs = []
    for template in templates:
        concat_args = []
        for text, column, format_spec, _ in Formatter().parse(template):
            concat_args.append(literal(text))
            if column:
                concat_args.append(
                    f"coalesce({_PLACEHOLDER_FORMATS[format_spec].format(column)}, 'not defined')"
                )
        sentence_exprs.append(f"concat({', '.join(concat_args)})")
    return f"array({', '.join(sentence_exprs)})"


class Report:
    """Builds the report sections from the three raw inputs. Shared intermediate results are computed once."""

    def __init__(
        self,
        raw_fleet_df: DataFrame,
        raw_sales_df: DataFrame,
        raw_stations_df: DataFrame,
        aliases_df: DataFrame,
    ):
        month_cols = get_month_columns(raw_sales_df)
        self.fleet = clean_fleet(raw_fleet_df)
        self.yearly = clean_sales(raw_sales_df, months=month_cols)
        self.monthly = sales.compute_month_totals(self.yearly, months=month_cols)
        self.tallies = scoring.aggregate_by_location(
            filter_by_country(raw_stations_df), aliases_df
        )

    @cached_property
    def models(self) -> DataFrame:
        """The fleet aggregated by manufacturer and model, used for all fleet outputs except ``top_models``."""
        return market.aggregate_by_model(self.fleet)

    @cached_property
    def metrics(self) -> DataFrame:
        """The metrics of all states."""
        return checkpoint(scoring.compute_state_metrics(self.tallies))

    @cached_property
    def ranked(self) -> DataFrame:
        """The top-ranked states."""
        return checkpoint(scoring.ranking(self.metrics))

    @cached_property
    def figures(self) -> DataFrame:
        """A single row with all scalar metrics, with defaults applied."""
        return with_defaults(
            compute_kpis(
                self.models, self.yearly, self.monthly, self.metrics, self.ranked
            )
        )

    def kpis(self) -> DataFrame:
        """Return a single row with the 13 KPIs."""
        return self.figures.select(*KPI_TYPES)

    def narrative(self) -> DataFrame:
        """Return the summary, insights and recommendations, one sentence per row."""
        sections_sql = ", ".join(
            f"{literal(name)}, {_render_templates_sql(templates)}"
            for name, templates in NARRATIVE_TEMPLATES.items()
        )
        return (
            self.figures.selectExpr(f"explode(map({sections_sql})) AS (section, texts)")
            .selectExpr("section", "posexplode(texts) AS (place, text)")
            .selectExpr("section", "place + 1 AS position", "text")
        )

    def chart_series(self) -> DataFrame:
        """Return the data points of the five charts, one per row."""
        top_manufacturers_df = market.get_best_sellers(
            self.models, "manufacturer", CHART_MANUFACTURERS
        )
        yearly_series_df = sales.compute_yearly_growth(self.yearly).selectExpr(
            "*", "explode(map('yearly_sales', double(units), 'yoy_growth', growth))"
        )
        series_dfs = [
            top_manufacturers_df.selectExpr(
                "'manufacturer_share'",
                "rank",
                "manufacturer",
                truncate_to_bigint("units"),
                "NULL",
            ),
            yearly_series_df.selectExpr(
                "key", "position", "string(year)", "value", "NULL"
            ),
            self.monthly.selectExpr(
                "'monthly_sales'", "month_idx", "month", "units", "NULL"
            ),
            self.ranked.selectExpr(
                "'state_stations'", "rank", "state", "stations", "fast_dc_rate"
            ),
        ]
        return union_by_name(
            df.toDF("chart", "position", "label", "value", "fast_dc_rate")
            for df in series_dfs
        )

    def document(
        self, folder: str, paths: Mapping[str, str], provenance: Provenance
    ) -> DataFrame:
        """Return the full report as one row of ``REPORT_SCHEMA``. ``paths`` must have the keys fleet, sales and stations."""
        series_exprs, chart_exprs = {}, []
        for chart in (
            "manufacturer_share",
            "yearly_sales",
            "yoy_growth",
            "monthly_sales",
            "state_stations",
        ):
            value_sql = (
                "value" if chart == "yoy_growth" else truncate_to_bigint("value")
            )
            series_exprs[chart] = _collect_sorted_sql(
                "position",
                f"label, {value_sql} AS value, fast_dc_rate",
                f"chart = '{chart}'",
            )
            rate_field_sql = (
                f", {chart}.fast_dc_rate AS fast_dc_rate"
                if chart == "state_stations"
                else ""
            )
            chart_exprs.append(
                f"struct({chart}.label AS labels, {chart}.value AS values{rate_field_sql}) AS {chart}"
            )

        series_df = self.chart_series().agg(*named_columns(**series_exprs))
        return outer_join_aggregates(
            [
                self.figures,
                series_df,
                build_model_table(self.fleet),
                build_state_table(self.ranked),
            ]
        ).selectExpr(
            f"{_metadata_sql(folder, paths, provenance)} AS meta",
            f"{_render_templates_sql(NARRATIVE_TEMPLATES['summary'])}[0] AS executive_summary",
            f"struct({', '.join(KPI_TYPES)}) AS kpis",
            f"struct({', '.join(chart_exprs)}) AS charts",
            "struct(top_models, top_states) AS tables",
            f"{_render_templates_sql(NARRATIVE_TEMPLATES['insight'])} AS insights",
            f"{_render_templates_sql(NARRATIVE_TEMPLATES['recommendation'])} AS recommendations",
        )


def _metadata_sql(folder: str, paths: Mapping[str, str], provenance: Provenance) -> str:
    def string_fields_sql(**values: str | None) -> str:
        return ", ".join(
            f"string({literal(value)}) AS {name}" for name, value in values.items()
        )

    provenance_fields = string_fields_sql(
        generated_at=to_utc(
            provenance.generated_at or datetime.now(timezone.utc)
        ).isoformat(),
        dataset_slug=provenance.dataset_slug,
        dataset_origin=provenance.origin or folder,
        kaggle_url=provenance.dataset_url,
        kaggle_download_url=provenance.download_url,
    )
    source_file_fields = string_fields_sql(
        carros_eletricos=paths["fleet"],
        monitoramento_vendas=paths["sales"],
        charging_stations=paths["stations"],
    )
    return f"struct({provenance_fields}, struct({source_file_fields}) AS source_files)"
