"""Streaming aggregation of running sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from voltscout.functions.sql import literal, named_columns
from voltscout.operators.cleaning import clean_sheets
from voltscout.operators.states import UNKNOWN_STATE
from voltscout.sources.outputs import Output
from voltscout.streaming.feeds import add_to_totals, foreach_batch

TOTALS_SCHEMA = (
    "state string, manufacturer string, year int, units double, n_rows bigint"
)


def aggregate_sales_by_state(
    sheets: DataFrame, towns: DataFrame, output: Output
) -> DataStreamWriter:
    """Maintain unit totals and row counts per state, manufacturer and year in ``state_sales``.

    Each micro-batch is pre-aggregated by town before the join to ``towns`` to avoid skew. A stream-static
    join would have to precede the aggregation and would send all rows of the busiest town to one task.
    """

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            batch_df.groupBy("town_id", "manufacturer", "year")
            .agg(*named_columns(units="sum(total)", n_rows="count(*)"))
            .join(towns.select("town_id", "state_name"), "town_id", "left")
            .selectExpr(
                f"coalesce(state_name, {literal(UNKNOWN_STATE)}) AS state",
                "* EXCEPT (town_id, state_name)",
            )
        )
        add_to_totals(
            output.versions("state_sales"),
            deltas_df,
            ["state", "manufacturer", "year"],
            batch_id,
        )

    return foreach_batch(clean_sheets(sheets), output, update_totals)
