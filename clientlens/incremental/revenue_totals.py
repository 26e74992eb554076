"""Incrementally maintain revenue totals per client and date from monthly batches.

The table is partitioned by reporting month. A regular batch rewrites only the partitions it has
rows for, and a correction rewrites only those that no longer match the input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.functions.numbers import from_cents, to_cents
from clientlens.incremental.deliveries import (
    IncrementalBatch,
    find_mismatched_months,
    is_initial_load,
    get_pending_revenue_batches,
)
from clientlens.operators.revenue import filter_attributable
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.stored_table import Layout, StoredTable
from clientlens.sources.schemas import CLIENT_DATE_KEY

MEASURES = ("cents", "amount_count", "row_count", "delivered")
SCHEMA = "client_id bigint, reporting_date date, " + ", ".join(
    f"{m} bigint" for m in MEASURES
)


def totals_table(spark: SparkSession, destination: ParquetDestination) -> StoredTable:
    """Return the revenue totals table, with one row per client and date.

    ``delivered`` counts the source rows that arrived after the initial load.
    """
    layout = Layout.by_month("reporting_month", "reporting_date")
    return StoredTable(spark, destination.path("revenue_totals"), SCHEMA, layout)


def compute_row_measures(revenue: DataFrame, cutoff: date) -> DataFrame:
    """Compute each attributable row's contribution to the ``MEASURES`` for its client and date."""
    return filter_attributable(revenue).select(
        *CLIENT_DATE_KEY,
        to_cents("revenue").alias("cents"),
        F.col("revenue").isNotNull().cast("int").alias("amount_count"),
        F.lit(1).alias("row_count"),
        (~is_initial_load(cutoff)).cast("int").alias("delivered"),
    )


def aggregate_measures(df: DataFrame) -> DataFrame:
    return df.groupBy(*CLIENT_DATE_KEY).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def merge_batch(table: StoredTable, batch: IncrementalBatch, cutoff: date) -> None:
    """Merge a regular or correction batch into the totals, unless its name was already applied."""
    measures_df = compute_row_measures(batch.rows, cutoff)
    if batch.is_correction:
        mismatched_months = find_mismatched_months(table.read(), measures_df, MEASURES)
        emptied_months = [
            month for month, has_rows in mismatched_months.items() if not has_rows
        ]
        corrected_df = measures_df.filter(
            table.layout.value.isin(list(mismatched_months))
        )
        table.merge(
            batch.name, lambda: aggregate_measures(corrected_df), emptied_months
        )
    else:
        table.merge(
            batch.name,
            lambda: aggregate_measures(
                table.read(partitions_of=measures_df).unionByName(measures_df)
            ),
        )


def sync_totals(table: StoredTable, revenue: DataFrame, cutoff: date) -> None:
    """Store the rows loaded before the cutoff, then merge each later UTC load month in order.

    Applied batches are skipped, so this is idempotent and safe to rerun at any time.
    """
    for batch in get_pending_revenue_batches(
        table.applied_changes(), revenue, cutoff, monthly=True
    ):
        merge_batch(table, batch, cutoff)


def read_current_totals(table: StoredTable) -> DataFrame:
    """Read the totals, marking each as inserted, updated or unchanged since the initial load."""
    status = (
        F.when(F.col("delivered") == 0, "unchanged")
        .when(F.col("delivered") == F.col("row_count"), "inserted")
        .otherwise("updated")
    )
    revenue = from_cents("cents").alias("revenue")
    return table.read().select(
        *CLIENT_DATE_KEY, revenue, "row_count", status.alias("status")
    )
