"""Maintain the growth flag history and restate it for late-arriving revenue.

Rows store their exact totals, so a restatement needs only the late rows, not the earlier source
data. Each recomputed row also records its previous flags and the restatement's batch name.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.incremental.deliveries import (
    IncrementalBatch,
    Progress,
    find_mismatched_months,
    get_pending_revenue_batches,
)
from clientlens.incremental.revenue_totals import (
    compute_row_measures,
    aggregate_measures,
)
from clientlens.operators.growth import HORIZONS, flag_name, compute_growth_flags
from clientlens.operators.joins import union_by_name
from clientlens.operators.periods import earliest_date
from clientlens.session import estimate_task_count
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.stored_table import Layout, StoredTable
from clientlens.sources.schemas import CLIENT_DATE_KEY
from clientlens.workspace import checkpoint_dataframe

FLAG_COLUMNS = [flag_name(horizon) for horizon in HORIZONS]
OLD_FLAG_COLUMNS = [f"old_{flag}" for flag in FLAG_COLUMNS]
MEASURES = ("cents", "amount_count", "row_count")
SCHEMA = (
    "client_id bigint, reporting_date date, sum_revenue double, "
    + "".join(f"{measure} bigint, " for measure in MEASURES)
    + "".join(f"{flag} int, " for flag in FLAG_COLUMNS + OLD_FLAG_COLUMNS)
    + "restatement string"
)


def history_table(spark: SparkSession, destination: ParquetDestination) -> StoredTable:
    """Return the flag history table, with one row per client and date, partitioned by month."""
    layout = Layout.by_month("reporting_month", "reporting_date")
    return StoredTable(spark, destination.path("growth_flag_history"), SCHEMA, layout)


def overwrite_history(
    table: StoredTable, batch_name: str, totals_df: DataFrame
) -> None:
    """Overwrite the table with growth flags computed from ``totals_df``."""
    null_audit_cols = {flag: F.lit(None).cast("int") for flag in OLD_FLAG_COLUMNS}
    null_audit_cols["restatement"] = F.lit(None).cast("string")
    table.create(
        compute_growth_flags(totals_df, carried=MEASURES).withColumns(null_audit_cols),
        batch_name,
    )


def restate_history(
    table: StoredTable,
    batch_name: str,
    changes_df: DataFrame,
    emptied_months: Sequence[date] = (),
) -> None:
    """Add ``changes_df`` to the stored ``MEASURES`` and recompute flags for the affected clients.

    Each ``batch_name`` is applied only once. Flags never depend on later dates, so partitions
    before the month of the earliest change are not rewritten.
    """

    def build_restated_rows() -> DataFrame:
        deltas_df = checkpoint_dataframe(changes_df)
        affected_clients_df = deltas_df.select("client_id").distinct()
        stored_df = table.read()
        previous_df = stored_df.join(
            affected_clients_df, "client_id", "left_semi"
        ).select(
            *CLIENT_DATE_KEY,
            *MEASURES,
            *(
                F.col(flag).alias(old_flag)
                for flag, old_flag in zip(FLAG_COLUMNS, OLD_FLAG_COLUMNS)
            ),
            F.lit(True).alias("was_stored"),
        )
        # Both inputs are pre-aggregated, so the sums and flags can share one shuffle by client.
        totals_df = (
            union_by_name([previous_df, deltas_df])
            .repartition(
                estimate_task_count(table.spark, stored_df.count() + deltas_df.count()),
                "client_id",
            )
            .groupBy(*CLIENT_DATE_KEY)
            .agg(
                *(F.sum(measure).alias(measure) for measure in MEASURES),
                *(F.max(old_flag).alias(old_flag) for old_flag in OLD_FLAG_COLUMNS),
                F.when(F.max("was_stored"), batch_name).alias("restatement"),
            )
            .filter(F.col("row_count") > 0)
            .withColumn("cents", F.when(F.col("amount_count") > 0, F.col("cents")))
        )
        recomputed_df = compute_growth_flags(
            totals_df, carried=[*MEASURES, *OLD_FLAG_COLUMNS, "restatement"]
        )
        merged_df = stored_df.join(
            affected_clients_df, "client_id", "left_anti"
        ).unionByName(recomputed_df)
        return merged_df.filter(
            F.col("reporting_date") >= F.trunc(earliest_date(deltas_df), "month")
        )

    table.merge(batch_name, build_restated_rows, emptied_months)


def _apply_correction(
    table: StoredTable, batch_name: str, measures_df: DataFrame
) -> None:
    """Restate the history using the difference between the source and stored totals.

    ``measures_df`` is the output of ``compute_row_measures`` for the full input.
    """
    stored_df = table.read()
    mismatched_months = find_mismatched_months(stored_df, measures_df, MEASURES)
    negated_df = stored_df.select(
        *CLIENT_DATE_KEY, *((-F.col(measure)).alias(measure) for measure in MEASURES)
    )
    deltas_df = aggregate_measures(
        union_by_name([measures_df, negated_df]).filter(
            table.layout.value.isin(list(mismatched_months))
        )
    )
    changes_df = deltas_df.filter(F.greatest(*map(F.abs, MEASURES)) > 0)
    restate_history(
        table,
        batch_name,
        changes_df,
        [month for month, has_rows in mismatched_months.items() if not has_rows],
    )


def apply_batch(table: StoredTable, batch: IncrementalBatch, cutoff: date) -> None:
    measures_df = compute_row_measures(batch.rows, cutoff)
    if batch.is_correction:
        _apply_correction(table, batch.name, measures_df)
    elif table.exists():
        restate_history(table, batch.name, aggregate_measures(measures_df))
    else:
        overwrite_history(table, batch.name, aggregate_measures(measures_df))


def sync_history(table: StoredTable, revenue: DataFrame, cutoff: date) -> None:
    """Apply all pending revenue batches to the history.

    A new table is initialized from the rows loaded before the cutoff.
    """
    for batch in get_pending_revenue_batches(
        table.applied_changes(), revenue, cutoff, monthly=False
    ):
        apply_batch(table, batch, cutoff)


def get_changed_flags(table: StoredTable) -> DataFrame:
    """Return one row per flag that the latest restatement changed on an existing record."""
    comparisons = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(old_flag).alias("old_flag"),
            F.col(flag).alias("new_flag"),
        )
        for horizon, old_flag, flag in zip(HORIZONS, OLD_FLAG_COLUMNS, FLAG_COLUMNS)
    ]
    progress = Progress.after(table.applied_changes())
    return (
        table.read()
        .filter(F.col("restatement") == (progress and progress.name))
        .select(*CLIENT_DATE_KEY, F.inline(F.array(*comparisons)))
        .filter(~F.col("old_flag").eqNullSafe(F.col("new_flag")))
    )
