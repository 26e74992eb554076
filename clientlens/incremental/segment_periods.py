"""Track each client's business segment as a type 2 slowly changing dimension (SCD2).

Consecutive records with the same segment are merged into one validity period, even across missing
months. Each period is valid until the next one starts; a client's latest period is open-ended.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.incremental.deliveries import get_pending_batches
from clientlens.operators.joins import broadcast_if_small, union_by_name
from clientlens.operators.periods import latest_date
from clientlens.operators.segments import get_daily_business_segment
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.keyed_table import KeyedTable
from clientlens.sinks.stored_table import Layout
from clientlens.workspace import checkpoint_dataframe

SEGMENT_COLUMN = "business_segment_id"
SCHEMA = (
    f"client_id bigint, valid_from date, valid_to date, {SEGMENT_COLUMN} string, date_count bigint, "
    "last_seen date"
)


def periods_table(
    spark: SparkSession, destination: ParquetDestination, buckets: int
) -> KeyedTable:
    """Return the segment periods table, with one row per client and period.

    ``last_seen`` is the latest reporting date in the period.
    """
    path = destination.path("business_segment_periods")
    return KeyedTable(
        spark, path, SCHEMA, ["client_id", "valid_from"], Layout.by_client(buckets)
    )


def _build_daily_periods(business: DataFrame) -> DataFrame:
    reporting_date = F.col("reporting_date")
    period_cols = {
        "valid_from": reporting_date,
        "last_seen": reporting_date,
        "date_count": F.lit(1),
    }
    return (
        get_daily_business_segment(business)
        .withColumns(period_cols)
        .drop("reporting_date")
    )


def _merge_adjacent_periods(periods_df: DataFrame) -> DataFrame:
    client_window = Window.partitionBy("client_id").orderBy("valid_from")
    is_same_segment = (
        F.lag(SEGMENT_COLUMN).over(client_window).eqNullSafe(F.col(SEGMENT_COLUMN))
    )
    valid_to = F.lead("valid_from").over(client_window).alias("valid_to")
    return (
        periods_df.withColumn("opens", F.when(~is_same_segment, F.col("valid_from")))
        .withColumn("valid_from", F.max("opens").over(client_window))
        .groupBy("client_id", "valid_from", SEGMENT_COLUMN)
        .agg(
            F.sum("date_count").alias("date_count"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(
            "client_id",
            "valid_from",
            valid_to,
            SEGMENT_COLUMN,
            "date_count",
            "last_seen",
        )
    )


def build_periods(business: DataFrame) -> DataFrame:
    """Build validity periods from a full segment history."""
    return _merge_adjacent_periods(_build_daily_periods(business))


def extend_periods(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Apply newer snapshot records by extending, closing and opening periods.

    Records on or before a client's last seen date are ignored, so the merge is idempotent.
    """
    incoming_df = _build_daily_periods(snapshot_df).withColumn("is_new", F.lit(True))
    is_stored = F.col("is_new").isNull()
    client_watermark = F.max(F.when(is_stored, F.col("last_seen"))).over(
        Window.partitionBy("client_id")
    )
    combined_df = union_by_name([stored_df, incoming_df]).withColumn(
        "seen", client_watermark
    )
    is_newer = F.col("seen").isNull() | (F.col("valid_from") > F.col("seen"))
    return _merge_adjacent_periods(combined_df.filter(is_stored | is_newer))


def _compute_snapshot_changes(table: KeyedTable, snapshot_df: DataFrame) -> DataFrame:
    stored_df = checkpoint_dataframe(table.read(snapshot_df.select("client_id")))
    return table.replacing(stored_df, extend_periods(stored_df, snapshot_df))


def merge_snapshot(table: KeyedTable, batch_name: str, snapshot_df: DataFrame) -> None:
    """Apply ``extend_periods`` to the table once per ``batch_name``, writing only changed rows."""
    table.change(batch_name, lambda: _compute_snapshot_changes(table, snapshot_df))


def _compute_period_changes(
    table: KeyedTable, arrived: DataFrame, business: DataFrame
) -> DataFrame:
    """Compute the period changes for newly arrived rows.

    Periods cannot be split, so clients with late-arriving rows are rebuilt from their full history.
    """
    stored_df = table.read(arrived.select("client_id"))
    late_clients_df = broadcast_if_small(
        union_by_name([stored_df, arrived])
        .groupBy("client_id")
        .agg((F.min("reporting_date") <= F.max("last_seen")).alias("is_late"))
        .filter("is_late")
        .select("client_id")
    )
    rebuilt_df = build_periods(business.join(late_clients_df, "client_id", "left_semi"))
    on_time_df = arrived.join(late_clients_df, "client_id", "left_anti")
    return _compute_snapshot_changes(table, on_time_df).unionByName(
        table.replacing(table.read(late_clients_df), rebuilt_df)
    )


def sync_periods(table: KeyedTable, business: DataFrame) -> None:
    """Merge new source files, or reconcile all periods if previously merged files have changed.

    A new table is initialized from all dates except the latest, which is then merged as a snapshot.
    """
    applied_batches = list(table.recent_changes().values())
    modified_at = F.col("_metadata.file_modification_time")
    for batch in get_pending_batches(
        applied_batches, business, modified_at, lot=F.lit("all")
    ):
        if not applied_batches:
            is_latest = F.col("reporting_date") == latest_date(business)
            table.change("start", partial(build_periods, business.filter(~is_latest)))
            merge_snapshot(table, batch.name, business.filter(is_latest))
        elif batch.is_correction:
            table.change(
                batch.name,
                lambda: table.replacing(table.read(), build_periods(business)),
            )
        else:
            table.change(
                batch.name,
                partial(_compute_period_changes, table, batch.rows, business),
            )
