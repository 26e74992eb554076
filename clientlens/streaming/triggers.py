"""Streaming updates to daily trigger counts and trigger responses."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clientlens.functions.dates import MICROS_PER_HOUR, utc_day, utc_month
from clientlens.operators import triggers
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.responses import RESPONSE_HOURS, match_responses
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.stored_table import Layout, StoredTable
from clientlens.streaming.journal import Journal
from clientlens.streaming.runner import foreach_journaled_batch

COUNTS_SCHEMA = (
    "trigger_day date, trigger_type string, trigger_count bigint, client_count bigint, "
    "late_count bigint"
)
RESPONSES_SCHEMA = "trigger_id bigint, triggered_at timestamp, response_count bigint, first_response_at timestamp"


def counts_table(spark: SparkSession, destination: ParquetDestination) -> StoredTable:
    """Return the counts table, with one row per day and trigger type."""
    layout = Layout.by_month("trigger_month", "trigger_day")
    return StoredTable(
        spark, destination.path("live_trigger_counts"), COUNTS_SCHEMA, layout
    )


def responses_table(
    spark: SparkSession, destination: ParquetDestination
) -> StoredTable:
    """Return the responses table, with one row per trigger ID and trigger timestamp."""
    layout = Layout.by_month("trigger_month", utc_day("triggered_at"))
    return StoredTable(
        spark, destination.path("live_trigger_responses"), RESPONSES_SCHEMA, layout
    )


def _add_hours(timestamp_col: Column | str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + hours * MICROS_PER_HOUR)


def _collect_distinct_dates(df: DataFrame, *date_cols: Column) -> list[date]:
    """Collect the distinct dates to the driver. The result size is bounded by the date range."""
    return [
        row[0] for row in df.select(F.explode(F.array(*date_cols))).distinct().collect()
    ]


def maintain_counts(triggers_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Recompute the counts for every day present in a batch, however late its rows arrive."""
    trigger_day = utc_day("triggered_at")

    def upsert_batch(batch_df: DataFrame, change_id: str, journal: Journal) -> None:
        def recompute_counts() -> DataFrame:
            days = _collect_distinct_dates(batch_df, trigger_day)
            months = {day.replace(day=1) for day in days}
            history_df = journal.read(lambda month: month.replace(day=1) in months)
            return triggers.compute_daily_counts(
                history_df.filter(trigger_day.isin(days))
            )

        table.upsert(change_id, recompute_counts, ["trigger_day", "trigger_type"])

    return foreach_journaled_batch(
        triggers_df, F.col("triggered_at"), table, upsert_batch
    )


def build_trigger_response_writer(
    triggers_df: DataFrame, details_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Join triggers to responses in either arrival order, writing each trigger once it arrives.

    A new row can affect triggers up to ``RESPONSE_HOURS`` before it, and recomputing those requires
    the detail rows up to ``RESPONSE_HOURS`` after them.
    """
    event_time = F.coalesce("triggered_at", "recorded_at")
    lookback_start = _add_hours(event_time, -RESPONSE_HOURS)

    def upsert_batch(batch_df: DataFrame, change_id: str, journal: Journal) -> None:
        def recompute_responses() -> DataFrame:
            months = _collect_distinct_dates(
                batch_df, utc_month(event_time), utc_month(lookback_start)
            )
            affected_ids_df = batch_df.select("trigger_id").distinct()
            trigger_history_df = journal.read(lambda month: month in months)
            detail_history_df = journal.read(
                lambda month: month in months or _previous_month_end(month) in months
            )
            return match_responses(
                look_up(
                    trigger_history_df, affected_ids_df, ["trigger_id"], "left_semi"
                ),
                look_up(
                    detail_history_df, affected_ids_df, ["trigger_id"], "left_semi"
                ),
            )

        table.upsert(change_id, recompute_responses, ["trigger_id", "triggered_at"])

    trigger_events_df = triggers_df.select("trigger_id", "triggered_at")
    detail_events_df = details_df.select("trigger_id", "recorded_at", "status")
    return foreach_journaled_batch(
        union_by_name([trigger_events_df, detail_events_df]),
        event_time,
        table,
        upsert_batch,
    )


def _previous_month_end(month_end: date) -> date:
    return month_end.replace(day=1) - timedelta(days=1)
