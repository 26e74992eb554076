"""Helpers for writing streams to stored tables and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clientlens import files
from clientlens.errors import SettingError
from clientlens.sinks.stored_table import StoredTable
from clientlens.streaming.journal import Journal
from clientlens.workspace import persist_tables


def create_checkpointed_writer(
    stream_df: DataFrame, table_path: str
) -> DataStreamWriter:
    """Create a stream writer with its checkpoint directory next to the target table.

    A new checkpoint restarts batch IDs at zero, so an existing table would skip them as applied.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{table_path}_checkpoint"
    if files.exists(spark, table_path) and not files.exists(spark, checkpoint):
        raise SettingError(
            f"{checkpoint} is missing: restore it or choose a new output folder"
        )
    return stream_df.writeStream.option("checkpointLocation", checkpoint)


def foreach_batch(
    stream_df: DataFrame, table_path: str, merge_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``merge_fn`` with each micro-batch and a change ID that is stable across replays."""
    writer = create_checkpointed_writer(stream_df, table_path)
    return writer.foreachBatch(
        lambda batch_df, batch_id: merge_fn(batch_df, f"batch-{batch_id}")
    )


def foreach_journaled_batch(
    stream_df: DataFrame,
    event_time: Column,
    table: StoredTable,
    merge_fn: Callable[[DataFrame, str, Journal], None],
) -> DataStreamWriter:
    """Like ``foreach_batch``, but write each batch to a journal before merging it.

    Rows with a null event time are dropped, as are exact duplicates within a batch.
    """
    journal = Journal(
        table.spark, f"{table.path}_journal", stream_df.schema, event_time
    )

    def record_and_merge(batch_df: DataFrame, change_id: str) -> None:
        deduplicated_df = batch_df.distinct()
        with persist_tables(deduplicated_df):
            if not deduplicated_df.isEmpty():
                journal.record(deduplicated_df, change_id)
                merge_fn(deduplicated_df, change_id, journal)

    return foreach_batch(
        stream_df.filter(event_time.isNotNull()), table.path, record_and_merge
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all files that have arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
