"""Incremental sessionisation of each client's triggers into episodes, in any arrival order.

New rows are merged only with adjacent stored episodes. An episode's distinct trigger IDs and types
(its members) are stored as separate rows, so updating distinct counts never rescans past triggers.
The largest of the merged episodes keeps its counts, and only values from the batch and the smaller
episodes are checked against its members.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clientlens.functions.dates import MICROS_PER_HOUR, time_slot
from clientlens.functions.numbers import sum_or_zero
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import look_up, union_by_name
from clientlens.operators.triggers import EPISODE_GAP_HOURS
from clientlens.session import run_concurrently
from clientlens.sinks.destinations import ParquetDestination
from clientlens.sinks.keyed_table import KeyedTable
from clientlens.sinks.stored_table import Layout
from clientlens.sources.schemas import SCHEMAS
from clientlens.streaming.runner import foreach_batch
from clientlens.workspace import checkpoint_dataframe

GAP_MICROS = EPISODE_GAP_HOURS * MICROS_PER_HOUR
EPISODE_KEY = ["client_id", "started_at"]
SLOT_KEY = ["client_id", "slot"]
SCHEMA = (
    "client_id bigint, started_at timestamp, ended_at timestamp, trigger_count bigint, "
    "type_count bigint"
)

# Maps each count column to the source column whose distinct values it counts.
DISTINCT_COUNT_COLUMNS = {"trigger_count": "trigger_id", "type_count": "trigger_type"}


@dataclass(frozen=True)
class EpisodeStore:
    """The episodes table, plus a table of ``member`` values by client and time slot for each count.

    The slot length equals the inactivity gap, so a slot belongs to at most one episode.
    """

    episodes: KeyedTable
    members: dict[str, KeyedTable]

    @classmethod
    def at(
        cls, spark: SparkSession, destination: ParquetDestination, num_buckets: int
    ) -> "EpisodeStore":
        path = destination.path("live_trigger_episodes")
        layout = Layout.by_client(num_buckets)

        def build_member_table(column: str) -> KeyedTable:
            schema = f"member {SCHEMAS['trigger_data'][column]}, client_id bigint, slot bigint"
            return KeyedTable(
                spark, f"{path}/{column}s", schema, ["member", *SLOT_KEY], layout
            )

        episodes = KeyedTable(spark, path, SCHEMA, EPISODE_KEY, layout)
        return cls(
            episodes,
            {
                count_col: build_member_table(column)
                for count_col, column in DISTINCT_COUNT_COLUMNS.items()
            },
        )


def _slot(timestamp_col: str) -> Column:
    return time_slot(F.unix_micros(timestamp_col), GAP_MICROS)


def _pieces(events_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's slots and adjacent stored episodes, each with its merged ``episode``."""
    slots_df = events_df.groupBy(*SLOT_KEY).agg(
        F.min("triggered_at").alias("started_at"),
        F.max("triggered_at").alias("ended_at"),
    )
    client_window = Window.partitionBy("client_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("started_at") - F.unix_micros(previous_end)
    episode_window = Window.partitionBy("client_id", "episode")
    is_stored = F.col("slot").isNull()
    size_key = F.struct("trigger_count", "started_at")
    return (
        union_by_name([stored_df, slots_df])
        .withColumn(
            "opens", F.when(gap.isNull() | (gap > GAP_MICROS), F.col("started_at"))
        )
        .withColumn("episode", F.max("opens").over(client_window))
        .withColumns(
            {
                "is_touched": F.bool_or(~is_stored).over(episode_window),
                "is_stored": is_stored,
                "is_largest": is_stored
                & (size_key == F.max(size_key).over(episode_window)),
            }
        )
        .filter("is_touched")
    )


def _find_new_members(
    table: KeyedTable, incoming_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Return the distinct members of each merged ``episode`` not in its largest stored episode."""

    def read_members(
        target_slots_df: DataFrame, column: str, bounds_df: DataFrame
    ) -> DataFrame:
        low, high = bounds_df.agg(F.min(column), F.max(column)).first()
        pruned_df = table.versions(
            target_slots_df.select("client_id"), only=F.col(column).between(low, high)
        )
        return look_up(pruned_df, target_slots_df, SLOT_KEY, "inner")

    candidates_df = look_up(incoming_df, slots_df, SLOT_KEY, "inner")
    absorbed_df = slots_df.filter("is_absorbed")
    largest_df = slots_df.filter("is_largest")
    if not absorbed_df.isEmpty():
        candidates_df = union_by_name(
            [candidates_df, read_members(absorbed_df, "slot", absorbed_df)]
        )
    join_keys = ["client_id", "episode", "member"]
    candidates_df = checkpoint_dataframe(candidates_df.select(*join_keys).distinct())
    return candidates_df.join(
        read_members(largest_df, "member", candidates_df), join_keys, "left_anti"
    )


def merge_triggers(store: EpisodeStore, batch_df: DataFrame, change_id: str) -> None:
    """Merge a batch idempotently. Members are written last, as episodes need their prior state."""
    spark = batch_df.sparkSession
    events_df = checkpoint_dataframe(batch_df.withColumn("slot", _slot("triggered_at")))

    def get_batch_members(count_col: str) -> DataFrame:
        members_df = events_df.select(
            F.col(DISTINCT_COUNT_COLUMNS[count_col]).alias("member"), *SLOT_KEY
        )
        return members_df.filter(all_not_null("member")).distinct()

    def build_episode_changes() -> DataFrame:
        stored_df = store.episodes.read(events_df.select("client_id"))
        intervals_df = checkpoint_dataframe(_pieces(events_df, stored_df))
        is_largest = F.col("is_largest")
        slots_df = checkpoint_dataframe(
            intervals_df.withColumn(
                "slot", F.explode(F.sequence(_slot("started_at"), _slot("ended_at")))
            )
            .groupBy(*SLOT_KEY, "episode")
            .agg(
                F.bool_or(F.col("is_stored") & ~is_largest).alias("is_absorbed"),
                F.bool_or(is_largest).alias("is_largest"),
            )
        )

        def build_increments(count_col: str) -> DataFrame:
            new_members_df = _find_new_members(
                store.members[count_col], get_batch_members(count_col), slots_df
            )
            return new_members_df.select(
                "client_id", "episode", F.lit(1).alias(count_col)
            )

        base_counts_df = intervals_df.withColumns(
            {c: F.when(is_largest, F.col(c)) for c in DISTINCT_COUNT_COLUMNS}
        )
        episodes_df = (
            union_by_name(
                [
                    base_counts_df,
                    *run_concurrently(spark, build_increments, DISTINCT_COUNT_COLUMNS),
                ]
            )
            .groupBy("client_id", F.col("episode").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                *(sum_or_zero(c).alias(c) for c in DISTINCT_COUNT_COLUMNS),
            )
        )
        return store.episodes.replacing(
            intervals_df.filter("is_stored").select(*stored_df.columns), episodes_df
        )

    store.episodes.change(change_id, build_episode_changes)
    run_concurrently(
        spark,
        lambda c: store.members[c].change(change_id, lambda: get_batch_members(c)),
        DISTINCT_COUNT_COLUMNS,
    )


def maintain_episodes(triggers_df: DataFrame, store: EpisodeStore) -> DataStreamWriter:
    """Maintain one row per episode, merging two episodes when a late row bridges their gap."""
    valid_df = triggers_df.filter(all_not_null("client_id", "triggered_at")).drop(
        "published_at"
    )
    return foreach_batch(
        valid_df,
        store.episodes.path,
        lambda df, change_id: merge_triggers(store, df, change_id),
    )
