"""Match trigger events to adviser responses recorded within the deadline.

This is a range join that never materializes event-response pairs, because one trigger id may have
very many of both. Time is bucketed into slots as long as the deadline, and a timestamp's phase is
its offset within its slot. A trigger event then matches two ranges of responses:

- those in its own slot at the same or a later phase, and
- those in the next slot at the same or an earlier phase.

Both are running counts. They are computed row by row only within the event's minute of the phase,
and from per-minute aggregates otherwise, so that no task holds all the rows of a skewed trigger id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import MICROS_PER_HOUR, MICROS_PER_MINUTE, time_slot
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import union_by_name
from clientlens.workspace import checkpoint_dataframe

RESPONSE_HOURS = 72

SLOT_KEY = ["trigger_id", "slot"]
MINUTE_KEY = [*SLOT_KEY, "minute"]


def _build_event_timeline(triggers: DataFrame, details: DataFrame) -> DataFrame:
    """Union distinct trigger events and responses, copying each response to the previous slot."""
    deadline_micros = RESPONSE_HOURS * MICROS_PER_HOUR
    trigger_events = triggers.filter(all_not_null("triggered_at")).select(
        "trigger_id", "triggered_at"
    )
    responses = details.filter(all_not_null("recorded_at")).select(
        "trigger_id", "recorded_at", "status"
    )
    is_response = all_not_null("recorded_at").cast("int")
    event_micros = F.unix_micros(F.coalesce("triggered_at", "recorded_at"))
    phase = F.pmod(event_micros, F.lit(deadline_micros))
    return (
        union_by_name([trigger_events, responses])
        .distinct()
        .withColumn("slots_ahead", F.explode(F.sequence(F.lit(0), is_response)))
        .withColumns(
            {
                "slot": time_slot(event_micros, deadline_micros) - F.col("slots_ahead"),
                "minute": time_slot(phase, MICROS_PER_MINUTE),
                "phase": phase,
                "entries": is_response,
            }
        )
    )


def _responses_in_window(
    partition_cols: Sequence[str], order_col: str, inclusive: bool
) -> Column:
    """Return a struct of matching responses' count (``entries``) and earliest time (``first``)."""
    frame = (Window.unboundedPreceding, 0 if inclusive else -1)
    later_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc(order_col))
        .rangeBetween(*frame)
    )
    earlier_window = (
        Window.partitionBy(*partition_cols).orderBy(order_col).rangeBetween(*frame)
    )
    ranges = [
        (F.col("slots_ahead") == 0, later_window),
        (F.col("slots_ahead") == 1, earlier_window),
    ]
    counts = [
        F.sum(F.when(in_slot, F.col("entries"))).over(window)
        for in_slot, window in ranges
    ]
    first_times = [
        F.min(F.when(in_slot, F.col("recorded_at"))).over(window)
        for in_slot, window in ranges
    ]
    response_count = sum(F.coalesce(count, F.lit(0)) for count in counts)
    return F.struct(
        response_count.alias("entries"), F.least(*first_times).alias("first")
    )


def match_responses(triggers: DataFrame, details: DataFrame) -> DataFrame:
    """Count distinct responses within ``RESPONSE_HOURS`` per trigger event and find the earliest."""
    timeline = checkpoint_dataframe(_build_event_timeline(triggers, details))
    other_minute_responses = (
        timeline.groupBy(*MINUTE_KEY, "slots_ahead")
        .agg(
            F.sum("entries").alias("entries"), F.min("recorded_at").alias("recorded_at")
        )
        .withColumn("far", _responses_in_window(SLOT_KEY, "minute", inclusive=False))
        .filter(F.col("slots_ahead") == 0)
        .select(*MINUTE_KEY, "far")
    )
    return (
        timeline.withColumn(
            "near", _responses_in_window(MINUTE_KEY, "phase", inclusive=True)
        )
        .filter(all_not_null("triggered_at"))
        .join(other_minute_responses, MINUTE_KEY, "left")
        .select(
            "trigger_id",
            "triggered_at",
            (F.col("near.entries") + F.col("far.entries")).alias("response_count"),
            F.least("near.first", "far.first").alias("first_response_at"),
        )
    )
