"""Triggers (client alerts sent to advisers) and their follow-up entries.

The feed can deliver duplicate rows, so triggers are always counted by distinct ID. Days and months
are in UTC.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import MICROS_PER_HOUR, month_number, utc_day
from clientlens.functions.numbers import safe_divide, sum_or_zero
from clientlens.functions.predicates import all_not_null
from clientlens.operators.joins import as_of_join, look_up
from clientlens.operators.periods import latest_month
from clientlens.operators.revenue import filter_attributable, compute_monthly_totals

LATE_AFTER_HOURS = 24
EPISODE_GAP_HOURS = 48

# Follow-up statuses, in adviser workflow order.
STATUSES = ("assigned", "contacted", "accepted", "declined", "expired")


def build_worklist(
    triggers: DataFrame, details: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join each trigger to its latest follow-up and the latest churn score before its date.

    ``scores`` is the output of ``churn.valid_scores``.
    """
    trigger_cols = ["trigger_id", "client_id", "trigger_type", "triggered_at"]
    previous_day = F.date_sub(utc_day("triggered_at"), 1)
    distinct_triggers = (
        triggers.select(*trigger_cols)
        .distinct()
        .withColumn("reporting_date", previous_day)
    )
    detail_cols = ["recorded_at", "status", "note"]
    follow_ups = (
        details.select("trigger_id", *detail_cols)
        .distinct()
        .groupBy("trigger_id")
        .agg(
            F.count("*").alias("details"), F.max(F.struct(*detail_cols)).alias("latest")
        )
    )
    scored_triggers = look_up(
        distinct_triggers,
        as_of_join(distinct_triggers, scores),
        ["client_id", "reporting_date"],
    )
    return look_up(scored_triggers, follow_ups, ["trigger_id"]).select(
        *trigger_cols,
        F.coalesce("details", F.lit(0)).alias("detail_count"),
        "latest.status",
        "latest.note",
        F.col("churn_score").cast("double"),
    )


def build_funnel(triggers: DataFrame, details: DataFrame) -> DataFrame:
    """Count the triggers of each type that have any follow-up and that reached each status.

    Status matching ignores case and surrounding spaces.
    """
    normalized_status = F.lower(F.trim("status"))
    stage_flags = details.groupBy("trigger_id").agg(
        F.lit(True).alias("followed_up"),
        *(F.bool_or(normalized_status == stage).alias(stage) for stage in STATUSES),
    )
    return (
        look_up(
            triggers.select("trigger_id", "trigger_type").distinct(),
            stage_flags,
            ["trigger_id"],
        )
        .groupBy("trigger_type")
        .agg(
            F.count("*").alias("trigger_count"),
            *(F.count_if(stage).alias(stage) for stage in ("followed_up", *STATUSES)),
        )
        .withColumn("acceptance_rate", safe_divide("accepted", "trigger_count"))
    )


def _distinct_trigger_months(triggers: DataFrame) -> DataFrame:
    """Return distinct combinations of client, trigger type and month number (``fired``)."""
    trigger_month = month_number(utc_day("triggered_at")).alias("fired")
    valid_triggers = triggers.filter(
        all_not_null("client_id", "trigger_type", "triggered_at")
    )
    return valid_triggers.select("client_id", "trigger_type", trigger_month).distinct()


def compute_revenue_impact(
    triggers: DataFrame, revenue: DataFrame, months: int = 3
) -> DataFrame:
    """Compare client revenue before and after the trigger month, by trigger type.

    Triggers too recent to have a complete post-trigger window are excluded.
    """
    offsets = [offset for offset in range(-months, months + 1) if offset]
    is_before = F.col("offset") < 0
    return (
        _distinct_trigger_months(triggers)
        .filter(F.col("fired") <= latest_month(revenue) - months)
        .withColumn("offset", F.explode(F.lit(offsets)))
        .withColumn("month", F.col("fired") + F.col("offset"))
        .join(compute_monthly_totals(revenue), ["client_id", "month"], "left")
        .groupBy("client_id", "trigger_type", "fired")
        .agg(
            sum_or_zero(F.when(is_before, F.col("cents"))).alias("before"),
            sum_or_zero(F.when(~is_before, F.col("cents"))).alias("after"),
        )
        .groupBy("trigger_type")
        .agg(
            F.count("*").alias("case_count"),
            safe_divide(F.sum("before"), F.count("*") * 100).alias("avg_before"),
            safe_divide(F.sum("after"), F.count("*") * 100).alias("avg_after"),
            F.count_if(F.col("after") < F.col("before")).alias("declined_cases"),
        )
    )


def estimate_effect_vs_controls(
    triggers: DataFrame, revenue: DataFrame, months: int = 3
) -> DataFrame:
    """Estimate each trigger type's revenue effect using matched difference-in-differences.

    A simple pre/post comparison is confounded by seasonality and by trends that vary with client
    size. Each client with revenue in the trigger month is therefore matched to all clients with no
    trigger that month and similar prior revenue. Only group means are compared, not client pairs.
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    revenue_before = F.coalesce(
        F.sum("cents").over(client_window.rangeBetween(-months, -1)), F.lit(0)
    )
    revenue_after = F.coalesce(
        F.sum("cents").over(client_window.rangeBetween(1, months)), F.lit(0)
    )
    # Bucket by bit length, so amounts in the same bucket differ by less than a factor of two.
    revenue_bucket = F.signum("before") * F.length(F.bin(F.abs("before")))
    is_control = F.col("trigger_type").isNull()
    mean_control_change = F.max(F.when(is_control, safe_divide("change", "clients")))
    matched_count = sum_or_zero(F.when(all_not_null("usual"), F.col("clients")))
    matched_change = F.sum(F.when(all_not_null("usual"), F.col("change")))
    return (
        compute_monthly_totals(revenue)
        .withColumns(
            {"fired": F.col("month"), "before": revenue_before, "after": revenue_after}
        )
        .filter(F.col("fired") <= latest_month(filter_attributable(revenue)) - months)
        .join(_distinct_trigger_months(triggers), ["client_id", "fired"], "left")
        .groupBy("fired", revenue_bucket.alias("size"), "trigger_type")
        .agg(
            F.count("*").alias("clients"),
            F.sum(F.col("after") - F.col("before")).alias("change"),
        )
        .withColumn(
            "usual", mean_control_change.over(Window.partitionBy("fired", "size"))
        )
        .filter(~is_control)
        .groupBy("trigger_type")
        .agg(
            F.sum("clients").alias("case_count"),
            matched_count.alias("matched_cases"),
            safe_divide(matched_change, matched_count * 100).alias("avg_change"),
            safe_divide(
                F.sum(F.col("usual") * F.col("clients")), matched_count * 100
            ).alias("control_change"),
        )
        .withColumn("effect", F.col("avg_change") - F.col("control_change"))
    )


def compute_daily_counts(triggers: DataFrame) -> DataFrame:
    """Count distinct triggers, clients and late triggers by day and trigger type.

    A trigger is late if none of its rows was published within ``LATE_AFTER_HOURS``.
    """
    delay_micros = F.unix_micros("published_at") - F.unix_micros("triggered_at")
    group_cols = ["trigger_day", "trigger_type"]
    on_time_id = F.when(
        delay_micros <= LATE_AFTER_HOURS * MICROS_PER_HOUR, F.col("trigger_id")
    )
    return (
        triggers.filter(all_not_null("triggered_at"))
        .withColumn("trigger_day", utc_day("triggered_at"))
        .groupBy(*group_cols)
        .agg(
            F.count_distinct("trigger_id").alias("trigger_count"),
            F.count_distinct("client_id").alias("client_count"),
            (F.count_distinct("trigger_id") - F.count_distinct(on_time_id)).alias(
                "late_count"
            ),
        )
    )
