"""Client overview for the landing page, with one row per active client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens.functions.dates import utc_day
from clientlens.functions.predicates import all_not_null
from clientlens.operators.growth import compute_growth_flags_for_date
from clientlens.operators.periods import latest_date
from clientlens.operators.revenue import compute_daily_totals
from clientlens.operators.timeline import select_valuations


def client_overview(
    revenue: DataFrame,
    scores: DataFrame,
    clv: DataFrame,
    business_segments: DataFrame,
    triggers: DataFrame,
    trigger_lookback_days: int = 90,
) -> DataFrame:
    """Return growth, latest attributes and recent triggers per client with latest-date revenue.

    ``scores`` comes from ``churn.valid_scores``. Every source is first aggregated to one row per
    client, so the joins reuse its partitioning and do not fan out.
    """
    as_of_date = latest_date(revenue)
    clients = compute_growth_flags_for_date(
        compute_daily_totals(revenue), as_of_date, horizons=[12]
    ).drop("reporting_date")
    histories = {
        "churn_score": scores,
        "clv": select_valuations(clv),
        "business_segment_id": business_segments,
    }
    for name, history in histories.items():
        valid_history = history.filter(
            all_not_null(name) & (F.col("reporting_date") <= as_of_date)
        )
        latest_value = F.max(F.struct("reporting_date", name))[name].alias(name)
        clients = clients.join(
            valid_history.groupBy("client_id").agg(latest_value), "client_id", "left"
        )
    trigger_counts = (
        triggers.filter(
            F.date_diff(as_of_date, utc_day("triggered_at")).between(
                0, trigger_lookback_days - 1
            )
        )
        .groupBy("client_id")
        .agg(F.count_distinct("trigger_id").alias("recent_triggers"))
    )
    return (
        clients.join(trigger_counts, "client_id", "left")
        .fillna({"recent_triggers": 0})
        .withColumns(
            {name: F.col(name).cast("double") for name in ("churn_score", "clv")}
        )
    )
